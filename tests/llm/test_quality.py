import random
import re

from conftest import prose

from kpiforge.llm.quality import keep_good, quality_verdicts


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_a_plain_count(documents_of, odd_rows):
    """Few distinct words make many repeated runs, also overlapping ones."""
    rng = random.Random(8)
    texts = [prose(rng, rng.randrange(0, 60), rng.choice([1, 2, 3, 500])).replace(" w1", rng.choice([" ", "\n", " #", "\t\n"])) for _ in range(300)]
    rows = [(i + 100, t, "a") for i, t in enumerate(texts)] + [r for r in odd_rows if r[0] not in (5, 6)]
    found = quality_verdicts(documents_of(rows)).collect()
    wanted = sorted((i, *measures(t)) for i, t, _ in rows)
    assert sorted((r["doc_id"], r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in found) == wanted
    for r in found:
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])


def test_lines_common_on_a_host(documents_of):
    """Documents made of lines that their host puts everywhere go; the same lines elsewhere, and copies, stay."""
    rng, spelled = random.Random(9), str.maketrans("0123456789", "abcdefghij")
    words = lambda n: prose(rng, n).translate(spelled)
    shared = [words(12) for _ in range(3)]
    menu = lambda i: "\n".join([*(line + f" {i}" for line in shared), f"only {i}"])
    rows = [(i, menu(i) + "x", "site") for i in range(40)]
    rows += [(i, words(80) + "\n" + shared[0], "site") for i in range(40, 80)]
    rows += [(100, menu(7), "other"), (101, menu(8), None)]
    copied = words(50)
    rows += [(i, copied, "site") for i in range(200, 400)]
    docs = documents_of(rows)
    gone = {r["doc_id"] for r in quality_verdicts(docs).where("not kept").collect()}
    assert gone == set(range(1, 40))
    kept = keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows) - len(gone)


def plain_verdicts(rows):
    """The ids that the common lines of a host reject, by counting over all documents."""
    normal = lambda line: re.sub(r"[0-9\t\x0b\x0c\r]", "", line.lower()).strip(" ")
    hosts, texts = {}, {}
    for doc_id, text, host in rows:
        texts.setdefault(host, set()).add(text)
        for line in set(map(normal, text.split("\n"))) - {""}:
            hosts.setdefault((host, line), {}).setdefault(text, []).append(doc_id)
    common = {k: min(i for ids in at.values() for i in ids) for k, at in hosts.items() if len(at) > 20 and len(at) > 0.1 * len(texts[k[0]])}
    gone = set()
    for doc_id, text, host in rows:
        lost = sum(len(line.split()) for line in text.split("\n") if common.get((host, normal(line)), doc_id) != doc_id)
        if len(text.split()) - lost < len(text.split()) / 3:
            gone.add(doc_id)
    return gone


def test_common_lines_equal_a_plain_count(documents_of):
    """Lines with many blanks or digits between their words count by their words, on a small and on a large host."""
    rng, spelled = random.Random(10), str.maketrans("0123456789", "abcdefghij")
    words = lambda n: prose(rng, n).translate(spelled)
    wide, dated, long = "two" + " " * 200 + "words", "on 12 05 2024 at 17 30", [words(40) for _ in range(3)]
    rows = []
    for i in range(900):
        parts = [words(rng.choice([25, 100])), *rng.sample([wide, dated.replace("12", str(i)), *long], rng.randrange(4))]
        rows.append((i, "\n".join(parts), "small" if i % 9 == 0 else "large"))
    found = {r["doc_id"] for r in quality_verdicts(documents_of(rows)).where("not kept and not base_failed").collect()}
    assert found == plain_verdicts(rows) and 20 < len(found) < 880


def test_empty_tables(documents_of):
    assert quality_verdicts(documents_of([])).count() == 0 and keep_good(documents_of([])).count() == 0
