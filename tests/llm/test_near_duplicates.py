import random
import re

from conftest import prose

from kpiforge.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_brute_force(rows):
    sets = {i: shingles(text) for i, text, _ in rows}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                first, second = sorted((top(a), top(b)))
                group[second] = first
    return {(i, len(sets[i]), top(i), top(i) == i) for i in ids}


def test_equals_brute_force(documents_of):
    """Copies, edits on both sides of the limit, chains of edits, and texts shorter than a shingle."""
    rng, rows = random.Random(3), []
    for _ in range(60):
        words = prose(rng, rng.choice([6, 30, 200])).split()
        for _ in range(rng.randrange(1, 6)):
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                words[rng.randrange(len(words))] = "edit"
            rows.append((len(rows), " ".join(words), "a"))
    for text in ("One two", "one  TWO", "one two three", None, "", " \n", "ÄÖ x", "äö x", "x"):
        rows.append((len(rows), text, None))
    found = {tuple(r) for r in near_duplicate_groups(documents_of(rows)).collect()}
    assert found == groups_by_brute_force(rows)


def test_large_groups_stay_whole(documents_of):
    """Thousands of exact copies and hundreds of texts that each differ in one word form one group each."""
    rng = random.Random(4)
    copied, edited = prose(rng, 50), prose(rng, 300).split()
    rows = [(i, copied, "a") for i in range(3000)]
    for i in range(3000, 3400):
        words = list(edited)
        words[rng.randrange(300)] = f"edit{i}"
        rows.append((i, " ".join(words), "a"))
    found = near_duplicate_groups(documents_of(rows)).groupBy("component_id").count().collect()
    assert {tuple(r) for r in found} == {(0, 3000), (3000, 400)}


def test_copies_that_are_only_like_their_original(documents_of):
    """Hundreds of copies with edits of their own: each is linked with the original, hardly any with another copy."""
    rng, rows = random.Random(5), []
    original = prose(rng, 300).split()
    for i in range(400):
        words = list(original)
        for at in rng.sample(range(300), 0 if i == 250 else rng.choice([7, 8, 9])):
            words[at] = f"edit{i}"
        rows.append((i, " ".join(words), "a"))
    expected = groups_by_brute_force(rows)
    assert sum(kept for *_, kept in expected) < 100
    assert {tuple(r) for r in near_duplicate_groups(documents_of(rows)).collect()} == expected


def test_odd_rows_and_empty_tables(documents_of, odd_rows):
    docs = documents_of([*odd_rows, (None, "no id", "a")])
    found = {r["doc_id"]: r for r in near_duplicate_groups(docs).collect()}
    assert sorted(found) == list(range(1, 11))
    assert [found[i]["n_shingles"] for i in (1, 2, 3, 4)] == [0, 0, 0, 1]
    assert found[6]["component_id"] == 5 and not found[6]["kept"]
    assert all(found[i]["kept"] for i in found if i != 6)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and 6 not in {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert near_duplicate_groups(documents_of([])).count() == 0
