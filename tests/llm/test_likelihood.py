import math
import random
import re
from collections import Counter

import pytest
from conftest import prose
from pyspark.sql import functions as F

from kpiforge.llm.likelihood import Lattice, score_documents


def test_lattice_sums_all_segmentations():
    pieces = {"▁": 0.1, "▁a": 0.2, "a": 0.1, "b": 0.15, "ab": 0.05, "▁ab": 0.1, "ba": 0.1, "aba": 0.01}
    lattice = Lattice({p: math.log(v) for p, v in pieces.items()})

    def total(text):
        return sum(v * total(text[len(p) :]) for p, v in pieces.items() if text.startswith(p)) if text else 1.0

    for word in ("a", "b", "abab", "bbaaba"):
        assert lattice.log_probability(word) == pytest.approx(math.log(total("▁" + word)))
    assert lattice.log_probability("漢" * 5000) < -1000


def test_base_score_and_known_tokens(documents_of, odd_rows):
    rng = random.Random(11)
    rows = [(i, prose(rng, rng.randrange(40), 200), "a") for i in range(100, 400)] + [r for r in odd_rows if "\0" not in (r[1] or "")]
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or "")) + [None]
    counts = Counter(t for i, text, _ in rows if i % 3 for t in tokens(text))
    n, v = counts.total(), len(counts)
    docs = documents_of(rows).withColumn("training", F.col("doc_id") % 3 != 0)
    found = sorted((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 3)) for r in score_documents(docs).collect())
    wanted = sorted(
        (i, len(tokens(t)), sum(w in counts for w in tokens(t)), n,
         round(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens(t)), 3))
        for i, t, _ in rows
    )
    assert [f[:4] for f in found] == [w[:4] for w in wanted]
    assert [f[4] for f in found] == pytest.approx([w[4] for w in wanted], rel=1e-6, abs=2e-3)


def test_unseen_words_score_by_their_pieces(documents_of):
    """Among words that no training text has, those built like the known ones are likelier than random letters."""
    rng = random.Random(12)
    stems, ends = ["walk", "talk", "jump", "play", "work", "help"], ["", "ed", "ing", "s", "er", "ers"]
    rows = [(i, " ".join(rng.choice(stems) + rng.choice(ends) for _ in range(30)), "a") for i in range(60)]
    rows += [(60, "walkings talkeder jumpered", "a"), (61, "wxqkzvjg tqalvkzr jzmpxqrd", "a")]
    docs = documents_of(rows).withColumn("training", F.col("doc_id") < 50)
    scored = {r["doc_id"]: r for r in score_documents(docs).where("doc_id >= 50").collect()}
    assert scored[60]["score"] > scored[61]["score"] + 3 and scored[60]["base_score"] == scored[61]["base_score"]
    assert all(r["score"] > r["base_score"] - 1 for i, r in scored.items() if i < 60)


def test_empty_and_untrained(documents_of):
    assert score_documents(documents_of([]).withColumn("training", F.lit(True))).count() == 0
    untrained = score_documents(documents_of([(1, "a b", "a"), (2, None, "a")]).withColumn("training", F.lit(False))).collect()
    assert [r["n_known"] for r in untrained] == [0, 0] and all(math.isfinite(r["score"]) for r in untrained)
