import random
from collections import defaultdict

import pytest
from conftest import prose

from kpiforge.llm.mixing import mix, placements


def expected_targets(sizes):
    """Shares by weight 1, 2, 3, repeating; whatever exceeds three times a source's size is shared out anew."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, target, total = {s: i % 3 + 1 for i, s in enumerate(names)}, {}, sum(sizes.values())
    while open_ := [s for s in names if s not in target]:
        level = (total - sum(target.values())) / sum(weight[s] for s in open_)
        over = [s for s in open_ if level * weight[s] > 3 * sizes[s]]
        target |= {s: 3.0 * sizes[s] for s in over} if over else {s: level * weight[s] for s in open_}
    return target


def test_targets_and_taken_words(documents_of):
    rng = random.Random(6)
    spread = {"big": 700, "Z": 100, "é": 60, "small": 12, "tiny": 1, None: 80}
    rows = [(k, prose(rng, rng.randrange(1, 60)), s) for k, s in enumerate(s for s, n in spread.items() for _ in range(n))]
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(text.split())
    target, docs = expected_targets(sizes), documents_of(rows)
    placed = placements(docs).collect()
    source = {i: s for i, _, s in rows}
    taken = defaultdict(int)
    for p in placed:
        assert p["size"] == len(rows[p["doc_id"]][1].split()) and p["source_size"] == sizes[source[p["doc_id"]]]
        assert p["target"] == pytest.approx(target[source[p["doc_id"]]])
        assert p["taken"] <= 3 * p["size"] and p["positions"] == sorted(p["positions"])
        assert all(0 <= x <= 1 for x in p["positions"])
        taken[source[p["doc_id"]]] += p["taken"]
    assert len(placed) == len(rows)
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    assert sorted(placed) == sorted(placements(docs.repartition(7)).collect())


def test_mix_follows_the_curriculum(documents_of):
    """The first source rises from half its weight to one and a half times, so most of it comes late; the second falls."""
    rng = random.Random(7)
    rows = [(i, prose(rng, 10), "ab"[i % 2]) for i in range(2000)]
    docs = documents_of(rows)
    order = [r["source"] for r in mix(docs).collect()]
    first = order[: len(order) // 2]
    assert first.count("a") < 0.4 * order.count("a") and first.count("b") > 0.55 * order.count("b")
    assert mix(docs).columns == docs.columns


def test_odd_rows_and_empty_tables(documents_of, odd_rows):
    rows = [*odd_rows, (None, "no id", "a")]
    placed = placements(documents_of(rows)).collect()
    assert len(placed) == len(rows)
    assert all(p["taken"] == 0 for p in placed if p["size"] == 0)
    assert mix(documents_of(rows)).count() > 0
    assert placements(documents_of([])).count() == 0 and mix(documents_of([])).count() == 0
    assert {p["taken"] for p in placements(documents_of([(1, None, None), (2, " ", "a")])).collect()} == {0}
