import numpy as np
from pyspark.sql import functions as F

from kpiforge.llm import neighbours
from kpiforge.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, parts string"


def table(spark, ids, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 0, "v", "p") for i, v in zip(ids, vectors)], SCHEMA)


def by_query(found):
    out = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return out


def test_recall_against_brute_force(spark):
    """Clustered vectors in several parts: at least nine in ten true neighbours are found, with exact scores."""
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(60, 24))
    vectors = (centres[draw.integers(60, size=8000)] + 0.5 * draw.normal(size=(8000, 24))).astype(np.float32).astype(float)
    found = by_query(nearest_neighbours(table(spark, range(8000), vectors), F.col("vec_id") % 50 == 0, sample_size=4000).collect())
    assert sorted(found) == list(range(0, 8000, 50))
    hits = 0
    for q, rows in found.items():
        exact = vectors @ vectors[q]
        exact[q] = -np.inf
        hits += len({v for v, _ in rows} & set(np.argsort(-exact)[:20].tolist()))
        assert len(rows) == 20 and np.allclose([s for _, s in rows], [exact[v] for v, _ in rows], rtol=1e-12, atol=1e-12)
    assert hits >= 0.9 * 20 * len(found)


def test_ties_odd_vectors_and_few_rows(spark):
    """Equal scores rank by id; null, zero and non-finite vectors take no part; few candidates are all returned."""
    vectors = [[1, 0], [2, 1], [2, 5], [0, 0], None, [float("nan"), 1], [float("inf"), 1], [None, 1], [-1, 0], [2, 0]]
    found = by_query(nearest_neighbours(table(spark, [*range(9), None], vectors), F.lit(True)).collect())
    assert found[0] == [(1, 2.0), (2, 2.0), (8, -1.0)] and sorted(found) == [0, 1, 2, 8]
    assert nearest_neighbours(table(spark, [], []), F.lit(True)).count() == 0


def test_many_equal_vectors(spark):
    """A third of all rows are one vector: its queries get the smallest ids among the copies."""
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(6000, 8))
    vectors[::3] = 3.0
    found = by_query(nearest_neighbours(table(spark, range(6000), vectors), F.col("vec_id") == 3000, sample_size=3000).collect())
    assert [v for v, _ in found[3000]] == [3 * k for k in range(20)]


def test_later_visits_return_only_what_can_be_nearest(spark, monkeypatch):
    """Evenly spread vectors, of which queries must visit most parts: the rows returned stay far below 20 for every visit,
    and none of the nearest in the visited parts is lost."""
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(16000, 32)).astype(np.float32).astype(float)
    routers, written = [], []
    fit, staged = neighbours.fit_router, neighbours.staged
    monkeypatch.setattr(neighbours, "fit_router", lambda *a: routers.append(fit(*a)) or routers[-1])
    monkeypatch.setattr(neighbours, "staged", lambda df, purpose: written.append((purpose, staged(df, purpose))) or written[-1][1])
    rows = table(spark, range(16000), vectors)
    found = by_query(nearest_neighbours(rows, F.col("vec_id") % 100 == 0, sample_size=3000, rows_per_part=500).collect())
    (router,) = routers
    assert router.parts == 32 and router.visits > 8
    returned = sum(df.count() for purpose, df in written if purpose == "neighbour-matches")
    assert 160 * 20 <= returned < 0.7 * 160 * 20 * router.visits
    order = np.argsort(-router.scores(vectors), axis=1)
    for q, best in found.items():
        exact = np.where(np.isin(order[:, 0], order[q, : router.visits]), vectors @ vectors[q], -np.inf)
        exact[q] = -np.inf
        assert [v for v, _ in best] == np.argsort(-exact)[:20].tolist()
