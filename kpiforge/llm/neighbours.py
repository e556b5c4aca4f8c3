"""Approximate nearest neighbours by learned partitions.

A graph links the vectors of a bounded sample to their nearest neighbours in it. The sample is cut into balanced parts
that separate few links, and a small neural network learns from the sample which parts hold the neighbours of a vector.
The network then assigns every vector to its most probable part and every query to its several most probable parts, whose
vectors are compared with the query exactly. How many parts a query visits is set by the recall measured on the sample.
Queries visit their parts in a few rounds, the most probable first. Later rounds only return vectors that can still be
among the nearest, so that the rows returned grow with the queries and hardly with the visits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from kpiforge.llm.common import hash_sample, staged, table

#: Vectors of a part are compared in blocks of about so many, queries in blocks of about so many.
ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 10_000, 2_000
#: Blocks that a query visits in the first round, and how many times those visited before a later round visits.
FIRST_VISITS, MORE_VISITS = 4, 8


@dataclass
class Router:
    """A network with one hidden layer that gives each part a score for a vector."""

    scale: float
    layers: list[np.ndarray]
    parts: int
    visits: int

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.layers
        return np.maximum(vectors * self.scale @ first + first_bias, 0) @ second + second_bias


def _nearest(queries: np.ndarray, rows: np.ndarray, k: int, own: np.ndarray) -> np.ndarray:
    """For each query the positions of the ``k`` rows with the largest inner product, its own row excluded."""
    out = np.empty((len(queries), k), np.int64)
    for start in range(0, len(queries), 1000):
        near = queries[start : start + 1000] @ rows.T
        near[np.arange(len(near)), own[start : start + 1000]] = -np.inf
        out[start : start + 1000] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return out


def _balanced_parts(vectors: np.ndarray, links: np.ndarray, parts: int, passes: int = 15) -> np.ndarray:
    """Halve the graph until there are ``parts`` of equal size. Each half starts from the main direction of its vectors
    and then swaps the pairs of nodes that have more links across than inside."""
    part = np.zeros(len(vectors), np.int64)
    while part.max() + 1 < parts:
        side = np.zeros(len(vectors), np.int64)
        for p in range(part.max() + 1):
            inside = np.flatnonzero(part == p)
            centred = vectors[inside] - vectors[inside].mean(axis=0)
            main = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            side[inside[np.argsort(centred @ main, kind="stable")[len(inside) // 2 :]]] = 1
        for k in range(passes):
            same = part[links] == part[:, None]
            across = np.where(same, np.where(side[links] != side[:, None], 1, -1), 0)
            gain = across.sum(axis=1).astype(float)
            np.add.at(gain, links.ravel(), across.ravel())
            for p in range(part.max() + 1):
                both = [np.flatnonzero((part == p) & (side == s)) for s in (0, 1)]
                both = [nodes[np.argsort(-gain[nodes], kind="stable")] for nodes in both]
                n = min(map(len, both))
                # Half of the swaps that pay, so that linked nodes do not all change sides at once.
                swaps = (int((gain[both[0][:n]] + gain[both[1][:n]] > 0).sum()) + 1) // 2
                side[both[0][:swaps]], side[both[1][:swaps]] = 1, 0
        part = 2 * part + side
    return part


def fit_router(sample: np.ndarray, parts: int, k: int = 20, recall: float = 0.94, epochs: int = 30, hidden: int = 128) -> Router:
    """Learn the parts from a sample of vectors and set how many of them a query visits: the fewest that find the share
    ``recall`` of the ``k`` nearest neighbours within the sample."""
    width = sample.shape[1] if sample.ndim == 2 else 1
    scale = 1 / max(1e-300, float(np.sqrt((sample**2).mean()))) if len(sample) else 1.0
    draw = np.random.default_rng(7)
    layers = [draw.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), draw.normal(0, hidden**-0.5, (hidden, parts)), np.zeros(parts)]
    router = Router(scale, layers, parts, parts)
    if parts == 1 or len(sample) <= 2 * k:
        return router
    links = _nearest(sample, sample, k, np.arange(len(sample)))
    part = _balanced_parts(sample * scale, links, parts)
    # A vector should be sent to its own part and to those of its neighbours, in proportion.
    wanted = np.zeros((len(sample), parts))
    np.add.at(wanted, (np.repeat(np.arange(len(sample)), k), part[links].ravel()), 0.5 / k)
    wanted[np.arange(len(sample)), part] += 0.5
    mean, square, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(epochs):
        for rows in np.array_split(draw.permutation(len(sample)), max(1, len(sample) // 256)):
            x = sample[rows] * scale
            inner = np.maximum(x @ layers[0] + layers[1], 0)
            out = inner @ layers[2] + layers[3]
            out = np.exp(out - out.max(axis=1, keepdims=True))
            error = (out / out.sum(axis=1, keepdims=True) - wanted[rows]) / len(rows)
            back = error @ layers[2].T * (inner > 0)
            step += 1
            for w, m, s, slope in zip(layers, mean, square, (x.T @ back, back.sum(0), inner.T @ error, error.sum(0))):
                m += 0.1 * (slope - m)
                s += 0.001 * (slope**2 - s)
                w -= 0.002 * m / (1 - 0.9**step) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    scores = router.scores(sample)
    order = np.argsort(-scores, axis=1)
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(parts)[None, :], axis=1)
    # The visit at which a query reaches each of its neighbours, which lie in the part the network gives them.
    visit = np.sort(np.take_along_axis(place, order[:, 0][links], axis=1).ravel())
    router.visits = int(visit[int(np.ceil(recall * len(visit))) - 1]) + 1
    return router


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null, not zero, and all components finite numbers."""
    value = lambda x: x.cast("double")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(value(x)) & (F.abs(value(x)) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: value(x) != 0), F.lit(False))


def _closest(
    query: np.ndarray, rows: np.ndarray, ids: np.ndarray, near: np.ndarray, own: int, k: int, least: float = -np.inf
) -> tuple[np.ndarray, np.ndarray]:
    """The ids and scores of the ``k`` closest rows, without those that score below ``least``. ``near`` may be off by
    rounding, so that rows close to the last place are scored again, each in the same way wherever it stands."""
    last = np.partition(near, len(near) - k - 1)[len(near) - k - 1] if len(near) > k + 1 else -np.inf
    if (last := max(last, least)) > -np.inf:
        at = np.flatnonzero(near >= last - 1e-9 * max(1.0, abs(last)))
    else:
        at = np.arange(len(near))
    at = at[ids[at] != own]
    score = (rows[at] * query).sum(axis=1)
    at, score = at[score >= least], score[score >= least]
    best = np.lexsort((ids[at], -score))[:k]
    return ids[at][best], score[best]


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, sample_size: int = 20_000, rows_per_part: int = 1_000, max_parts: int = 64
) -> DataFrame:
    """The ``k`` nearest vectors of each query among all others by inner product: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``, all of one length. Equal scores rank by the smaller id. Rows without
    an id and vectors that cannot be compared take no part. The parts are learned from about ``sample_size`` vectors;
    their number doubles with the table up to ``max_parts``, and parts larger than a block are compared block by block.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks")
    )
    total = rows.count()
    sample = hash_sample(rows, "vec_id", sample_size).select("vector").toPandas()["vector"]
    parts = 1
    while parts < max_parts and total >= 2 * parts * rows_per_part:
        parts *= 2
    router = fit_router(np.stack(sample.to_list()) if len(sample) else np.empty((0, 1)), parts, k)
    shared = spark.sparkContext.broadcast(router)
    # Single precision holds the components of a table that has no more.
    kind = np.float32 if vectors.schema["embedding"].dataType.elementType == FloatType() else np.float64

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        router = shared.value
        for batch in batches:
            if len(batch):
                values = np.stack(batch["vector"].to_list())
                order = np.argsort(-router.scores(values), axis=1)[:, : router.visits]
                yield pd.DataFrame({
                    "vec_id": batch["vec_id"], "asks": batch["asks"], "vector": [v.tobytes() for v in values.astype(kind)],
                    "parts": list(order.astype(np.int32)),
                })

    assigned = staged(rows.mapInPandas(assign, "vec_id long, asks boolean, vector binary, parts array<int>"), "neighbour-parts")
    # Blocks are a matter of counts per part, of which there are at most as many as parts.
    held = {r[0]: r[1] for r in assigned.groupBy(F.get("parts", F.lit(0))).count().collect()}
    asked = {r[0]: r[1] for r in assigned.where("asks").select(F.explode("parts").alias("part")).groupBy("part").count().collect()}
    blocks = lambda counts, most: F.array(*[F.lit(-(-counts.get(p, 0) // most) or 1) for p in range(parts)])
    row_blocks, query_blocks = blocks(held, ROWS_PER_BLOCK), blocks(asked, QUERIES_PER_BLOCK)
    spread = lambda counts: F.explode(F.sequence(F.lit(0), F.get(counts, F.col("part")) - 1))
    stored = (
        assigned.select("vec_id", "vector", F.get("parts", F.lit(0)).alias("part"))
        .withColumn("row_block", F.pmod(F.xxhash64("vec_id"), F.get(row_blocks, F.col("part")))).withColumn("query_block", spread(query_blocks))
    )
    keys = [F.col(c).cast("int") for c in ("part", "row_block", "query_block")]

    def compare(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        asked, found, scores = [], [], []
        if len(queries) and len(rows):
            ids = rows["vec_id"].to_numpy()
            values, wanted = (np.frombuffer(b"".join(v), kind).reshape(len(v), -1).astype(float) for v in (rows["vector"], queries["query"]))
            owns, bounds = queries["query_id"].to_numpy(), queries["least"].fillna(-np.inf).to_numpy(float)
            for start in range(0, len(wanted), 200):
                near = wanted[start : start + 200] @ values.T
                for q, line, own, least in zip(wanted[start:], near, owns[start:], bounds[start:]):
                    best, score = _closest(q, values, ids, line, own, k, least)
                    asked.append(np.full(len(best), own))
                    found.append(best)
                    scores.append(score)
        join = lambda parts: np.concatenate(parts) if parts else []
        return pd.DataFrame({"query_id": join(asked), "vec_id": join(found), "score": join(scores)})

    def nearest(matches: list[DataFrame]) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return reduce(DataFrame.unionByName, matches).withColumn("rank", rank).where(F.col("rank") <= k)

    matches: list[DataFrame] = []
    most_blocks = max(-(-n // ROWS_PER_BLOCK) for n in (1, *held.values()))
    start, stop = 0, FIRST_VISITS
    while start < router.visits * most_blocks:
        asking = assigned.where("asks").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.col("parts").alias("visits"))
        if matches:
            # What scores below the last of ``k`` rows found so far is not among the nearest.
            last = nearest(matches).where(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
            asking = asking.join(last, "query_id", "left")
        else:
            asking = asking.withColumn("least", F.lit(None).cast("double"))
        asking = (
            asking.select("query_id", "query", "least", F.posexplode("visits").alias("visit", "part"))
            .withColumn("query_block", F.pmod(F.xxhash64("query_id"), F.get(query_blocks, F.col("part")))).withColumn("row_block", spread(row_blocks))
            .where((F.col("visit") * most_blocks + F.col("row_block")).between(start, stop - 1)).drop("visit")
        )
        pairs = asking.groupBy(*keys).cogroup(stored.groupBy(*keys))
        matches.append(staged(pairs.applyInPandas(compare, "query_id long, vec_id long, score double"), "neighbour-matches"))
        start, stop = stop, stop * (1 + MORE_VISITS)
    return nearest(matches).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all others."""
    return nearest_neighbours(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
