"""Mixing sources to target weights along a curriculum.

Each source has a weight that changes over the training run. The integral of that weight sets the source's share of
all words, and the running integral says how many of its words are due by any time. The source's documents follow each
other in a fixed random order, repeated as often as its share asks for; inverting the running integral at a document's
place in that stream gives its training position, and sorting by position gives the training order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.llm.common import WORD, let, staged, table
from kpiforge.llm.running import with_total_before


def cyclic_ramps(rank: Column) -> Column:
    """Weights 1, 2, 3, repeating over the sources by rank. Every other source starts at half its weight and rises to
    one and a half times, the rest fall the same way."""
    weight = (rank % 3 + 1).cast("double")
    first = F.when(rank % 2 == 0, 0.5).otherwise(1.5)
    return F.array(
        F.struct(F.lit(0.0).alias("at"), (weight * first).alias("weight")),
        F.struct(F.lit(1.0).alias("at"), (weight * (2.0 - first)).alias("weight")),
    )


def _segments(knots: Column) -> Column:
    """The stretches between knots, each with the area under the weight before it and within it."""
    pairs = F.transform(F.slice(knots, F.lit(2), F.size(knots) - 1), lambda k, i: F.struct(
        F.get(knots, i)["at"].alias("at"), (k["at"] - F.get(knots, i)["at"]).alias("span"),
        F.get(knots, i)["weight"].alias("first"), k["weight"].alias("last"),
    ))
    area = lambda s: s["span"] * (s["first"] + s["last"]) / 2
    return let(pairs, lambda ps: F.transform(ps, lambda s, i: F.struct(
        s["at"].alias("at"), s["span"].alias("span"), s["first"].alias("first"), s["last"].alias("last"),
        F.aggregate(F.slice(ps, F.lit(1), i), F.lit(0.0), lambda a, p: a + area(p)).alias("before"), area(s).alias("area"),
    )))


def _time_when_due(segments: Column, total: Column, share: Column) -> Column:
    """The time by which ``share`` of the area under the weight has passed."""

    def solve(s: Column) -> Column:
        left = share * total - s["before"]
        root = F.sqrt(F.greatest(F.lit(0.0), s["first"] ** 2 + F.try_divide(2 * left * (s["last"] - s["first"]), s["span"])))
        return s["at"] + F.coalesce(F.try_divide(2 * left, s["first"] + root), F.lit(0.0))

    return let(F.element_at(F.filter(segments, lambda s: (s["before"] <= share * total) & (s["area"] > 0)), -1), solve)


def source_targets(sizes: DataFrame, schedule: Callable[[Column], Column], max_repeats: int) -> DataFrame:
    """For sources with their ``source_size``, the words each gives to a mix as large as all sources together.

    Shares follow the integrated weights, but stop at ``max_repeats`` times the source's size; the excess goes to the
    other sources by weight. Sources rank by name in code point order, null last. The table has one row per source, so
    one task may sort it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("rank", F.row_number().over(by_name) - 1).withColumn("segments", _segments(schedule(F.col("rank"))))
    weighed = ranked.withColumn("weight", F.aggregate("segments", F.lit(0.0), lambda a, s: a + s["area"])).withColumn(
        "most", F.when(F.col("weight") > 0, F.col("source_size") * F.lit(float(max_repeats))).otherwise(0.0)
    )
    # With sources in the order in which a rising common level would fill them, each source gives one candidate for the
    # level: what is left after filling those before it, over the weight of the others. The highest is the true level.
    filling = Window.orderBy(F.coalesce(F.try_divide("most", "weight"), F.lit(0.0)), "rank")
    filled = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    every = Window.partitionBy(F.lit(0))
    return (
        weighed.withColumn("level", F.try_divide(F.sum("source_size").over(every) - filled, open_weight))
        .withColumn("target", F.least("most", F.coalesce(F.max("level").over(every), F.lit(0.0)) * F.col("weight")))
        .select("key", "source_size", "target", "segments", "weight")
    )


def placements(
    docs: DataFrame, schedule: Callable[[Column], Column] = cyclic_ramps, max_repeats: int = 3, whole: bool = False
) -> DataFrame:
    """Where each document stands in the mix: ``doc_id, size, source_size, target, taken, positions``.

    ``size`` counts the words of the text, ``taken`` those that the mix takes, repeats included, and ``positions`` has
    the training time of each repeat, between 0 and 1. The last repeat of one document per source is cut where the
    source's target is reached; with ``whole`` it is taken in full or not at all, whichever is nearer. Documents
    without words take no place. A null source is a source of its own. Equal rows are placed one after the other.
    """
    sized = staged(
        docs.select("doc_id", "source", F.coalesce(F.concat(F.lit("/"), "source"), F.lit("")).alias("key"),
                    F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("place", F.xxhash64("doc_id")),
        "mixing-sizes",
    )
    sizes = sized.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    rows = with_total_before(sized, "key", "place", "size", "start", source_targets(sizes, schedule, max_repeats))
    due = F.round("target").cast("long")

    def repeat(k: Column) -> Column:
        start = k * F.col("source_size") + F.col("start")
        part = F.greatest(F.lit(0), F.least("size", due - start))
        if whole:
            part = F.when((part > 0) & (2 * part >= F.col("size")), F.col("size")).otherwise(0)
        return F.struct(part.cast("long").alias("part"), F.least(F.lit(1.0), F.try_divide(start + part / 2, due)).alias("share"))

    repeats = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), repeat), lambda r: r["part"] > 0)
    return rows.withColumn("repeats", repeats).select(
        "doc_id", "size", "source_size", "target",
        F.aggregate("repeats", F.lit(0).cast("long"), lambda a, r: a + r["part"]).alias("taken"),
        F.transform("repeats", lambda r: _time_when_due(F.col("segments"), F.col("weight"), r["share"])).alias("positions"),
    )


def mix(docs: DataFrame, schedule: Callable[[Column], Column] = cyclic_ramps, max_repeats: int = 3) -> DataFrame:
    """The documents in training order, with all their columns, each as often as the mix takes it.

    Rows that repeat an id are placed alike."""
    placed = (
        placements(docs, schedule, max_repeats, whole=True).where(F.size("positions") > 0)
        .dropDuplicates(["doc_id"]).select("doc_id", F.col("positions").alias("_positions"))
    )
    return (
        docs.join(placed, "doc_id").withColumn("_position", F.explode("_positions"))
        .orderBy("_position", "doc_id").select(*[docs[c] for c in docs.columns])
    )


def curriculum_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in the order of their first place in the mix, those that it leaves out last."""
    return placements(table(spark, tables_dir, "documents")).orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
