"""Exact continuous percentiles without gathering the values in one task.

Spark's ``percentile`` aggregate merges a map of every distinct value in a single final task. Here
the values are instead sorted across the cluster (a range-partitioned sort), each row's global
rank is its position inside its sorted partition plus the sizes of the partitions before it, and
only the rows at the needed ranks are kept. The sorted rows are written once with their positions, so
that the partition sizes and the values come from the same sort. What reaches a single task or a broadcast is one row
per sort partition plus two rows per requested percentile.

The interpolation is the usual continuous one: with ``n`` values sorted ascending and ``h = p * (n - 1)``,
the percentile is ``x[floor(h)] + (h - floor(h)) * (x[ceil(h)] - x[floor(h)])``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.session import work_dir
from kpiforge.sources.sinks import write_stage

_POSITION_BITS = 33


def exact_percentiles(
    df: DataFrame, value_col: str, ps: Sequence[float], tie_breaker: str | None = None, names: Sequence[str] | None = None
) -> DataFrame:
    """One row with one double column per ``p`` in ``ps``; all null when there are no non-null values.

    ``tie_breaker`` (a column unique per row, if available) makes the sort total, so that equal values
    are spread over sort partitions instead of piling into one.
    """
    names = list(names or [f"p{int(round(p * 100))}" for p in ps])
    order = [F.col(value_col)] + ([F.col(tie_breaker)] if tie_breaker else [])
    values = df.where(F.col(value_col).isNotNull()).select(value_col, *([tie_breaker] if tie_breaker else []))
    placed = values.orderBy(*order).select(
        F.col(value_col).cast("double").alias("_v"), F.monotonically_increasing_id().alias("_id")
    )
    ranked = write_stage(placed, f"{work_dir(df.sparkSession, 'percentiles')}/sorted").select(
        "_v",
        F.shiftright("_id", _POSITION_BITS).alias("_part"),
        F.col("_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_pos"),
    )
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    n = sizes.agg(F.sum("_size").alias("_n"))
    targets = n.select(
        F.explode(
            F.array(*[
                F.struct(
                    F.lit(i).alias("_i"),
                    (F.lit(p) * (F.col("_n") - 1)).alias("_h"),
                )
                for i, p in enumerate(ps)
            ])
        ).alias("_t")
    ).select("_t._i", "_t._h").where(F.col("_h") >= 0)
    targets = targets.select(
        "_i", "_h",
        F.explode(
            F.array_distinct(F.array(F.floor("_h").cast("bigint"), F.ceil("_h").cast("bigint")))
        ).alias("_rank"),
    )
    at_rank = ranked.join(F.broadcast(offsets), "_part").select(
        "_v", (F.col("_offset") + F.col("_pos")).alias("_rank")
    )
    picked = at_rank.join(F.broadcast(targets), "_rank").groupBy("_i", "_h").agg(
        F.min(F.struct("_rank", "_v")).alias("_lo"), F.max(F.struct("_rank", "_v")).alias("_hi")
    )
    frac = F.col("_h") - F.floor("_h")
    value = F.col("_lo._v") + frac * (F.col("_hi._v") - F.col("_lo._v"))
    per_p = picked.select("_i", value.alias("_value"))
    return per_p.agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_value"))).alias(name) for i, name in enumerate(names)]
    )


def percentiles_by_group(
    df: DataFrame, keys: Sequence[str], value_col: str, ps: Sequence[float], names: Sequence[str] | None = None
) -> DataFrame:
    """Exact continuous percentiles of ``value_col`` per group: one row per group of ``keys``.

    Suited to values with few distinct values per group, such as whole days between two dates. The
    rows are first counted per (group, value) with a map-side partial count, so the window that ranks
    the values of a group sees one row per distinct value, never the group's raw rows, and a group
    holding a large share of the input costs no more than any other. Null values are ignored; a group
    with only null values gets null percentiles.
    """
    names = list(names or [f"p{int(round(p * 100))}" for p in ps])
    keys = list(keys)
    counts = (
        df.groupBy(*keys, F.col(value_col).cast("double").alias("_v"))
        .agg(F.count(value_col).alias("_c"))
    )
    by_group = Window.partitionBy(*keys)
    ranked = counts.select(
        *keys, "_v", "_c",
        F.sum("_c").over(by_group.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum("_c").over(by_group).alias("_n"),
    )
    # rank r (0-based, ascending) holds the smallest value whose running count exceeds r; a null
    # value counts zero rows, so a group of only nulls has n = 0 and no value at any rank
    aggs = [F.max("_n").alias("_n")]
    for i, p in enumerate(ps):
        h = F.lit(p) * (F.col("_n") - 1)
        aggs.append(F.min(F.when(F.col("_cum") > F.floor(h), F.col("_v"))).alias(f"_lo{i}"))
        aggs.append(F.min(F.when(F.col("_cum") > F.ceil(h), F.col("_v"))).alias(f"_hi{i}"))
    picked = ranked.groupBy(*keys).agg(*aggs)
    out = []
    for i, (p, name) in enumerate(zip(ps, names)):
        h = F.lit(p) * (F.col("_n") - 1)
        frac = h - F.floor(h)
        out.append((F.col(f"_lo{i}") + frac * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(name))
    return picked.select(*keys, *out)
