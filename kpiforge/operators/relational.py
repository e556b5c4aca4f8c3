"""Reusable relational operators.

Where a step is a single Spark call (``where``, ``isin``, ``left_semi`` and ``left_anti`` joins,
``distinct``, ``orderBy(...).limit(k)``, ``unionByName``) the jobs call Spark directly. The operators
here add something: a deterministic tie order, a skew-safe "first row per key", the
aggregate-then-window shape that keeps a global window on a handful of rows, or attaching a
one-row global aggregate to every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[tuple[str, str]]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row that sorts first under ``order`` (pairs of column and "asc"/"desc"), nulls last.

    When every sort column is descending this is a single hash aggregation, ``max(struct(order...,
    payload...))``: a null field sorts below any value, so the maximum is "descending, nulls last".
    It is combined map-side, so a key holding millions of rows never lands whole in one task.
    Other orders use ``row_number`` filtered to 1, which Catalyst turns into a per-partition
    ``WindowGroupLimit`` before and after the shuffle.
    Callers make ``order`` total (add tie-breakers) so the result is deterministic.
    """
    columns = [c for c in (columns or df.columns) if c not in keys]
    order_names = [name for name, _ in order]
    if all(direction == "desc" for _, direction in order):
        payload = [c for c in columns if c not in order_names]
        fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order_names)]
        fields += [F.col(c).alias(c) for c in payload]
        best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
        out = [F.col(k) for k in keys]
        for c in columns:
            if c in order_names:
                out.append(F.col(f"_best._o{order_names.index(c)}").alias(c))
            else:
                out.append(F.col(f"_best.{c}").alias(c))
        return best.select(*out)
    sort_cols = [
        F.col(name).desc_nulls_last() if direction == "desc" else F.col(name).asc_nulls_last()
        for name, direction in order
    ]
    window = Window.partitionBy(*keys).orderBy(*sort_cols)
    return (
        df.withColumn("_rn", F.row_number().over(window))
        .where(F.col("_rn") == 1)
        .select(*keys, *columns)
    )


def min_struct_nulls_last(*cols: str) -> Column:
    """A struct whose minimum is the first row by ``cols`` ascending with nulls last."""
    fields = []
    for i, c in enumerate(cols):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(c))
    return F.struct(*fields)


def rank_top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "ranking") -> DataFrame:
    """Top ``n`` rows per group by ``rank()``: tied rows share a rank and leave a gap after them.

    Catalyst plans the rank filter as a partial ``WindowGroupLimit`` in each task before the shuffle
    and a final one after it, so a group holding most of the rows sends only its per-task top ``n``
    (with ties) across the network, and the ranking stays exact.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(window)).where(F.col(rank_col) <= n)


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of ``scalars``, a global aggregate (exactly one row), to every row of ``df``.

    The one-row side is broadcast, so ``df`` keeps its partitioning and row count and nothing is
    collected to the driver or gathered into one task.
    """
    return df.join(F.broadcast(scalars), how="cross")


def share_of_total(df: DataFrame, count_col: str, out_col: str, places: int = 2) -> DataFrame:
    """``100 * count / sum(count)`` rounded half away from zero.

    Meant for already aggregated rows (a few groups): the total is a one-row aggregate joined back,
    so no window runs over an unpartitioned input.
    """
    total = df.agg(F.sum(count_col).alias("_total"))
    pct = F.round(
        F.try_divide(F.col(count_col).cast("decimal(20,0)") * F.lit(100), F.col("_total").cast("decimal(20,0)")),
        places,
    ).cast("double")
    return attach_scalars(df, total).withColumn(out_col, pct).drop("_total")


def running_total(df: DataFrame, col: str, out_col: str, order: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Cumulative sum of ``col`` in ``order`` within each ``by`` group (rows up to the current one)."""
    window = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out_col, F.sum(col).over(window))


def count_distinct_with_blank(c: str) -> Column:
    """Distinct values of a column where a null counts as one more value."""
    return F.count_distinct(F.struct(F.col(c)))
