"""Running totals per group over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A group is cut into two to this power slices by the leading bits of the order column.
SLICE_BITS = 10


def with_total_before(rows: DataFrame, group: str, place: str, value: str, name: str, per_group: DataFrame | None = None) -> DataFrame:
    """``rows`` with the sum of ``value`` over the rows of the group that come before, in column ``name``.

    ``place`` is a long that orders a group, such as a hash; rows of equal place follow each other in the order of
    ``doc_id`` and ``value``. The group is sliced by place: slices are summed first, then rows within a slice, so a
    group that holds most of the rows still spreads over many tasks. The columns of ``per_group``, one row per group,
    are attached on the way. Groups must not be null.
    """
    sliced = rows.withColumn("_slice", F.shiftright(place, 64 - SLICE_BITS))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        sliced.groupBy(group, "_slice").agg(F.sum(value).alias("_sum"))
        .select(group, "_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    )
    if per_group is not None:
        before = before.join(per_group, group)
    inside = Window.partitionBy(group, "_slice").orderBy(place, "doc_id", value).rowsBetween(Window.unboundedPreceding, -1)
    return (
        sliced.join(before, [group, "_slice"])
        .withColumn(name, F.col("_before") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_slice", "_before")
    )
