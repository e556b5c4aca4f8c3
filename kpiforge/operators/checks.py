"""Data checks run between the stages of a job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique_key(df: DataFrame, key: str) -> DataFrame:
    """One row: row count, distinct non-null key count, and whether the key is unique and never null."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.col(key)).alias("distinct_key_count"),
        F.count_if(F.col(key).isNull()).alias("_nulls"),
    ).select(
        "row_count",
        "distinct_key_count",
        ((F.col("row_count") == F.col("distinct_key_count")) & (F.col("_nulls") == 0)).alias("is_unique"),
    )


def check_stage_counts(stages: dict[str, DataFrame], key: str = "msisdn") -> DataFrame:
    """One row per stage: its row count and number of distinct non-null ``key`` values."""
    rows = [
        df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(F.col(key)).alias("distinct_msisdn"))
        .select(F.lit(name).alias("stage"), "row_count", "distinct_msisdn")
        for name, df in stages.items()
    ]
    return reduce(DataFrame.unionByName, rows)
