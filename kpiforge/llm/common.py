"""Helpers shared by the corpus operators: the word pattern, staged intermediate tables, and bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.session import work_dir
from kpiforge.sources.sinks import write_stage

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text as an array; empty for a null text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and continue from the written table, so that later steps, and
    recomputation after a lost executor, start from it."""
    return write_stage(df, f"{work_dir(df.sparkSession, purpose)}/table")


@contextmanager
def passing_stages(spark: SparkSession, purpose: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``staged`` whose tables go when the block ends. Results must be written elsewhere by then."""
    folder = work_dir(spark, purpose)
    try:
        yield lambda df, name: write_stage(df, f"{folder}/{name}-{uuid4().hex[:12]}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def table(spark, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def slices(sizes: Sequence[int], most: int) -> Iterator[slice]:
    """Consecutive slices of the items whose sizes sum to at most ``most``; a larger item stands alone."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if len(sizes) > start:
        yield slice(start, len(sizes))


def hash_sample(rows: DataFrame, key: str, about: int) -> DataFrame:
    """About so many of the rows, or all if there are no more: those whose key has a low hash. The same rows are chosen
    in every run, and nothing is sorted or sent anywhere for it."""
    share = about / max(1, rows.count())
    return rows if share >= 1 else rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 40)) < int(share * (1 << 40)))
