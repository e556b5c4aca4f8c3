"""Writing results: stage tables, partitioned tables, CSV exports, and table descriptions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def replace_table(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Drop table ``name`` if it exists and recreate it from ``df`` in a columnar format; return it as
    read back from the catalog. A previous table of another shape is replaced, never merged.

    The table names its folder, so that files left there by a stopped write, or by a session whose catalog
    is gone, are overwritten rather than in the way."""
    spark = df.sparkSession
    folder = f"{spark.catalog.getDatabase(spark.catalog.currentDatabase()).locationUri}/{name}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.mode("overwrite").format(fmt).option("path", folder).saveAsTable(name)
    return spark.table(name)


def write_stage(df: DataFrame, path: str) -> DataFrame:
    """Write a stage table to ``path`` and continue from what was written.

    Later stages then read the table instead of recomputing its lineage, and a lost executor
    recomputes from the table rather than from the raw inputs.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_bucketed_stage(df: DataFrame, path: str, key: str) -> DataFrame:
    """Write a stage table to ``path`` in buckets of ``key`` and continue from what was written.

    Tables written like this join and aggregate on ``key`` without another shuffle. There are as many buckets as
    the session has shuffle partitions. Buckets need a catalog table; it is named after the path, so that a rerun
    replaces it."""
    spark = df.sparkSession
    name = f"stage_{uuid5(NAMESPACE_URL, path).hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.repartition(buckets, key).write.mode("overwrite").bucketBy(buckets, key).option("path", path).saveAsTable(name, format="parquet")
    return spark.table(name)


def run_concurrently(writes: Sequence[Callable[[], object]], max_jobs: int = 4) -> list:
    """Run independent writes as concurrent Spark jobs and return their results in order.

    Each callable submits its own job from a driver thread, so the scheduler can fill the cluster
    with the tasks of several small outputs instead of running them one after another. A failure
    of any write is raised once all have finished.
    """
    if len(writes) <= 1 or max_jobs <= 1:
        return [write() for write in writes]
    with ThreadPoolExecutor(max_workers=min(max_jobs, len(writes))) as pool:
        futures = [pool.submit(write) for write in writes]
        return [future.result() for future in futures]


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str], fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it contains.

    Dynamic partition overwrite makes a rerun of the same input leave the same table, and a partial
    run that failed before its job commit leaves the previous partitions in place.

    The rows are first rebalanced on the partition columns: each partition value is then written by
    one task (or a few, when adaptive execution splits a value too large for one), instead of every
    input task writing a small file into every partition it touches.
    """
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )


def read_partitioned(spark: SparkSession, path: str, table_schema: StructType | str, fmt: str = "parquet") -> DataFrame:
    """Read a partitioned table back with a declared schema (a StructType or DDL text, partition columns
    included), columns in the declared order."""
    if isinstance(table_schema, str):
        table_schema = StructType.fromDDL(table_schema)
    names = [f.name for f in table_schema.fields]
    return spark.read.schema(table_schema).format(fmt).load(path).select(*names)


def plain_text(col: str, dtype: str) -> F.Column:
    """A value as plain decimal text: integers as digits, doubles without exponent notation."""
    c = F.col(col)
    if dtype in ("double", "float"):
        text = c.cast("decimal(38,20)").cast("string")
        text = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
        text = F.regexp_replace(text, r"\.$", ".0")
        return text
    return c.cast("string")


#: How text survives a round trip through CSV files.
CSV_TEXT = {
    "header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


#: Stands for an empty text while a file is read, because Spark turns empty fields into nulls.
EMPTY_MARK = "\ue000empty"


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV files in ``path``, replacing what an earlier export left there.
    Numbers are written as plain decimal text and nulls as empty fields; an empty text is a pair of quotes. Outer
    blanks, quotes and line breaks within a text are kept."""
    text = df.select(*[plain_text(name, dtype).alias(name) for name, dtype in df.dtypes])
    text.write.mode("overwrite").options(**CSV_TEXT).csv(path)


def read_csv_as_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read headed CSV files back with every column as a string; a pair of quotes is an empty text, not a null."""
    text_schema = StructType.fromDDL(", ".join(f"`{c}` STRING" for c in columns))
    read = spark.read.schema(text_schema).options(**CSV_TEXT, multiLine="true", emptyValue=EMPTY_MARK).csv(path)
    return read.select(*[F.when(F.col(f"`{c}`") == EMPTY_MARK, "").otherwise(F.col(f"`{c}`")).alias(c) for c in columns])


def describe_table(df: DataFrame) -> DataFrame:
    """``position, col_name, data_type`` of each column, in table order (type names in lower case)."""
    rows = [(i + 1, f.name, f.dataType.simpleString().lower()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, col_name string, data_type string")
