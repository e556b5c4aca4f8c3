"""Keeping a partitioned result table current from a streaming aggregation.

A streaming aggregation in update mode emits, per micro-batch, the complete new value of every key
that changed. ``upsert_partitions`` folds those rows into a Parquet table: only the partitions the
batch touches are read, the changed keys are replaced (null keys match null keys), and the merged
partitions are written back with dynamic partition overwrite. Because each emitted row carries its
key's full value, replaying a micro-batch after a failure writes the same table again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kpiforge.sources.sinks import read_partitioned, write_partitioned


def _path_exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def delete_own_folder(spark, path: str) -> None:
    """Remove a staging folder this library created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def upsert_partitions(
    updates: DataFrame,
    table_path: str,
    table_schema: StructType | str,
    keys: Sequence[str],
    partition_col: str,
    staging_path: str,
) -> None:
    """Replace the rows of ``table_path`` whose ``keys`` occur in ``updates`` by the rows of ``updates``.

    ``staging_path`` belongs to these updates alone. It holds the merged partitions between the read and the
    overwrite of the same paths, and is removed afterwards. If it is already complete, an earlier attempt was
    stopped while it replaced partitions: their rows are then taken from there, not from the damaged table.
    """
    spark = updates.sparkSession
    if isinstance(table_schema, str):
        table_schema = StructType.fromDDL(table_schema)
    columns = [f.name for f in table_schema.fields]
    if _path_exists(spark, f"{staging_path}/_SUCCESS"):
        write_partitioned(spark.read.schema(table_schema).parquet(staging_path), table_path, [partition_col])
        return
    # The batch is read three times below; keeping it avoids running the batch's aggregation again
    # for each read (a lost executor's blocks are recomputed from the batch's own lineage).
    updates = updates.select(*columns).persist()
    try:
        touched = [r[0] for r in updates.select(partition_col).distinct().collect()]
        if not touched:
            return
        merged = updates
        if _path_exists(spark, table_path):
            current = read_partitioned(spark, table_path, table_schema).where(F.col(partition_col).isin(touched))
            new_keys = updates.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
            same_key = reduce(lambda a, b: a & b, [current[k].eqNullSafe(new_keys[f"_k_{k}"]) for k in keys])
            kept = current.join(new_keys, same_key, "left_anti")
            merged = kept.unionByName(updates)
        merged.write.mode("overwrite").parquet(staging_path)
    finally:
        updates.unpersist()
    write_partitioned(spark.read.schema(table_schema).parquet(staging_path), table_path, [partition_col])
    delete_own_folder(spark, staging_path)
