"""Scans of named tables and of table families.

A folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``. Reading goes through the
declared schema, and every job selects only the columns it uses, so the scan's ReadSchema is
narrow and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.sources.schemas import DDL, schema


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema (or the file's, if undeclared)."""
    reader = spark.read
    if name in DDL:
        reader = reader.schema(schema(name))
    return reader.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path)["crm"]``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getitem__(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.tables_dir, name)
