"""Loading raw segmentation inputs into partitioned tables.

* ``load_traffic_batches``: daily traffic counters into a table partitioned by day, with malformed rows
  sent to a quarantine table together with the reason.
* ``load_signalling_family``: the per-node signalling sources as one table partitioned by node and UTC day.
* ``load_app_usage_family``: the per-application usage sources as one table partitioned by application.

Every load reads with the declared schema and writes with dynamic partition overwrite, so loading the
same input again, or rerunning after a stop, leaves the same table: the partitions a run writes are
replaced, never appended to, and a run that stops before its commit changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions import batch_day_checked, decode, epoch_day
from kpiforge.sources.schemas import DDL
from kpiforge.sources.sinks import read_partitioned, write_partitioned
from kpiforge.telecom.config import APP_NAMES

TRAFFIC_TABLE = DDL["traffic"] + ", day DATE"
QUARANTINE_TABLE = DDL["traffic"] + ", reason STRING, load_id STRING"
SIGNALLING_TABLE = DDL["signalling"] + ", myday DATE"
APP_USAGE_TABLE = DDL["app_usage"] + ", app_name STRING"


def traffic_rejection_reason() -> F.Column:
    """Why a traffic record is malformed, or null when it is valid."""
    text = F.col("batchno").cast("string")
    return (
        F.when(F.col("batchno").isNull(), F.lit("batchno missing"))
        .when(F.length(text) != 12, F.lit("batchno not 12 digits"))
        .when(batch_day_checked("batchno").isNull(), F.lit("batchno not a calendar date"))
        .when(F.col("msisdn").isNull(), F.lit("msisdn missing"))
    )


def split_traffic(traffic: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid rows with day, rejected rows with reason)``; together they hold every input row once."""
    tagged = traffic.withColumn("reason", traffic_rejection_reason())
    valid = tagged.where(F.col("reason").isNull()).drop("reason").withColumn("day", batch_day_checked("batchno"))
    rejected = tagged.where(F.col("reason").isNotNull())
    return valid, rejected


def load_traffic_batches(
    traffic: DataFrame, table_path: str, quarantine_path: str, load_id: str = "default"
) -> DataFrame:
    """Load traffic into ``table_path`` (partitioned by day) and ``quarantine_path`` (by load id).

    ``load_id`` names the delivery. Loading a delivery again replaces its rejected rows, also when none are
    left, and keeps those of other deliveries. The input is scanned once for each of the two tables.
    """
    spark = traffic.sparkSession
    valid, rejected = split_traffic(traffic)
    write_partitioned(valid, table_path, ["day"])
    rejected.write.mode("overwrite").parquet(f"{quarantine_path}/load_id={load_id}")
    return read_partitioned(spark, table_path, TRAFFIC_TABLE)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return read_partitioned(spark, quarantine_path, QUARANTINE_TABLE)


def with_utc_day(signalling: DataFrame) -> DataFrame:
    return signalling.withColumn("myday", epoch_day("proc_starttime"))


def load_signalling_family(signalling: DataFrame, table_path: str) -> DataFrame:
    """All signalling rows, unfiltered, plus their UTC day; partitioned by node and day so that a reader
    selecting nodes or days prunes the others."""
    write_partitioned(with_utc_day(signalling), table_path, ["node", "myday"])
    return read_partitioned(signalling.sparkSession, table_path, SIGNALLING_TABLE)


def with_app_name(app_usage: DataFrame) -> DataFrame:
    return app_usage.withColumn("app_name", decode("app", APP_NAMES))


def load_app_usage_family(app_usage: DataFrame, table_path: str) -> DataFrame:
    """All usage rows plus the application's name, partitioned by application."""
    write_partitioned(with_app_name(app_usage), table_path, ["app"])
    return read_partitioned(app_usage.sparkSession, table_path, APP_USAGE_TABLE)
