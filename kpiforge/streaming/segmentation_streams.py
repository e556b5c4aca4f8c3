"""Streaming upkeep of the daily traffic and daily switch-count tables.

Records arrive as Parquet files in a folder, in any order and late. A streaming aggregation with a
checkpointed state store keeps each key's running totals; no watermark is set, so no record is ever
dropped as late (the state holds one entry per key of the month, the size of the result table
itself; a RocksDB state store suits large months). Each micro-batch's changed keys are upserted
into the result table by day partition. A restart from the checkpoint resumes at the next unread
file with the state as of the last committed batch, so no record is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions import epoch_day
from kpiforge.sources.schemas import schema
from kpiforge.sources.sinks import read_partitioned
from kpiforge.sources.tables import table_path
from kpiforge.streaming.upsert import upsert_partitions
from kpiforge.telecom import switch, traffic
from kpiforge.telecom.config import ATTRS, DEFAULT_SCOPE, TYPES_BY_NODE, Scope

DAILY_TRAFFIC_TABLE = (
    "day DATE, msisdn STRING, tac STRING, ter_brand_name STRING, ter_model_name STRING, ter_modename STRING, "
    "ter_type_name_en STRING, rat BIGINT, ps_traffic_gb DOUBLE"
)
SWITCH_DAILY_TABLE = (
    "node INT, msisdn STRING, imsi STRING, myday DATE, tac STRING, sv STRING, sum_on BIGINT, sum_off BIGINT, num BIGINT"
)


def file_stream(spark: SparkSession, source_dir: str, table: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema(table))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def table_pattern(tables_dir: str, table: str) -> str:
    """A path pattern that a stream can read a table by, whether it is one file or a folder of part files. (A
    stream takes a plain path for a folder.)"""
    path = table_path(tables_dir, table)
    return f"{path[:-1]}[{path[-1]}]"


def _run(aggregated: DataFrame, write_batch, checkpoint_path: str) -> None:
    """Run the stream until every file available now is processed, then stop."""
    query = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def update_daily_traffic(
    spark: SparkSession,
    source_dir: str,
    terminals: DataFrame,
    table_path: str,
    checkpoint_path: str,
    scope: Scope = DEFAULT_SCOPE,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every traffic file not yet seen under ``source_dir`` into the daily traffic table at
    ``table_path`` (partitioned by day), then return that table.

    The stream keeps the byte sums per (day, msisdn, tac, rat); handset attributes (per-TAC maximum)
    are attached to the changed rows of each micro-batch.
    """
    stream = file_stream(spark, source_dir, "traffic", file_glob, max_files_per_trigger)
    totals = traffic.daily_totals(stream, scope)
    dim = traffic.terminal_dim(terminals)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.join(dim, "tac", "left").select(
            "day", "msisdn", "tac", *ATTRS, "rat",
            (F.col("bytes_zero") / F.lit(1073741824.0)).alias("ps_traffic_gb"),
        )
        upsert_partitions(
            rows, table_path, DAILY_TRAFFIC_TABLE, ["day", "msisdn", "tac", "rat"], "day",
            f"{checkpoint_path}/_staging/epoch-{epoch_id}",
        )

    _run(totals, write_batch, checkpoint_path)
    return read_partitioned(spark, table_path, DAILY_TRAFFIC_TABLE)


def update_switch_daily(
    spark: SparkSession,
    source_dir: str,
    terminals: DataFrame,
    table_path: str,
    checkpoint_path: str,
    types_by_node: dict = TYPES_BY_NODE,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every signalling file not yet seen under ``source_dir`` into the daily switch-count
    table at ``table_path`` (partitioned by UTC day), then return that table."""
    stream = file_stream(spark, source_dir, "signalling", file_glob, max_files_per_trigger)
    eligible = switch.eligible_signalling(stream, terminals, types_by_node).withColumn(
        "myday", epoch_day("proc_starttime")
    )
    counts = eligible.groupBy(*switch.SWITCH_KEYS).agg(*switch.switch_counts(eligible))

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        upsert_partitions(
            batch, table_path, SWITCH_DAILY_TABLE, switch.SWITCH_KEYS, "myday",
            f"{checkpoint_path}/_staging/epoch-{epoch_id}",
        )

    _run(counts, write_batch, checkpoint_path)
    return read_partitioned(spark, table_path, SWITCH_DAILY_TABLE)
