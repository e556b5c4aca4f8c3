"""The whole monthly segmentation run, from raw inputs to the two campaign lists.

The three large inputs are reduced once each (daily traffic, daily switch counts, per-site usage)
and written, as three concurrent jobs, as stage tables in the run folder, in buckets of the subscriber; every later stage
reads those tables and joins them on the subscriber where they lie. Writing them
cuts the lineage, so a lost executor late in the run recomputes from a stage table rather than
from the raw month, and it lets the many stages that read the daily reduction share one copy.
The run ends by writing both campaign lists as CSV and returns row and subscriber counts per stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.operators.checks import check_stage_counts
from kpiforge.sources.sinks import run_concurrently, write_bucketed_stage, write_stage
from kpiforge.telecom import base, traffic
from kpiforge.telecom.config import DEFAULT_SCOPE, Scope
from kpiforge.telecom.jobs import Segmentation, export_campaign_lists


def write_stages(s: Segmentation, folder: str) -> None:
    """Write the reductions of the large inputs and the handset owners per plan in buckets of the subscriber, and use
    these tables for all later stages, which then join on the subscriber without a shuffle."""
    reductions = {"daily": s.daily, "switch_daily": s.switch_daily, "site_traffic": s.site_traffic}
    written = run_concurrently([
        (lambda df=df, name=name: write_bucketed_stage(df, f"{folder}/{name}", "msisdn")) for name, df in reductions.items()
    ])
    for name, df in zip(reductions, written):
        s.keep(name, df)
    s.keep("segments", write_bucketed_stage(s.segments, f"{folder}/segments", "msisdn"))


def run_segmentation(spark: SparkSession, tables_dir: str, run_dir: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Run every stage over the tables of ``tables_dir`` into ``run_dir``.

    Returns ``stage, row_count, distinct_msisdn`` for the main stages and both lists, and for the lists the
    ``folder`` of their CSV files.
    """
    s = Segmentation(spark, tables_dir, scope)
    stages = f"{run_dir}/stages"
    write_stages(s, stages)
    s.keep("enriched", write_bucketed_stage(s.enriched, f"{stages}/inactive_enriched", "msisdn"))
    lists = export_campaign_lists(s, f"{run_dir}/lists")
    counts = check_stage_counts({
        "plan_split": base.plan_split(s.t["crm"]),
        "capable_traffic": traffic.capable_traffic(s.daily, s.t["terminals"]),
        "5g_traffic": s.traffic5g,
        "legacy_traffic": s.legacy,
        "active_users": s.active,
        "inactive_users": s.inactive,
        "inactive_enriched": s.enriched,
        "postpaid_list": lists.where(F.col("list_name") == "postpaid"),
        "prepaid_list": lists.where(F.col("list_name") == "prepaid"),
    })
    list_name = F.regexp_extract("stage", "^(postpaid|prepaid)_list$", 1)
    folder = F.when(list_name != "", F.concat(F.lit(f"{run_dir}/lists/"), list_name))
    return write_stage(counts.withColumn("folder", folder), f"{run_dir}/stage_counts")
