"""Whole runs as jobs of ``(spark, tables_dir)``; each writes into its folder of the session's
checkpoint area, replacing an earlier run's results, and returns its summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiforge.plans.bank_refresh import refresh_report
from kpiforge.plans.segmentation_run import run_segmentation
from kpiforge.session import job_dir


def segmentation_campaign_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_segmentation(spark, tables_dir, job_dir(spark, "segmentation-run", tables_dir))


def bank_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_report(spark, tables_dir, job_dir(spark, "bank-refresh", tables_dir))
