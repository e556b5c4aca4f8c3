import tempfile

from kpiforge.banking import measures
from kpiforge.plans.bank_refresh import refresh_report
from kpiforge.plans.segmentation_run import run_segmentation, write_stages
from kpiforge.telecom import jobs
from reference_check import assert_same_rows


def test_segmentation_run_matches_stage_by_stage(spark, sf001):
    run_dir = tempfile.mkdtemp(prefix="kpiforge-run-")
    counts = {r["stage"]: (r["row_count"], r["distinct_msisdn"]) for r in run_segmentation(spark, sf001, run_dir).collect()}
    assert counts["postpaid_list"][0] == jobs.tel_postpaid_campaign(spark, sf001).count()
    assert counts["prepaid_list"][0] == jobs.tel_prepaid_campaign(spark, sf001).count()
    assert counts["inactive_enriched"][0] == counts["inactive_users"][0]
    stage_counts = {r["stage"]: (r["row_count"], r["distinct_msisdn"]) for r in jobs.check_segmentation_stage_counts(spark, sf001).collect()}
    for stage, value in stage_counts.items():
        assert counts[stage] == value


def test_written_stages_join_without_a_shuffle(spark, sf001):
    """Stages in buckets of the subscriber are aggregated and joined on it where they lie, with the same rows."""
    plain, written = jobs.Segmentation(spark, sf001), jobs.Segmentation(spark, sf001)
    write_stages(written, tempfile.mkdtemp(prefix="kpiforge-run-"))
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = [s.segments.join(s.switch_by_user, "msisdn", "left") for s in (plain, written)]
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in joined]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert "Exchange hashpartitioning(msisdn" in plans[0]
    assert "SortMergeJoin" in plans[1] and "Exchange" not in plans[1]
    assert joined[1].count() > 0
    assert sorted(map(str, joined[0].collect())) == sorted(map(str, joined[1].collect()))


def test_bank_refresh_writes_every_visual(spark, odd):
    refresh_dir = tempfile.mkdtemp(prefix="kpiforge-refresh-")
    rows = {r["visual"]: r["row_count"] for r in refresh_report(spark, odd, refresh_dir).collect()}
    assert rows["executive_summary"] == 1
    assert len(rows) == 18
    summary = spark.read.parquet(f"{refresh_dir}/visuals/executive_summary")
    assert_same_rows(summary, odd, measures.EXECUTIVE_SUMMARY_SQL)
