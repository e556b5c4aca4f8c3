"""5G adoption over the month, on made-up subscribers with answers worked out by hand and against SQL over the test tables."""

import datetime as dt
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from kpiforge.telecom import adoption, campaigns, jobs, priority, switch
from reference_check import assert_same_rows, data_root

REPORTS = {
    "retention": (jobs.tel_5g_retention, adoption.RETENTION_SQL),
    "longest gap": (jobs.tel_5g_longest_gap, adoption.LONGEST_GAP_SQL),
    "switch at traffic": (jobs.tel_switch_at_traffic, adoption.SWITCH_AT_TRAFFIC_SQL),
    "switch rate per model": (jobs.tel_model_switch_rate, switch.MODEL_SWITCH_RATE_SQL),
    "opportunities": (jobs.segmentation_opportunity_report, campaigns.OPPORTUNITY_REPORT_SQL),
}


def may(day):
    return dt.date(2026, 5, day)


@pytest.fixture
def traffic5g_of(spark):
    return lambda rows: spark.createDataFrame([(may(day), number) for number, days in rows.items() for day in days], "day date, msisdn string")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report", REPORTS)
def test_reports_match_sql(spark, report, folder):
    job, sql = REPORTS[report]
    tables_dir = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_retention_of_a_user_who_returns(traffic5g_of):
    """Number 1 skips a week and comes back; 2 is used once; 3 starts a week later, on two days of one week."""
    april, first, second = dt.date(2026, 4, 27), may(4), may(11)
    rows = adoption.retention(traffic5g_of({"1": [1, 11], "2": [3, 3], "3": [4, 10]})).collect()
    assert sorted(map(tuple, rows)) == [(april, april, 2, 2, 1.0), (april, second, 2, 1, 0.5), (first, first, 1, 1, 1.0)]


def test_longest_gap_at_both_ends(spark, traffic5g_of):
    used = {"start": range(20, 32), "end": [1, 2, 3], "tie": [11, 21], "always": range(1, 32)}
    owners = spark.createDataFrame([("PREPAID", n, n != "other") for n in [*used, "never", "other"]], "user_type string, msisdn string, owner boolean")
    found = {r["msisdn"]: tuple(r)[2:] for r in adoption.longest_gap(owners, traffic5g_of(used)).collect()}
    assert found == {
        "start": (12, 19, may(1), 0), "end": (3, 28, may(4), 28), "tie": (2, 10, may(1), 10), "always": (31, 0, None, 0),
        "never": (0, 31, may(1), 31),
    }


def test_users_of_any_range(spark, traffic5g_of):
    """Small ranges are exact; large ones lie within 2 % although most users come on several days."""
    few = adoption.users_of_ranges(adoption.daily_user_sketches(traffic5g_of({"1": [2, 3], "2": [3], "3": [31]}))).collect()
    found = {(r["from_day"].day, r["to_day"].day): r["users_approx"] for r in few}
    assert len(found) == 31 * 32 // 2
    assert [found[k] for k in [(1, 1), (2, 3), (3, 3), (1, 31), (4, 30), (31, 31)]] == [0, 2, 2, 3, 0, 1]
    many = spark.range(120_000).select(
        F.date_add(F.lit(may(1)), (F.col("id") % 31).cast("int")).alias("day"), (F.col("id") % 50_000).cast("string").alias("msisdn")
    )
    exact = {(a, b): many.where(F.dayofmonth("day").between(a, b)).select("msisdn").distinct().count() for a, b in [(1, 31), (1, 9), (7, 8)]}
    found = {(r["from_day"].day, r["to_day"].day): r["users_approx"] for r in adoption.users_of_ranges(adoption.daily_user_sketches(many)).collect()}
    assert all(abs(found[k] - n) <= 0.02 * n for k, n in exact.items())


def test_switch_state_is_the_last_one_seen(spark):
    """States of the same day count, later ones never do; two states of one day count as on if either is."""
    terminals = spark.createDataFrame(
        [("t1", "b", "m", "x", "Smartphone", 0, "5078"), ("t2", "b", "m", "x", "Smartphone", 0, "1")],
        "tac string, ter_brand_name string, ter_model_name string, ter_modename string, ter_type_name_en string, ter_type_id int, terband string",
    )
    gib = 2.0**30
    daily = spark.createDataFrame(
        [(may(d), n, t, r, gib, r) for d, n, t, r in [(1, "1", "t1", 6), (5, "1", "t1", 9), (5, "1", "t1", 6), (9, "1", "t1", 6), (5, "2", "t1", 6), (5, "1", "t2", 9)]],
        "day date, msisdn string, tac string, rat long, bytes_zero double, radio long",
    )
    states = spark.createDataFrame(
        [("1", "t1", may(5), 0), ("1", "t1", may(5), 2), ("1", "t1", may(7), 0), ("1", "t1", may(10), 1), (None, "t1", may(1), 1)],
        "msisdn string, tac string, myday date, sum_on long",
    )
    rows = adoption.switch_at_traffic(daily, states, terminals).collect()
    assert sorted(map(tuple, rows)) == [
        (may(1), "1", "t1", 1.0, 0.0, None, None), (may(5), "1", "t1", 2.0, 1.0, may(5), 1), (may(5), "2", "t1", 1.0, 0.0, None, None),
        (may(9), "1", "t1", 1.0, 0.0, may(7), 0),
    ]


def test_priority_ranks_owners_it_has_not_seen(spark):
    """Made-up owners who use 5G more often with the switch on: a model of two thirds of them ranks the others."""
    rows = spark.range(3000).select(
        F.lit("PREPAID").alias("user_type"), F.col("id").cast("string").alias("msisdn"), (F.xxhash64("id") % 2 == 0).cast("string").alias("switch"),
        *[F.rand(k).alias(c) for k, c in enumerate(priority.AMOUNTS)],
        *[F.lit("x").alias(c) for c in priority.CHOICES if c not in ("user_type", "switch")],
    ).withColumn("active", F.rand(9) < F.when(F.col("switch") == "true", 0.8).otherwise(0.2))
    scores = priority.priority_scores(rows)
    assert scores.count() == 3000 and scores.where("score is null or score < 0 or score > 1").isEmpty()
    ranked = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scores.withColumn("label", F.col("active").cast("double")))
    assert ranked > 0.7
    for outcome in (True, False):
        alike = priority.priority_scores(rows.where(F.col("active") == outcome))
        assert [r["score"] for r in alike.select("score").distinct().collect()] == [float(outcome)]
    assert priority.priority_scores(rows.limit(0)).isEmpty()


def test_priority_features_hold_no_5g_traffic(spark, sf001):
    """Leaving out all 5G records changes the outcome but none of the features."""
    def features(radios):
        s = jobs.Segmentation(spark, sf001)
        known = jobs.Segmentation(spark, sf001)
        known.keep("daily", known.daily.where(radios))
        return priority.owner_features(s.segments, s.traffic5g, known.summary, known.main_site, known.switch_by_user)

    assert features(F.lit(True)).exceptAll(features(F.col("rat") != 9)).isEmpty()


def test_priority_scores_cover_all_owners(spark, sf001):
    scores = jobs.campaign_priority_score(spark, sf001)
    owners = jobs.tel_ownership_segments(spark, sf001).where("owner").select("user_type", "msisdn")
    assert owners.exceptAll(scores.select("user_type", "msisdn")).isEmpty() and scores.count() == owners.count()
    label = F.col("active").cast("double").alias("label")
    assert BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scores.select("score", label)) > 0.5
