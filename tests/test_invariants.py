"""Properties the segmentation stages must hold on any input: cohorts partition their base, flags are
exclusive, per-subscriber stages have one row per subscriber, and the input's partitioning does not
change a result."""

import pytest
from pyspark.sql import functions as F

from kpiforge.operators.checks import check_unique_key
from kpiforge.telecom import switch, traffic
from kpiforge.telecom.jobs import Segmentation


@pytest.fixture(scope="module", params=["sf001", "odd"])
def seg(spark, request):
    return Segmentation(spark, request.getfixturevalue(request.param))


def test_owners_and_non_owners_partition_each_plan(seg):
    segments = seg.segments
    plans = traffic.plan_subscribers(seg.t["crm"]).select("user_type", "msisdn").distinct()
    assert segments.select("user_type", "msisdn").exceptAll(plans).count() == 0
    assert plans.exceptAll(segments.select("user_type", "msisdn")).count() == 0
    both = segments.groupBy("user_type", "msisdn").agg(F.count_distinct("owner").alias("n")).where("n > 1")
    assert both.count() == 0


def test_active_and_inactive_partition_the_owners(seg):
    owners = traffic.owners_only(seg.segments).select("user_type", "msisdn")
    active = seg.active.select("user_type", "msisdn")
    inactive = seg.inactive.select("user_type", "msisdn")
    assert active.intersect(inactive).count() == 0
    union = active.unionByName(inactive)
    assert union.exceptAll(owners).count() == 0
    assert owners.exceptAll(union).count() == 0


def test_three_state_flags_are_exclusive(seg):
    flags = switch.switch_three_state(seg.switch_summary)
    bad = flags.where(F.col("switch_on") + F.col("switch_off") + F.col("indefinido") != 1)
    assert bad.count() == 0


@pytest.mark.parametrize("stage", ["summary", "main_site", "enriched", "switch_by_user"])
def test_one_row_per_subscriber(seg, stage):
    df = getattr(seg, stage)
    if stage == "enriched":
        df = df.select(F.concat_ws("|", "user_type", "msisdn").alias("msisdn"))
    row = check_unique_key(df.where(F.col("msisdn").isNotNull()), "msisdn").first()
    assert row["is_unique"], (stage, row)


def test_repartitioned_input_gives_the_same_reduction(seg):
    raw = seg.t["traffic"]

    def rounded(df):
        # sums of doubles may differ in the last bits when rows are added in another order
        return df.select("day", "msisdn", "tac", "rat", "radio",
                         F.round("bytes_zero", 3).alias("bytes_zero"), F.round("bytes_both", 3).alias("bytes_both"))

    once = rounded(traffic.daily_totals(raw))
    again = rounded(traffic.daily_totals(raw.repartition(13, "tac").sortWithinPartitions("msisdn")))
    assert once.exceptAll(again).count() == 0
    assert again.exceptAll(once).count() == 0
