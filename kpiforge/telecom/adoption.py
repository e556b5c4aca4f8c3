"""How owners of a 5G handset take up 5G over the month: retention of new users, stretches without use, distinct users of any
range of days, and the state of the 5G switch at the time of the traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions import bytes_to_gib, ratio, week_start
from kpiforge.telecom.base import capable_catalog
from kpiforge.telecom.config import DEFAULT_SCOPE, RAT_5G, Scope
from kpiforge.telecom.switch import SWITCH_FROM_CATALOG_CTE
from kpiforge.telecom.traffic import CAPABLE_TRAFFIC_CTE, owners_only

#: Precision of the daily user sketches: the standard error of an estimate is about 0.4 %, and small counts are exact.
SKETCH_LG_K = 16


def retention(traffic5g: DataFrame) -> DataFrame:
    """``first_week, week, first_users, users, retention``: of the subscribers whose first 5G use fell in ``first_week``, how
    many used 5G in ``week``. Weeks are named by their Monday; a subscriber may leave out weeks and come back.

    Each subscriber is reduced to the set of weeks with use, so one shuffle by number serves both counts."""
    weeks = traffic5g.groupBy("msisdn").agg(F.collect_set(week_start("day")).alias("weeks"))
    users = (
        weeks.select(F.array_min("weeks").alias("first_week"), F.explode("weeks").alias("week"))
        .groupBy("first_week", "week").agg(F.count(F.lit(1)).alias("users"))
    )
    first = F.max(F.when(F.col("week") == F.col("first_week"), F.col("users"))).over(Window.partitionBy("first_week"))
    return users.withColumn("first_users", first).select(
        "first_week", "week", "first_users", "users", ratio("users", "first_users").alias("retention")
    )


RETENTION_SQL = f"""WITH {CAPABLE_TRAFFIC_CTE},
used AS (SELECT DISTINCT msisdn, CAST(date_trunc('week', day) AS DATE) AS week FROM traffic5g),
firsts AS (SELECT msisdn, min(week) AS first_week FROM used GROUP BY msisdn),
sizes AS (SELECT first_week, count(*) AS first_users FROM firsts GROUP BY first_week)
SELECT f.first_week, u.week, s.first_users, count(*) AS users, count(*) / CAST(s.first_users AS DOUBLE) AS retention
FROM used u JOIN firsts f ON f.msisdn = u.msisdn JOIN sizes s ON s.first_week = f.first_week
GROUP BY f.first_week, u.week, s.first_users"""


def longest_gap(segments: DataFrame, traffic5g: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per 5G handset owner the longest unbroken run of days of the scope without 5G use: ``user_type, msisdn, used_days,
    gap_days, gap_start, open_gap_days``. Of equally long runs the earliest counts; ``open_gap_days`` is the run that lasts to
    the last day. Runs at both ends of the scope are gaps too.

    A subscriber's used days, at most one per day of the scope, are gathered and the gaps lie between neighbours."""
    days = (scope.end - scope.start).days + 1
    used = traffic5g.groupBy("msisdn").agg(F.sort_array(F.collect_set(F.date_diff("day", F.lit(scope.start)))).alias("used"))
    # Days are counted from 0; a used day on either side of the scope closes the first and the last gap.
    marks = F.concat(F.array(F.lit(-1)), F.coalesce("used", F.array().cast("array<int>")), F.array(F.lit(days)))
    gap = lambda day, i: F.struct(
        (F.get("marks", i + 1) - day - 1).alias("days"), (-day - 1).alias("minus_start"),
    )
    owners = owners_only(segments).join(used, "msisdn", "left").withColumn("marks", marks)
    longest = owners.withColumn("gap", F.array_max(F.transform(F.slice("marks", 1, F.size("marks") - 1), gap)))
    return longest.select(
        "user_type", "msisdn", (F.size("marks") - 2).cast("bigint").alias("used_days"), F.col("gap.days").alias("gap_days"),
        F.when(F.col("gap.days") > 0, F.date_add(F.lit(scope.start), -F.col("gap.minus_start"))).alias("gap_start"),
        (F.lit(days - 1) - F.get("marks", F.size("marks") - 2)).alias("open_gap_days"),
    )


LONGEST_GAP_SQL = f"""WITH {CAPABLE_TRAFFIC_CTE},
grid AS (SELECT o.user_type, o.msisdn, CAST(d AS DATE) AS day
         FROM ownership o, range(DATE '2026-05-01', DATE '2026-06-01', INTERVAL 1 DAY) t(d) WHERE o.owner),
used AS (SELECT DISTINCT msisdn, day FROM traffic5g),
marked AS (SELECT g.*, u.day IS NOT NULL AS used FROM grid g LEFT JOIN used u ON u.msisdn = g.msisdn AND u.day = g.day),
runs AS (SELECT *, row_number() OVER (PARTITION BY user_type, msisdn ORDER BY day)
                 - row_number() OVER (PARTITION BY user_type, msisdn, used ORDER BY day) AS run FROM marked),
gaps AS (SELECT user_type, msisdn, run, min(day) AS gap_start, max(day) AS gap_end, count(*) AS gap_days
         FROM runs WHERE NOT used GROUP BY user_type, msisdn, run),
longest AS (SELECT *, row_number() OVER (PARTITION BY user_type, msisdn ORDER BY gap_days DESC, gap_start) AS rn FROM gaps),
totals AS (SELECT user_type, msisdn, count(*) FILTER (WHERE used) AS used_days FROM marked GROUP BY user_type, msisdn)
SELECT t.user_type, t.msisdn, t.used_days, CAST(coalesce(l.gap_days, 0) AS INTEGER) AS gap_days, l.gap_start,
       CAST(coalesce((SELECT max(g.gap_days) FROM gaps g WHERE g.user_type = t.user_type AND g.msisdn = t.msisdn
                      AND g.gap_end = DATE '2026-05-31'), 0) AS INTEGER) AS open_gap_days
FROM totals t LEFT JOIN longest l ON l.user_type = t.user_type AND l.msisdn = t.msisdn AND l.rn = 1"""


def daily_user_sketches(traffic5g: DataFrame) -> DataFrame:
    """``day, users``: a mergeable summary of the distinct 5G users of each day, of fixed size however many there are."""
    return traffic5g.groupBy("day").agg(F.hll_sketch_agg("msisdn", SKETCH_LG_K).alias("users"))


def users_of_ranges(sketches: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """``from_day, to_day, users_approx`` for every range of days within the scope, from the daily summaries alone.

    The ranges that start on a day are answered together by merging one day after the other."""
    spark = sketches.sparkSession
    span = lambda first, last: F.explode(F.sequence(first, last))
    days = spark.range(1).select(span(F.lit(scope.start), F.lit(scope.end)).alias("day"))
    starts = days.join(sketches, "day", "left").withColumn("from_day", span(F.lit(scope.start), F.col("day")))
    merged = F.hll_union_agg("users").over(Window.partitionBy("from_day").orderBy("day"))
    return starts.select(
        "from_day", F.col("day").alias("to_day"), F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).alias("users_approx")
    )


def switch_at_traffic(daily: DataFrame, switch_days: DataFrame, terminals: DataFrame) -> DataFrame:
    """Traffic per day, subscriber and 5G handset with the last switch state seen on or before that day: ``day, msisdn, tac,
    total_gb, nr_gb, switch_day, switch_on``. Without any earlier evidence the last two are null.

    ``daily`` are the daily totals and ``switch_days`` the daily switch counts. Both are reduced to one row per handset and
    day and put on one time line, along which the latest state is carried forward; days are never paired with each other."""
    keys = ["msisdn", "tac"]
    capable = capable_catalog(terminals).select("tac").distinct()
    used = daily.join(capable, "tac", "left_semi").groupBy(*keys, "day").agg(
        F.sum("bytes_zero").alias("total"), F.sum(F.when(F.col("radio") == RAT_5G, F.col("bytes_zero"))).alias("nr"),
    )
    seen = switch_days.where(F.col("msisdn").isNotNull()).groupBy(*keys, F.col("myday").alias("day")).agg(
        F.max((F.col("sum_on") > 0).cast("int")).alias("on")
    )
    both = seen.select(*keys, "day", F.struct("day", "on").alias("state")).unionByName(used, allowMissingColumns=True)
    # On one day the state comes before the traffic.
    line = Window.partitionBy(*keys).orderBy(F.col("day"), F.col("total").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn("last", F.last("state", ignorenulls=True).over(line)).where(F.col("total").isNotNull()).select(
        "day", *keys, bytes_to_gib("total").alias("total_gb"), bytes_to_gib(F.coalesce("nr", F.lit(0.0))).alias("nr_gb"),
        F.col("last.day").alias("switch_day"), F.col("last.on").alias("switch_on"),
    )


SWITCH_AT_TRAFFIC_SQL = f"""WITH {CAPABLE_TRAFFIC_CTE},
{SWITCH_FROM_CATALOG_CTE},
used AS (SELECT day, msisdn, tac, sum(bytes_zero) / 1073741824 AS total_gb,
                coalesce(sum(bytes_zero) FILTER (WHERE rat = 9), 0) / 1073741824 AS nr_gb
         FROM daily WHERE tac IN (SELECT tac FROM catalog) GROUP BY day, msisdn, tac),
seen AS (SELECT msisdn, tac, myday, CAST(max(CASE WHEN sum_on > 0 THEN 1 ELSE 0 END) AS INTEGER) AS switch_on
         FROM sdaily WHERE myday IS NOT NULL GROUP BY msisdn, tac, myday)
SELECT u.day, u.msisdn, u.tac, u.total_gb, u.nr_gb, s.myday AS switch_day, s.switch_on
FROM used u ASOF LEFT JOIN seen s ON s.msisdn = u.msisdn AND s.tac = u.tac AND s.myday <= u.day"""

