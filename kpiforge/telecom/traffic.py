"""Daily traffic, 5G handset ownership and 5G usage.

The traffic table is the largest input. It is reduced exactly once, by ``daily_totals``, to one row
per (day, msisdn, tac, rat) carrying both byte sums the reports need:

* ``bytes_zero``: uplink plus downlink with a missing side read as 0;
* ``bytes_both``: only records with both sides present add to it (null when none has both).

Handset attributes are attached after that reduction. Joining a TAC's catalogue descriptions
multiplies aggregated rows, never raw records, and gives the same sums as joining first because
every record of the group meets each description once. The catalogue side is small; adaptive
execution broadcasts it after measuring it, and splits skewed partitions when it does not (one TAC
may carry a large share of all traffic).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.functions import batch_bounds, batch_day, both_sides_bytes, bytes_to_gib, zero_filled_bytes
from kpiforge.operators.relational import first_per_key
from kpiforge.telecom.base import (
    CAPABLE_CATALOG_CTE,
    PLAN_SUBSCRIBERS_CTE,
    TERMINAL_DIM_CTE,
    capable_descriptions,
    catalogue_descriptions,
    plan_subscribers,
    terminal_dim,
    user_type,
)
from kpiforge.telecom.config import (
    ATTRS,
    DEFAULT_SCOPE,
    LEGACY_RATS,
    MIN_5G_BYTES,
    MIN_LEGACY_BYTES,
    NON_5G_PREPAID_CUT_GB,
    PLAN_LABELS,
    RAT_5G,
    Scope,
)

DAILY_COLUMNS = ["day", "msisdn", "tac", *ATTRS, "rat", "ps_traffic_gb"]


def scoped_traffic(traffic: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Home-subscriber records of the scope's days.

    Both predicates are on raw columns (a ``batchno`` range and an IMSI prefix), so they are pushed
    into the Parquet scan and prune row groups by their statistics.
    """
    lo, hi = batch_bounds(scope.start, scope.end)
    return traffic.where(F.col("batchno").between(lo, hi) & F.col("imsi").startswith(scope.imsi_prefix))


def daily_totals(traffic: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """``day, msisdn, tac, rat, bytes_zero, bytes_both, radio``: the single reduction of the traffic table.

    A hash aggregation with map-side partial sums; null keys form their own groups and repeated
    records all count. ``radio`` repeats the group's ``rat`` as an aggregate output. Stages select
    radios through it: a filter on a grouping column would be pushed below the reduction into each
    stage's own scan, while a filter on ``radio`` stays above it, so every stage reads the same
    reduced rows and one scan and shuffle of the traffic table serves them all.
    """
    return (
        scoped_traffic(traffic, scope)
        .groupBy(batch_day("batchno").alias("day"), "msisdn", "tac", "rat")
        .agg(
            F.sum(zero_filled_bytes()).alias("bytes_zero"),
            F.sum(both_sides_bytes()).alias("bytes_both"),
            F.max("rat").alias("radio"),
        )
    )


def scoped_daily_cte(lo: int, hi: int) -> str:
    """The scoped daily reduction as SQL CTEs ``scoped`` and ``daily``, for batch numbers ``lo..hi``."""
    return f"""scoped AS (
  SELECT make_date(CAST(batchno // 100000000 AS INTEGER), CAST(batchno // 1000000 % 100 AS INTEGER),
                   CAST(batchno // 10000 % 100 AS INTEGER)) AS day,
         msisdn, tac, rat, l4_ul_throughput AS ul, l4_dw_throughput AS dw
  FROM traffic
  WHERE batchno BETWEEN {lo} AND {hi} AND imsi LIKE '00101%'),
daily AS (
  SELECT day, msisdn, tac, rat, sum(coalesce(ul, 0) + coalesce(dw, 0)) AS bytes_zero, sum(ul + dw) AS bytes_both
  FROM scoped GROUP BY day, msisdn, tac, rat)"""


SCOPED_DAILY_CTE = scoped_daily_cte(202605010000, 202605312359)


# --- all users ---------------------------------------------------------------------------------------


def daily_traffic(daily: DataFrame, terminals: DataFrame) -> DataFrame:
    """Daily rows for all users with zero-filled volume and per-TAC maximum attributes; unknown TACs
    keep null attributes."""
    return daily.join(terminal_dim(terminals), "tac", "left").select(
        "day", "msisdn", "tac", *ATTRS, "rat", bytes_to_gib("bytes_zero").alias("ps_traffic_gb")
    )


DAILY_TRAFFIC_CTE = f"""{SCOPED_DAILY_CTE},
{TERMINAL_DIM_CTE},
alltraffic AS (
  SELECT d.day, d.msisdn, d.tac, t.ter_brand_name, t.ter_model_name, t.ter_modename, t.ter_type_name_en,
         d.rat, d.bytes_zero / 1073741824.0 AS ps_traffic_gb, d.bytes_zero
  FROM daily d LEFT JOIN tdim t ON t.tac = d.tac)"""

DAILY_TRAFFIC_SQL = f"""WITH {DAILY_TRAFFIC_CTE}
SELECT day, msisdn, tac, ter_brand_name, ter_model_name, ter_modename, ter_type_name_en, rat, ps_traffic_gb
FROM alltraffic"""


def daily_5g_flag(daily: DataFrame, terminals: DataFrame, min_bytes: int = MIN_5G_BYTES) -> DataFrame:
    """``daily_traffic`` plus ``flag_5g``: 1 for 5G radio rows strictly above ``min_bytes`` that day."""
    flag = ((F.col("rat") == RAT_5G) & (F.col("bytes_zero") > min_bytes)).cast("int")
    return daily.join(terminal_dim(terminals), "tac", "left").select(
        "day", "msisdn", "tac", *ATTRS, "rat", bytes_to_gib("bytes_zero").alias("ps_traffic_gb"),
        F.coalesce(flag, F.lit(0)).alias("flag_5g"),
    )


DAILY_5G_FLAG_SQL = f"""WITH {DAILY_TRAFFIC_CTE}
SELECT day, msisdn, tac, ter_brand_name, ter_model_name, ter_modename, ter_type_name_en, rat, ps_traffic_gb,
       CASE WHEN rat = 9 AND bytes_zero > 1024 THEN 1 ELSE 0 END AS flag_5g
FROM alltraffic"""


# --- 5G handset owners -------------------------------------------------------------------------------


def capable_traffic(daily: DataFrame, terminals: DataFrame) -> DataFrame:
    """Daily rows on N78-capable handsets, any radio and volume, once per catalogue description.

    Volume counts only records with both sides present; a group without any keeps a null volume and
    still proves ownership.
    """
    return daily.join(capable_descriptions(terminals), "tac").select(
        "day", "msisdn", "tac", *ATTRS, "rat", bytes_to_gib("bytes_both").alias("ps_traffic_gb")
    )


CAPABLE_TRAFFIC_CTE = f"""{SCOPED_DAILY_CTE},
{CAPABLE_CATALOG_CTE},
cdesc AS (SELECT DISTINCT tac, ter_brand_name, ter_model_name, ter_modename, ter_type_name_en FROM catalog),
capable AS (
  SELECT d.day, d.msisdn, d.tac, c.ter_brand_name, c.ter_model_name, c.ter_modename, c.ter_type_name_en,
         d.rat, d.bytes_both / 1073741824.0 AS ps_traffic_gb, d.bytes_both
  FROM daily d JOIN cdesc c ON c.tac = d.tac),
owners_set AS (SELECT DISTINCT msisdn FROM capable),
traffic5g AS (SELECT * FROM capable WHERE rat = 9 AND bytes_both > 1024),
{PLAN_SUBSCRIBERS_CTE},
ownership AS (
  SELECT p.user_type, p.msisdn, o.msisdn IS NOT NULL AS owner
  FROM plans p LEFT JOIN owners_set o ON o.msisdn = p.msisdn)"""

CAPABLE_TRAFFIC_SQL = f"""WITH {CAPABLE_TRAFFIC_CTE}
SELECT day, msisdn, tac, ter_brand_name, ter_model_name, ter_modename, ter_type_name_en, rat, ps_traffic_gb
FROM capable"""


def weekly_5g_traffic(daily: DataFrame, terminals: DataFrame) -> DataFrame:
    """Daily 5G radio rows on N78-capable handsets, with no volume floor.

    Built over the daily reduction of a one-week scope, this is the weekly 5G traffic table: who
    used 5G on which handset each day of the week, and how much. The week's reduction serves no
    other stage, so the radio filter is on the grouping column ``rat``: Catalyst pushes it into the
    Parquet scan, and only 5G records are read and reduced.
    """
    return capable_traffic(daily.where(F.col("rat") == RAT_5G), terminals)


WEEKLY_5G_TRAFFIC_SQL = f"""WITH {scoped_daily_cte(202605180000, 202605242359)},
{CAPABLE_CATALOG_CTE},
cdesc AS (SELECT DISTINCT tac, ter_brand_name, ter_model_name, ter_modename, ter_type_name_en FROM catalog)
SELECT d.day, d.msisdn, d.tac, c.ter_brand_name, c.ter_model_name, c.ter_modename, c.ter_type_name_en,
       d.rat, d.bytes_both / 1073741824.0 AS ps_traffic_gb
FROM daily d JOIN cdesc c ON c.tac = d.tac
WHERE d.rat = 9"""


def capable_owners(daily: DataFrame, terminals: DataFrame) -> DataFrame:
    """Distinct numbers with any in-scope traffic on an N78-capable TAC: the 5G handset owners."""
    tacs = capable_descriptions(terminals).select("tac").distinct()
    return daily.join(tacs, "tac", "left_semi").select("msisdn").distinct()


def capable_by_plan(crm: DataFrame, owners: DataFrame) -> DataFrame:
    """Distinct 5G handset owners listed under each plan."""
    plans = crm.where(F.col("tipo").isin(list(PLAN_LABELS))).select("tipo", "msisdn")
    return (
        plans.join(owners, "msisdn", "left_semi")
        .groupBy("tipo")
        .agg(F.count_distinct("msisdn").alias("total_msisdn"))
        .select("tipo", user_type().alias("user_type"), "total_msisdn")
    )


CAPABLE_BY_PLAN_SQL = f"""WITH {CAPABLE_TRAFFIC_CTE}
SELECT tipo, CASE WHEN tipo = '0' THEN 'PREPAID' ELSE 'POSTPAID' END AS user_type,
       count(DISTINCT msisdn) AS total_msisdn
FROM crm WHERE tipo IN ('0', '1') AND msisdn IN (SELECT msisdn FROM owners_set)
GROUP BY tipo"""


def ownership_segments(crm: DataFrame, owners: DataFrame) -> DataFrame:
    """``user_type, msisdn, owner`` for every plan subscriber; owners and non-owners partition each plan."""
    flagged = owners.select("msisdn", F.lit(True).alias("_owner"))
    return plan_subscribers(crm).join(flagged, "msisdn", "left").select(
        "user_type", "msisdn", F.coalesce(F.col("_owner"), F.lit(False)).alias("owner")
    )


OWNERSHIP_SEGMENTS_SQL = f"WITH {CAPABLE_TRAFFIC_CTE} SELECT user_type, msisdn, owner FROM ownership"


def owners_only(segments: DataFrame) -> DataFrame:
    return segments.where(F.col("owner")).select("user_type", "msisdn")


# --- 5G usage ----------------------------------------------------------------------------------------


def traffic_5g(daily: DataFrame, terminals: DataFrame, min_bytes: int = MIN_5G_BYTES) -> DataFrame:
    """Daily 5G radio rows on N78 handsets strictly above ``min_bytes``: the evidence of 5G use.

    The volume floor is applied to the aggregated rows before the catalogue join, so the join only
    sees qualifying rows.
    """
    qualifying = daily.where((F.col("radio") == RAT_5G) & (F.col("bytes_both") > min_bytes))
    return capable_traffic(qualifying, terminals)


TRAFFIC_5G_SQL = f"""WITH {CAPABLE_TRAFFIC_CTE}
SELECT day, msisdn, tac, ter_brand_name, ter_model_name, ter_modename, ter_type_name_en, rat, ps_traffic_gb
FROM traffic5g"""


def users_5g(traffic5g: DataFrame) -> DataFrame:
    return traffic5g.select("msisdn").distinct()


def latest_5g_row(traffic5g: DataFrame) -> DataFrame:
    """Per number, its 5G row latest by day, then volume, TAC and attributes, all descending, nulls last."""
    order = [("day", "desc"), ("ps_traffic_gb", "desc"), ("tac", "desc")] + [(c, "desc") for c in ATTRS]
    return first_per_key(traffic5g, ["msisdn"], order, ["day", "tac", *ATTRS, "ps_traffic_gb"])


def active_users(segments: DataFrame, traffic5g: DataFrame) -> DataFrame:
    """Owners with 5G use, each with their latest 5G day (that row's volume, not a monthly total)."""
    return owners_only(segments).join(latest_5g_row(traffic5g), "msisdn").select(
        "user_type", "msisdn", "day", "tac", *ATTRS, "ps_traffic_gb"
    )


ACTIVE_USERS_CTE = f"""{CAPABLE_TRAFFIC_CTE},
latest5g AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY msisdn ORDER BY day DESC NULLS LAST, ps_traffic_gb DESC NULLS LAST,
             tac DESC NULLS LAST, ter_brand_name DESC NULLS LAST, ter_model_name DESC NULLS LAST,
             ter_modename DESC NULLS LAST, ter_type_name_en DESC NULLS LAST) AS rn
    FROM traffic5g) x WHERE rn = 1),
active AS (
  SELECT o.user_type, o.msisdn, l.day, l.tac, l.ter_brand_name, l.ter_model_name, l.ter_modename,
         l.ter_type_name_en, l.ps_traffic_gb
  FROM ownership o JOIN latest5g l ON l.msisdn = o.msisdn WHERE o.owner)"""

ACTIVE_USERS_SQL = f"WITH {ACTIVE_USERS_CTE} SELECT * FROM active"


# --- legacy radio usage ------------------------------------------------------------------------------


def legacy_traffic(daily: DataFrame, terminals: DataFrame, min_bytes: int = MIN_LEGACY_BYTES) -> DataFrame:
    """Daily 2G/3G/4G rows strictly above ``min_bytes`` on TACs of the catalogue, once per description.

    The floor applies per (day, msisdn, tac, rat), not per day.
    """
    qualifying = daily.where(F.col("radio").isin(list(LEGACY_RATS)) & (F.col("bytes_both") > min_bytes))
    return qualifying.join(catalogue_descriptions(terminals), "tac").select(
        "day", "msisdn", "tac", *ATTRS, "rat", bytes_to_gib("bytes_both").alias("ps_traffic_gb")
    )


LEGACY_CTE = f"""{ACTIVE_USERS_CTE},
ldesc AS (SELECT DISTINCT tac, ter_brand_name, ter_model_name, ter_modename, ter_type_name_en
          FROM terminals WHERE tac IS NOT NULL),
legacy AS (
  SELECT d.day, d.msisdn, d.tac, l.ter_brand_name, l.ter_model_name, l.ter_modename, l.ter_type_name_en,
         d.rat, d.bytes_both / 1073741824.0 AS ps_traffic_gb
  FROM daily d JOIN ldesc l ON l.tac = d.tac
  WHERE d.rat IN (1, 2, 5, 6) AND d.bytes_both > 1048576),
lagg AS (
  SELECT msisdn, count(DISTINCT tac) AS diff_tac_count, sum(ps_traffic_gb) AS total_ps_traffic_gb,
         count(DISTINCT day) AS days_w_traff_over_1mb
  FROM legacy GROUP BY msisdn),
llast AS (
  SELECT * FROM (
    SELECT msisdn, tac AS last_tac, ter_brand_name, ter_model_name, ter_modename, ter_type_name_en,
           row_number() OVER (PARTITION BY msisdn ORDER BY day DESC NULLS LAST, ps_traffic_gb DESC NULLS LAST,
             tac DESC NULLS LAST, ter_brand_name DESC NULLS LAST, ter_model_name DESC NULLS LAST,
             ter_modename DESC NULLS LAST, ter_type_name_en DESC NULLS LAST) AS rn
    FROM legacy) x WHERE rn = 1),
lsummary AS (
  SELECT l.msisdn, l.last_tac, l.ter_brand_name, l.ter_model_name, l.ter_modename, l.ter_type_name_en,
         a.diff_tac_count, a.total_ps_traffic_gb, a.days_w_traff_over_1mb
  FROM llast l JOIN lagg a ON a.msisdn = l.msisdn),
inactive AS (
  SELECT o.user_type, o.msisdn, s.last_tac, s.ter_brand_name, s.ter_model_name, s.ter_modename,
         s.ter_type_name_en, s.diff_tac_count, s.total_ps_traffic_gb, s.days_w_traff_over_1mb
  FROM ownership o LEFT JOIN lsummary s ON s.msisdn = o.msisdn
  WHERE o.owner AND NOT EXISTS (SELECT 1 FROM traffic5g t WHERE t.msisdn = o.msisdn))"""

LEGACY_TRAFFIC_SQL = f"WITH {LEGACY_CTE} SELECT * FROM legacy"


SUMMARY_COLUMNS = ["last_tac", *ATTRS, "diff_tac_count", "total_ps_traffic_gb", "days_w_traff_over_1mb"]


def legacy_summary(legacy: DataFrame) -> DataFrame:
    """Per number: last handset (by day, volume, TAC, attributes, descending), distinct TACs, total GB
    (a TAC with two descriptions counts twice) and distinct active days.

    One hash aggregation: the "last row" is ``max(struct)``, combined map-side like the sums.
    """
    last = F.max(F.struct("day", "ps_traffic_gb", "tac", *ATTRS)).alias("_last")
    agg = legacy.groupBy("msisdn").agg(
        last,
        F.count_distinct("tac").alias("diff_tac_count"),
        F.sum("ps_traffic_gb").alias("total_ps_traffic_gb"),
        F.count_distinct("day").alias("days_w_traff_over_1mb"),
    )
    return agg.select(
        "msisdn",
        F.col("_last.tac").alias("last_tac"),
        *[F.col(f"_last.{c}").alias(c) for c in ATTRS],
        "diff_tac_count", "total_ps_traffic_gb", "days_w_traff_over_1mb",
    )


LEGACY_SUMMARY_SQL = f"WITH {LEGACY_CTE} SELECT * FROM lsummary"


def inactive_users(segments: DataFrame, traffic5g: DataFrame, summary: DataFrame) -> DataFrame:
    """Owners without 5G use, with their legacy summary (null when they have no legacy traffic)."""
    return (
        owners_only(segments)
        .join(users_5g(traffic5g), "msisdn", "left_anti")
        .join(summary, "msisdn", "left")
        .select("user_type", "msisdn", *SUMMARY_COLUMNS)
    )


INACTIVE_USERS_SQL = f"WITH {LEGACY_CTE} SELECT * FROM inactive"


def non_5g_usage(crm: DataFrame, traffic5g: DataFrame, summary: DataFrame) -> DataFrame:
    """Every plan subscriber without 5G traffic and with legacy traffic, owner or not, with that summary."""
    return (
        plan_subscribers(crm)
        .join(users_5g(traffic5g), "msisdn", "left_anti")
        .join(summary, "msisdn")
        .select("user_type", "msisdn", *SUMMARY_COLUMNS)
    )


NON_5G_CTE = f"""{LEGACY_CTE},
non5g AS (
  SELECT p.user_type, p.msisdn, s.last_tac, s.ter_brand_name, s.ter_model_name, s.ter_modename,
         s.ter_type_name_en, s.diff_tac_count, s.total_ps_traffic_gb, s.days_w_traff_over_1mb
  FROM plans p JOIN lsummary s ON s.msisdn = p.msisdn
  WHERE NOT EXISTS (SELECT 1 FROM traffic5g t WHERE t.msisdn = p.msisdn))"""

NON_5G_USAGE_SQL = f"WITH {NON_5G_CTE} SELECT * FROM non5g"


def non_5g_prepaid_cut(non_5g: DataFrame, min_gb: float = NON_5G_PREPAID_CUT_GB) -> DataFrame:
    """Prepaid subscribers without 5G traffic whose legacy volume reaches ``min_gb`` (inclusive):
    the heavy non-5G cohort, owners of a 5G handset or not, that a campaign could move to 5G."""
    return non_5g.where((F.col("user_type") == "PREPAID") & (F.col("total_ps_traffic_gb") >= min_gb))


NON_5G_PREPAID_CUT_SQL = f"WITH {NON_5G_CTE} SELECT * FROM non5g WHERE user_type = 'PREPAID' AND total_ps_traffic_gb >= 26"
