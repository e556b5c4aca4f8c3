"""5G switch state from signalling: was 5G enabled on the handset when it attached or moved?

Successful procedures (``proc_succed_flag = 0``) on N78-capable handsets of the handset types each
core node accepts are counted per node, subscriber, IMSI, UTC day, TAC and software version. Those
node-day rows are then summarised per subscriber and handset as on, only off, or undefined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.functions import epoch_day, ratio
from kpiforge.telecom.base import CAPABLE_CATALOG_CTE, TERMINAL_DIM_CTE, capable_catalog, terminal_dim
from kpiforge.telecom.config import (
    LOOKUP_MSISDNS,
    MSISDN_LENGTH,
    PROC_5G_REGISTRATION,
    PROC_ATTACH,
    PROC_TAU,
    TYPES_BY_NODE,
)

SWITCH_KEYS = ["node", "msisdn", "imsi", "myday", "tac", "sv"]


def allowed_type(node: F.Column, type_id: F.Column, types_by_node: dict) -> F.Column:
    """True when ``type_id`` is accepted on ``node``; nodes absent from the mapping accept nothing."""
    cond = F.lit(False)
    for n, types in types_by_node.items():
        cond = cond | ((node == F.lit(n)) & type_id.isin(list(types)))
    return cond


def switch_counts(signalling: DataFrame) -> list[F.Column]:
    attach_or_tau = F.col("proc_type").isin(PROC_ATTACH, PROC_TAU)
    on = (attach_or_tau & (F.col("dcnr") == 1)) | (F.col("proc_type") == PROC_5G_REGISTRATION)
    off = attach_or_tau & (F.col("dcnr").isNull() | (F.col("dcnr") == 0))
    return [
        F.count_if(on).alias("sum_on"),
        F.count_if(off).alias("sum_off"),
        F.count(F.lit(1)).alias("num"),
    ]


def eligible_signalling(signalling: DataFrame, terminals: DataFrame, types_by_node: dict = TYPES_BY_NODE) -> DataFrame:
    """Successful procedures whose TAC (first 8 IMEI characters) is N78-capable with a type accepted by
    the row's node. A semi join, so a row counts once however many catalogue rows match."""
    sig = signalling.where(F.col("proc_succed_flag") == 0).withColumn("tac", F.substring("imei", 1, 8))
    catalog = capable_catalog(terminals).select(
        F.col("tac").alias("_tac"), F.col("ter_type_id").alias("_type")
    ).distinct()
    cond = (sig["tac"] == catalog["_tac"]) & allowed_type(sig["node"], catalog["_type"], types_by_node)
    return sig.join(catalog, cond, "left_semi")


def switch_daily(signalling: DataFrame, terminals: DataFrame, types_by_node: dict = TYPES_BY_NODE) -> DataFrame:
    """``node, msisdn, imsi, myday, tac, sv, sum_on, sum_off, num`` (nulls group together)."""
    rows = eligible_signalling(signalling, terminals, types_by_node).withColumn("myday", epoch_day("proc_starttime"))
    return rows.groupBy(*SWITCH_KEYS).agg(*switch_counts(rows))


SWITCH_FROM_CATALOG_CTE = """ctypes AS (SELECT DISTINCT tac, ter_type_id FROM catalog),
sig AS (SELECT *, substr(imei, 1, 8) AS tac FROM signalling WHERE proc_succed_flag = 0),
eligible AS (
  SELECT * FROM sig s WHERE EXISTS (
    SELECT 1 FROM ctypes c WHERE c.tac = s.tac AND (
      (s.node BETWEEN 1 AND 6 AND c.ter_type_id IN (0, 3, 5)) OR
      (s.node = 7 AND c.ter_type_id IN (6, 0, 4, 11, 5))))),
sdaily AS (
  SELECT node, msisdn, imsi, CAST(to_timestamp(proc_starttime) AT TIME ZONE 'UTC' AS DATE) AS myday, tac, sv,
         count(*) FILTER (WHERE (proc_type IN (100, 103) AND dcnr = 1) OR proc_type = 126) AS sum_on,
         count(*) FILTER (WHERE proc_type IN (100, 103) AND (dcnr IS NULL OR dcnr = 0)) AS sum_off,
         count(*) AS num
  FROM eligible GROUP BY ALL),
ssummary AS (
  SELECT msisdn, tac,
         count(*) FILTER (WHERE sum_on > 0) AS switch_on,
         count(*) FILTER (WHERE sum_on = 0 AND sum_off > 0) AS switch_off,
         count(*) FILTER (WHERE sum_on = 0 AND sum_off = 0) AS indefinido
  FROM sdaily WHERE length(msisdn) = 8 GROUP BY msisdn, tac),
stwo AS (
  SELECT msisdn, tac, CASE WHEN switch_on > 0 THEN 1 ELSE 0 END AS switch_on,
         1 - CASE WHEN switch_on > 0 THEN 1 ELSE 0 END AS switch_off
  FROM ssummary),
suser AS (SELECT msisdn, CAST(max(switch_on) AS INTEGER) AS switch_status FROM stwo GROUP BY msisdn)"""

SWITCH_DAILY_CTE = f"""{CAPABLE_CATALOG_CTE},
{SWITCH_FROM_CATALOG_CTE}"""

SWITCH_DAILY_SQL = f"WITH {SWITCH_DAILY_CTE} SELECT * FROM sdaily"


def switch_summary(daily: DataFrame, msisdn_length: int = MSISDN_LENGTH) -> DataFrame:
    """Per ``msisdn, tac`` of well-formed numbers: node-day rows that are on, only off, or neither."""
    on = F.col("sum_on") > 0
    return (
        daily.where(F.char_length("msisdn") == msisdn_length)
        .groupBy("msisdn", "tac")
        .agg(
            F.count_if(on).alias("switch_on"),
            F.count_if(~on & (F.col("sum_off") > 0)).alias("switch_off"),
            F.count_if(~on & (F.col("sum_off") == 0)).alias("indefinido"),
        )
    )


SWITCH_SUMMARY_SQL = f"WITH {SWITCH_DAILY_CTE} SELECT * FROM ssummary"


def switch_three_state(summary: DataFrame) -> DataFrame:
    """Exclusive 0/1 flags per handset: on beats off, off beats undefined."""
    on = F.col("switch_on") > 0
    off = ~on & (F.col("switch_off") > 0)
    return summary.select(
        "msisdn", "tac",
        on.cast("int").alias("switch_on"),
        off.cast("int").alias("switch_off"),
        (~on & ~off).cast("int").alias("indefinido"),
    )


SWITCH_THREE_STATE_SQL = f"""WITH {SWITCH_DAILY_CTE}
SELECT msisdn, tac, CASE WHEN switch_on > 0 THEN 1 ELSE 0 END AS switch_on,
       CASE WHEN switch_on = 0 AND switch_off > 0 THEN 1 ELSE 0 END AS switch_off,
       CASE WHEN switch_on = 0 AND switch_off = 0 THEN 1 ELSE 0 END AS indefinido
FROM ssummary"""


def switch_two_state(summary: DataFrame) -> DataFrame:
    """0/1 flags per handset with undefined folded into off."""
    on = (F.col("switch_on") > 0).cast("int")
    return summary.select("msisdn", "tac", on.alias("switch_on"), (F.lit(1) - on).cast("int").alias("switch_off"))


SWITCH_TWO_STATE_SQL = f"WITH {SWITCH_DAILY_CTE} SELECT * FROM stwo"


def switch_by_user(two_state: DataFrame) -> DataFrame:
    """Per number: 1 when any of its handsets is on, else 0."""
    return two_state.groupBy("msisdn").agg(F.max("switch_on").cast("int").alias("switch_status"))


SWITCH_BY_USER_SQL = f"WITH {SWITCH_DAILY_CTE} SELECT * FROM suser"


def subscriber_lookup(summary: DataFrame, msisdns: Sequence[str] = LOOKUP_MSISDNS) -> DataFrame:
    """The switch summary rows of chosen numbers (exact text match), for spot checks."""
    return summary.where(F.col("msisdn").isin(list(msisdns)))


SUBSCRIBER_LOOKUP_SQL = f"""WITH {SWITCH_DAILY_CTE}
SELECT * FROM ssummary WHERE msisdn IN ('70000001', '70000002', '70000003')"""


def model_switch_rate(daily: DataFrame, terminals: DataFrame, msisdn_length: int = MSISDN_LENGTH) -> DataFrame:
    """Share of handsets with 5G switched on per model and software version: ``ter_brand_name, ter_model_name, sv, handsets,
    handsets_on, on_share``. A handset is a number and TAC; one seen with two versions counts under each."""
    handsets = (
        daily.where(F.char_length("msisdn") == msisdn_length)
        .groupBy("msisdn", "tac", "sv").agg(F.max((F.col("sum_on") > 0).cast("int")).alias("on"))
    )
    return (
        handsets.join(terminal_dim(terminals), "tac", "left").groupBy("ter_brand_name", "ter_model_name", "sv")
        .agg(F.count(F.lit(1)).alias("handsets"), F.sum("on").alias("handsets_on"))
        .withColumn("on_share", ratio("handsets_on", "handsets"))
    )


MODEL_SWITCH_RATE_SQL = f"""WITH {SWITCH_DAILY_CTE},
{TERMINAL_DIM_CTE}
SELECT t.ter_brand_name, t.ter_model_name, s.sv, count(DISTINCT (s.msisdn, s.tac)) AS handsets,
       count(DISTINCT (s.msisdn, s.tac)) FILTER (WHERE s.sum_on > 0) AS handsets_on,
       count(DISTINCT (s.msisdn, s.tac)) FILTER (WHERE s.sum_on > 0) / CAST(count(DISTINCT (s.msisdn, s.tac)) AS DOUBLE) AS on_share
FROM sdaily s LEFT JOIN tdim t ON t.tac = s.tac WHERE length(s.msisdn) = 8
GROUP BY t.ter_brand_name, t.ter_model_name, s.sv"""
