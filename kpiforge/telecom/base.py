"""Subscriber base and handset catalogue: plan mix, plan lists, terminal lookup, N78 catalogue.

Plan and card codes are compared as exact strings: ' 1', '9' and null are not plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.functions import decode
from kpiforge.operators.relational import share_of_total
from kpiforge.telecom.config import ATTRS, CARD_LABELS, N78_BAND, PLAN_LABELS


def user_type(col: str = "tipo") -> F.Column:
    return decode(col, PLAN_LABELS, "UNKNOWN")


def plan_mix(crm: DataFrame) -> DataFrame:
    """Rows and share of all rows per plan (PREPAID, POSTPAID, UNKNOWN); repeated rows count each time."""
    counts = crm.groupBy(user_type().alias("user_type")).agg(F.count(F.lit(1)).alias("total_users"))
    return share_of_total(counts, "total_users", "share_percentage")


PLAN_MIX_SQL = """
SELECT user_type, count(*) AS total_users,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS share_percentage
FROM (SELECT CASE WHEN tipo = '0' THEN 'PREPAID' WHEN tipo = '1' THEN 'POSTPAID' ELSE 'UNKNOWN' END AS user_type
      FROM crm) x
GROUP BY user_type
"""


def plan_card_mix(crm: DataFrame) -> DataFrame:
    """Rows per plan and SIM card type, with each group's share of all rows."""
    counts = crm.groupBy(
        user_type().alias("user_type"), decode("card", CARD_LABELS, "UNKNOWN").alias("card_type")
    ).agg(F.count(F.lit(1)).alias("total_users"))
    return share_of_total(counts, "total_users", "share_percentage")


PLAN_CARD_MIX_SQL = """
SELECT user_type, card_type, count(*) AS total_users,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS share_percentage
FROM (SELECT CASE WHEN tipo = '0' THEN 'PREPAID' WHEN tipo = '1' THEN 'POSTPAID' ELSE 'UNKNOWN' END AS user_type,
             CASE WHEN card = '1' THEN 'USIM' WHEN card = '0' THEN 'SIM' ELSE 'UNKNOWN' END AS card_type
      FROM crm) x
GROUP BY user_type, card_type
"""


def plan_split(crm: DataFrame) -> DataFrame:
    """Distinct ``msisdn, tipo, card`` of prepaid ('0') and postpaid ('1') rows."""
    return crm.where(F.col("tipo").isin(list(PLAN_LABELS))).select("msisdn", "tipo", "card").distinct()


PLAN_SPLIT_SQL = "SELECT DISTINCT msisdn, tipo, card FROM crm WHERE tipo IN ('0', '1')"


def plan_subscribers(crm: DataFrame) -> DataFrame:
    """Distinct ``user_type, msisdn`` of the two plans; a number under both plans is in both."""
    return (
        crm.where(F.col("tipo").isin(list(PLAN_LABELS)))
        .select(user_type().alias("user_type"), "msisdn")
        .distinct()
    )


PLAN_SUBSCRIBERS_CTE = """plans AS (
  SELECT DISTINCT CASE WHEN tipo = '0' THEN 'PREPAID' ELSE 'POSTPAID' END AS user_type, msisdn
  FROM crm WHERE tipo IN ('0', '1'))"""


def terminal_dim(terminals: DataFrame) -> DataFrame:
    """One row per TAC, each attribute its own maximum over the TAC's catalogue rows (binary order)."""
    return (
        terminals.where(F.col("tac").isNotNull())
        .groupBy("tac")
        .agg(*[F.max(c).alias(c) for c in ATTRS])
    )


TERMINAL_DIM_CTE = """tdim AS (
  SELECT tac, max(ter_brand_name) AS ter_brand_name, max(ter_model_name) AS ter_model_name,
         max(ter_modename) AS ter_modename, max(ter_type_name_en) AS ter_type_name_en
  FROM terminals WHERE tac IS NOT NULL GROUP BY tac)"""

TERMINAL_DIM_SQL = f"WITH {TERMINAL_DIM_CTE} SELECT * FROM tdim"


def capable_catalog(terminals: DataFrame, band: str = N78_BAND) -> DataFrame:
    """Distinct handset descriptions (with type id) whose band list contains ``band`` as a substring."""
    return (
        terminals.where(F.col("terband").contains(band))
        .select("tac", *ATTRS, "ter_type_id")
        .distinct()
    )


CAPABLE_CATALOG_CTE = """catalog AS (
  SELECT DISTINCT tac, ter_brand_name, ter_model_name, ter_modename, ter_type_name_en, ter_type_id
  FROM terminals WHERE terband LIKE '%5078%')"""

CAPABLE_CATALOG_SQL = f"WITH {CAPABLE_CATALOG_CTE} SELECT * FROM catalog"


def capable_descriptions(terminals: DataFrame, band: str = N78_BAND) -> DataFrame:
    """Distinct ``tac`` plus the four attributes of the N78 catalogue."""
    return capable_catalog(terminals, band).select("tac", *ATTRS).distinct()


def catalogue_descriptions(terminals: DataFrame) -> DataFrame:
    """Distinct ``tac`` plus the four attributes over the whole catalogue."""
    return terminals.where(F.col("tac").isNotNull()).select("tac", *ATTRS).distinct()
