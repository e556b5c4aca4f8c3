"""Campaign lists: inactive 5G handset owners with their usage, main site and switch state.

Every attachment is a left join on ``msisdn`` to a table with one row per number, so nobody is lost
and nobody is repeated; a missing switch record stays null rather than becoming 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.telecom.config import EXPORT_LAYOUT, HEAVY_PREPAID_GB
from kpiforge.telecom.sites import MAIN_SITE_CTE
from kpiforge.telecom.switch import SWITCH_FROM_CATALOG_CTE
from kpiforge.telecom.traffic import LEGACY_CTE, SUMMARY_COLUMNS

URBAN = "URBAN"


def inactive_enriched(inactive: DataFrame, main_site_df: DataFrame, by_user: DataFrame) -> DataFrame:
    """Inactive owners with main site (name, department, layer, MB) and switch status attached."""
    site = main_site_df.select(
        "msisdn",
        F.col("ne_name").alias("site_name"),
        F.col("layer2name").alias("departamento"),
        "layer3name",
        F.col("max_ran_total_mb").alias("traffic_main_site_mb"),
    )
    return (
        inactive.join(site, "msisdn", "left")
        .join(by_user, "msisdn", "left")
        .select(
            "user_type", "msisdn", *SUMMARY_COLUMNS,
            "site_name", "departamento", "layer3name", "traffic_main_site_mb", "switch_status",
        )
    )


ENRICHED_CTE = f"""{LEGACY_CTE},
{MAIN_SITE_CTE},
{SWITCH_FROM_CATALOG_CTE},
enriched AS (
  SELECT i.user_type, i.msisdn, i.last_tac, i.ter_brand_name, i.ter_model_name, i.ter_modename,
         i.ter_type_name_en, i.diff_tac_count, i.total_ps_traffic_gb, i.days_w_traff_over_1mb,
         m.ne_name AS site_name, m.layer2name AS departamento, m.layer3name,
         m.max_ran_total_mb AS traffic_main_site_mb, u.switch_status
  FROM inactive i LEFT JOIN mainsite m ON m.msisdn = i.msisdn LEFT JOIN suser u ON u.msisdn = i.msisdn)"""

INACTIVE_ENRICHED_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"


def export_layout(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Columns of the exported lists, in file order (the total volume renamed ``total_traffic_gb``)."""
    renamed = df.withColumnRenamed("total_ps_traffic_gb", "total_traffic_gb")
    return renamed.select(*EXPORT_LAYOUT, *extra)


def is_urban(col: str = "layer3name") -> F.Column:
    """Substring match, case-sensitive: 'SUBURBAN' and 'NON_URBAN' match too; null never does."""
    return F.col(col).contains(URBAN)


def urban_split(enriched: DataFrame, user_type: str = "POSTPAID") -> DataFrame:
    """Rows of one plan by urban and non-urban main site (a null layer counts as non-urban)."""
    flag = F.when(is_urban(), F.lit("URBAN")).otherwise(F.lit("NON_URBAN"))
    return (
        enriched.where(F.col("user_type") == user_type)
        .groupBy(flag.alias("layer3name_urban_flag"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


URBAN_SPLIT_SQL = f"""WITH {ENRICHED_CTE}
SELECT CASE WHEN layer3name LIKE '%URBAN%' THEN 'URBAN' ELSE 'NON_URBAN' END AS layer3name_urban_flag,
       count(*) AS row_count
FROM enriched WHERE user_type = 'POSTPAID' GROUP BY 1"""


def postpaid_campaign(enriched: DataFrame) -> DataFrame:
    """Postpaid inactive owners on an urban main site, no volume floor, in export layout."""
    return export_layout(enriched.where((F.col("user_type") == "POSTPAID") & is_urban()))


EXPORT_SELECT = """SELECT msisdn, last_tac, ter_brand_name, ter_modename, ter_type_name_en, diff_tac_count,
       total_ps_traffic_gb AS total_traffic_gb, days_w_traff_over_1mb, site_name, departamento,
       traffic_main_site_mb, switch_status, ter_model_name"""

POSTPAID_CAMPAIGN_SQL = f"""WITH {ENRICHED_CTE}
{EXPORT_SELECT}
FROM enriched WHERE user_type = 'POSTPAID' AND layer3name LIKE '%URBAN%'"""


def prepaid_heavy(enriched: DataFrame, min_gb: float = HEAVY_PREPAID_GB) -> DataFrame:
    """Prepaid inactive owners with at least ``min_gb`` of legacy traffic, export layout plus layer."""
    heavy = enriched.where((F.col("user_type") == "PREPAID") & (F.col("total_ps_traffic_gb") >= min_gb))
    return export_layout(heavy, ("layer3name",))


PREPAID_HEAVY_SQL = f"""WITH {ENRICHED_CTE}
{EXPORT_SELECT}, layer3name
FROM enriched WHERE user_type = 'PREPAID' AND total_ps_traffic_gb >= 15"""


def prepaid_campaign(heavy: DataFrame) -> DataFrame:
    """The urban part of the heavy prepaid list, in export layout."""
    return heavy.where(is_urban()).select(*EXPORT_LAYOUT)


PREPAID_CAMPAIGN_SQL = f"""WITH {ENRICHED_CTE}
{EXPORT_SELECT}
FROM enriched WHERE user_type = 'PREPAID' AND total_ps_traffic_gb >= 15 AND layer3name LIKE '%URBAN%'"""


def campaign_switch_mix(postpaid: DataFrame, prepaid: DataFrame) -> DataFrame:
    """Rows of each list per switch status, the unknown (null) status a group of its own."""
    both = postpaid.select(F.lit("postpaid").alias("list_name"), "switch_status").unionByName(
        prepaid.select(F.lit("prepaid").alias("list_name"), "switch_status")
    )
    return both.groupBy("list_name", "switch_status").agg(F.count(F.lit(1)).alias("user_count"))


CAMPAIGN_SWITCH_MIX_SQL = f"""WITH {ENRICHED_CTE},
lists AS (
  SELECT 'postpaid' AS list_name, switch_status FROM enriched
  WHERE user_type = 'POSTPAID' AND layer3name LIKE '%URBAN%'
  UNION ALL
  SELECT 'prepaid', switch_status FROM enriched
  WHERE user_type = 'PREPAID' AND total_ps_traffic_gb >= 15 AND layer3name LIKE '%URBAN%')
SELECT list_name, switch_status, count(*) AS user_count FROM lists GROUP BY list_name, switch_status"""


def opportunity_report(enriched: DataFrame, locations: DataFrame) -> DataFrame:
    """Inactive 5G handset owners per plan, department and likely cause: ``user_type, departamento, cause, owners,
    urban_owners, total_traffic_gb``.

    The cause is the 5G switch ('switch off', or 'switch unknown' without signalling), a main site without a 5G cell ('no 5G
    site'), or neither ('not used'). Every inactive owner counts once, also without a main site."""
    sites_5g = locations.where(F.col("access_type") == "5G").select(F.col("bscrnc_name").alias("_site")).distinct()
    cause = (
        F.when(F.col("switch_status").isNull(), "switch unknown").when(F.col("switch_status") == 0, "switch off")
        .when(F.col("_site").isNotNull(), "not used").otherwise("no 5G site")
    )
    return (
        enriched.join(sites_5g, F.col("site_name") == F.col("_site"), "left")
        .groupBy("user_type", "departamento", cause.alias("cause"))
        .agg(
            F.count(F.lit(1)).alias("owners"), F.count_if(is_urban()).alias("urban_owners"),
            F.sum("total_ps_traffic_gb").alias("total_traffic_gb"),
        )
    )


OPPORTUNITY_REPORT_SQL = f"""WITH {ENRICHED_CTE}
SELECT user_type, departamento,
       CASE WHEN switch_status IS NULL THEN 'switch unknown' WHEN switch_status = 0 THEN 'switch off'
            WHEN site_name IN (SELECT bscrnc_name FROM locations WHERE access_type = '5G' AND bscrnc_name IS NOT NULL) THEN 'not used'
            ELSE 'no 5G site' END AS cause,
       count(*) AS owners, count(*) FILTER (WHERE layer3name LIKE '%URBAN%') AS urban_owners,
       sum(total_ps_traffic_gb) AS total_traffic_gb
FROM enriched GROUP BY ALL"""
