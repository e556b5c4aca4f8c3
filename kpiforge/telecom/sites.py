"""Main site per subscriber: the radio node carrying most of their 4G traffic, with its location.

The eight application usage sources arrive as one table with an ``app`` column. They are summed in a
single aggregation (partial sums per task, one final sum per key), rather than one aggregation per
source followed by a second over their union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.functions import bytes_to_mib, zero_filled_bytes
from kpiforge.operators.relational import min_struct_nulls_last
from kpiforge.telecom.config import RAT_LTE

LOCATION_COLUMNS = ["xpos", "ypos", "layer2name", "layer3name"]


def site_traffic(app_usage: DataFrame, rat: int = RAT_LTE) -> DataFrame:
    """Zero-filled MB per ``msisdn, ran_ne_id`` over all applications on radio ``rat``; null keys dropped."""
    return (
        app_usage.where((F.col("rat") == rat) & F.col("msisdn").isNotNull() & F.col("ran_ne_id").isNotNull())
        .groupBy("msisdn", "ran_ne_id")
        .agg(bytes_to_mib(F.sum(zero_filled_bytes())).alias("ran_total_mb"))
    )


SITE_TRAFFIC_CTE = """straffic AS (
  SELECT msisdn, ran_ne_id, sum(coalesce(l4_ul_throughput, 0) + coalesce(l4_dw_throughput, 0)) / 1048576.0
         AS ran_total_mb
  FROM app_usage WHERE rat = 6 AND msisdn IS NOT NULL AND ran_ne_id IS NOT NULL
  GROUP BY msisdn, ran_ne_id)"""

SITE_TRAFFIC_SQL = f"WITH {SITE_TRAFFIC_CTE} SELECT * FROM straffic"


def site_locations(nodes: DataFrame, locations: DataFrame, access_type: str = "4G") -> DataFrame:
    """Main-address nodes with the cells of ``access_type`` whose site name equals theirs byte for byte;
    a node without such a cell keeps one row with null location. Distinct rows."""
    main = nodes.where(F.col("ne_ip_type") == 1).select("ran_ne_id", "ne_name", "ne_ip")
    cells = locations.where(F.col("access_type") == access_type).select(
        F.col("bscrnc_name").alias("_site"), *LOCATION_COLUMNS
    )
    return (
        main.join(cells, main["ne_name"] == cells["_site"], "left")
        .select("ran_ne_id", "ne_name", "ne_ip", *LOCATION_COLUMNS)
        .distinct()
    )


SITE_LOCATIONS_CTE = """slocs AS (
  SELECT DISTINCT n.ran_ne_id, n.ne_name, n.ne_ip, l.xpos, l.ypos, l.layer2name, l.layer3name
  FROM nodes n LEFT JOIN (SELECT * FROM locations WHERE access_type = '4G') l ON l.bscrnc_name = n.ne_name
  WHERE n.ne_ip_type = 1)"""

SITE_LOCATIONS_SQL = f"WITH {SITE_LOCATIONS_CTE} SELECT * FROM slocs"


def node_location(site_locs: DataFrame) -> DataFrame:
    """One location per node: first by ``ne_ip, xpos, ypos, layer2name, layer3name`` ascending, nulls last."""
    ordered = ["ne_ip", *LOCATION_COLUMNS, "ne_name"]
    best = site_locs.groupBy("ran_ne_id").agg(F.min(min_struct_nulls_last(*ordered)).alias("_b"))
    return best.select("ran_ne_id", *[F.col(f"_b.{c}").alias(c) for c in ["ne_name", *LOCATION_COLUMNS]])


def main_site(site_traffic_df: DataFrame, site_locs: DataFrame) -> DataFrame:
    """Per number, the node with the most MB (lowest node id on a tie) and that node's location.

    Both steps are hash aggregations of ``max``/``min`` over structs, combined map-side, so a heavy
    subscriber or a node with many cells is reduced before any shuffle.
    """
    best = site_traffic_df.groupBy("msisdn").agg(
        F.max(F.struct(F.col("ran_total_mb"), (-F.col("ran_ne_id")).alias("_neg_id"))).alias("_b")
    ).select(
        "msisdn", (-F.col("_b._neg_id")).alias("ran_ne_id"), F.col("_b.ran_total_mb").alias("max_ran_total_mb")
    )
    return best.join(node_location(site_locs), "ran_ne_id", "left").select(
        "msisdn", "ran_ne_id", "ne_name", *LOCATION_COLUMNS, "max_ran_total_mb"
    )


MAIN_SITE_CTE = f"""{SITE_TRAFFIC_CTE},
{SITE_LOCATIONS_CTE},
best AS (
  SELECT * FROM (SELECT msisdn, ran_ne_id, ran_total_mb,
                        row_number() OVER (PARTITION BY msisdn ORDER BY ran_total_mb DESC, ran_ne_id ASC) AS rn
                 FROM straffic) x WHERE rn = 1),
nloc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ran_ne_id ORDER BY ne_ip ASC NULLS LAST,
                        xpos ASC NULLS LAST, ypos ASC NULLS LAST, layer2name ASC NULLS LAST,
                        layer3name ASC NULLS LAST, ne_name ASC NULLS LAST) AS rn
                 FROM slocs) x WHERE rn = 1),
mainsite AS (
  SELECT b.msisdn, b.ran_ne_id, l.ne_name, l.xpos, l.ypos, l.layer2name, l.layer3name,
         b.ran_total_mb AS max_ran_total_mb
  FROM best b LEFT JOIN nloc l ON l.ran_ne_id = b.ran_ne_id)"""

MAIN_SITE_SQL = f"WITH {MAIN_SITE_CTE} SELECT * FROM mainsite"
