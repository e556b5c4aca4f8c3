"""Volume bands and sketches for very large subscriber bases.

* ``traffic_bands``: exact continuous percentiles of prepaid legacy volume, then a band per subscriber.
* ``traffic_percentiles_approx``: the same percentiles from Spark's mergeable quantile sketch.
* ``daily_5g_users_approx``: distinct 5G users per day from an HLL sketch, which is exact while a
  day is small and within about 1% (relative standard error) beyond.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.operators.quantiles import exact_percentiles
from kpiforge.operators.relational import attach_scalars
from kpiforge.telecom.traffic import NON_5G_CTE, TRAFFIC_5G_SQL

BAND_PERCENTILES = (0.85, 0.90, 0.95)


def prepaid_volumes(non_5g: DataFrame) -> DataFrame:
    return non_5g.where(
        (F.col("user_type") == "PREPAID") & F.col("total_ps_traffic_gb").isNotNull()
    ).select("msisdn", "total_ps_traffic_gb")


def traffic_bands(non_5g: DataFrame, ps: Sequence[float] = BAND_PERCENTILES) -> DataFrame:
    """Each prepaid non-5G subscriber's band: 'P95+', 'P90-P95', 'P85-P90' or 'BELOW_P85'; bands
    include their lower bound. The one-row percentile result is broadcast to the subscribers."""
    volumes = prepaid_volumes(non_5g)
    cuts = exact_percentiles(volumes, "total_ps_traffic_gb", ps, tie_breaker="msisdn", names=["_p85", "_p90", "_p95"])
    total = F.col("total_ps_traffic_gb")
    band = (
        F.when(total >= F.col("_p95"), "P95+")
        .when(total >= F.col("_p90"), "P90-P95")
        .when(total >= F.col("_p85"), "P85-P90")
        .otherwise("BELOW_P85")
    )
    return attach_scalars(volumes, cuts).select("msisdn", "total_ps_traffic_gb", band.alias("band"))


TRAFFIC_BANDS_SQL = f"""WITH {NON_5G_CTE},
v AS (SELECT msisdn, total_ps_traffic_gb FROM non5g
      WHERE user_type = 'PREPAID' AND total_ps_traffic_gb IS NOT NULL),
q AS (SELECT quantile_cont(total_ps_traffic_gb, 0.85) AS p85, quantile_cont(total_ps_traffic_gb, 0.90) AS p90,
             quantile_cont(total_ps_traffic_gb, 0.95) AS p95 FROM v)
SELECT v.msisdn, v.total_ps_traffic_gb,
       CASE WHEN v.total_ps_traffic_gb >= q.p95 THEN 'P95+' WHEN v.total_ps_traffic_gb >= q.p90 THEN 'P90-P95'
            WHEN v.total_ps_traffic_gb >= q.p85 THEN 'P85-P90' ELSE 'BELOW_P85' END AS band
FROM v, q"""


def traffic_percentiles_approx(
    non_5g: DataFrame, ps: Sequence[float] = BAND_PERCENTILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles (each an input value whose rank is within ``n / accuracy`` of the exact
    rank), from a sketch merged across tasks; null with no input."""
    approx = prepaid_volumes(non_5g).agg(
        F.percentile_approx("total_ps_traffic_gb", list(ps), accuracy).alias("_q")
    )
    names = [f"p{int(round(p * 100))}" for p in ps]
    return approx.select(*[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def daily_5g_users_approx(traffic5g: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct numbers with 5G traffic per day, from a mergeable HLL sketch per day."""
    return traffic5g.where(F.col("msisdn").isNotNull()).groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("msisdn", lg_config_k)).alias("users_approx")
    )


DAILY_5G_USERS_EXACT_SQL = f"""SELECT day, count(DISTINCT msisdn) AS users_approx
FROM ({TRAFFIC_5G_SQL}) t GROUP BY day"""


def daily_5g_users(traffic5g: DataFrame) -> DataFrame:
    """Exact distinct numbers with 5G traffic per day.

    Spark plans the distinct count as two aggregations, first by (day, number) and then by day,
    both combined map-side, so a busy day is counted across many tasks rather than in one.
    """
    return traffic5g.groupBy("day").agg(F.count_distinct("msisdn").alias("users"))


DAILY_5G_USERS_SQL = f"""SELECT day, count(DISTINCT msisdn) AS users
FROM ({TRAFFIC_5G_SQL}) t GROUP BY day"""
