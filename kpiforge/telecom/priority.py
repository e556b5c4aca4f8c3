"""Scores that rank 5G handset owners by how likely they are to use 5G, so that a campaign reaches the most promising inactive
owners first."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.telecom.traffic import owners_only, users_5g

#: What the score is learned from. Texts count by value; a missing value counts as a value of its own.
AMOUNTS = ["legacy_gb", "legacy_days", "handsets", "main_site_mb"]
CHOICES = [
    "user_type", "switch", "ter_brand_name", "ter_model_name", "ter_type_name_en", "departamento", "layer3name", "has_legacy",
]
#: Texts are hashed to so many features, which bounds the model however many handsets and sites there are.
FEATURES = 4096


def owner_features(
    segments: DataFrame, traffic5g: DataFrame, summary: DataFrame, main_site: DataFrame, switch_by_user: DataFrame
) -> DataFrame:
    """One row per 5G handset owner: ``user_type, msisdn, active`` and what is known about them apart from their 5G traffic.

    ``active`` says whether they used 5G. All other columns come from older radios, the plan, the handset seen there, the
    main site by 4G traffic and the signalling, so that the outcome doesn't give itself away. Amounts are on a log scale."""
    amount = lambda column: F.log1p(F.coalesce(F.col(column).cast("double"), F.lit(0.0)))
    return (
        owners_only(segments)
        .join(users_5g(traffic5g).withColumn("active", F.lit(True)), "msisdn", "left")
        .join(summary, "msisdn", "left")
        .join(main_site.select("msisdn", "layer2name", "layer3name", "max_ran_total_mb"), "msisdn", "left")
        .join(switch_by_user, "msisdn", "left")
        .select(
            "user_type", "msisdn", F.coalesce("active", F.lit(False)).alias("active"),
            amount("total_ps_traffic_gb").alias("legacy_gb"), amount("days_w_traff_over_1mb").alias("legacy_days"),
            amount("diff_tac_count").alias("handsets"), amount("max_ran_total_mb").alias("main_site_mb"),
            F.col("last_tac").isNotNull().cast("string").alias("has_legacy"),
            *[F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(name) for c, name in [
                ("switch_status", "switch"), ("ter_brand_name", "ter_brand_name"), ("ter_model_name", "ter_model_name"),
                ("ter_type_name_en", "ter_type_name_en"), ("layer2name", "departamento"), ("layer3name", "layer3name"),
            ]],
        )
    )


def priority_scores(features: DataFrame) -> DataFrame:
    """``user_type, msisdn, active, score``: the learned likelihood, from 0 to 1, that an owner like this one uses 5G.

    A logistic regression is fitted on all owners. ``features`` is read several times, so it should be a stored table. If all
    owners are active, or none, every score is 1 or 0; without owners there are no rows."""
    outcomes = [row["active"] for row in features.select("active").distinct().collect()]
    if len(outcomes) < 2:
        return features.select("user_type", "msisdn", "active", F.col("active").cast("double").alias("score"))
    hasher = FeatureHasher(inputCols=[*AMOUNTS, *CHOICES], outputCol="features", numFeatures=FEATURES)
    rows = hasher.transform(features.withColumn("label", F.col("active").cast("double")))
    model = LogisticRegression(regParam=0.1, maxIter=50, tol=1e-9).fit(rows.select("features", "label"))
    return model.transform(rows).select("user_type", "msisdn", "active", vector_to_array("probability")[1].alias("score"))
