"""One-row executive summary of the rollout: each card is a one-row aggregate, and the cards are
put side by side by attaching one single-row aggregate to another."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.operators.relational import attach_scalars
from kpiforge.rollout import attendance, milestones


def executive_summary(ms: DataFrame, clock: DataFrame, teams: DataFrame, as_of: date) -> DataFrame:
    """Progress and its change over the week before ``as_of``, pending and planned Swap milestones as of that
    day, technicians (distinct names), companies, punctuality and mean teams deployed."""
    progress = milestones.progress_with_weekly_change(ms, as_of)
    swaps = ms.where(F.col("stage") == "Swap").agg(
        (F.count(F.lit(1)) - F.count_if(F.col("actual_date") <= F.lit(as_of))).alias("pending_swaps"),
        F.count(F.lit(1)).alias("planned_swaps"),
    )
    people = clock.agg(
        F.count_distinct("name").alias("technicians"), F.count_distinct("company").alias("companies")
    )
    late = attendance.late_arrivals(attendance.daily(clock))
    punctuality = late.agg(
        F.try_divide(F.count_if(~F.col("is_late")).cast("double"), F.count("is_late").cast("double")).alias(
            "punctuality_rate"
        )
    )
    cards = progress
    for card in (swaps, people, punctuality, attendance.avg_teams(teams)):
        cards = attach_scalars(cards, card)
    return cards
