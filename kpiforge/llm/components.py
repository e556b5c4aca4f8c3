"""Connected components of an undirected graph whose links are rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.common import staged


def connected_components(links: DataFrame, stage: Callable[[DataFrame, str], DataFrame] = staged) -> DataFrame:
    """For links ``a, b``, each linked id with the smallest id it can reach, as ``id, component``.

    Every round gives each id the smallest component among its neighbours' and then that component's own
    component, so far-off ids approach in doubling steps. Each round starts from a table written by ``stage``.
    """
    both = links.select(F.col("a").alias("id"), F.col("b").alias("other")).union(links.select("b", "a")).distinct()
    both = stage(both, "components-links")
    found = stage(
        both.groupBy("id").agg(F.least("id", F.min("other")).alias("component")), "components"
    )
    while True:
        near = (
            both.join(found.withColumnRenamed("id", "other"), "other")
            .groupBy("id").agg(F.min("component").alias("near"))
        )
        step = found.join(near, "id").select("id", F.col("component").alias("was"), F.least("component", "near").alias("to"))
        ahead = found.select(F.col("id").alias("to"), F.col("component").alias("ahead"))
        new = stage(step.join(ahead, "to").select("id", "was", F.least("to", "ahead").alias("component")), "components")
        found = new.select("id", "component")
        if new.where(F.col("was") != F.col("component")).isEmpty():
            return found
