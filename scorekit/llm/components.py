"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.llm.tables import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``: the smallest id it can reach.

    Each step takes the smallest label among the neighbours and then the label of that
    label, so distances halve. Labels stay in tables on shared storage; only the number
    of changes comes to the driver. Rows with a null end are ignored.
    """
    # Written first: a search may find other links of the same component when it runs again, and
    # both directions must come from the same ones.
    links = materialise(links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").select("a", "b"), "links")
    both = materialise(links.unionByName(links.selectExpr("b AS a", "a AS b")).distinct(), "both_ways")
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b")).selectExpr("id", "least(id, b) AS component")
    while True:
        near = (both.join(labels.selectExpr("id AS b", "component AS near"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("near").alias("near")))
        lower = labels.join(near, "id").selectExpr("id", "component AS before", "least(component, near) AS component")
        lower = materialise(lower, "labels")
        roots = lower.selectExpr("id AS component", "component AS root")
        labels = materialise(
            lower.join(roots, "component").selectExpr("id", "before", "least(component, root) AS component"), "labels")
        if not labels.where("component <> before").limit(1).count():
            return labels.select("id", "component")
