"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked ``node`` with its ``component``, the smallest node that links reach.

    ``links`` has two integer columns.  Every round gives each node the smallest label among its
    neighbours and then the label of that label, so a chain shortens by more than half a round.
    Every round is written to the shared folder; only a count returns to the driver.
    """
    a, b = links.columns
    pairs = links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a <> b")
    edges = stored(pairs.union(pairs.select("b", "a")).distinct(), "links")
    labels = edges.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("node"), F.least("a", "least").alias("component"))
    labels = stored(labels, "labels")
    while True:
        near = (edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("least")))
        moved = (labels.join(near, F.col("node") == F.col("a"))
                 .select("node", F.col("component").alias("was"), F.least("component", "least").alias("component")))
        # hook: a label's own node takes the smallest label seen through it
        hooks = moved.groupBy(F.col("was").alias("root")).agg(F.min("component").alias("lower"))
        moved = (moved.join(hooks, F.col("was") == F.col("root"))
                 .select("node", "was", F.least("component", "lower").alias("component")))
        jump = moved.select(F.col("node").alias("via"), F.col("component").alias("next"))
        moved = stored(moved.join(jump, F.col("component") == F.col("via"), "left")
                       .select("node", "was", F.coalesce(F.least("component", "next"), "component").alias("component")),
                       "labels")
        changed = moved.filter("component <> was").limit(1).count()
        labels = moved.select("node", "component")
        if not changed:
            return labels
