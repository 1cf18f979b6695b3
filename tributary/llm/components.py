"""Connected components of a link table, by passing the smallest label along links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); a component is its smallest node.

    Each round takes the smallest label among a node's neighbours and then follows that label's
    own label, so chains shorten quickly. Labels only fall, and the rounds end when none does.
    """
    both = stored(links.select("a", "b").unionAll(links.select("b", "a")).distinct(), "component-links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "component-labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.least("component", "near").alias("label"), F.col("component").alias("old"))
        root = labels.select(F.col("node").alias("label"), F.col("component").alias("root"))
        after = stored(
            lower.join(root, "label").select("node", F.least("label", "root").alias("component"), (F.least("label", "root") < F.col("old")).alias("fell")),
            "component-labels",
        )
        labels = after.select("node", "component")
        if not after.where("fell").limit(1).count():
            return labels
