"""Connected components of a link table, without bringing links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: columns ``node`` and ``component``.

    ``links`` has the long columns ``a`` and ``b``; direction, repeats and self-links do not
    matter.  Each pass takes the smallest label among a node's neighbours and then follows
    that label once more, so long chains shrink by more than half; every pass is written to the
    checkpoint folder.  An empty table gives an empty result.
    """
    both = links.where("a <> b").select("a", "b")
    both = materialize(both.union(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                         .select("node", F.least("node", "b").alias("component")), "labels")
    while True:
        seen = both.join(labels.select(F.col("node").alias("b"), "component"), "b")
        near = (seen.select(F.col("a").alias("node"), "component").union(labels)
                .groupBy("node").agg(F.min("component").alias("near")))
        jump = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        step = near.join(jump, "near").join(labels, "node")
        step = materialize(step.select("node", F.least("near", "far").alias("component"),
                                       (F.least("near", "far") < F.col("component")).alias("moved")), "labels")
        labels = step.select("node", "component")
        if step.where("moved").isEmpty():
            return labels
