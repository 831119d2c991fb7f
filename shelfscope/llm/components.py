"""Connected components of a graph of links, worked out by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.storage import stored


def components(links: DataFrame, folder: str) -> DataFrame:
    """Smallest reachable id (`component`) of every `node` in links (a, b); no links give no rows.

    Every node takes the smallest label among its neighbours, then the label of that label, until
    nothing changes. Each round is written, so that a lost executor repeats one round at most.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both = stored(both, folder, "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), folder, "labels-0")
    turn = 0
    while True:
        turn += 1
        offered = both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("offer"))
        lower = labels.join(offered, "node").select("node", F.least("component", "offer").alias("via"), F.col("component").alias("old"))
        target = labels.select(F.col("node").alias("via"), "component")
        jumped = lower.join(target, "via").select("node", F.least("via", "component").alias("component"), "old")
        jumped = stored(jumped, folder, f"labels-{turn}")
        labels = jumped.select("node", "component")
        if jumped.where("component < old").isEmpty():
            return labels
