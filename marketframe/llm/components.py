"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.corpus import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (columns a and b), as node and component.

    Every node starts with itself as its label. In each round it takes the least
    of its own label, its neighbours' labels and the label of its label, which
    halves the distances that are left; it ends when no label changes. Each round
    is written out, so a lost executor repeats one round at most.
    """
    links = stage(edges.select("a", "b").union(edges.select("b", "a")), "links")
    labels = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
    labels = stage(labels.select("node", F.least("node", "label").alias("label"), F.lit(True).alias("changed")), "labels")
    while not labels.filter("changed").isEmpty():
        known = labels.select(F.col("node").alias("of"), F.col("label").alias("label_of"))
        own = labels.select("node", "label", F.col("label").alias("before"))
        heard = links.join(known, links["b"] == known["of"]).select(F.col("a").alias("node"), "label_of")
        jumped = labels.join(known, labels["label"] == known["of"]).select("node", "label_of")
        offers = heard.union(jumped).select("node", F.col("label_of").alias("label"), F.lit(None).alias("before"))
        best = own.union(offers).groupBy("node").agg(F.min("label").alias("label"), F.max("before").alias("before"))
        labels = stage(best.select("node", "label", (F.col("label") < F.col("before")).alias("changed")), "labels")
    return labels.select("node", F.col("label").alias("component"))
