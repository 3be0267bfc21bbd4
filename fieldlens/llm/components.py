"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.operators.relational import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every end of ``links`` (a, b); a component is its smallest id.

    Each round a node takes the smallest label among its neighbours, then its label's
    label, which halves the remaining distance. Minima are combined before the shuffle, so
    a node with very many links costs one row for each task.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = materialize(both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("id"), F.least("a", "low").alias("component")))
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        nearer = labels.join(near, labels["id"] == near["a"]).select("id", F.least("component", "near").alias("label"), F.col("component").alias("old"))
        ahead = nearer.select(F.col("id").alias("at"), F.col("label").alias("further"))
        jumped = materialize(nearer.join(ahead, nearer["label"] == ahead["at"]).select("id", F.least("label", "further").alias("component"), "old"))
        labels = jumped.select("id", "component")
        if jumped.where(F.col("component") != F.col("old")).isEmpty():
            return labels
