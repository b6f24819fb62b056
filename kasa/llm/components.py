"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from kasa.llm.tables import save


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every end of a link (a, b); the component is its
    smallest id.

    Every node points to the smallest id it knows.  In each pass it takes the
    smallest pointer among its own, those of its neighbours and that of the node
    it points to, so the number of passes grows with the logarithm of the
    longest path.  ``links`` must be a stored table.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct()
    both = save(both.select(F.col("a").alias("id"), F.col("b").alias("other")), "links")
    labels = save(both.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("component")), "labels")
    while True:
        names = labels.select(F.col("id").alias("other"), F.col("component").alias("_seen"))
        heard = both.join(names, "other").groupBy("id").agg(F.min("_seen").alias("_seen"))
        further = labels.select(F.col("id").alias("component"), F.col("component").alias("_next"))
        moved = save(labels.join(heard, "id").join(further, "component").select(
            "id", F.col("component").alias("_old"), F.least("component", "_seen", "_next").alias("component")), "labels")
        labels = moved.drop("_old")
        if moved.where("component != _old").isEmpty():
            return labels
