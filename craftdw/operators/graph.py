"""Connected components by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from craftdw.session import stored


def components(links: DataFrame) -> DataFrame:
    """Label every vertex of the links (a, b) with its component's smallest vertex.

    Vertices must be hashes: each round points every vertex at its smallest
    neighbour and replaces vertices by what they point at, and in random order
    that removes a constant share of them, whatever the shape of the graph.
    Returns (vertex, component), one row per vertex that has a link; an empty
    input gives an empty result.  Each round is written to the shared work folder.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "components")
    labels = links.select(F.explode(F.array("a", "b")).alias("vertex")).distinct()
    labels = labels.withColumn("component", F.col("vertex"))
    while not links.isEmpty():
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = ends.groupBy(F.col("a").alias("child")).agg(F.min("b").alias("parent"))
        parent = stored(parent.select("child", F.least("child", "parent").alias("parent")), "components")
        labels = labels.join(parent, F.col("component") == F.col("child"), "left")
        labels = stored(labels.select("vertex", F.coalesce("parent", "component").alias("component")), "components")
        links = (
            links.join(parent, F.col("a") == F.col("child"))
            .select(F.col("parent").alias("a"), "b")
            .join(parent, F.col("b") == F.col("child"))
            .select("a", F.col("parent").alias("b"))
            .where("a <> b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
        links = stored(links, "components")
    return labels
