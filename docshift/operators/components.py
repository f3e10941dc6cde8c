"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.sources.sinks import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); a component is
    named by its smallest node.

    Each pass links all neighbours of a node to the smallest of them, first from
    the side of the larger, then of the smaller neighbours. Chains shrink by half
    or more per pass and every component ends as a star. Minima are combined
    before the shuffle, so a node with very many links is no burden. Each pass is
    written to the shared folder, which keeps the lineage short.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
        up = (both.join(least, F.col("a") == F.col("node")).filter("b > a")
              .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        least = up.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
        down = up.join(least, F.col("a") == F.col("node")).select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        edges = materialize(down.distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
