"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Maps each node of ``links`` (a, b: long) to ``root``, the smallest node it can reach.

    Nodes are hung in turn below the smallest neighbour of their larger and of their
    smaller neighbours until every link leads to a root. Minima are combined before each
    shuffle, so a node with very many links is no burden. Roots themselves are left out.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    links, before = written(links, "links"), None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = larger.distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("root"))
        moved = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).filter("a != b")
        links = written(moved.unionAll(lowest.select("a", F.col("root").alias("b"))).distinct(), "links")
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
