"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


def nearest_least(edges: DataFrame) -> DataFrame:
    """Add ``least``, the smallest neighbour of ``a`` or ``a`` itself, to every edge (a, b)."""
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return edges.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (a, b), as (key, component).

    A component is named by its smallest node, which itself is not in the result. Every pass
    hangs the neighbours of a node under the smallest of them, first the larger neighbours and
    then the smaller ones, until all nodes hang under the root of a star. The number of passes
    grows with the logarithm of the longest chain. Null ends and loops are passed over.
    """
    checkpoint_dir(links.sparkSession)
    edges = (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == before or not found[0]:
            return edges.select(F.col("a").alias("key"), F.col("b").alias("component"))
        before = found
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = nearest_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = nearest_least(larger)
        edges = (smaller.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                  F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
                 .select("e.*").where("a != b").distinct().checkpoint())
