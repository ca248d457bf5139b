"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunscore.plans.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every vertex but the
    smallest of each component, from edges ``a``, ``b``.

    Alternates two steps until nothing changes: every vertex links its larger
    neighbours, then its smaller ones, to the smallest it knows. Edges turn into
    stars in a number of rounds that grows with the logarithm of the graph.
    """
    links = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component")).distinct()
    )
    state = None
    while True:
        both = links.unionAll(links.select(F.col("component").alias("id"), F.col("id").alias("component")))
        least = both.groupBy("id").agg(F.least(F.min("component"), F.first("id")).alias("least"))
        larger = both.where("component > id").join(least, "id").select(F.col("component").alias("id"), F.col("least").alias("component")).distinct()
        lowest = larger.groupBy("id").agg(F.min("component").alias("least"))
        smaller = larger.join(lowest, "id").where("component > least").select(F.col("component").alias("id"), F.col("least").alias("component"))
        links = materialize(smaller.unionAll(lowest.select("id", F.col("least").alias("component"))).distinct())
        now = tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "component"))).first())
        if now == state:
            return links
        state = now
