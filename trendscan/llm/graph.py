"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendscan.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge, as (node, component),
    where ``component`` is the component's smallest node. ``edges`` has two
    long columns in either direction; loops and repeats do no harm.

    Each round points a node's larger neighbours, then its smaller ones, at
    the smallest node it can see (alternating large and small stars), so even
    long chains end in a few rounds. Minima combine before their shuffle, and
    each round is checkpointed, so a lost executor costs one round at most."""
    one, other = edges.columns
    links = edges.where(F.col(one) != F.col(other)).select(F.greatest(one, other).alias("node"), F.least(one, other).alias("to"))
    links, state = _kept(links.distinct())
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).unionByName(least.select("node", F.col("least").alias("to")))
        links, now = _kept(small.where("node != to").distinct())
        if now == state:
            roots = links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
            return links.select("node", F.col("to").alias("component")).unionByName(roots)
        state = now


def _kept(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links, written to the checkpoint folder, and a digest of them."""
    links = materialize(links)
    return links, tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(20,0)"))).first())
