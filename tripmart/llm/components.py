"""Connected components of a link table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of each id in ``links`` (``a``, ``b``).

    Alternates two rounds until nothing changes: every id points its larger
    neighbours at its smallest neighbour, then its smaller ones and itself.
    The number of rounds grows with the logarithm of the largest component.
    Each state is checkpointed, so lost executors cost one round.
    """
    state = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = state.union(state.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low)
        state = small.where("a <> b").distinct().checkpoint()
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    members = state.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.union(members.select("component", "component")).distinct()
