"""Connected components of a link table, by contracting every component to a star around its smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowscore.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Tie the larger neighbours of every id to the smallest of its neighbours and itself."""
    both = links.union(links.select("low", "high")).toDF("id", "other")
    least = both.groupBy("id").agg(F.min("other").alias("least")).select(F.col("id"), F.least("id", "least").alias("least"))
    return both.where("other > id").join(least, "id").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie every id and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.toDF("high", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable id of every linked id: columns ``id`` and ``component``.

    ``links`` holds pairs (high, low) with high > low; ids without a link are
    absent.  Rounds repeat until the links stay the same, which takes a number
    of rounds that grows with the logarithm of the longest chain.
    """
    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())

    links = stored(links.select("high", "low").distinct(), "links")
    before = state(links)
    while before[0]:
        links = stored(_small_star(_large_star(links)), "links")
        now = state(links)
        if now == before:
            break
        before = now
    return links.select(F.col("high").alias("id"), F.col("low").alias("component"))
