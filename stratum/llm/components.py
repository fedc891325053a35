"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.saved import saved


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node with a link to another one.

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest neighbour, until every
    component is a star around its smallest node: a number of rounds that grows with the logarithm of its size.  Only
    minima are gathered by node, so a hub's links stay spread over tasks.  Links with a null end and links of a
    node to itself are ignored.
    """
    pairs = links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other")).where(
        F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
    stars = saved(pairs.distinct(), "links")
    before, now = None, _state(stars)
    while now != before:
        both = stars.select(F.inline(F.array(
            F.struct("node", "other"), F.struct(F.col("other").alias("node"), F.col("node").alias("other")))))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = both.join(least, "node").where("other > node").select(
            F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct()
        least = larger.groupBy("node").agg(F.min("other").alias("least"))
        smaller = larger.join(least, "node").select(F.inline(F.array(
            F.struct("node", F.col("least").alias("other")), F.struct(F.col("other").alias("node"), F.col("least").alias("other")))))
        stars = saved(smaller.where("node != other").distinct(), "links")
        before, now = now, _state(stars)
    return stars.select("node", F.col("other").alias("component"))
