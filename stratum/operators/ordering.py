"""Successor of each row within its key, safe for very large keys.

A plain ``lead`` over ``Window.partitionBy(key)`` sends every row of a key to
one task; one key holding a third of the data would then sit in one task.  Here
rows are windowed per (key, bucket) instead, where the bucket is a coarse
ordering value (a sequence range or a time slot).  Only the last row of each
bucket then looks further, at the first row of the key's next non-empty bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_successor(df: DataFrame, keys: list[str], order: Column, bucket: Column,
                   out: str = "next_order") -> DataFrame:
    """Add ``out``: the next greater ``order`` value of the same key, NULL for the last.

    ``order`` must be distinct within a key, and ``bucket`` must be a
    non-decreasing function of ``order``.
    """
    within = Window.partitionBy(*keys, "_bkt").orderBy("_ord")
    paired = (df.withColumn("_ord", order).withColumn("_bkt", bucket)
              .withColumns({out: F.lead("_ord").over(within), "_first": F.min("_ord").over(within)}))
    # Both parts need the same columns, so Spark computes and shuffles the input once for the two of them.
    inside = paired.filter(F.col(out).isNotNull())
    across = Window.partitionBy(*keys).orderBy("_bkt")
    last = paired.filter(F.col(out).isNull()).withColumn(out, F.lead("_first").over(across))
    return inside.unionByName(last).drop("_ord", "_bkt", "_first")


def max_before(df: DataFrame, keys: list[str], order: str, value: str, bucket: Column,
               out: str = "max_before") -> DataFrame:
    """Per key and distinct ``order`` value: the greatest ``value`` over rows with a smaller order.

    Computed per (key, bucket) with a running window, plus the greatest value
    of the key's earlier buckets from a small window over one row per
    (key, bucket), so a key with very many rows is spread over many tasks.
    Returns keys, ``order`` and ``out`` (NULL when no earlier row exists).
    """
    points = (df.groupBy(*keys, order).agg(F.max(value).alias("_v"))
              .withColumn("_bkt", bucket))
    within = (Window.partitionBy(*keys, "_bkt").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, -1))
    points = points.withColumn("_in", F.max("_v").over(within))
    per_bucket = points.groupBy(*keys, "_bkt").agg(F.max("_v").alias("_bmax"))
    earlier = (Window.partitionBy(*keys).orderBy("_bkt")
               .rowsBetween(Window.unboundedPreceding, -1))
    per_bucket = per_bucket.select(*keys, "_bkt", F.max("_bmax").over(earlier).alias("_carry"))
    joined = points.join(per_bucket, [*keys, "_bkt"], "left")
    return joined.select(*keys, order, F.greatest("_in", "_carry").alias(out))
