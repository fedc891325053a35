"""Interval (band) join between orders and their status events.

A pair is an order row and a status row with the same non-NULL order id and
``order_time <= status_time <= order_time + width``, both ends inclusive.  An
equi-join on the order id alone would put every pair of a very busy order in
one task.  Both sides are therefore also keyed by a calendar-day bucket: a
status row falls in the bucket of its own day, and an order row is copied into
each day its band touches.  Each pair then meets in exactly one bucket, and the
join key (order id, day) spreads a busy order over its days; adaptive
execution splits what is still skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def band_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
              width_days: int = 1) -> DataFrame:
    """Inner join with ``left_time <= right_time <= left_time + width_days days``.

    Both inputs must have distinct column names apart from ``key``.  NULL keys
    and NULL times never match.
    """
    lo = left.filter(F.col(key).isNotNull() & F.col(left_time).isNotNull())
    ro = right.filter(F.col(key).isNotNull() & F.col(right_time).isNotNull())
    upper = F.col(left_time) + F.expr(f"INTERVAL {int(width_days)} DAYS")
    lo = lo.withColumn("_day", F.explode(F.sequence(F.to_date(left_time), F.to_date(upper))))
    ro = ro.withColumn("_day", F.to_date(right_time))
    joined = lo.join(ro, on=[key, "_day"], how="inner")
    return joined.filter((F.col(right_time) >= F.col(left_time))
                         & (F.col(right_time) <= F.col(left_time) + F.expr(f"INTERVAL {int(width_days)} DAYS"))
                         ).drop("_day")
