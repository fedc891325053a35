"""Latest row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[Column | str],
                   columns: list[str]) -> DataFrame:
    """One row per distinct key: the row with the greatest ``order_by`` tuple.

    The ordering tuple compares left to right with NULL lowest and text in
    binary order.  This is a plain aggregate (``max`` of a struct), so Spark
    pre-aggregates on the map side: a key holding a third of all rows is
    reduced to one row per input partition before the shuffle.  A column that
    decides the order is carried once, also if it is among ``columns``.
    """
    fields = [F.col(c) if isinstance(c, str) else c.alias(f"_o{i}") for i, c in enumerate(order_by)]
    fields += [F.col(c) for c in columns if c not in keys and c not in [o for o in order_by if isinstance(o, str)]]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns if c not in keys])
