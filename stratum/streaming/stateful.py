"""Stateful streaming operators: watermarked interval join, closed daily windows, deduplication.

The join and the deduplication have to remember single rows.  What they remember is a table of waiting rows, written by
every micro-batch, so it needs no executor memory and a large batch costs what a batch join costs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.operators.intervals import band_join

WATERMARK = "2 days"

#: Whether a row is of the current micro-batch, or has waited.
NEW = "_new"


@dataclass(frozen=True)
class Matching:
    """How new rows meet each other and those that wait.

    ``times`` are the event times of the inputs; every row has one of them.  ``emit`` makes the output from all rows, told
    apart by the column ``_new``.  ``wait`` keeps what rows at or after a watermark can still meet.
    """

    times: tuple[str, ...]
    emit: Callable[[DataFrame], DataFrame]
    wait: Callable[[DataFrame, Column], DataFrame]


def orders_and_status(orders: DataFrame, status: DataFrame) -> DataFrame:
    """Both streams as one, so that a micro-batch has the new rows of both.  Rows without a time never match."""
    return (orders.select("order_id", "order_timestamp", "customer_id", "country_code", "amount").filter("order_timestamp IS NOT NULL")
            .unionByName(status.select("order_id", "status_timestamp", "status").filter("status_timestamp IS NOT NULL"),
                         allowMissingColumns=True))


def _order_status_pairs(rows: DataFrame) -> DataFrame:
    orders = rows.filter("order_timestamp IS NOT NULL").select(
        "order_id", "order_timestamp", "customer_id", "country_code", "amount", F.col(NEW).alias("_new_order"))
    status = rows.filter("status_timestamp IS NOT NULL").select("order_id", "status_timestamp", "status", F.col(NEW).alias("_new_status"))
    pairs = band_join(orders, status, "order_id", "order_timestamp", "status_timestamp").filter("_new_order OR _new_status")
    return pairs.select("order_id", "order_timestamp", "status_timestamp", "status", "customer_id", "country_code", "amount",
                        (F.col("status_timestamp") - F.col("order_timestamp")).alias("status_delay"))


#: Each status event within one day after its order (both ends inclusive), with the delay.
JOIN_ORDER_STATUS = Matching(
    ("order_timestamp", "status_timestamp"), _order_status_pairs,
    lambda rows, mark: rows.filter((F.col("order_timestamp") >= mark - F.expr("INTERVAL 1 DAY")) | (F.col("status_timestamp") >= mark)))


def daily_order_metrics(orders: DataFrame, delay: str = WATERMARK) -> DataFrame:
    """Reportable orders per UTC day, emitted once the watermark closes the day."""
    eligible = orders.filter((F.col("amount") > 0) & F.col("notifications").isin("Y", "N")
                             & F.col("order_timestamp").isNotNull())
    return (eligible.withWatermark("order_timestamp", delay)
            .groupBy(F.window("order_timestamp", "1 day"))
            .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("amount").alias("total_amount"),
                 F.max("amount").alias("max_order_amount"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "total_orders", "total_amount", "max_order_amount"))


def timed_orders(orders: DataFrame) -> DataFrame:
    """The orders that can be deduplicated: those with a number and a time."""
    return orders.filter(F.col("order_id").isNotNull() & F.col("order_timestamp").isNotNull())


def _first_copies(rows: DataFrame) -> DataFrame:
    columns = [c for c in rows.columns if c not in ("order_id", NEW)]
    first = rows.groupBy("order_id").agg(F.min(F.struct(NEW, *columns)).alias("_first")).filter(f"_first.{NEW}")
    return first.select("order_id", *(F.col(f"_first.{c}").alias(c) for c in columns))


#: First processed copy of each order; an order is remembered until the watermark is two days past it.
DEDUP_ORDERS = Matching(
    ("order_timestamp",), _first_copies,
    lambda rows, mark: (rows.filter(F.col("order_timestamp") > mark - F.expr(f"INTERVAL {WATERMARK}"))
                        .groupBy("order_id").agg(F.max("order_timestamp").alias("order_timestamp"))))
