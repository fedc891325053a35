"""Reports over the order, status and customer datasets."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.times import parse_iso_timestamp, seconds_between
from stratum.operators.ordering import with_successor

DAY_SECONDS = 86_400


def approx_distinct_customers(gold: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per order date: exact order count and a HyperLogLog++ estimate of distinct buyers.

    The estimate is capped by the exact count of non-NULL buyers, which bounds
    the distinct count from above.
    """
    return gold.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.least(F.approx_count_distinct("customer_id", rsd), F.count("customer_id"))
        .cast("bigint").alias("approx_customers"))


def delivery_delay_quantiles(latest_orders: DataFrame, lifecycle: DataFrame,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order-to-first-delivery hours per country."""
    joined = latest_orders.join(lifecycle.select("order_id", "delivered_at"), "order_id", "inner")
    delays = (joined.filter(F.col("order_timestamp").isNotNull() & F.col("delivered_at").isNotNull())
              .select("country_code",
                      (seconds_between("delivered_at", "order_timestamp") / F.lit(3600.0)).alias("h")))
    q = F.percentile_approx("h", [0.5, 0.9, 0.99], accuracy)
    return (delays.groupBy("country_code").agg(F.count(F.lit(1)).alias("deliveries"), q.alias("_q"))
            .select("country_code", "deliveries", F.col("_q")[0].alias("p50_hours"),
                    F.col("_q")[1].alias("p90_hours"), F.col("_q")[2].alias("p99_hours")))


def heavy_hitters(rows: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Keys holding more than ``share`` of all rows, with their row counts and shares.

    One aggregate with map-side combining counts every key; the total comes from
    a separate count (answered from Parquet footers for a plain scan).
    """
    total = rows.count()
    counts = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("approx_events"))
    return (counts.filter(F.col("approx_events") > F.lit(share * total))
            .select(key, "approx_events", (F.col("approx_events") / F.lit(float(max(total, 1)))).alias("share")))


def opt_in_rate(gold: DataFrame) -> DataFrame:
    """Share of reportable orders opted in to notifications, per country code."""
    return (gold.groupBy("country_code")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("notifications") == "Y").alias("opted_in"))
            .withColumn("opt_in_rate", F.col("opted_in") / F.col("orders")))


def order_corrections(order_feed: DataFrame) -> DataFrame:
    """Orders landed more than once with different contents, with first and last amounts."""
    content = F.struct("order_timestamp", "customer_id", "country_code", "amount", "notifications")
    grouped = order_feed.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(content).alias("versions"),
        F.min(F.struct("landed_at", "amount")).getField("amount").alias("first_amount"),
        F.max(F.struct("landed_at", "amount")).getField("amount").alias("last_amount"))
    return grouped.filter(F.col("versions") > 1)


def daily_by_country(gold: DataFrame, lookup: DataFrame) -> DataFrame:
    per = gold.groupBy("order_date", "country_code").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total_amount"))
    names = F.broadcast(lookup.select("country_code", "country_name"))
    return (per.join(names, "country_code", "left")
            .select("order_date", "country_code", "country_name", "orders", "total_amount"))


def by_latest_status(full_info: DataFrame) -> DataFrame:
    return full_info.groupBy("status").agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total_amount"))


def status_transitions(status: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Counts of consecutive (from, to) status pairs per order, ordered by time then status.

    Identical events are collapsed first (n copies give n - 1 self
    transitions), then each distinct event is paired with its successor.
    Successors are found per (order, time slot), so an order that re-sends
    statuses endlessly is spread over many tasks.
    """
    timed = status.filter(F.col("status").isNotNull() & F.col("status_timestamp").isNotNull())
    points = timed.groupBy("order_id", "status_timestamp", "status").agg(F.count(F.lit(1)).alias("n"))
    order = F.struct(F.col("status_timestamp").alias("t"), F.col("status").alias("s"))
    bucket = F.floor(F.unix_seconds("status_timestamp") / F.lit(bucket_seconds))
    nexts = with_successor(points, ["order_id"], order, bucket, out="_next")
    steps = F.array(F.struct(F.col("status").alias("to_status"), (F.col("n") - 1).alias("pairs")),
                    F.struct(F.col("_next.s").alias("to_status"), F.lit(1).cast("bigint").alias("pairs")))
    pairs = nexts.select("order_id", F.col("status").alias("from_status"), F.inline(steps))
    per_order = (pairs.filter((F.col("pairs") > 0) & F.col("to_status").isNotNull())
                 .groupBy("from_status", "to_status", "order_id").agg(F.sum("pairs").alias("pairs")))
    return per_order.groupBy("from_status", "to_status").agg(
        F.sum("pairs").cast("bigint").alias("transitions"), F.count(F.lit(1)).alias("orders"))


def stuck_orders(latest: DataFrame, as_of: _dt.datetime, days: int = 7) -> DataFrame:
    """Orders whose latest status is still CREATED or SHIPPED ``days`` before ``as_of``."""
    t = F.lit(as_of).cast("timestamp")
    cutoff = t - F.make_dt_interval(F.lit(days))
    return (latest.filter(F.col("status").isin("CREATED", "SHIPPED") & (F.col("status_timestamp") < cutoff))
            .select("order_id", "status", "status_timestamp",
                    F.floor(seconds_between(t, "status_timestamp") / F.lit(DAY_SECONDS)).cast("bigint")
                    .alias("age_days")))


def utc_date(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(DAY_SECONDS)).cast("int"))


def arrival_lag(feed_rows: DataFrame, feed: str, time_col: str, late_days: int = 2) -> DataFrame:
    """Per landing day: rows, rows with a parseable event time, rows landing late, largest lag."""
    event = parse_iso_timestamp(time_col)
    lag_exact = seconds_between("landed_at", "_event")
    staged = feed_rows.select("landed_at", event.alias("_event"))
    return (staged.groupBy(utc_date("landed_at").alias("landed_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("_event").alias("timed_rows"),
        F.count_if(lag_exact > F.lit(late_days * DAY_SECONDS)).alias("late_rows"),
        F.max(F.floor(lag_exact)).cast("bigint").alias("max_lag_seconds"))
        .select(F.lit(feed).alias("feed"), "landed_date", "rows", "timed_rows", "late_rows", "max_lag_seconds"))


def duplicate_counts(feed_rows: DataFrame, feed: str, payload: tuple[str, ...]) -> DataFrame:
    """Rows, distinct payloads, repeats within a file and keys re-sent in another file."""
    key = payload[0]
    body = F.struct(*payload)
    totals = feed_rows.agg(F.count(F.lit(1)).alias("rows"),
                           F.count_distinct(body).alias("distinct_payloads"),
                           F.count_distinct(F.struct(*payload, "source_file")).alias("_in_file"))
    resent = (feed_rows.filter(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count_distinct("source_file").alias("_files"))
              .filter(F.col("_files") > 1).count())
    return totals.select(
        F.lit(feed).alias("feed"), "rows", "distinct_payloads",
        (F.col("rows") - F.col("_in_file")).alias("repeated_in_file"),
        F.lit(resent).cast("bigint").alias("resent_keys"))


def status_funnel(latest_orders: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Per country code: orders, how many reached each known status, and the delivered share.

    One row per order (its latest landed version) joined with its status
    lifecycle; an order without status events counts in ``orders`` only.
    """
    joined = latest_orders.select("order_id", "country_code").join(lifecycle, "order_id", "left")
    return (joined.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("orders"), F.count("created_at").alias("created"),
        F.count("shipped_at").alias("shipped"), F.count("delivered_at").alias("delivered"),
        F.count("cancelled_at").alias("cancelled"))
        .withColumn("delivered_share", F.col("delivered") / F.col("orders")))


def delivery_reconciliation(status_feed: DataFrame, scans: DataFrame, latest: DataFrame) -> DataFrame:
    """Orders that the order system or the carrier calls delivered: who knows of it, since when, and the latest status.

    Each side becomes one row per order before they meet, so repeated lines and hot orders cost nothing in the join.
    """
    reported = status_feed.filter((F.col("status") == "DELIVERED") & F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min(parse_iso_timestamp("status_timestamp")).alias("reported_at"), F.lit(True).alias("_reported"))
    scanned = scans.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min(parse_iso_timestamp("delivered_timestamp")).alias("scanned_at"), F.lit(True).alias("_scanned"))
    known_to = F.when(F.col("_scanned").isNull(), "status").when(F.col("_reported").isNull(), "carrier").otherwise("both")
    return (reported.join(scanned, "order_id", "full").join(latest.select("order_id", F.col("status").alias("latest_status")), "order_id", "left")
            .select("order_id", known_to.alias("known_to"), "reported_at", "scanned_at",
                    (F.col("scanned_at") - F.col("reported_at")).alias("scan_delay"), "latest_status"))
