"""Order and status datasets: silver typing with quality rules, gold views.

Each function is a pure ``DataFrame -> DataFrame`` transformation.  The silver
functions work on batch and streaming input alike; the streaming jobs call the
same functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.times import iso_date, is_malformed_time, parse_iso_timestamp
from stratum.operators.latest import latest_per_key
from stratum.operators.quality import Rule, apply_rules

# Quality rules of the silver tables: name, SQL predicate, action.
ORDER_RULES = [
    Rule("valid_notifications", "notifications IN ('Y', 'N')", "warn"),
    Rule("valid_customer_id", "customer_id IS NOT NULL", "drop"),
]
STATUS_RULES = [
    Rule("valid_order_id", "order_id IS NOT NULL", "drop"),
    Rule("known_status", "status IN ('CREATED', 'SHIPPED', 'DELIVERED', 'CANCELLED')", "warn"),
]
STRICT_ORDER_RULES = [
    Rule("notifications_must_be_valid", "notifications IN ('Y', 'N')", "fail"),
]
# Statuses whose first time an order reaches them is tracked.
KNOWN_STATUSES = ("CREATED", "SHIPPED", "DELIVERED", "CANCELLED")

ORDERS_SILVER_COLUMNS = ("order_id", "order_timestamp", "customer_id", "country_code", "amount",
                         "notifications", "processing_time", "source_file", "order_date")
STATUS_SILVER_COLUMNS = ("order_id", "status", "status_timestamp", "processing_time", "source_file")
GOLD_INPUT_COLUMNS = ("order_id", "order_date", "order_timestamp", "customer_id", "country_code",
                      "amount", "notifications")
FULL_INFO_COLUMNS = ("order_id", "order_timestamp", "order_date", "customer_id", "country_code",
                     "country_name", "capital", "amount", "notifications", "status", "status_timestamp")


def type_orders(bronze: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Bronze orders with ``order_timestamp`` parsed and ``order_date`` added."""
    return bronze.select(
        F.col("order_id").cast("bigint").alias("order_id"),
        parse_iso_timestamp("order_timestamp").alias("order_timestamp"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "country_code",
        F.col("amount").cast("double").alias("amount"),
        "notifications", "processing_time", "source_file",
        iso_date("order_timestamp").alias("order_date"),
        *extra)


def orders_silver(bronze: DataFrame, metrics_name: str | None = None,
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed orders; warn on bad notification flags, drop orders without a customer."""
    return apply_rules(type_orders(bronze, extra), ORDER_RULES, metrics_name)


def type_status(bronze: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return bronze.select(
        F.col("order_id").cast("bigint").alias("order_id"), "status",
        parse_iso_timestamp("status_timestamp").alias("status_timestamp"),
        "processing_time", "source_file", *extra)


def status_silver(bronze: DataFrame, metrics_name: str | None = None,
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed status events; drop events without an order, warn on unknown statuses."""
    return apply_rules(type_status(bronze, extra), STATUS_RULES, metrics_name)


def strict_orders(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Bronze orders copied unchanged; with ``strict`` any invalid flag fails the write."""
    return apply_rules(bronze, STRICT_ORDER_RULES) if strict else bronze


def gold_input(silver: DataFrame) -> DataFrame:
    """Reportable orders: positive amount and a Y or N notification flag."""
    return (silver.filter((F.col("amount") > 0) & F.col("notifications").isin("Y", "N"))
            .select(*GOLD_INPUT_COLUMNS))


def orders_by_date(gold: DataFrame) -> DataFrame:
    """Daily count, total, mean and largest amount per order date (NULL date its own row)."""
    return gold.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_order_amount"),
        F.max("amount").alias("max_order_amount"))


def latest_status(status: DataFrame) -> DataFrame:
    """Newest status event per order by event time; ties go to the greatest status text.

    NULL times rank lowest.  Remaining ties are broken by processing time and
    file name so the choice is deterministic.
    """
    return latest_per_key(status.filter(F.col("order_id").isNotNull()), ["order_id"],
                          ["status_timestamp", "status", "processing_time", "source_file"],
                          list(STATUS_SILVER_COLUMNS))


def current_status(status: DataFrame) -> DataFrame:
    """Status and status time of each order's newest event, as in :func:`latest_status`.

    Events that tie on both are alike here, so nothing else of them has to be sorted and shuffled.
    """
    return latest_per_key(status.filter(F.col("order_id").isNotNull()), ["order_id"], ["status_timestamp", "status"],
                          ["order_id", "status", "status_timestamp"])


def full_order_info(silver: DataFrame, latest: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every silver order with its latest status and the lookup's country name and capital."""
    with_status = silver.join(latest.select("order_id", "status", "status_timestamp"), "order_id", "left")
    with_country = with_status.join(
        F.broadcast(lookup.select("country_code", "country_name", "capital")), "country_code", "left")
    return with_country.select(*FULL_INFO_COLUMNS)


def orders_in_status(full_info: DataFrame, status: str) -> DataFrame:
    """Rows of the full order view whose latest status is exactly ``status``."""
    return full_info.filter(F.col("status") == F.lit(status))


def enrich_orders(silver: DataFrame, lookup: DataFrame) -> DataFrame:
    """Silver orders plus country_name and capital from ``lookup`` (left join, exact codes).

    A lookup with ``from_run`` and ``to_run`` gives each order the row that its ``run_id`` used.
    """
    cols = ["order_id", "order_timestamp", "order_date", "customer_id", "country_code", "country_name",
            "capital", "amount", "notifications", "processing_time", "source_file"]
    if "from_run" not in lookup.columns:
        return silver.join(lookup, "country_code", "left").select(*cols)
    lookup = lookup.withColumnRenamed("country_code", "_code")
    used = ((F.col("country_code") == F.col("_code"))
            & (F.col("from_run").isNull() | (F.col("run_id") >= F.col("from_run")))
            & (F.col("to_run").isNull() | (F.col("run_id") < F.col("to_run"))))
    return silver.join(lookup, used, "left").select(*cols)


def lookup_staleness(enriched: DataFrame, full_info: DataFrame, codes: DataFrame) -> DataFrame:
    """Capital kept at processing time next to the current one, for the given codes."""
    wanted = F.broadcast(codes.select("country_code").distinct())
    stream = (enriched.join(wanted, "country_code", "left_semi")
              .select(F.lit("STREAMING_TABLE").alias("dataset"), "order_id", "capital"))
    view = (full_info.join(wanted, "country_code", "left_semi")
            .select(F.lit("MATERIALIZED_VIEW").alias("dataset"), "order_id", "capital"))
    return stream.unionByName(view).orderBy("order_id", "dataset")


def malformed_times(feed_rows: DataFrame, dataset: str, time_col: str) -> DataFrame:
    """Feed rows whose non-NULL time text does not parse, with where they came from."""
    return (feed_rows.filter(is_malformed_time(time_col))
            .select(F.lit(dataset).alias("dataset"), "source_file", F.col("order_id").cast("bigint"),
                    F.lit(time_col).alias("column_name"), F.col(time_col).alias("raw_value")))


def latest_order_version(order_feed: DataFrame) -> DataFrame:
    """One typed row per order id: the version that landed last.

    Ties on landing time go to the greater amount, then the greater file name.
    """
    cols = ["order_id", "order_timestamp", "customer_id", "country_code", "amount", "notifications",
            "source_file", "landed_at"]
    latest = latest_per_key(order_feed.filter(F.col("order_id").isNotNull()), ["order_id"],
                            ["landed_at", "amount", "source_file", "order_timestamp", "customer_id",
                             "country_code", "notifications"], cols)
    return latest.select("order_id", parse_iso_timestamp("order_timestamp").alias("order_timestamp"),
                         "customer_id", "country_code", "amount", "notifications", "source_file")


def order_lifecycle(status: DataFrame) -> DataFrame:
    """Per order: first time each known status was reached, and its event count."""
    firsts = [F.min(F.when(F.col("status") == F.lit(s), F.col("status_timestamp"))).alias(f"{s.lower()}_at")
              for s in KNOWN_STATUSES]
    return status.groupBy("order_id").agg(*firsts, F.count(F.lit(1)).alias("events"))
