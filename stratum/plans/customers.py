"""Customer change log datasets: the two dimensions and their checks and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.times import parse_iso_timestamp
from stratum.operators.cdc import ChangeSpec, open_versions, rejected_events, scd1, scd2
from stratum.operators.ordering import max_before, with_successor

SPEC = ChangeSpec()


def customers_current(events: DataFrame) -> DataFrame:
    """Type 1: one current row per live customer."""
    return scd1(events, SPEC)


def customers_history(events: DataFrame) -> DataFrame:
    """Type 2: every version of every customer with its sequence range."""
    return scd2(events, SPEC)


def customers_open_versions(history: DataFrame) -> DataFrame:
    return open_versions(history, SPEC)


def customers_as_of(feed_rows: DataFrame, as_of) -> DataFrame:
    """Type 1 over the events landed before ``as_of`` only."""
    return scd1(feed_rows.filter(F.col("landed_at") < F.lit(as_of)), SPEC)


def rejected_changes(feed_rows: DataFrame) -> DataFrame:
    cols = ["customer_id", "name", "country", "email", "operation", "sequence", "source_file", "reason"]
    return rejected_events(feed_rows, SPEC).select(*cols)


def late_changes(feed_rows: DataFrame) -> DataFrame:
    """Events that landed after an event of the same customer with a greater sequence.

    ``newer_sequence`` is the greatest sequence among the customer's events
    landed strictly earlier.  Landing days split long customer histories.
    """
    valid = feed_rows.filter(F.col("customer_id").isNotNull() & F.col("sequence").isNotNull())
    earlier = max_before(valid, ["customer_id"], "landed_at", "sequence",
                         F.to_date("landed_at"), out="newer_sequence")
    joined = valid.join(earlier, ["customer_id", "landed_at"], "inner")
    return (joined.filter(F.col("newer_sequence") > F.col("sequence"))
            .select("customer_id", "sequence", "operation", "landed_at", "newer_sequence"))


def duplicate_sequences(feed_rows: DataFrame) -> DataFrame:
    """(customer_id, sequence) pairs carried by more than one event, and whether they conflict."""
    valid = feed_rows.filter(F.col("customer_id").isNotNull() & F.col("sequence").isNotNull())
    image = F.struct("name", "country", "email", "operation")
    grouped = valid.groupBy("customer_id", "sequence").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(image).alias("distinct_images"),
        F.max(F.coalesce(F.col("operation") == F.lit("DELETE"), F.lit(False))).alias("has_delete"))
    return grouped.filter(F.col("events") > 1)


def country_moves(history: DataFrame) -> DataFrame:
    """Per customer: versions, country changes between consecutive versions, current country."""
    order = F.struct(F.col("valid_from").alias("v"), F.col("country").alias("c"))
    bucket = F.floor(F.col("valid_from") / F.lit(SPEC.sequence_bucket))
    paired = with_successor(history, ["customer_id"], order, bucket, out="_next")
    moved = F.col("_next").isNotNull() & ~F.col("country").eqNullSafe(F.col("_next.c"))
    return paired.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(moved).alias("moves"),
        F.max(F.when(F.col("valid_to").isNull(), F.struct(F.col("country").alias("c")))).getField("c")
        .alias("current_country"))


def orders_with_customer(full_info: DataFrame, current: DataFrame) -> DataFrame:
    """Full order rows with the current customer's name, country and email."""
    cust = current.select("customer_id", F.col("name").alias("customer_name"),
                          F.col("country").alias("customer_country"), F.col("email").alias("customer_email"))
    return (full_info.join(cust, "customer_id", "left")
            .select("order_id", "order_timestamp", "customer_id", "country_code", "amount", "status",
                    "customer_name", "customer_country", "customer_email"))


def orders_with_customer_as_landed(order_rows: DataFrame, change_rows: DataFrame) -> DataFrame:
    """Every order line with a customer, and that customer as known when the line landed.

    Of the changes landed strictly earlier the greatest sequence decides; a delete leaves no customer.
    """
    is_delete = F.coalesce(F.col("operation") == F.lit(SPEC.delete_value), F.lit(False))
    change = F.struct("sequence", is_delete.alias("is_delete"), "name", "country", "email")
    changes = (change_rows.filter(F.col("customer_id").isNotNull() & F.col("sequence").isNotNull())
               .select("customer_id", "landed_at", change.alias("change")))
    orders = order_rows.filter(F.col("customer_id").isNotNull())
    moments = changes.unionByName(orders.select("customer_id", "landed_at").distinct(), allowMissingColumns=True)
    known = max_before(moments, ["customer_id"], "landed_at", "change", F.to_date("landed_at"), out="known")
    live = F.when(~F.col("known.is_delete"), F.col("known"))
    return orders.join(known, ["customer_id", "landed_at"], "left").select(
        "order_id", parse_iso_timestamp("order_timestamp").alias("order_timestamp"), "landed_at", "customer_id",
        "country_code", "amount", live["name"].alias("customer_name"), live["country"].alias("customer_country"),
        live["email"].alias("customer_email"), live["sequence"].alias("customer_sequence"))


def customer_summary(gold: DataFrame, current: DataFrame) -> DataFrame:
    """Per customer: reportable orders, their value, first and last order time, current name."""
    per = gold.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total_amount"),
        F.min("order_timestamp").alias("first_order"), F.max("order_timestamp").alias("last_order"))
    named = per.join(current.select("customer_id", "name"), "customer_id", "left")
    return named.select("customer_id", "name", "orders", "total_amount", "first_order", "last_order")


def top_customers(gold: DataFrame, changes: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the largest total value (ties: smaller id first), ranked.

    Names come from the change events of those customers alone.
    """
    order = [F.col("total_amount").desc_nulls_last(), F.col("customer_id").asc()]
    top = (gold.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total_amount")).orderBy(*order).limit(k))
    top = F.broadcast(top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*"))     # k rows
    names = customers_current(changes.join(top.select("customer_id"), "customer_id", "left_semi"))
    return top.join(names.select("customer_id", "name"), "customer_id", "left").select(
        "rank", "customer_id", "name", "orders", "total_amount").orderBy("rank")
