"""What each refresh run adds, computed in one pass over all runs.

Replaying hundreds of refreshes one after another costs one Spark job per run
and stream.  Every per-run result here is instead derived from the run each
row belongs to (the first run starting after its file landed): sizes are
running sums of per-run changes, and watermarks are running maxima of per-run
event times.  Windows ordered by run only ever see tables bounded by the run
schedule or pre-aggregated to one row per (key, run), never the raw rows of a
key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.operators.cdc import ChangeSpec
from stratum.operators.quality import rule_report_by
from stratum.operators.runs import maybe_broadcast
from stratum.plans.orders import ORDER_RULES, STATUS_RULES, type_orders, type_status

WATERMARK_DELAY = "INTERVAL 2 DAYS"


def _ingested(rows: DataFrame) -> DataFrame:
    """Rows some run of the schedule ingests (files landing after the last run have none)."""
    return rows.filter(F.col("run_id").isNotNull())


def quality_by_run(order_bronze: DataFrame, status_bronze: DataFrame) -> DataFrame:
    """Passed and failed rows per run and rule (bronze rows carry run_id and processing_time)."""
    orders = rule_report_by(type_orders(_ingested(order_bronze), ("run_id",)), "orders_silver", ORDER_RULES,
                            ["run_id", "processing_time"])
    status = rule_report_by(type_status(_ingested(status_bronze), ("run_id",)), "status_silver", STATUS_RULES,
                            ["run_id", "processing_time"])
    return (orders.unionByName(status)
            .select("run_id", F.col("processing_time").alias("timestamp"), "dataset", "rule", "action",
                    "passed", "failed"))


def run_watermarks(runs: DataFrame, streams: dict[str, DataFrame], delay: str = WATERMARK_DELAY) -> DataFrame:
    """Watermark in force during each run for a set of streams.

    ``streams`` maps a name to rows with run_id and ``event_time``.  For run
    k, each stream's maximum is the greatest event time among rows of earlier
    runs; the watermark is the smallest of those maxima minus ``delay``,
    NULL until every stream has had rows.
    """
    table = runs.select("run_id")
    for name, rows in streams.items():
        per_run = _ingested(rows).groupBy("run_id").agg(F.max("event_time").alias(f"_mx_{name}"))
        table = table.join(per_run, "run_id", "left")
    before = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    maxima = [F.max(f"_mx_{name}").over(before) for name in streams]
    all_known = F.lit(True)
    for m in maxima:
        all_known = all_known & m.isNotNull()
    smallest = maxima[0] if len(maxima) == 1 else F.least(*maxima)
    return table.select("run_id", F.when(all_known, smallest - F.expr(delay)).alias("watermark"))


def late_rows_by_run(runs: DataFrame, streams: dict[str, DataFrame]) -> DataFrame:
    """Rows and rows behind the watermark per run and stream (NULL times are never late)."""
    marks = maybe_broadcast(run_watermarks(runs, streams))
    out = None
    for name, rows in streams.items():
        part = (_ingested(rows).join(marks, "run_id", "left").groupBy("run_id", "watermark")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(F.col("event_time") < F.col("watermark")).alias("late_rows"))
                .select("run_id", F.lit(name).alias("stream"), "rows", "late_rows", "watermark"))
        out = part if out is None else out.unionByName(part)
    return out


def _cumulative(runs: DataFrame, deltas: DataFrame, datasets: list[str]) -> DataFrame:
    """Running totals per dataset over every run, from (dataset, run_id, delta) rows."""
    grid = runs.select("run_id", F.explode(F.array(*[F.lit(d) for d in datasets])).alias("dataset"))
    per_run = deltas.groupBy("dataset", "run_id").agg(F.sum("delta").alias("delta"))
    running = Window.partitionBy("dataset").orderBy("run_id").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(per_run, ["dataset", "run_id"], "left")
            .select("run_id", "dataset",
                    F.coalesce(F.sum("delta").over(running), F.lit(0)).cast("bigint").alias("rows")))


def _row_deltas(rows: DataFrame, *datasets: str) -> DataFrame:
    """Rows added per run, reported under each of ``datasets`` (datasets holding one row per input row)."""
    per_run = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("delta"))
    names = F.array(*[F.lit(d) for d in datasets])
    return per_run.select(F.explode(names).alias("dataset"), "run_id", "delta")


def _status_view_deltas(orders_silver: DataFrame, status_silver: DataFrame) -> DataFrame:
    """Per-run changes in the rows of the DELIVERED and CANCELLED views.

    An order's rows sit in a view while its latest status (as of the run) is
    that status; changes happen only at runs where the order gets new rows or
    new status events, so everything is pre-aggregated per (order, run).
    """
    order_points = (orders_silver.filter(F.col("order_id").isNotNull())
                    .groupBy("order_id", "run_id").agg(F.count(F.lit(1)).alias("n"))
                    .withColumn("best", F.lit(None).cast(
                        "struct<t:timestamp,s:string,p:timestamp,f:string>")))
    best = F.struct(F.col("status_timestamp").alias("t"), F.col("status").alias("s"),
                    F.col("processing_time").alias("p"), F.col("source_file").alias("f"))
    status_points = (status_silver.groupBy("order_id", "run_id").agg(F.max(best).alias("best"))
                     .withColumn("n", F.lit(0).cast("bigint")))
    points = (order_points.unionByName(status_points).groupBy("order_id", "run_id")
              .agg(F.sum("n").alias("n"), F.max("best").alias("best")))
    upto = Window.partitionBy("order_id").orderBy("run_id").rowsBetween(Window.unboundedPreceding, 0)
    state = points.select("order_id", "run_id", F.sum("n").over(upto).alias("cum_n"),
                          F.max("best").over(upto).getField("s").alias("status"))
    prev = Window.partitionBy("order_id").orderBy("run_id")
    out = None
    for status, dataset in (("DELIVERED", "delivered_orders_gold"), ("CANCELLED", "cancelled_orders_gold")):
        contrib = F.when(F.col("status") == F.lit(status), F.col("cum_n")).otherwise(F.lit(0))
        part = (state.withColumn("_c", contrib)
                .withColumn("delta", F.col("_c") - F.coalesce(F.lag("_c").over(prev), F.lit(0)))
                .filter(F.col("delta") != 0)
                .select(F.lit(dataset).alias("dataset"), "run_id", "delta"))
        out = part if out is None else out.unionByName(part)
    return out


def change_target_deltas(cdc_bronze: DataFrame, spec: ChangeSpec = ChangeSpec()) -> DataFrame:
    """Per-run changes in the row counts of the type 1 and type 2 customer targets.

    Type 2 gains a version when a (key, sequence) first arrives as an upsert
    and loses it if a DELETE copy of the same pair arrives in a later run.
    Type 1 holds a key while its greatest sequence so far is not a delete; it
    is evaluated only at runs where the key receives events.
    """
    valid = _ingested(cdc_bronze).filter(F.col(spec.key).isNotNull() & F.col(spec.sequence).isNotNull())
    is_delete = F.coalesce(F.col(spec.operation) == F.lit(spec.delete_value), F.lit(False))
    pairs = valid.groupBy(spec.key, spec.sequence).agg(
        F.min("run_id").alias("first_run"), F.min(F.when(is_delete, F.col("run_id"))).alias("del_run"))
    opens = pairs.filter(F.col("del_run").isNull() | (F.col("del_run") > F.col("first_run")))
    versions = (opens.select(F.col("first_run").alias("run_id"), F.lit(1).alias("delta"))
                .unionByName(opens.filter(F.col("del_run").isNotNull())
                             .select(F.col("del_run").alias("run_id"), F.lit(-1).alias("delta")))
                .select(F.lit("customers_scd2").alias("dataset"), "run_id", "delta"))
    seen = F.struct(F.col(spec.sequence).alias("q"), F.col("del_run").alias("d"))
    appear = pairs.groupBy(spec.key, F.col("first_run").alias("run_id")).agg(F.max(seen).alias("top"))
    removed = (pairs.filter(F.col("del_run").isNotNull())
               .select(spec.key, F.col("del_run").alias("run_id"), F.lit(None).cast(appear.schema["top"].dataType).alias("top")))
    points = appear.unionByName(removed).groupBy(spec.key, "run_id").agg(F.max("top").alias("top"))
    upto = Window.partitionBy(spec.key).orderBy("run_id").rowsBetween(Window.unboundedPreceding, 0)
    state = points.withColumn("_top", F.max("top").over(upto))
    live = (F.col("_top").isNotNull()
            & (F.col("_top.d").isNull() | (F.col("_top.d") > F.col("run_id")))).cast("int")
    prev = Window.partitionBy(spec.key).orderBy("run_id")
    current = (state.withColumn("_live", live)
               .withColumn("delta", F.col("_live") - F.coalesce(F.lag("_live").over(prev), F.lit(0)))
               .filter(F.col("delta") != 0)
               .select(F.lit("customers_scd1").alias("dataset"), "run_id", "delta"))
    return versions.unionByName(current)


def sizes_by_run(runs: DataFrame, order_bronze: DataFrame, status_bronze: DataFrame,
                 cdc_bronze: DataFrame) -> DataFrame:
    """Rows of each stored dataset after every run (bronze rows carry run_id)."""
    order_bronze, status_bronze, cdc_bronze = (_ingested(order_bronze), _ingested(status_bronze),
                                               _ingested(cdc_bronze))
    orders = type_orders(order_bronze, ("run_id",))
    orders_kept = orders.filter(F.col("customer_id").isNotNull())
    status_kept = type_status(status_bronze, ("run_id",)).filter(F.col("order_id").isNotNull())
    gold_rows = orders_kept.filter((F.col("amount") > 0) & F.col("notifications").isin("Y", "N"))
    first_dates = gold_rows.groupBy("order_date").agg(F.min("run_id").alias("run_id"))
    deltas = (_row_deltas(order_bronze, "orders_bronze")
              .unionByName(_row_deltas(status_bronze, "status_bronze"))
              .unionByName(_row_deltas(cdc_bronze, "customers_cdc_bronze"))
              .unionByName(_row_deltas(orders_kept, "orders_silver", "orders_enriched_silver",
                                       "full_order_info_gold"))
              .unionByName(_row_deltas(status_kept, "status_silver"))
              .unionByName(_row_deltas(first_dates, "gold_orders_by_date"))
              .unionByName(_status_view_deltas(orders_kept, status_kept))
              .unionByName(change_target_deltas(cdc_bronze)))
    datasets = ["orders_bronze", "status_bronze", "customers_cdc_bronze", "orders_silver", "status_silver",
                "orders_enriched_silver", "gold_orders_by_date", "full_order_info_gold",
                "delivered_orders_gold", "cancelled_orders_gold", "customers_scd1", "customers_scd2"]
    return _cumulative(runs, deltas, datasets)


def change_targets_by_run(runs: DataFrame, cdc_bronze: DataFrame) -> DataFrame:
    """live_customers and versions after each run."""
    sizes = _cumulative(runs, change_target_deltas(cdc_bronze), ["customers_scd1", "customers_scd2"])
    return (sizes.groupBy("run_id").agg(
        F.max(F.when(F.col("dataset") == "customers_scd1", F.col("rows"))).alias("live_customers"),
        F.max(F.when(F.col("dataset") == "customers_scd2", F.col("rows"))).alias("versions")))


def daily_metrics_by_run(runs_df: DataFrame, silver: DataFrame, delay: str = WATERMARK_DELAY,
                         late_by: str = "row") -> DataFrame:
    """Closed one-day windows of reportable orders as the watermarked stream emits them.

    Each run's rows form one micro-batch, and a day is emitted once the final
    watermark has passed its end.  With ``late_by="row"`` a row is dropped when
    its own time is before the watermark of its run.  ``late_by="window"``
    reproduces Spark's windowed aggregation instead, which drops a row only
    when its day has already closed (day end at or before the watermark).
    """
    rows = _ingested(silver).filter((F.col("amount") > 0) & F.col("notifications").isin("Y", "N")
                                    & F.col("order_timestamp").isNotNull())
    marks = maybe_broadcast(run_watermarks(runs_df, {"orders": rows.select(
        "run_id", F.col("order_timestamp").alias("event_time"))}, delay))
    if late_by == "row":
        on_time = F.col("order_timestamp") >= F.col("watermark")
    else:
        on_time = F.window("order_timestamp", "1 day").getField("end") > F.col("watermark")
    kept = rows.join(marks, "run_id", "left").filter(F.col("watermark").isNull() | on_time)
    final_mark = rows.agg(F.max("order_timestamp")).first()[0]
    windows = (kept.groupBy(F.window("order_timestamp", "1 day").alias("w"))
               .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("amount").alias("total_amount"),
                    F.max("amount").alias("max_order_amount"))
               .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "total_orders", "total_amount", "max_order_amount"))
    if final_mark is None:
        return windows.limit(0)
    return windows.filter(F.col("window_end") <= F.lit(final_mark) - F.expr(delay))


def dedup_by_run(runs_df: DataFrame, silver: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """First processed copy per order, dropping copies behind the watermark of their run."""
    rows = _ingested(silver).filter(F.col("order_id").isNotNull() & F.col("order_timestamp").isNotNull())
    marks = maybe_broadcast(run_watermarks(runs_df, {"orders": rows.select(
        "run_id", F.col("order_timestamp").alias("event_time"))}, delay))
    kept = rows.join(marks, "run_id", "left").filter(
        F.col("watermark").isNull() | (F.col("order_timestamp") >= F.col("watermark")))
    cols = ["order_id", "order_timestamp", "customer_id", "country_code", "amount", "notifications",
            "processing_time", "source_file", "order_date"]
    rest = [c for c in cols if c != "order_id"]
    first = kept.groupBy("order_id").agg(F.min(F.struct("run_id", *rest)).alias("_f"))
    return first.select("order_id", *[F.col(f"_f.{c}").alias(c) for c in cols if c != "order_id"])
