"""Every dataset and report as a function of (spark, folder of input tables).

Batch functions read the feed tables directly: the bronze view of a feed is
its payload plus the landed file's base name, and, where a dataset depends on
when rows were processed, the refresh run that processed them.  Functions that
exercise the streaming refresh land the feeds as JSON files and run the real
streams in a fresh folder under the session's work root.
"""

from __future__ import annotations

import datetime as _dt
import os
import time
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.text import base_name
from stratum.functions.times import parse_iso_timestamp
from stratum.operators.intervals import band_join
from stratum.operators.lookup import lookup_as_of, lookup_by_run
from stratum.operators.quality import rule_report
from stratum.operators.runs import assign_run, maybe_broadcast
from stratum.plans import customers as cust
from stratum.plans import models
from stratum.plans import orders as plans
from stratum.plans import reports, runs
from stratum.session import scratch_dir, side_by_side
from stratum.sources.feeds import CUSTOMERS, FEEDS, ORDERS, STATUS, Tables, bronze_rows
from stratum.sources.json_ingest import saved_schema, scan_landed, schema_rows
from stratum.sources.landing import land_feeds
from stratum.sources.tables import TableStore, write_json
from stratum.streaming.cdc import apply_change_stream
from stratum.streaming.refresh import STORED_DATASETS, Lakehouse, RuleFailure


# --- shared inputs ------------------------------------------------------------

def _bronze(spark: SparkSession, folder: str, feed, with_runs: bool = True) -> DataFrame:
    """Bronze rows of a feed; with the run that ingests each row unless ``with_runs`` is off
    (then processing_time is the landing time, for datasets that do not use it)."""
    t = Tables(spark, folder)
    if with_runs:
        return bronze_rows(t.feed(feed), feed, t.runs)
    return bronze_rows(t.feed(feed), feed).withColumn("run_id", F.lit(None).cast("bigint"))


def _orders_silver(spark, folder, with_runs: bool = True) -> DataFrame:
    return plans.orders_silver(_bronze(spark, folder, ORDERS, with_runs), extra=("run_id",))


def _status_silver(spark, folder, with_runs: bool = True) -> DataFrame:
    return plans.status_silver(_bronze(spark, folder, STATUS, with_runs), extra=("run_id",))


def _gold(spark, folder) -> DataFrame:
    return plans.gold_input(_orders_silver(spark, folder, with_runs=False))


def _status_events(spark, folder) -> DataFrame:
    """Typed status events without their ingest run, for datasets that never read processing_time."""
    return _status_silver(spark, folder, with_runs=False).select(*plans.STATUS_SILVER_COLUMNS)


def _current_lookup(spark, folder) -> DataFrame:
    t = Tables(spark, folder)
    return lookup_as_of(t.countries, t.country_updates)


def _full_info(spark, folder) -> DataFrame:
    """Silver orders with latest status and current lookup.  Neither side needs its ingest run."""
    latest = plans.current_status(_status_events(spark, folder))
    return plans.full_order_info(_orders_silver(spark, folder, with_runs=False), latest,
                                 _current_lookup(spark, folder))


def _cdc_rows(spark, folder) -> DataFrame:
    return Tables(spark, folder).feed(CUSTOMERS)


# --- silver and gold ------------------------------------------------------------

def orders_bronze_view(spark, folder):
    """Order lines as bronze holds them, processed by the run after their landing."""
    return _bronze(spark, folder, ORDERS).drop("run_id")


def status_bronze_view(spark, folder):
    """Status lines as bronze holds them, processed by the run after their landing."""
    return _bronze(spark, folder, STATUS).drop("run_id")


def customers_cdc_bronze_view(spark, folder):
    """Customer change lines as bronze holds them, processed by the run after their landing."""
    return _bronze(spark, folder, CUSTOMERS).drop("run_id")


def orders_silver(spark, folder):
    """Typed orders: time text parsed (invalid gives NULL), order date added; orders without a customer dropped, bad notification flags kept and counted."""
    return _orders_silver(spark, folder).select(*plans.ORDERS_SILVER_COLUMNS)


def status_silver(spark, folder):
    """Typed status events: events without an order dropped, unknown statuses kept and counted."""
    return _status_silver(spark, folder).select(*plans.STATUS_SILVER_COLUMNS)


def orders_strict_validation(spark, folder, strict: bool = False):
    """Bronze orders copied unchanged (the fail rule is off by default)."""
    return plans.strict_orders(orders_bronze_view(spark, folder), strict)


def orders_enriched_silver(spark, folder):
    """Silver orders with the country as the lookup stood at the start of their run."""
    t = Tables(spark, folder)
    lookup = maybe_broadcast(lookup_by_run(t.countries, t.country_updates, t.runs))
    return plans.enrich_orders(_orders_silver(spark, folder), lookup)


def orders_gold_input(spark, folder):
    """Orders fit for reporting: positive amount and a Y or N notification flag (a view, not stored)."""
    return _gold(spark, folder)


def gold_orders_by_date(spark, folder):
    """Daily count, total, mean and largest amount of the reportable orders."""
    return plans.orders_by_date(_gold(spark, folder))


def latest_status(spark, folder):
    """Newest status event of every order by event time, not arrival."""
    return plans.latest_status(status_silver(spark, folder))


def full_order_info_gold(spark, folder):
    """Every silver order with its latest status and the country name and capital after every lookup edit."""
    return _full_info(spark, folder)


def delivered_orders_gold(spark, folder):
    """Rows of the full order view whose latest status is DELIVERED."""
    return plans.orders_in_status(_full_info(spark, folder), "DELIVERED")


def cancelled_orders_gold(spark, folder):
    """Rows of the full order view whose latest status is CANCELLED."""
    return plans.orders_in_status(_full_info(spark, folder), "CANCELLED")


def lookup_staleness(spark, folder, codes: list[str] | None = None):
    """For edited countries: the capital each order kept when processed next to the one the current lookup gives, sorted by order."""
    t = Tables(spark, folder)
    wanted = (t.country_updates.select("country_code") if codes is None
              else spark.createDataFrame([(c,) for c in codes], "country_code string"))
    return plans.lookup_staleness(orders_enriched_silver(spark, folder), _full_info(spark, folder), wanted)


def ref_countries_table(spark, folder):
    """Create or replace the lookup table from the countries table; returns the stored rows."""
    store = TableStore(spark, scratch_dir(spark, "lookup"))
    return store.overwrite(Tables(spark, folder).countries.select("country_code", "country_name", "capital"),
                           "ref_countries", "Country lookup")


def country_lookup_update(spark, folder, as_of: _dt.datetime | None = None):
    """Stored lookup with the edits up to ``as_of`` (default: all) applied, staged then swapped in."""
    t = Tables(spark, folder)
    store = TableStore(spark, scratch_dir(spark, "lookup"))
    store.overwrite(t.countries.select("country_code", "country_name", "capital"), "ref_countries")
    return store.overwrite(lookup_as_of(store.read("ref_countries"), t.country_updates, as_of), "ref_countries")


def malformed_value_quarantine(spark, folder):
    """Feed lines whose time text does not parse, with their file, set aside instead of failing the job."""
    t = Tables(spark, folder)
    return (plans.malformed_times(t.feed(ORDERS), "orders", "order_timestamp")
            .unionByName(plans.malformed_times(t.feed(STATUS), "status", "status_timestamp")))


def orders_latest_version(spark, folder):
    """One typed row per order id: the version that landed last, so re-sent and corrected orders count once."""
    return plans.latest_order_version(Tables(spark, folder).feed(ORDERS))


def order_lifecycle(spark, folder):
    """Per order: the first time each known status was reached, and its number of status events."""
    return plans.order_lifecycle(_status_events(spark, folder))


# --- quality ---------------------------------------------------------------------

def quality_report(spark, folder):
    """Passed and failed rows per quality rule over every bronze row, counted before any row is dropped."""
    return (rule_report(plans.type_orders(orders_bronze_view(spark, folder)), "orders_silver", plans.ORDER_RULES)
            .unionByName(rule_report(plans.type_status(status_bronze_view(spark, folder)), "status_silver",
                                     plans.STATUS_RULES)))


def quality_report_by_run(spark, folder):
    """Passed and failed rows per quality rule for each refresh run that processed rows."""
    return runs.quality_by_run(_bronze(spark, folder, ORDERS), _bronze(spark, folder, STATUS))


def recent_quality_events(spark, folder, k: int = 100):
    """The newest rule metrics, newest first, for monitoring."""
    return quality_report_by_run(spark, folder).orderBy(F.col("timestamp").desc()).limit(k)


# --- customers -------------------------------------------------------------------

def customers_scd1(spark, folder):
    """Current row of every live customer from the change log (type 1 dimension)."""
    return cust.customers_current(_cdc_rows(spark, folder))


def customers_scd2(spark, folder):
    """Every version of every customer with the sequence range it held (type 2 dimension)."""
    return cust.customers_history(_cdc_rows(spark, folder))


def scd2_open_versions(spark, folder):
    """Open version of each customer in the history; equals the current-state table."""
    return cust.customers_open_versions(customers_scd2(spark, folder))


def customers_as_of_time(spark, folder, as_of: _dt.datetime | None = None):
    """Type 1 customers from the events landed before ``as_of``.

    Default: the start of the middle run of the refresh schedule.
    """
    if as_of is None:
        r = Tables(spark, folder).runs
        lo, hi = r.agg(F.min("run_id"), F.max("run_id")).first()
        as_of = r.filter(F.col("run_id") >= F.lit((lo + hi) // 2)).orderBy("run_id").first()["started_at"]
    return cust.customers_as_of(_cdc_rows(spark, folder), as_of)


def cdc_rejected_events(spark, folder):
    """Change events that cannot be applied (no key or no sequence), with the reason."""
    return cust.rejected_changes(_cdc_rows(spark, folder))


def cdc_late_events(spark, folder):
    """Change events that landed after an event of the same customer with a greater sequence."""
    return cust.late_changes(_cdc_rows(spark, folder))


def cdc_duplicate_sequences(spark, folder):
    """Customer and sequence pairs carried by more than one event, and whether they conflict."""
    return cust.duplicate_sequences(_cdc_rows(spark, folder))


def cdc_apply_by_run(spark, folder):
    """Live customers and history versions after each refresh run."""
    return runs.change_targets_by_run(Tables(spark, folder).runs, _bronze(spark, folder, CUSTOMERS))


def customer_country_moves(spark, folder):
    """Per customer: versions, country changes between consecutive versions, current country."""
    return cust.country_moves(customers_scd2(spark, folder))


def orders_with_current_customer(spark, folder):
    """Full order rows with the current customer's name, country and email."""
    return cust.orders_with_customer(_full_info(spark, folder), customers_scd1(spark, folder))


def customer_order_summary(spark, folder):
    """Per customer: reportable orders, their value, first and last order time, current name."""
    return cust.customer_summary(orders_gold_input(spark, folder), customers_scd1(spark, folder))


def top_customers_by_amount(spark, folder, k: int = 100):
    """The 100 customers with the largest reportable order value, ranked."""
    return cust.top_customers(orders_gold_input(spark, folder), _cdc_rows(spark, folder), k)


def orders_with_customer_as_landed(spark, folder):
    """Every order line with the customer's name, country and email as known when the line landed."""
    return cust.orders_with_customer_as_landed(Tables(spark, folder).feed(ORDERS), _cdc_rows(spark, folder))


# --- reports ---------------------------------------------------------------------

def approx_distinct_customers_by_date(spark, folder):
    """Per order date: exact order count and a HyperLogLog++ estimate of distinct buyers."""
    return reports.approx_distinct_customers(orders_gold_input(spark, folder))


def delivery_delay_quantiles(spark, folder):
    """Per country code: approximate median, 90th and 99th percentile of hours to first delivery."""
    return reports.delivery_delay_quantiles(orders_latest_version(spark, folder), order_lifecycle(spark, folder))


def status_heavy_hitters(spark, folder, share: float = 0.01):
    """Orders holding more than 1% of all status events, such as stuck orders re-sending statuses."""
    return reports.heavy_hitters(Tables(spark, folder).feed(STATUS), "order_id", share)


def status_funnel_by_country(spark, folder):
    """Per country code: orders, how many reached CREATED, SHIPPED, DELIVERED and CANCELLED, and the
    delivered share, to see where orders drop out of the delivery path."""
    return reports.status_funnel(orders_latest_version(spark, folder), order_lifecycle(spark, folder))


def opt_in_rate_by_country(spark, folder):
    """Share of reportable orders opted in to notifications, per country code."""
    return reports.opt_in_rate(orders_gold_input(spark, folder))


def order_corrections(spark, folder):
    """Orders landed more than once with different contents, with the first and last amounts landed."""
    return reports.order_corrections(Tables(spark, folder).feed(ORDERS))


def daily_orders_by_country(spark, folder):
    """Daily count and total of reportable orders per country code, with the current country name."""
    return reports.daily_by_country(orders_gold_input(spark, folder), _current_lookup(spark, folder))


def orders_by_latest_status(spark, folder):
    """Orders and value in each latest status, including orders without any status."""
    return reports.by_latest_status(_full_info(spark, folder))


def status_transitions(spark, folder):
    """Counts of consecutive status changes across all orders, usual paths and anomalous ones."""
    return reports.status_transitions(_status_events(spark, folder))


def delivery_reconciliation(spark, folder):
    """Deliveries by the carrier's scans and by the order system's events: which side knows each, and how their times differ."""
    return reports.delivery_reconciliation(Tables(spark, folder).feed(STATUS), Tables(spark, folder).table("delivery_feed"),
                                           plans.latest_status(_status_events(spark, folder)))


def stuck_orders(spark, folder, as_of: _dt.datetime | None = None, days: int = 7):
    """Orders still CREATED or SHIPPED ``days`` before ``as_of`` (default: the newest status time)."""
    silver = _status_events(spark, folder)
    if as_of is None:
        as_of = silver.agg(F.max("status_timestamp")).first()[0]
    return reports.stuck_orders(plans.latest_status(silver), as_of, days)


def arrival_lag_by_feed(spark, folder):
    """Per feed and landing day: rows, rows with a parseable time, rows landing late, largest lag."""
    t = Tables(spark, folder)
    return (reports.arrival_lag(t.feed(ORDERS), "orders", "order_timestamp")
            .unionByName(reports.arrival_lag(t.feed(STATUS), "status", "status_timestamp")))


def feed_duplicate_counts(spark, folder):
    """Per feed: rows, distinct payloads, repeats within a file and keys re-sent in another file."""
    t = Tables(spark, folder)
    out = None
    for feed in FEEDS:
        part = reports.duplicate_counts(t.feed(feed), feed.folder, feed.columns)
        out = part if out is None else out.unionByName(part)
    return out


# --- stream joins and per-run behaviour ------------------------------------------

def _join_streams(spark, folder) -> dict:
    o = _orders_silver(spark, folder).select("run_id", F.col("order_timestamp").alias("event_time"))
    s = _status_silver(spark, folder).select("run_id", F.col("status_timestamp").alias("event_time"))
    return {"orders": o, "status": s}


def late_rows_by_run(spark, folder):
    """Per run and stream: rows and rows behind the two-day watermark of the order-status join."""
    return runs.late_rows_by_run(Tables(spark, folder).runs, _join_streams(spark, folder))


def order_status_pairs_batch(spark, folder):
    """Every order and status event pair within one day after the order (both ends inclusive), with the delay."""
    o = _orders_silver(spark, folder, with_runs=False).select(
        "order_id", "order_timestamp", "customer_id", "country_code", "amount")
    s = _status_events(spark, folder).select("order_id", "status_timestamp", "status")
    pairs = band_join(o, s, "order_id", "order_timestamp", "status_timestamp", 1)
    return pairs.select("order_id", "order_timestamp", "status_timestamp", "status", "customer_id",
                        "country_code", "amount",
                        (F.col("status_timestamp") - F.col("order_timestamp")).alias("status_delay"))


def status_delay_by_status(spark, folder):
    """Per status: join pairs, mean and largest delay in seconds, and pairs exactly one day apart."""
    pairs = order_status_pairs_batch(spark, folder)
    secs = (F.unix_micros("status_timestamp") - F.unix_micros("order_timestamp")) / F.lit(1_000_000.0)
    return (pairs.withColumn("_s", secs).groupBy("status").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("_s").alias("avg_delay_seconds"),
        F.max("_s").alias("max_delay_seconds"),
        F.count_if(F.col("_s") == F.lit(86_400.0)).alias("on_upper_bound")))


def refresh_by_run(spark, folder):
    """Rows of every stored dataset after each refresh run, each run adding only what landed before it."""
    t = Tables(spark, folder)
    return runs.sizes_by_run(t.runs, _bronze(spark, folder, ORDERS), _bronze(spark, folder, STATUS),
                             _bronze(spark, folder, CUSTOMERS))


# --- landing, ingest and the streaming refresh -------------------------------------

def land_feed_files(spark, folder, root: str | None = None):
    """Write the three feeds as JSON-lines files under ``root`` (default: a new work folder)."""
    root = root or scratch_dir(spark, "landing")
    return land_feeds(Tables(spark, folder), FEEDS, root, os.path.join(root, "_landed"))


def infer_feed_schema(spark, folder):
    """Columns and types of each feed inferred from its landed JSON files and saved for later runs."""
    root = scratch_dir(spark, "landing")
    land_feed_files(spark, folder, root)
    out = None
    for feed in FEEDS:
        schema = saved_schema(spark, os.path.join(root, feed.folder), os.path.join(root, "_schemas", feed.folder))
        part = schema_rows(spark, feed.folder, schema)
        out = part if out is None else out.unionByName(part)
    return out


def batch_json_scan(spark, folder):
    """The whole orders landing folder read as one batch, recursively, with each line's file name."""
    root = scratch_dir(spark, "landing")
    land_feed_files(spark, folder, root)
    landing = os.path.join(root, ORDERS.folder)
    schema = saved_schema(spark, landing, os.path.join(root, "_schemas", ORDERS.folder))
    return scan_landed(spark, landing, ORDERS, schema)


def landed_lakehouse(spark, folder, strict: bool = False, feeds=FEEDS, landing_root: str | None = None,
                     database: str = "orders_lake", checkpoint_root: str | None = None,
                     only: Column | None = None, edits_until: _dt.datetime | None = None) -> Lakehouse:
    """Land the feeds of ``folder`` and return a lakehouse over them, with the lookup created and its
    edits (all, or those up to ``edits_until``) applied (no refresh run yet).

    The tables belong to the landing root and the database: the same two always find the same tables
    and progress.  Without a landing root everything is new.  ``only`` is a condition on the feed rows
    to land."""
    t = Tables(spark, folder)
    landing = landing_root or scratch_dir(spark, "lakehouse")
    land_feeds(t, feeds, landing, scratch_dir(spark, "landed"), only)
    store = TableStore(spark, f"{landing}/_tables", database, checkpoint_root or f"{landing}/_checkpoints/{database}")
    house = Lakehouse(spark, landing, store, strict=strict)
    house.create_lookup(t.countries)
    house.apply_lookup_edits(t.country_updates, edits_until)
    return house


def _streamed(spark, folder, dataset: str) -> DataFrame:
    house = landed_lakehouse(spark, folder)
    house.refresh()
    return house.read(dataset)


def _ingested(spark, folder, feed, table: str) -> DataFrame:
    house = landed_lakehouse(spark, folder, feeds=(feed,))
    house.ingest((table,))
    return house.read(table)


def orders_bronze(spark, folder):
    """Bronze orders as the streaming ingest stores them, after landing every order file."""
    return _ingested(spark, folder, ORDERS, "orders_bronze")


def status_bronze(spark, folder):
    """Bronze status events as the streaming ingest stores them, after landing every status file."""
    return _ingested(spark, folder, STATUS, "status_bronze")


def customers_cdc_bronze(spark, folder):
    """Bronze change log as the streaming ingest stores it, after landing every customer file."""
    return _ingested(spark, folder, CUSTOMERS, "customers_cdc_bronze")


def file_lineage_audit(spark, folder):
    """Per landed file: lines in the feed, lines bronze holds for it, and the run that ingests it."""
    t = Tables(spark, folder)
    house = landed_lakehouse(spark, folder)
    house.ingest()
    out = None
    for feed, table in ((ORDERS, "orders_bronze"), (STATUS, "status_bronze"), (CUSTOMERS, "customers_cdc_bronze")):
        landed = (t.feed(feed).groupBy("source_file")
                  .agg(F.count(F.lit(1)).alias("landed_rows"), F.max("landed_at").alias("_last")))
        landed = assign_run(landed, "_last", t.runs, keep_started=False)
        stored = (house.read(table).groupBy(F.col("source_file").alias("_base"))
                  .agg(F.count(F.lit(1)).alias("bronze_rows")))
        part = (landed.join(stored, base_name("source_file") == F.col("_base"), "left")
                .select(F.lit(feed.folder).alias("feed"), F.col("source_file").alias("file"), "run_id",
                        "landed_rows", F.coalesce("bronze_rows", F.lit(0)).cast("bigint").alias("bronze_rows")))
        out = part if out is None else out.unionByName(part)
    return out


def gold_json_export(spark, folder, output: str | None = None):
    """Write the daily gold metrics as JSON lines into ``output`` (replacing it); read them back."""
    output = output or os.path.join(scratch_dir(spark, "export"), "gold_orders_by_date")
    gold = gold_orders_by_date(spark, folder)
    write_json(gold, output, "overwrite")
    return spark.read.schema(gold.schema).option("dateFormat", "yyyy-MM-dd").json(output)


def streaming_daily_order_metrics(spark, folder):
    """Closed daily windows as the watermarked stream emits them, one micro-batch per refresh run."""
    return runs.daily_metrics_by_run(Tables(spark, folder).runs, _orders_silver(spark, folder))


def orders_daily_metrics(spark, folder):
    """Closed daily windows as Spark's windowed stream emits them, one micro-batch per refresh run:
    a late row is dropped only once its day has closed.  The refresh's ``orders_daily_metrics``
    stream stores the same rows."""
    return runs.daily_metrics_by_run(Tables(spark, folder).runs, _orders_silver(spark, folder), late_by="window")


def streaming_order_dedup(spark, folder):
    """First processed copy of every order under a two-day watermark, one micro-batch per run."""
    return runs.dedup_by_run(Tables(spark, folder).runs, _orders_silver(spark, folder))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once and read back, for steps that read them again and again."""
    folder = scratch_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def cancellation_risk_model(spark, folder):
    """Cancellation probability of every open order, from a model fitted on finished orders."""
    features = models.order_features(orders_latest_version(spark, folder), Tables(spark, folder).countries)
    return models.cancellation_risk(_stored(models.with_status(features, latest_status(spark, folder)), "model_orders"))


def delivery_time_forecast(spark, folder):
    """Predicted hours from order to delivery for every timed order, learned from the carrier's first scans."""
    t = Tables(spark, folder)
    features = models.order_features(orders_latest_version(spark, folder), t.countries, t.feed(CUSTOMERS))
    scans = (t.table("delivery_feed").groupBy("order_id")
             .agg(F.min(parse_iso_timestamp("delivered_timestamp")).alias("delivered_at")))
    preds, _ = models.delivery_forecast(models.delivery_targets(features, scans))
    return preds


def order_status_events_streaming(spark, folder):
    """The watermarked stream-stream join, run by the streaming refresh."""
    return _streamed(spark, folder, "order_status_events_streaming")


def refresh_all(spark, folder, landing_root: str | None = None, database: str = "orders_lake",
                checkpoint_root: str | None = None):
    """Land the feeds, run one full streaming refresh (every stream resuming from its checkpoint
    under ``checkpoint_root``), report rows per stored dataset."""
    house = landed_lakehouse(spark, folder, landing_root=landing_root, database=database,
                             checkpoint_root=checkpoint_root)
    house.refresh()
    return house.sizes()


def empty_refresh(spark, folder):
    """A second refresh with nothing new landed changes no table."""
    house = landed_lakehouse(spark, folder)
    house.refresh()
    datasets = [d for d in STORED_DATASETS if d not in ("orders_strict_validation", "order_status_events_streaming")]
    before = house.sizes(datasets).withColumnRenamed("rows", "rows_before")
    before = spark.createDataFrame(before.collect(), before.schema)
    house.refresh()
    after = house.sizes(datasets).withColumnRenamed("rows", "rows_after")
    return (before.join(after, "dataset")
            .select("dataset", "rows_before", "rows_after",
                    (F.col("rows_after") - F.col("rows_before")).alias("rows_added")))


def restart_after_stop(spark, folder, run_id: int | None = None, flow: str = "customers_cdc_flow", batches: int = 1,
                       max_files: int = 1):
    """Stop the refresh of ``run_id`` (default: the middle run), restart it, and let a later one follow.

    The refresh sees the files landed before that run.  One flow is stopped after ``batches``
    micro-batches (default: the change-target flow, whose batches rewrite both customer tables); the
    restart resumes every flow from its checkpoint, and the later refresh takes the remaining files.
    Reports the rows of every stored dataset at the end."""
    runs_table = Tables(spark, folder).runs
    if run_id is None:
        run_id = runs_table.agg(F.percentile_approx("run_id", 0.5)).first()[0]
    started = runs_table.filter(F.col("run_id") == F.lit(run_id)).first()["started_at"]
    earlier = F.col("landed_at") < F.lit(started)
    house = landed_lakehouse(spark, folder, only=earlier)
    try:
        house.refresh(run_id, stop_after={"flow": flow, "batches": batches, "max_files": max_files})
    except InterruptedError:
        house.refresh(run_id)
    landed_lakehouse(spark, folder, landing_root=house.landing_root, only=~earlier).refresh()
    return house.sizes()


#: Streaming tables whose upkeep is reported: those that hold rows of the feeds.
FEED_TABLES = ("orders_bronze", "status_bronze", "customers_cdc_bronze", "orders_silver", "status_silver",
               "orders_strict_validation", "orders_enriched_silver", "order_status_events_streaming")


def _snapshot(house: Lakehouse, datasets) -> dict[str, DataFrame]:
    """The tables' rows as they are now.

    They stay the same when the tables change: a DataFrame keeps to the files that it found, and a table store neither
    changes nor deletes files."""
    return {name: house.read(name) for name in datasets}


def _by_dataset(spark, results: dict[str, DataFrame]) -> DataFrame:
    """One row per dataset, from its name and its one-row result."""
    return reduce(DataFrame.unionByName, [rows.select(F.lit(name).alias("dataset"), "*") for name, rows in results.items()])


def _refreshed_twice(spark, folder, run_id: int) -> tuple[Lakehouse, dict[str, int]]:
    """A lakehouse after one refresh with the files and the lookup as of refresh ``run_id``, and one with the rest.

    Also gives the versions of the replaceable tables after the first."""
    t = Tables(spark, folder)
    started = t.runs.filter(F.col("run_id") == F.lit(run_id)).first()["started_at"]
    earlier = F.col("landed_at") < F.lit(started)
    house = landed_lakehouse(spark, folder, only=earlier, edits_until=started)
    house.refresh(run_id)
    versions = {name: house.store.version_details(name)["version"] for name in house.REPLACED_TABLES}
    land_feeds(t, FEEDS, house.landing_root, scratch_dir(spark, "landed"), ~earlier)
    house.apply_lookup_edits(t.country_updates)
    house.refresh()
    return house, versions


def streaming_table_rebuild(spark, folder, tables: tuple[str, ...] = ("orders_enriched_silver",), run_id: int = 368):
    """Rebuild streaming tables with the current lookup, and report how many of each table's rows changed.

    Before, two refreshes fill the tables: one with the files and the lookup as of refresh ``run_id``, one with the rest.
    So the first orders have kept capitals that have moved since.  ``processing_time`` doesn't count as a change."""
    house, _ = _refreshed_twice(spark, folder, run_id)
    datasets = (*FEED_TABLES, "customers_scd1", "customers_scd2")
    before = _snapshot(house, datasets)
    rebuilt = house.rebuild(tables)
    return _by_dataset(spark, {name: _compare(house.read(name).drop("processing_time"), rows.drop("processing_time")).select(
        F.lit(name in rebuilt).alias("rebuilt"), F.col("extra_rows").alias("changed_rows")) for name, rows in before.items()})


def replaced_table_restore(spark, folder, run_id: int = 368):
    """Return the lookup and the gold tables to what they held after an earlier refresh, and report how each changed.

    Before, two refreshes fill the tables: one with the files and the lookup as of refresh ``run_id``, one with the rest."""
    house, first = _refreshed_twice(spark, folder, run_id)
    before = _snapshot(house, house.REPLACED_TABLES)
    house.store.restore({name: first[name] for name in house.REPLACED_TABLES})
    return _by_dataset(spark, {name: _compare(_rounded(house.read(name)), _rounded(rows)).select(
        F.lit(rows.count()).alias("rows_before"), F.col("rows").alias("rows_after"), F.col("extra_rows").alias("changed_rows"))
        for name, rows in before.items()})


#: Columns of the gold tables that are added up.
SUMS_AND_MEANS = ("total_amount", "avg_order_amount")


def _rounded(rows: DataFrame) -> DataFrame:
    """Sums and means to twelve digits: the order of adding them up changes the rest.  Other numbers are compared as they are."""
    return rows.withColumns({name: F.format_string("%.11e", name) for name in SUMS_AND_MEANS if name in rows.columns})


def stored_file_compaction(spark, folder, target_bytes: int = 128 << 20, refreshes: int = 10):
    """Merge the small files that ``refreshes`` left in the streaming tables, and report files and changed rows per table."""
    t = Tables(spark, folder)
    turn = F.pmod(F.xxhash64(F.substring_index("source_file", "/", 1)), F.lit(refreshes))
    house = None
    for i in range(refreshes):
        if house is None:
            house = landed_lakehouse(spark, folder, only=turn == i)
        else:
            land_feeds(t, FEEDS, house.landing_root, scratch_dir(spark, "landed"), turn == i)
        house.refresh_streams(FEED_TABLES)
    before = _snapshot(house, FEED_TABLES)
    files = {name: house.store.file_sizes(name).count() for name in FEED_TABLES}
    # A merge writes each file in one task, so one table alone would leave most cores idle.
    side_by_side(spark, *(partial(house.store.merge_files, name, target_bytes) for name in FEED_TABLES))
    return _by_dataset(spark, {name: _compare(house.read(name), rows).select(
        F.lit(files[name]).cast("bigint").alias("files_before"), F.lit(house.store.file_sizes(name).count()).cast("bigint").alias("files_after"),
        (F.col("missing_rows") + F.col("extra_rows")).alias("changed_rows")) for name, rows in before.items()})


def orders_strict_refresh(spark, folder):
    """The streaming refresh with the fail rule on: reports whether the refresh failed."""
    house = landed_lakehouse(spark, folder, strict=True)
    try:
        house.refresh()
        failed = False
    except RuleFailure:
        failed = True
    rows = house.read("orders_strict_validation").count()
    return spark.createDataFrame([(failed, rows)], "refresh_failed boolean, rows bigint")


def stored_table_catalog(spark, folder):
    """Every stored table that SQL users can read by name after a refresh, with comment, quality tier and rows."""
    house = landed_lakehouse(spark, folder)
    house.refresh()
    found = []
    for name in (*STORED_DATASETS, "ref_countries", "malformed_value_quarantine", "cdc_rejected_events"):
        table = f"{house.store.database}.{name}"
        tier = {row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}.get("quality")
        found.append((name, tier, spark.catalog.getTable(table).description, spark.table(table).count()))
    return spark.createDataFrame(found, "table_name string, quality string, comment string, rows bigint")


def refresh_incremental_timing(spark, folder, held_back: str | None = None):
    """Seconds that a full, an incremental and an empty refresh take on the same storage.

    The incremental one finds the files of one batch folder, ``held_back`` (default: the one with the most rows)."""
    t = Tables(spark, folder)
    batch = F.substring_index("source_file", "/", 1)
    files = None
    for feed in FEEDS:
        part = t.feed(feed).groupBy(F.lit(feed.folder).alias("feed"), "source_file", batch.alias("batch")).count()
        files = part if files is None else files.unionByName(part)
    files = files.persist()
    if held_back is None:
        held_back = files.groupBy("batch").agg(F.sum("count").alias("n")).orderBy(F.desc("n"), F.desc("batch")).first()["batch"]
    held = F.col("batch") == F.lit(held_back)
    totals = files.agg(F.count_if(~held), F.count_if(held), F.coalesce(F.sum(F.when(~held, F.col("count"))), F.lit(0)),
                       F.coalesce(F.sum(F.when(held, F.col("count"))), F.lit(0))).first()
    files.unpersist()
    house = landed_lakehouse(spark, folder, only=batch != F.lit(held_back))
    seconds = []
    for refresh in ("full", "incremental", "empty"):
        if refresh == "incremental":
            land_feeds(t, FEEDS, house.landing_root, scratch_dir(spark, "landed"), batch == F.lit(held_back))
        started = time.monotonic()
        house.refresh()
        seconds.append(time.monotonic() - started)
    first, later, first_rows, later_rows = totals
    return spark.createDataFrame(
        [("full", first, first, first_rows, seconds[0]), ("incremental", first + later, later, later_rows, seconds[1]),
         ("empty", first + later, 0, 0, seconds[2])],
        "refresh string, landed_files bigint, new_files bigint, new_rows bigint, seconds double")


def _compare(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """One row: how many rows are ``stored``, and how many are missing or too many against ``expected``."""
    both = stored.withColumn("_n", F.lit(1)).unionByName(expected.withColumn("_n", F.lit(-1)))
    by_row = both.groupBy(*expected.columns).agg(F.sum("_n").alias("more"), F.count_if(F.col("_n") > 0).alias("stored"))
    none = F.lit(0).cast("bigint")
    return by_row.agg(
        F.coalesce(F.sum("stored"), none).alias("rows"),
        F.coalesce(F.sum(F.greatest(-F.col("more"), none)), none).alias("missing_rows"),
        F.coalesce(F.sum(F.greatest(F.col("more"), none)), none).alias("extra_rows"),
    ).withColumn("identical", F.col("missing_rows") + F.col("extra_rows") == 0)


def _replay_changes(spark, changes: DataFrame, number: Column, order: list[int], database: str) -> None:
    """Stream the batches of ``changes``, told apart by ``number``, to new customer targets in the given order.

    The stream stops half-way and goes on in a session with another number of shuffle partitions."""
    root = scratch_dir(spark, database)
    half = (len(order) + 1) // 2
    for partitions, numbers in ((3, order[:half]), (7, order[half:])):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", str(partitions))
        store = TableStore(session, f"{root}/tables", database)
        for wanted in numbers:
            changes.filter(number == wanted).write.mode("append").parquet(f"{root}/log")
            apply_change_stream(session, store, session.readStream.schema(changes.schema).parquet(f"{root}/log"))


def cdc_stream_replay(spark, folder, batches: int = 5):
    """Apply the change log in several arrival orders and report whether the stored customers always come out alike."""
    changes = _cdc_rows(spark, folder)
    landed_at = F.unix_micros("landed_at")
    cuts = changes.select(F.percentile_approx(landed_at, [i / batches for i in range(1, batches)])).first()[0] or []
    landed = sum((F.when(landed_at > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    mixed = F.pmod(F.xxhash64(*changes.columns), F.lit(batches))
    forwards = list(range(batches))
    replays = {"landed": (landed, forwards), "reversed": (landed, forwards[::-1]), "shuffled": (mixed, forwards),
               "single": (F.lit(0), [0]), "repeated": (landed, [i for i in forwards for _ in range(2)])}
    expected = {target: _stored(rows, target) for target, rows in (("customers_scd1", customers_scd1(spark, folder)),
                                                                   ("customers_scd2", customers_scd2(spark, folder)))}
    out = None
    for replay, (number, order) in replays.items():
        _replay_changes(spark, changes, number, order, f"replay_{replay}")
        for target, rows in expected.items():
            part = _compare(spark.table(f"replay_{replay}.{target}"), rows).select(
                F.lit(replay).alias("replay"), F.lit(target).alias("target"), "*")
            out = part if out is None else out.unionByName(part)
    return out
