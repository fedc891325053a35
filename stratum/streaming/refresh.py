"""A refresh: every dataset once, in dependency order.

Streams resume from their checkpoints, so each refresh adds only what landed
since the previous one; materialized views are recomputed from the current
tables.  Order of work:

1. the country lookup (created or replaced) and its recorded edits;
2. bronze ingest of the three landing folders;
3. silver typing with quality rules of new bronze rows (counts per run go to ``quality_metrics``, lines
   with malformed times to ``malformed_value_quarantine``), and the optional strict copy whose fail rule stops the refresh;
4. enrichment of new silver orders with the lookup as it is now;
5. the order-status stream join, closed daily windows and order deduplication;
6. the customer change targets;
7. the gold materialized views.

A rebuild runs the same flows for chosen streaming tables only, from the start of their inputs.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StructType

from stratum.operators.lookup import lookup_as_of
from stratum.operators.runs import assign_run
from stratum.plans import orders as plans
from stratum.session import few_listing_tasks, setting, side_by_side
from stratum.sources.feeds import CUSTOMERS, FEEDS, ORDERS, STATUS, Feed
from stratum.sources.json_ingest import saved_schema
from stratum.sources.landing import land_feed
from stratum.sources.tables import TableStore
from stratum.streaming.cdc import ChangeApplier, apply_change_stream
from stratum.streaming.jobs import (OPEN_WRITERS, QUALITY_COLUMNS, SilverFlow, append_matches, append_to_table, ingest_feed,
                                    malformed_path, quality_path, refine, table_stream)
from stratum.streaming.stateful import DEDUP_ORDERS, JOIN_ORDER_STATUS, daily_order_metrics, orders_and_status, timed_orders

# Stored datasets whose sizes a refresh reports, in refresh order.
STORED_DATASETS = ("orders_bronze", "status_bronze", "customers_cdc_bronze", "orders_silver", "status_silver",
                   "orders_strict_validation", "orders_enriched_silver", "gold_orders_by_date",
                   "full_order_info_gold", "delivered_orders_gold", "cancelled_orders_gold",
                   "order_status_events_streaming", "customers_scd1", "customers_scd2")

#: Streaming tables in refresh order, with the tables that their flows read.
STREAMING_TABLES = {
    "orders_bronze": (), "status_bronze": (), "customers_cdc_bronze": (),
    "orders_silver": ("orders_bronze",), "status_silver": ("status_bronze",), "orders_strict_validation": ("orders_bronze",),
    "orders_enriched_silver": ("orders_silver",), "order_status_events_streaming": ("orders_silver", "status_silver"),
    "orders_daily_metrics": ("orders_silver",), "orders_deduplicated": ("orders_silver",),
    "customers_scd1": ("customers_cdc_bronze",), "customers_scd2": ("customers_cdc_bronze",)}
JOIN_FLOW = "join_order_status_streams"

SILVER_FLOWS = {
    "orders_bronze": SilverFlow("orders_silver", plans.orders_silver, plans.type_orders, plans.ORDER_RULES,
                                lambda rows: plans.malformed_times(rows, "orders", "order_timestamp"), "Typed orders"),
    "status_bronze": SilverFlow("status_silver", plans.status_silver, plans.type_status, plans.STATUS_RULES,
                                lambda rows: plans.malformed_times(rows, "status", "status_timestamp"), "Typed status events")}
MALFORMED_COLUMNS = "dataset string, source_file string, order_id bigint, column_name string, raw_value string"


class RuleFailure(RuntimeError):
    """A fail rule stopped a write."""


class Lakehouse:
    """The order lakehouse under one landing root and one table store."""

    #: The lookup and the materialized views: each refresh or edit replaces them, and earlier versions can be restored.
    REPLACED_TABLES = ("ref_countries", "gold_orders_by_date", "full_order_info_gold", "delivered_orders_gold", "cancelled_orders_gold")

    def __init__(self, spark: SparkSession, landing_root: str, store: TableStore, strict: bool = False,
                 schemas: dict | None = None):
        self.spark = spark
        self.landing_root = landing_root
        self.store = store
        self.strict = strict
        self.explicit = schemas or {}
        self.bronze_schemas: dict = {}
        self.changes = ChangeApplier(spark, store)
        self.timings: dict[str, float] = {}
        self._stop: dict = {}
        self._chosen: set[str] | None = None

    def _due(self, table: str) -> bool:
        """Whether the table's flow is to run: always in a full refresh, else if the table is chosen."""
        return self._chosen is None or table in self._chosen

    def _together(self, *flows: Callable) -> list:
        """Run flows that don't feed each other at the same time, with the settings that any of them needs."""
        with few_listing_tasks(self.spark), setting(self.spark, OPEN_WRITERS, 1):
            return side_by_side(self.spark, *flows)

    def _timed(self, stage: str, fn, *args):
        start = time.time()
        try:
            return fn(*args)
        finally:
            self.timings[stage] = round(time.time() - start, 3)

    # lookup -----------------------------------------------------------------
    def create_lookup(self, countries: DataFrame) -> DataFrame:
        """Create or replace the lookup table that enrichment reads."""
        return self.store.overwrite(countries.select("country_code", "country_name", "capital"),
                                    "ref_countries", "Country lookup")

    def apply_lookup_edits(self, updates: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
        """Conditional update of capitals from the edits up to ``as_of``; staged, then swapped in."""
        current = self.store.read("ref_countries")
        return self.store.overwrite(lookup_as_of(current, updates, as_of), "ref_countries",
                                    "Country lookup")

    # stages -----------------------------------------------------------------
    def _limits(self, flow: str) -> tuple[int | None, int | None]:
        """(files per trigger, batches before stopping) when ``flow`` is the one to stop."""
        if self._stop.get("flow") == flow:
            return self._stop.get("max_files", 1), self._stop.get("batches", 1)
        return None, None

    def _bronze(self, tables: tuple[str, ...] | None = None) -> None:
        feeds = {"orders_bronze": ORDERS, "status_bronze": STATUS, "customers_cdc_bronze": CUSTOMERS}
        self._together(*(partial(self._ingest, feed, table) for table, feed in feeds.items() if tables is None or table in tables))

    def _ingest(self, feed: Feed, table: str) -> None:
        if self._due(table):
            landing = f"{self.landing_root}/{feed.folder}"
            self.store.files.make_folder(landing)
            files, batches = self._limits(table)
            ingest_feed(self.spark, self.store, landing, feed, table, self.explicit.get(feed.folder),
                        max_files_per_trigger=files, stop_after_batches=batches)
        self.bronze_schemas[table] = self._stream_schema(table)

    def _stream_schema(self, table: str):
        return self.store.schemas.get(table) or self._declared_schema(table)

    def _declared_schema(self, table: str):
        feed = {"orders_bronze": ORDERS, "status_bronze": STATUS, "customers_cdc_bronze": CUSTOMERS}[table]
        payload = saved_schema(self.spark, f"{self.landing_root}/{feed.folder}",
                               self.store.checkpoint(table) + "_schema", self.explicit.get(feed.folder))
        fields = {f.name: f for f in payload.fields}
        ddl = ", ".join(f"{c} {fields[c].dataType.simpleString() if c in fields else 'string'}"
                        for c in feed.columns)
        return StructType.fromDDL(ddl + ", processing_time timestamp, source_file string")

    def _silver(self, run_id, started_at) -> None:
        def fill(bronze: str, flow: SilverFlow) -> None:
            files, batches = self._limits(flow.table)
            new = table_stream(self.spark, self.store, bronze, self.bronze_schemas[bronze], files)
            refine(new, self.store, flow, run_id, started_at, batches)

        self._together(*(partial(fill, bronze, flow) for bronze, flow in SILVER_FLOWS.items() if self._due(flow.table)))
        if not any(map(self.store.is_rebuilding, STREAMING_TABLES)):
            self._publish_reports()

    def _publish_reports(self) -> None:
        """Let SQL users read the rule counts and the malformed lines of both silver flows."""
        for name, folder, columns, comment in (
                ("quality_metrics", quality_path, QUALITY_COLUMNS, "Rule counts per refresh run"),
                ("malformed_value_quarantine", malformed_path, MALFORMED_COLUMNS, "Lines with malformed times")):
            folders = [folder(self.store.path(flow.table)) for flow in SILVER_FLOWS.values()]
            self.store.publish(name, columns, [(path, "true") for path in folders if self.store.files.names(path)], comment)

    def _strict(self) -> None:
        if not self._due("orders_strict_validation"):
            return
        orders = table_stream(self.spark, self.store, "orders_bronze", self.bronze_schemas["orders_bronze"])
        try:
            append_to_table(plans.strict_orders(orders, self.strict), self.store, "orders_strict_validation",
                            comment="Orders with every notification flag valid")
        except Exception as exc:
            if "notifications_must_be_valid" in str(exc):
                raise RuleFailure("rule notifications_must_be_valid failed; nothing committed") from exc
            raise

    def _enrich(self) -> None:
        if not self._due("orders_enriched_silver"):
            return
        orders = table_stream(self.spark, self.store, "orders_silver", self.store.schema("orders_silver"))
        lookup = self.store.read("ref_countries")
        append_to_table(plans.enrich_orders(orders, lookup), self.store, "orders_enriched_silver",
                        comment="Orders with the country as of processing", quality="silver")

    def _join(self) -> None:
        if not self._due("order_status_events_streaming"):
            return
        o_schema = self.store.schema("orders_silver")
        s_schema = self.store.schema("status_silver")
        # All new files at once: after some of them, the watermark could be past rows that wait in the others.
        _, batches = self._limits(JOIN_FLOW)
        orders = table_stream(self.spark, self.store, "orders_silver", o_schema)
        status = table_stream(self.spark, self.store, "status_silver", s_schema)
        append_matches(orders_and_status(orders, status), self.store, "order_status_events_streaming", JOIN_ORDER_STATUS,
                       flow=JOIN_FLOW, comment="Status events within a day of the order", quality="silver",
                       stop_after_batches=batches)

    def _windows(self) -> None:
        """Closed daily order windows under a two-day watermark.  They run alone, as they need a setting that would slow others."""
        if self._due("orders_daily_metrics"):
            orders = table_stream(self.spark, self.store, "orders_silver", self.store.schema("orders_silver"))
            # Each task sends on a row a day, so a few partitions do; every one costs a state store.
            with setting(self.spark, "spark.sql.shuffle.partitions", self.spark.sparkContext.defaultParallelism):
                append_to_table(daily_order_metrics(orders), self.store, "orders_daily_metrics", comment="Closed daily order windows",
                                quality="gold")

    def _deduplicate(self) -> None:
        """First copies of each order under a two-day watermark."""
        if self._due("orders_deduplicated"):
            orders = table_stream(self.spark, self.store, "orders_silver", self.store.schema("orders_silver"))
            append_matches(timed_orders(orders), self.store, "orders_deduplicated", DEDUP_ORDERS,
                           comment="First processed copy of each order", quality="silver")

    def _changes(self) -> None:
        if not self._due("customers_scd1"):
            return
        files, batches = self._limits("customers_cdc_flow")
        changes = table_stream(self.spark, self.store, "customers_cdc_bronze",
                               self.bronze_schemas["customers_cdc_bronze"], files)
        apply_change_stream(self.spark, self.store, changes, self.changes, stop_after_batches=batches)

    def _gold(self) -> None:
        store = self.store
        silver = store.read("orders_silver")
        status = store.read("status_silver")
        lookup = store.read("ref_countries")
        _, full = self._together(
            lambda: store.overwrite(plans.orders_by_date(plans.gold_input(silver)), "gold_orders_by_date",
                                    "Daily order metrics", "gold"),
            lambda: store.overwrite(plans.full_order_info(silver, plans.current_status(status), lookup),
                                    "full_order_info_gold", "Orders with latest status and country", "gold"))
        self._together(
            lambda: store.overwrite(plans.orders_in_status(full, "DELIVERED"), "delivered_orders_gold",
                                    "Delivered orders", "gold"),
            lambda: store.overwrite(plans.orders_in_status(full, "CANCELLED"), "cancelled_orders_gold",
                                    "Cancelled orders", "gold"))
        # Temporary views: named for SQL users, never stored.
        plans.gold_input(silver).createOrReplaceTempView("orders_gold_input")
        plans.latest_status(status).createOrReplaceTempView("latest_status")

    # entry points -------------------------------------------------------------
    def refresh(self, run_id: int | None = None, started_at: _dt.datetime | None = None,
                stop_after: dict | None = None) -> None:
        """Run every dataset once.  Raises :class:`RuleFailure` (after the other
        datasets are done) when the strict copy's fail rule stops its write.

        ``stop_after={"flow": name, "batches": n, "max_files": k}`` stops that
        flow after ``n`` micro-batches of ``k`` files each and raises
        ``InterruptedError``; the next refresh resumes every flow from its
        checkpoint.
        """
        started_at = started_at or _dt.datetime.now(_dt.timezone.utc)
        self.timings = {}
        self._stop = stop_after or {}
        failure = self._run_streams(run_id, started_at)
        self._timed("gold", self._gold)
        if failure is not None:
            raise failure

    def _run_streams(self, run_id: int | None, started_at: _dt.datetime) -> RuleFailure | None:
        """Every flow that is due, after those that feed it; the strict copy's failure is returned, so that the others run too."""
        def strict() -> RuleFailure | None:
            try:
                self._timed("strict", self._strict)
            except RuleFailure as failure:
                return failure

        self._timed("bronze", self._bronze)
        failure, *_ = self._together(strict, partial(self._timed, "silver", self._silver, run_id, started_at),
                                     partial(self._timed, "changes", self._changes))
        self._together(partial(self._timed, "enrich", self._enrich), partial(self._timed, "join", self._join),
                       partial(self._timed, "deduplicate", self._deduplicate))
        self._timed("windows", self._windows)
        return failure

    def rebuild(self, tables: Iterable[str]) -> set[str]:
        """Write streaming tables anew from their whole input, the current lookup and the current rules.

        Tables that they feed are rebuilt too; all others keep their rows and progress.  Readers see the earlier rows
        until every rebuilt table is complete.  Later refreshes go on from the new tables.  Returns the rebuilt tables.
        """
        rebuilt = set(tables)
        if unknown := rebuilt - set(STREAMING_TABLES):
            raise ValueError(f"no streaming tables: {', '.join(sorted(unknown))}")
        for table, inputs in STREAMING_TABLES.items():
            if rebuilt.intersection(inputs):
                rebuilt.add(table)
        names = set(rebuilt)
        if "order_status_events_streaming" in rebuilt:
            names.add(JOIN_FLOW)
        if rebuilt & {"customers_scd1", "customers_scd2"}:      # one flow writes both
            rebuilt |= {"customers_scd1", "customers_scd2"}
            names |= {"customers_scd1", "customers_scd2", *self.changes.storage}
        self._stop, self._chosen = {}, rebuilt
        try:
            with self.store.rebuilding(names):
                if failure := self._run_streams(None, _dt.datetime.now(_dt.timezone.utc)):
                    raise failure
        finally:
            self._chosen = None
            self._publish_reports()
            self.changes.publish()
        self._gold()
        return rebuilt

    def refresh_streams(self, tables: Iterable[str]) -> None:
        """Run only the flows of the named streaming tables, without the gold views."""
        self._stop, self._chosen = {}, set(tables)
        try:
            if failure := self._run_streams(None, _dt.datetime.now(_dt.timezone.utc)):
                raise failure
        finally:
            self._chosen = None

    def ingest(self, tables: tuple[str, ...] | None = None) -> None:
        """Run only the bronze ingest (all feeds, or the named bronze tables)."""
        self._stop = {}
        self._bronze(tables)

    def refresh_each_run(self, tables, datasets=None) -> DataFrame:
        """Replay the refresh schedule: before each run, land the files it picks up and
        bring the lookup to its start; then refresh.  Returns (run_id, dataset, rows).

        One streaming refresh per run: meant for schedules of modest length (for
        long histories the one-pass results in ``stratum.plans.runs`` give the same sizes).
        """

        datasets = datasets or [d for d in STORED_DATASETS
                                if d not in ("orders_strict_validation", "order_status_events_streaming")]
        staged = {feed: assign_run(tables.feed(feed), "landed_at", tables.runs, keep_started=False).cache()
                  for feed in FEEDS}
        out = []
        for run_id, started_at in tables.runs.orderBy("run_id").select("run_id", "started_at").collect():
            for feed, rows in staged.items():
                land_feed(rows.filter(F.col("run_id") == F.lit(run_id)), feed, self.landing_root).collect()
            self.create_lookup(tables.countries)
            self.apply_lookup_edits(tables.country_updates, started_at)
            self.refresh(run_id, started_at)
            out += [(run_id, d, self.read(d).count()) for d in datasets]
        for rows in staged.values():
            rows.unpersist()
        return self.spark.createDataFrame(out, "run_id bigint, dataset string, rows bigint")

    def read(self, dataset: str) -> DataFrame:
        if dataset in self.changes.tables:
            return self.changes.read(dataset)
        if dataset in ("quality_metrics", "malformed_value_quarantine"):
            return self.spark.table(f"{self.store.database}.{dataset}")
        return self.store.read(dataset)

    def sizes(self, datasets=STORED_DATASETS) -> DataFrame:
        """Rows per stored dataset, as a small DataFrame (dataset, rows)."""
        rows = [(d, self.read(d).count()) for d in datasets]
        return self.spark.createDataFrame(rows, "dataset string, rows bigint")

