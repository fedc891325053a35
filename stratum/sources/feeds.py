"""The raw inputs: three landed feeds, the country lookup, its edits and the refresh schedule.

Feed tables hold one row per landed JSON line with the file that held it
(``source_file``, a path under the feed's landing folder) and its landing time.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.text import base_name
from stratum.operators.runs import assign_run

# Payload columns of each feed, in their published order.
ORDER_COLUMNS = ("order_id", "order_timestamp", "customer_id", "country_code", "amount", "notifications")
STATUS_COLUMNS = ("order_id", "status", "status_timestamp")
CUSTOMER_COLUMNS = ("customer_id", "name", "country", "email", "operation", "sequence")


@dataclass(frozen=True)
class Feed:
    """A feed: its table, its landing folder name and payload columns."""

    table: str
    folder: str
    columns: tuple[str, ...]
    event_time: str | None = None


ORDERS = Feed("order_feed", "orders", ORDER_COLUMNS, "order_timestamp")
STATUS = Feed("status_feed", "status", STATUS_COLUMNS, "status_timestamp")
CUSTOMERS = Feed("customer_cdc_feed", "customers", CUSTOMER_COLUMNS)
FEEDS = (ORDERS, STATUS, CUSTOMERS)


class Tables:
    """Reads the input tables (one Parquet file or folder per table) under a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.folder, f"{name}.parquet"))

    def feed(self, feed: Feed) -> DataFrame:
        return self.table(feed.table)

    @property
    def runs(self) -> DataFrame:
        return self.table("refresh_runs")

    @property
    def countries(self) -> DataFrame:
        return self.table("countries")

    @property
    def country_updates(self) -> DataFrame:
        return self.table("country_updates")


def bronze_rows(feed_rows: DataFrame, feed: Feed, runs: DataFrame | None = None) -> DataFrame:
    """Feed rows as the bronze table holds them: payload, processing_time, source_file.

    ``source_file`` becomes the file's base name.  With the refresh schedule,
    each row also gets the run that ingests it (``run_id``) and that run's start
    as ``processing_time``; without it ``processing_time`` is the landing time.
    """
    cols = [F.col(c) for c in feed.columns]
    if runs is None:
        return feed_rows.select(*cols, F.col("landed_at").alias("processing_time"),
                                base_name("source_file").alias("source_file"))
    staged = assign_run(feed_rows.select(*cols, "source_file", "landed_at"), "landed_at", runs)
    return staged.select(*cols, F.col("run_started_at").alias("processing_time"),
                         base_name("source_file").alias("source_file"), "run_id")
