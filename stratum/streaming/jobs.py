"""Structured Streaming jobs of a refresh.

Every job reads its input incrementally (new landed files, or rows appended to
an upstream table), writes an append-only Parquet table and keeps its progress
in its own checkpoint, so a rerun processes only what is new and a restart
after a failure neither loses nor repeats rows.  Jobs run with the
``availableNow`` trigger: process everything available, then stop.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stratum.operators.quality import Rule, rule_report
from stratum.session import few_listing_tasks, setting
from stratum.sources.feeds import Feed
from stratum.sources.json_ingest import saved_schema, stream_landed
from stratum.sources.tables import PART, TableStore
from stratum.streaming.stateful import NEW, WATERMARK, Matching

OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def run_available(writer, path: str | None = None, stop_after_batches: int | None = None) -> StreamingQuery:
    """Start a configured ``DataStreamWriter`` on ``availableNow`` and wait for it to finish.

    With ``stop_after_batches`` the query is stopped once that many micro-batches
    have completed (possibly while the next one runs) and ``InterruptedError``
    is raised; a later start on the same checkpoint resumes it.
    """
    writer = writer.trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    if stop_after_batches:
        while query.isActive and len(query.recentProgress) < stop_after_batches:
            query.awaitTermination(0.1)
        query.stop()
        raise InterruptedError(f"{query.name} stopped after {stop_after_batches} batch(es)")
    query.awaitTermination()
    return query


def table_stream(spark: SparkSession, store: TableStore, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """New rows appended to a stored table since the reader's last run."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(store.path(name)).select(*schema.names)


def append_to_table(df: DataFrame, store: TableStore, name: str, flow: str | None = None,
                    comment: str | None = None, quality: str | None = None,
                    stop_after_batches: int | None = None) -> None:
    """Append a stream to a Parquet table with its own checkpoint; register the table, also if the flow stops."""
    flow, columns = flow or name, df.schema.toDDL()
    store.files.make_folder(store.path(name))
    writer = (df.withColumn(PART, F.lit(store.next_part(name))).writeStream.format("parquet").queryName(flow).partitionBy(PART)
              .option("checkpointLocation", store.checkpoint(flow)).outputMode("append"))
    try:
        # All rows go to one part: with a writer open for it, Spark needn't sort them by part.
        with setting(store.spark, OPEN_WRITERS, 1):
            run_available(writer, store.path(name), stop_after_batches)
    finally:
        store.register(name, columns, comment, quality)


def ingest_feed(spark: SparkSession, store: TableStore, landing: str, feed: Feed, table: str,
                schema: StructType | None = None, max_files_per_trigger: int | None = None,
                stop_after_batches: int | None = None) -> None:
    """Bronze ingest: new JSON files under ``landing`` appended with ingest time and file name.

    The schema is inferred from the landed files on the first run, saved
    beside the checkpoint and reused afterwards; an explicit ``schema``
    replaces it.  ``stop_after_batches`` stops the stream part-way (to
    exercise restarts).
    """
    inferred = saved_schema(spark, landing, store.checkpoint(table) + "_schema", schema)
    with few_listing_tasks(spark):
        append_to_table(stream_landed(spark, landing, feed, inferred, max_files_per_trigger), store, table,
                        comment=f"Raw {feed.folder} lines as landed", quality="bronze", stop_after_batches=stop_after_batches)


QUALITY_COLUMNS = ("run_id bigint, timestamp timestamp, dataset string, rule string, action string, passed bigint, "
                   "failed bigint")


@dataclass(frozen=True)
class SilverFlow:
    """How a bronze table becomes a silver one: the rows kept, those that the ``rules`` are counted on, and those set aside."""

    table: str
    keep: Callable[[DataFrame], DataFrame]
    typed: Callable[[DataFrame], DataFrame]
    rules: Sequence[Rule]
    malformed: Callable[[DataFrame], DataFrame]
    comment: str


def refine(bronze: DataFrame, store: TableStore, flow: SilverFlow, run_id: int | None, started_at: _dt.datetime,
           stop_after_batches: int | None = None) -> None:
    """Write new bronze rows to the silver table, count its rules, and set malformed lines aside.

    Every micro-batch writes a part of its own to each output, and a repeated batch writes the same parts again.  So no
    row is kept or counted twice, wherever an earlier run stopped.  Each output reads only the columns that it needs from
    the bronze files, so a large batch takes no more of the executors' memory than a small one.
    """
    path = store.path(flow.table)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = rule_report(flow.typed(batch), flow.table, flow.rules).filter("passed + failed > 0").select(
            F.lit(run_id).cast("bigint").alias("run_id"), F.lit(started_at).cast("timestamp").alias("timestamp"), "*")
        # The table comes last: once its part is there, the others are.
        for folder, rows in ((quality_path(path), counts), (malformed_path(path), flow.malformed(batch)), (path, flow.keep(batch))):
            rows.write.mode("overwrite").parquet(f"{folder}/{PART}={batch_id}")

    store.files.make_folder(path)
    writer = bronze.writeStream.queryName(flow.table).foreachBatch(write).option("checkpointLocation", store.checkpoint(flow.table))
    try:
        run_available(writer, stop_after_batches=stop_after_batches)
    finally:
        store.register(flow.table, flow.keep(bronze).schema.toDDL(), flow.comment, "silver")


def append_matches(rows: DataFrame, store: TableStore, name: str, matching: Matching, flow: str | None = None,
                   comment: str | None = None, quality: str | None = None, stop_after_batches: int | None = None) -> None:
    """Append what new rows of a stream give together with those that wait, and let rows wait for later ones.

    Rows behind the watermark are dropped: two days before the latest event time of earlier micro-batches, in whichever
    input is further behind.  Every micro-batch writes a part of its own to the table and to the waiting rows, made from
    the part before, so a repeated batch writes the same parts again.
    """
    path, flow = store.path(name), flow or name
    waiting = waiting_path(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        before = json.loads(store.files.read_text(f"{waiting}/{batch_id - 1}.json")) if batch_id else [None] * len(matching.times)
        newest = batch.agg(*(F.max(F.unix_micros(time)) for time in matching.times)).first()
        latest = [max((t for t in times if t is not None), default=None) for times in zip(before, newest)]
        rows = batch.withColumn(NEW, F.lit(True))
        if None not in before:
            rows = rows.filter(F.coalesce(*matching.times) >= _watermark(before))
        if batch_id:
            kept = batch.sparkSession.read.parquet(f"{waiting}/{PART}={batch_id - 1}")
            rows = rows.unionByName(kept.withColumn(NEW, F.lit(False)), allowMissingColumns=True)
        left = rows if None in latest else matching.wait(rows, _watermark(latest))
        left.drop(NEW).write.mode("overwrite").parquet(f"{waiting}/{PART}={batch_id}")
        store.files.write_text(f"{waiting}/{batch_id}.json", json.dumps(latest))
        matching.emit(rows).write.mode("overwrite").parquet(f"{path}/{PART}={batch_id}")

    store.files.make_folder(path)
    writer = rows.writeStream.queryName(flow).foreachBatch(write).option("checkpointLocation", store.checkpoint(flow))
    try:
        run_available(writer, stop_after_batches=stop_after_batches)
    finally:
        store.register(name, matching.emit(rows.withColumn(NEW, F.lit(True))).schema.toDDL(), comment, quality)


def _watermark(latest: Sequence[int]) -> Column:
    return F.timestamp_micros(F.lit(min(latest))) - F.expr(f"INTERVAL {WATERMARK}")


def waiting_path(path: str) -> str:
    """Folder of the rows that wait for later ones to match, and of the latest event times."""
    return f"{path}_waiting"


def quality_path(silver_path: str) -> str:
    """Folder of a silver table's rule counts."""
    return f"{silver_path}_quality"


def malformed_path(silver_path: str) -> str:
    """Folder of the lines set aside on the way to a silver table."""
    return f"{silver_path}_malformed"
