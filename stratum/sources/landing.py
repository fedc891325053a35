"""Landing feed rows as JSON-lines files, standing in for arriving feeds.

Every row becomes one JSON object line (built JVM-side by ``to_json``; NULL
fields are left out) in the file ``<root>/<folder>/<source_file>``.  Rows are
hash-partitioned by file, so each file is written by exactly one task.  A task
appends lines to its files as they come and holds none back, so it needs no more
memory for larger files.  A file is first written under a hidden name and renamed when complete:
a reader listing the folder never sees a partial file, and a retried task
simply rewrites it.  The landing root may be a plain path or a URI of a file system
that every executor reaches.
"""

from __future__ import annotations

import math
import posixpath
import re
import uuid
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.sources.feeds import Feed

_SUMMARY_SCHEMA = "file string, rows bigint"
#: More rows get more tasks, up to as many as Spark deals rows out to without collecting them in memory first.
ROWS_PER_TASK, MOST_TASKS_FOR_ROWS = 500_000, 200
#: A task keeps its files open until it has seen all rows: more files get more tasks.
FILES_PER_TASK = 50


def _write_files(root: str):
    def writer(batches):
        # Spark writes local URIs with one slash, Arrow reads them with three.
        system, base = pyarrow.fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", root))
        handles, rows = {}, Counter()
        for batch in batches:
            by_file = pa.Table.from_batches([batch]).group_by("_file", use_threads=False).aggregate([("_line", "list"), ("_line", "count")])
            texts = pc.binary_join(by_file["_line_list"], "\n")
            for path, text, count in zip(by_file["_file"].to_pylist(), texts, by_file["_line_count"].to_pylist()):
                if path not in handles:
                    final = posixpath.join(base, path)
                    folder, name = posixpath.split(final)
                    system.create_dir(folder, recursive=True)
                    tmp = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
                    handles[path] = system.open_output_stream(tmp, compression=None), tmp, final
                handles[path][0].write(text.as_buffer())
                handles[path][0].write(b"\n")
                rows[path] += count
        for handle, tmp, final in handles.values():
            handle.close()
            system.move(tmp, final)
        yield pa.RecordBatch.from_arrays([pa.array([*rows], pa.string()), pa.array([*rows.values()], pa.int64())], ["file", "rows"])

    return writer


def land_feed(rows: DataFrame, feed: Feed, root: str, partitions: int | None = None) -> DataFrame:
    """Write one feed's rows under ``<root>/<feed.folder>/``; returns (file, rows) per file written.

    Lazy: the files are written when the returned DataFrame is computed.
    """
    target = f"{root}/{feed.folder}"
    payload = F.to_json(F.struct(*[F.col(c) for c in feed.columns]))
    lines = rows.select(F.col("source_file").alias("_file"), payload.alias("_line"))
    n = partitions or rows.sparkSession.sparkContext.defaultParallelism
    return lines.repartition(n, "_file").mapInArrow(_write_files(target), _SUMMARY_SCHEMA)


def land_feeds(tables, feeds, root: str, summary_path: str, only: Column | None = None) -> DataFrame:
    """Land several feeds and store the per-file summary (feed, file, rows) at ``summary_path``.

    ``only`` is a condition on the feed rows that keeps or leaves out whole files."""
    parts = None
    for feed in feeds:
        rows = tables.feed(feed) if only is None else tables.feed(feed).filter(only)
        lines, files = rows.agg(F.count(F.lit(1)), F.approx_count_distinct("source_file")).first()
        tasks = max(tables.spark.sparkContext.defaultParallelism, min(math.ceil(lines / ROWS_PER_TASK), MOST_TASKS_FOR_ROWS),
                    math.ceil(files / FILES_PER_TASK))
        part = land_feed(rows, feed, root, tasks).select(F.lit(feed.folder).alias("feed"), "file", "rows")
        parts = part if parts is None else parts.unionByName(part)
    summary = parts.groupBy("feed", "file").agg(F.sum("rows").cast("bigint").alias("rows"))
    summary.write.mode("overwrite").parquet(summary_path)
    return tables.spark.read.parquet(summary_path)
