"""Which refresh run picks up a row.

A landed file is processed by the first refresh run that starts after it
landed.  Finding it is an as-of (range) join between the rows and the run
schedule.  Instead of a nested-loop join, each run's interval
``[previous start, start)`` is expanded into the calendar days it touches and
the rows join it on their landing day (an equi-join), then keep the interval
that contains them.  The schedule is tiny next to the feeds; it is broadcast
only after its expanded size has been counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest expanded schedule (rows of run x day) that is broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def run_intervals(runs: DataFrame) -> DataFrame:
    """run_id, run_started_at and run_from (the previous run's start, NULL for the first).

    A window over the whole schedule: one row per refresh, a small table that
    grows with elapsed time only.
    """
    order = Window.orderBy("started_at", "run_id")
    return runs.select("run_id", F.col("started_at").alias("run_started_at"),
                       F.lag("started_at").over(order).alias("run_from"))


def _day_buckets(intervals: DataFrame) -> DataFrame:
    start_day = F.to_date(F.coalesce("run_from", "run_started_at"))
    return intervals.withColumn(
        "_day", F.explode(F.sequence(start_day, F.to_date("run_started_at"))))


def maybe_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when its counted size is within ``limit`` rows."""
    return F.broadcast(df) if df.count() <= limit else df


def assign_run(df: DataFrame, time_col: Column | str, runs: DataFrame,
               keep_started: bool = True) -> DataFrame:
    """Add run_id (and run_started_at): the first run with started_at > time.

    Rows after the last run get NULL.  Rows before the first run belong to it.
    """
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    intervals = run_intervals(runs)
    first_day = intervals.agg(F.min(F.to_date("run_started_at"))).first()[0]
    buckets = maybe_broadcast(_day_buckets(intervals))
    rows = df.withColumn("_t", t).withColumn(
        "_day", F.greatest(F.to_date("_t"), F.lit(first_day)))
    cond = ((rows["_day"] == buckets["_day"])
            & (buckets["run_from"].isNull() | (rows["_t"] >= buckets["run_from"]))
            & (rows["_t"] < buckets["run_started_at"]))
    joined = rows.join(buckets, cond, "left")
    keep = [rows[c] for c in df.columns] + [buckets["run_id"]]
    if keep_started:
        keep.append(buckets["run_started_at"])
    return joined.select(*keep)
