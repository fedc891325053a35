"""The country lookup and its recorded edits.

The lookup is a small static table; its edits change one capital at a time.
Applying every edit up to a time T (latest ``updated_at`` wins, then the
greatest capital) gives the lookup as of T.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.operators.runs import assign_run


def latest_edits(updates: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Per country_code, the winning edit with updated_at not after ``as_of``."""
    if as_of is not None:
        updates = updates.filter(F.col("updated_at") <= F.lit(as_of))
    return (updates.groupBy("country_code")
            .agg(F.max(F.struct("updated_at", "capital")).alias("_e"))
            .select("country_code", F.col("_e.capital").alias("new_capital")))


def lookup_as_of(countries: DataFrame, updates: DataFrame,
                 as_of: _dt.datetime | None = None) -> DataFrame:
    """The lookup with its edits up to ``as_of`` applied: a conditional row update.

    Codes compare exactly; edits for codes not in the lookup add no row.
    """
    edits = latest_edits(updates, as_of)
    joined = countries.join(F.broadcast(edits), "country_code", "left")
    return joined.select("country_code", "country_name",
                         F.coalesce("new_capital", "capital").alias("capital"))


def lookup_by_run(countries: DataFrame, updates: DataFrame, runs: DataFrame) -> DataFrame:
    """The lookup over time: each capital with the runs ``from_run`` to before ``to_run`` that used it.

    An edit applies to the first run that starts at or after it; an edit after the last run applies to none.  Both
    bounds are NULL where open.  Built from the lookup, its edits and the schedule alone, which don't grow with the
    orders.
    """
    edits = updates.withColumn("_at", F.col("updated_at") - F.expr("INTERVAL 1 MICROSECOND"))
    edits = assign_run(edits, "_at", runs, keep_started=False).filter(F.col("run_id").isNotNull())
    # Several edits of a country before the same run: the last one wins.
    edits = edits.groupBy("country_code", "run_id").agg(F.max(F.struct("updated_at", "capital")).alias("_e")).select(
        "country_code", F.col("run_id").alias("from_run"), F.col("_e.capital").alias("_edited"))
    base = countries.select("country_code", F.lit(None).cast("bigint").alias("from_run"),
                            F.lit(None).cast("string").alias("_edited"))
    order = Window.partitionBy("country_code").orderBy(F.col("from_run").asc_nulls_first())
    spans = base.unionByName(edits).select(
        "country_code", "from_run", F.lead("from_run").over(order).alias("to_run"),
        F.last("_edited", ignorenulls=True).over(order).alias("_edited"))
    return spans.join(countries.select("country_code", "country_name", "capital"), "country_code").select(
        "country_code", "country_name", F.coalesce("_edited", "capital").alias("capital"), "from_run", "to_run")
