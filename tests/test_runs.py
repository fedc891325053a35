"""Per-run results computed in one pass equal recomputing every run from its own input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratum.operators.cdc import scd1, scd2
from stratum.plans import orders as plans
from stratum.plans import runs
from stratum.sources.feeds import CUSTOMERS, ORDERS, STATUS, Tables, bronze_rows
from tests.conftest import data_dir

STARTS = [dt.datetime(2026, 4, 1), dt.datetime(2026, 5, 15), dt.datetime(2026, 6, 1),
          dt.datetime(2026, 7, 20), dt.datetime(2026, 8, 1), dt.datetime(2026, 11, 1)]


@pytest.fixture(scope="module")
def inputs(spark):
    t = Tables(spark, data_dir("odd"))
    schedule = spark.createDataFrame([(i + 1, s) for i, s in enumerate(STARTS)], "run_id bigint, started_at timestamp")
    return (schedule, bronze_rows(t.feed(ORDERS), ORDERS, schedule).cache(),
            bronze_rows(t.feed(STATUS), STATUS, schedule).cache(),
            bronze_rows(t.feed(CUSTOMERS), CUSTOMERS, schedule).cache())


def recount(k, ob, sb, cb):
    ob, sb, cb = [df.filter(F.col("run_id") <= k) for df in (ob, sb, cb)]
    silver = plans.orders_silver(ob)
    status = plans.status_silver(sb)
    empty_lookup = silver.sparkSession.createDataFrame([], "country_code string, country_name string, capital string")
    full = plans.full_order_info(silver, plans.latest_status(status), empty_lookup)
    return {
        "orders_bronze": ob.count(), "status_bronze": sb.count(), "customers_cdc_bronze": cb.count(),
        "orders_silver": silver.count(), "status_silver": status.count(),
        "orders_enriched_silver": silver.count(), "full_order_info_gold": full.count(),
        "gold_orders_by_date": plans.orders_by_date(plans.gold_input(silver)).count(),
        "delivered_orders_gold": plans.orders_in_status(full, "DELIVERED").count(),
        "cancelled_orders_gold": plans.orders_in_status(full, "CANCELLED").count(),
        "customers_scd1": scd1(cb).count(), "customers_scd2": scd2(cb).count(),
    }


def test_sizes_by_run_equal_recomputation(spark, inputs):
    schedule, ob, sb, cb = inputs
    sizes = runs.sizes_by_run(schedule, ob, sb, cb).collect()
    got = {(r["run_id"], r["dataset"]): r["rows"] for r in sizes}
    for k in range(1, len(STARTS) + 1):
        for name, n in recount(k, ob, sb, cb).items():
            assert got[(k, name)] == n, (k, name)


def test_late_rows_match_definition(spark, inputs):
    schedule, ob, sb, _ = inputs
    o = plans.orders_silver(ob, extra=("run_id",)).select("run_id", F.col("order_timestamp").alias("event_time"))
    s = plans.status_silver(sb, extra=("run_id",)).select("run_id", F.col("status_timestamp").alias("event_time"))
    got = {(r["run_id"], r["stream"]): (r["rows"], r["late_rows"], r["watermark"])
           for r in runs.late_rows_by_run(schedule, {"orders": o, "status": s}).collect()}
    rows = {"orders": o.collect(), "status": s.collect()}
    for (k, stream), (n, late, mark) in got.items():
        maxima = []
        for name, rs in rows.items():
            earlier = [r["event_time"] for r in rs if r["run_id"] < k and r["event_time"] is not None]
            maxima.append(max(earlier) if earlier else None)
        expected_mark = None if None in maxima else min(maxima) - dt.timedelta(days=2)
        mine = [r["event_time"] for r in rows[stream] if r["run_id"] == k]
        assert mark == expected_mark
        assert n == len(mine)
        assert late == sum(1 for t in mine if t is not None and expected_mark is not None and t < expected_mark)


def test_daily_windows_equal_gold_without_late_rows(spark, inputs):
    schedule, ob, _, _ = inputs
    single = spark.createDataFrame([(1, dt.datetime(2027, 1, 1))], "run_id bigint, started_at timestamp")
    silver = plans.orders_silver(ob.withColumn("run_id", F.lit(1).cast("bigint")), extra=("run_id",))
    windows = runs.daily_metrics_by_run(single, silver)
    gold = plans.orders_by_date(plans.gold_input(silver)).filter(F.col("order_date").isNotNull())
    got = {r["window_start"].date(): (r["total_orders"], round(r["total_amount"], 6)) for r in windows.collect()}
    expected = {r["order_date"]: (r["total_orders"], round(r["total_amount"], 6)) for r in gold.collect()}
    assert got and all(expected[d] == v for d, v in got.items())


def test_change_targets_by_run_equal_recomputation(spark, inputs):
    schedule, _, _, cb = inputs
    got = {r["run_id"]: (r["live_customers"], r["versions"]) for r in runs.change_targets_by_run(schedule, cb).collect()}
    for k in range(1, len(STARTS) + 1):
        part = cb.filter(F.col("run_id") <= k)
        assert got[k] == (scd1(part).count(), scd2(part).count())


def test_streaming_replay_of_runs_equals_one_pass(spark, inputs, tmp_path):
    """Real incremental refreshes, one per run, give the sizes the one-pass computation gives."""
    from stratum.sources.tables import TableStore
    from stratum.streaming.refresh import Lakehouse

    schedule = inputs[0].filter(F.col("run_id") <= 3)
    t = Tables(spark, data_dir("odd"))

    class Scheduled:
        runs = schedule
        countries = t.countries
        country_updates = t.country_updates
        feed = staticmethod(t.feed)

    house = Lakehouse(spark, str(tmp_path / "landing"), TableStore(spark, str(tmp_path / "tables"), "replay"))
    replayed = {(r["run_id"], r["dataset"]): r["rows"] for r in house.refresh_each_run(Scheduled).collect()}
    one_pass = {(r["run_id"], r["dataset"]): r["rows"]
                for r in runs.sizes_by_run(schedule, *[bronze_rows(t.feed(f), f, schedule)
                                                       for f in (ORDERS, STATUS, CUSTOMERS)]).collect()}
    assert replayed == one_pass

    silver = plans.orders_silver(bronze_rows(t.feed(ORDERS), ORDERS, schedule), extra=("run_id",))
    expected_ids = {r["order_id"] for r in runs.dedup_by_run(schedule, silver).select("order_id").collect()}
    streamed = house.read("orders_deduplicated").select("order_id").collect()
    assert len(streamed) == len({r["order_id"] for r in streamed})
    assert {r["order_id"] for r in streamed} == expected_ids
    days = house.read("orders_daily_metrics").collect()
    assert len(days) == len({r["window_start"] for r in days})
    # Spark's windowed aggregate drops a late row only once its day has closed.
    expected_days = {r["window_start"]: (r["total_orders"], round(r["total_amount"], 6))
                     for r in runs.daily_metrics_by_run(schedule, silver, late_by="window").collect()}
    assert {r["window_start"]: (r["total_orders"], round(r["total_amount"], 6)) for r in days} == expected_days
