"""The streaming refresh: restarts, repeated calls, replacements and other sessions' settings."""

import datetime as dt
import os
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from stratum import datasets
from stratum.operators.cdc import scd1, scd2
from stratum.session import setting, side_by_side
from stratum.sources import FEEDS, Tables, land_feeds
from stratum.streaming import refresh
from stratum.streaming.refresh import RuleFailure
from tests import scenario
from tests.conftest import data_dir, normalized


def same_customers(spark, house):
    events = scenario.changes(spark)
    assert normalized(house.read("customers_scd1").collect()) == normalized(scd1(events).collect())
    assert normalized(house.read("customers_scd2").collect()) == normalized(scd2(events).collect())


def test_a_refresh_without_new_files_changes_nothing(spark, tmp_path):
    house = scenario.new_house(spark, f"file://{tmp_path}")      # a URI serves as well as a plain path
    scenario.land(spark, house.landing_root, 0, 1, 2)
    house.refresh()
    before = scenario.sizes(house)
    assert before["orders_bronze"] == 8 and before["order_status_events_streaming"] == 5
    house.refresh()
    assert scenario.sizes(house) == before
    same_customers(spark, house)
    assert not os.path.exists("file:")


def test_strict_rule_fails_and_commits_nothing(spark, tmp_path):
    house = scenario.new_house(spark, str(tmp_path), strict=True)
    scenario.land(spark, house.landing_root, 0)
    with pytest.raises(RuleFailure, match="notifications_must_be_valid"):
        house.refresh()
    assert house.read("orders_strict_validation").count() == 0
    assert house.read("orders_silver").count() == 4


@pytest.mark.parametrize("flow", ["orders_bronze", "orders_silver", "join_order_status_streams", "customers_cdc_flow"])
def test_restart_after_stop(spark, tmp_path, flow):
    house = scenario.new_house(spark, str(tmp_path))
    scenario.land(spark, house.landing_root, 0, 1, 2)
    with pytest.raises(InterruptedError):
        house.refresh(stop_after={"flow": flow, "batches": 1, "max_files": 1})
    house.refresh()
    got = scenario.sizes(house)
    assert (got["orders_bronze"], got["orders_silver"], got["status_silver"], got["customers_cdc_bronze"]) == (8, 7, 6, 8)
    assert got["order_status_events_streaming"] == 5
    same_customers(spark, house)
    counted = house.read("quality_metrics").groupBy("dataset", "rule").agg(F.sum(F.col("passed") + F.col("failed"))).collect()
    assert {tuple(row) for row in counted} == {
        ("orders_silver", "valid_notifications", 8), ("orders_silver", "valid_customer_id", 8),
        ("status_silver", "valid_order_id", 7), ("status_silver", "known_status", 7)}


def test_a_failed_replacement_leaves_the_earlier_rows(spark, tmp_path):
    house = scenario.new_house(spark, str(tmp_path))
    broken = house.store.read("ref_countries").withColumn("capital", F.when(F.col("country_code") == "PL", F.raise_error(F.lit("stop"))))
    with pytest.raises(Exception, match="stop"):
        house.store.overwrite(broken, "ref_countries")
    assert normalized(house.store.read("ref_countries").collect()) == normalized(scenario.COUNTRIES)
    assert spark.table(f"{house.store.database}.ref_countries").count() == 4


def test_refresh_all_twice_with_the_same_folders(spark, tmp_path):
    folder, roots = data_dir("sf0.001"), {"landing_root": str(tmp_path), "database": "twice"}
    first = datasets.refresh_all(spark, folder, **roots).collect()
    assert datasets.refresh_all(spark, folder, **roots).collect() == first


def test_refresh_over_landed_feeds_equals_batch_datasets(spark):
    folder = data_dir("sf0.001")
    house = datasets.landed_lakehouse(spark, folder)
    house.refresh()
    for name, batch in (("orders_silver", datasets.orders_silver), ("status_silver", datasets.status_silver),
                        ("gold_orders_by_date", datasets.gold_orders_by_date), ("customers_scd1", datasets.customers_scd1),
                        ("order_status_events_streaming", datasets.order_status_pairs_batch), ("customers_scd2", datasets.customers_scd2),
                        ("cancelled_orders_gold", datasets.cancelled_orders_gold)):
        stored, expected = house.read(name).drop("processing_time"), batch(spark, folder).drop("processing_time")
        assert normalized(stored.collect()) == normalized(expected.collect()), name
    assert house.read("malformed_value_quarantine").count() == datasets.malformed_value_quarantine(spark, folder).count()
    assert house.read("cdc_rejected_events").count() == datasets.cdc_rejected_events(spark, folder).count()


def test_an_edit_after_the_last_run_changes_no_order(spark):
    from stratum.operators.lookup import lookup_by_run
    day = lambda n: dt.datetime(2026, 5, n)
    countries = spark.createDataFrame(scenario.COUNTRIES, "country_code string, country_name string, capital string")
    edits = spark.createDataFrame([("PT", "Porto", day(2)), ("PT", "Faro", day(2)), ("PT", "Braga", day(9)), ("NO", "Bergen", day(9)), ("XX", "?", day(1))],
                                  "country_code string, capital string, updated_at timestamp")
    runs = spark.createDataFrame([(1, day(1)), (2, day(2)), (3, day(3))], "run_id bigint, started_at timestamp")
    spans = {tuple(row) for row in lookup_by_run(countries, edits, runs).drop("country_name").collect()}
    assert spans == {("NO", "Oslo", None, None), ("PL", "Warsaw", None, None), ("IE", "Dublin", None, None),
                     ("PT", "Lisbon", None, 2), ("PT", "Porto", 2, None)}


def test_a_refresh_caches_no_rows(spark, tmp_path, monkeypatch):
    cached = []
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda rows, *level: cached.append(rows.columns) or rows)
    house = scenario.new_house(spark, str(tmp_path))
    scenario.land(spark, house.landing_root, 0, 1)
    house.refresh()
    assert not cached and house.read("orders_silver").count() > 0


def test_daily_windows_keep_a_state_store_per_core_at_most(spark, tmp_path):
    house = scenario.new_house(spark, str(tmp_path))
    scenario.land(spark, house.landing_root, 0)
    with setting(spark, "spark.sql.shuffle.partitions", 3 * spark.sparkContext.defaultParallelism):
        house.refresh()
    stores = house.store.files.names(f"{house.store.checkpoint('orders_daily_metrics')}/state/0")
    assert 0 < sum(name.isdigit() for name in stores) <= spark.sparkContext.defaultParallelism


def test_a_refresh_runs_independent_flows_at_the_same_time(spark, tmp_path, monkeypatch):
    house = scenario.new_house(spark, str(tmp_path))
    together = Barrier(3, timeout=60)
    monkeypatch.setattr(refresh, "ingest_feed", lambda *args, **options: together.wait())
    monkeypatch.setattr(house, "_stream_schema", lambda table: None)
    house.ingest()
    assert set(house.bronze_schemas) == {"orders_bronze", "status_bronze", "customers_cdc_bronze"}


def test_the_first_failure_is_raised_once_all_have_ended(spark):
    ended = []

    def fail():
        raise ValueError("stop")

    with pytest.raises(ValueError, match="stop"):
        side_by_side(spark, fail, lambda: ended.append(spark.range(3).count()))
    assert ended == [3] and side_by_side(spark) == []


def test_a_restart_lands_every_line_once(spark, monkeypatch):
    landed = []

    def land(*args):
        landed.append(land_feeds(*args))
        return landed[-1]

    monkeypatch.setattr(datasets, "land_feeds", land)
    folder = data_dir("sf0.001")
    sizes = {row.dataset: row.rows for row in datasets.restart_after_stop(spark, folder).collect()}
    tables = Tables(spark, folder)
    rows = {feed.folder: tables.feed(feed).count() for feed in FEEDS}
    assert sum(part.agg(F.sum("rows")).first()[0] for part in landed) == sum(rows.values())
    assert [sizes[name] for name in ("orders_bronze", "status_bronze", "customers_cdc_bronze")] == list(rows.values())
    assert sizes["customers_scd2"] == datasets.customers_scd2(spark, folder).count()
