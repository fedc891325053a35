"""Physical-plan properties the datasets rely on at scale."""

import pytest

from stratum import datasets
from tests.conftest import data_dir


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_scans_prune_columns_and_push_filters(spark, folder):
    p = plan(datasets.orders_gold_input(spark, folder))
    pushed = p.split("PushedFilters: ")[1].split("]")[0]
    assert "IsNotNull(customer_id)" in pushed and "GreaterThan(amount,0.0)" in pushed
    read_schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "source_file" not in read_schema and "landed_at" not in read_schema
    assert "amount" in read_schema and "notifications" in read_schema


def test_latest_status_combines_before_the_shuffle(spark, folder):
    p = plan(datasets.latest_status(spark, folder))
    assert "partial_max" in p
    assert p.index("partial_max") > p.index("Exchange hashpartitioning(order_id")


def test_order_views_read_only_the_status_and_its_time(spark, folder):
    p = plan(datasets.full_order_info_gold(spark, folder))
    assert "ReadSchema: struct<order_id:bigint,status:string,status_timestamp:string>" in p


def test_run_schedule_is_broadcast(spark, folder):
    p = plan(datasets.orders_silver(spark, folder))
    assert "BroadcastHashJoin" in p and "BroadcastExchange" in p


def test_band_join_is_keyed_on_order_and_day(spark, folder):
    # Small inputs are broadcast, large ones sort-merge joined; either way on (order_id, day).
    p = plan(datasets.order_status_pairs_batch(spark, folder))
    join = next(line for line in p.split("\n") if "HashJoin [" in line or "SortMergeJoin [" in line)
    keys = join.split("[", 1)[1].split("]", 1)[0]
    assert keys.startswith("order_id") and "_day" in keys
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_successor_windows_partition_by_key_and_bucket(spark, folder):
    p = plan(datasets.status_transitions(spark, folder))
    assert "Window [lead(" in p
    assert "_bkt" in p


def test_type2_history_has_no_cartesian_product(spark, folder):
    p = plan(datasets.customers_scd2(spark, folder))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_type2_history_reads_the_change_log_once(spark, folder):
    history = datasets.customers_scd2(spark, folder)
    history.collect()      # a shuffle that both parts need is found to be the same while the query runs
    assert plan(history).split("== Initial Plan ==")[0].count("FileScan") == 1
