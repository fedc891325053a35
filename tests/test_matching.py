"""Streams that match rows of different micro-batches: what waits, what is late, and what is released."""

import datetime as dt

from stratum.sources.tables import PART, TableStore
from stratum.streaming.jobs import append_matches, waiting_path
from stratum.streaming.stateful import DEDUP_ORDERS, JOIN_ORDER_STATUS, orders_and_status, timed_orders

ORDERS = "order_id bigint, order_timestamp timestamp, customer_id bigint, country_code string, amount double"
STATUS = "order_id bigint, status_timestamp timestamp, status string"


def at(day, hour=0):
    return dt.datetime(2026, 5, day, hour)


def test_orders_meet_statuses_of_other_batches(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), "matching")
    batches = [([(1, at(1)), (2, at(9)), (None, at(9))], [(1, at(1, 5)), (2, at(9)), (3, at(9, 2)), (1, None)]),
               ([(3, at(9, 1)), (3, at(9, 3)), (1, at(1)), (5, None)], [(2, at(10)), (2, at(10, 1)), (1, at(1, 6))]),
               ([(4, at(20))], [(4, at(20)), (2, at(9, 9))])]
    expected = {(1, at(1), at(1, 5)), (2, at(9), at(9))}
    for number, (orders, status) in enumerate(batches):
        spark.createDataFrame([(*row, 7, "PL", 1.0) for row in orders], ORDERS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/o")
        spark.createDataFrame([(*row, "SHIPPED") for row in status], STATUS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/s")
        streams = (spark.readStream.schema(ORDERS).parquet(f"{tmp_path}/o"), spark.readStream.schema(STATUS).parquet(f"{tmp_path}/s"))
        append_matches(orders_and_status(*streams), store, "pairs", JOIN_ORDER_STATUS)
        expected |= [set(), {(3, at(9, 1), at(9, 2)), (2, at(9), at(10))}, {(4, at(20), at(20)), (2, at(9), at(9, 9))}][number]
        pairs = store.read("pairs").select("order_id", "order_timestamp", "status_timestamp").collect()
        assert sorted(map(tuple, pairs)) == sorted(expected)
    # Nothing is kept in the executors' memory, and rows that later ones can't meet are released.
    assert not store.files.exists(f"{store.checkpoint('pairs')}/state")
    waiting = spark.read.parquet(f"{waiting_path(store.path('pairs'))}/{PART}=1")
    assert {row.order_id for row in waiting.collect()} == {None, 2, 3}


def test_copies_in_later_batches_are_dropped(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), "copies")
    for rows, kept in (([(1, at(1)), (1, at(1)), (2, at(9))], [1, 2]), ([(2, at(9)), (3, at(8)), (1, at(1))], [1, 2, 3])):
        spark.createDataFrame([(*row, 7, "PL", 1.0) for row in rows], ORDERS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/o")
        append_matches(timed_orders(spark.readStream.schema(ORDERS).parquet(f"{tmp_path}/o")), store, "firsts", DEDUP_ORDERS)
        assert sorted(row.order_id for row in store.read("firsts").collect()) == kept
    assert not store.files.exists(f"{store.checkpoint('firsts')}/state")
