"""Schema inference saved and reused; empty landing folders with a given schema."""

import json
import os

from pyspark.sql.types import StructType

from stratum.sources.feeds import ORDERS, STATUS
from stratum.sources.json_ingest import infer_schema, saved_schema, scan_landed
from stratum.sources.landing import land_feed
from stratum.sources.tables import TableStore
from stratum.streaming.jobs import ingest_feed
from stratum.streaming.refresh import Lakehouse

ORDER_DDL = ("order_id bigint, order_timestamp string, customer_id bigint, country_code string, amount double, "
             "notifications string")


def write_lines(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        for r in rows:
            fh.write(json.dumps(r, ensure_ascii=False) + "\n")


def test_inferred_schema_is_saved_and_reused(spark, tmp_path):
    landing = str(tmp_path / "orders")
    # Made-up order lines for the test.
    write_lines(os.path.join(landing, "batch_00001"), "orders-a.json", [
        {"order_id": 1, "order_timestamp": "2026-09-01 10:00:00", "customer_id": 7, "country_code": "FR",
         "amount": 12.5, "notifications": "Y"},
        {"order_id": 2, "order_timestamp": "2026-09-01T11:00:00", "customer_id": None, "country_code": "ÉS",
         "amount": 3, "notifications": "N"}])
    store = TableStore(spark, str(tmp_path / "tables"), "ingest_a")
    ingest_feed(spark, store, landing, ORDERS, "orders_bronze")
    schema_file = os.path.join(store.checkpoint("orders_bronze") + "_schema", "schema.json")
    saved = StructType.fromJson(json.load(open(schema_file)))
    assert {f.name: f.dataType.simpleString() for f in saved.fields} == {
        "amount": "double", "country_code": "string", "customer_id": "bigint", "notifications": "string",
        "order_id": "bigint", "order_timestamp": "string"}

    write_lines(os.path.join(landing, "batch_00002"), "orders-b.json", [
        {"order_id": 3, "order_timestamp": "2026-09-02 10:00:00", "customer_id": 8, "country_code": "DE",
         "amount": 1.25, "notifications": "Y", "coupon": "NEW10"}])
    ingest_feed(spark, store, landing, ORDERS, "orders_bronze")
    bronze = store.read("orders_bronze")
    assert "coupon" not in bronze.columns
    assert sorted(r["order_id"] for r in bronze.collect()) == [1, 2, 3]
    assert {r["country_code"] for r in bronze.collect()} == {"FR", "ÉS", "DE"}
    assert saved_schema(spark, landing, os.path.dirname(schema_file)) == saved


def test_first_refresh_over_empty_folders_with_schemas(spark, tmp_path):
    schemas = {
        "orders": StructType.fromDDL(ORDER_DDL),
        "status": StructType.fromDDL("order_id bigint, status string, status_timestamp string"),
        "customers": StructType.fromDDL("customer_id bigint, name string, country string, email string, "
                                        "operation string, sequence bigint"),
    }
    house = Lakehouse(spark, str(tmp_path / "landing"), TableStore(spark, str(tmp_path / "tables"), "empty_a"),
                      schemas=schemas)
    house.create_lookup(spark.createDataFrame([("FR", "France", "Paris")],
                                              "country_code string, country_name string, capital string"))
    house.refresh()
    sizes = {r["dataset"]: r["rows"] for r in house.sizes().collect()}
    assert set(sizes.values()) == {0}
    house.refresh()
    assert {r["rows"] for r in house.sizes().collect()} == {0}


def test_landing_gives_more_rows_more_tasks(spark, tmp_path, monkeypatch):
    from stratum.sources import landing
    from stratum.sources.feeds import Tables
    asked = []
    land = landing.land_feed
    monkeypatch.setattr(landing, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(landing, "land_feed", lambda rows, feed, root, tasks=None: asked.append(tasks) or land(rows, feed, root, tasks))
    spark.range(995).selectExpr("id AS order_id", "'SHIPPED' AS status", "'2026-05-01 10:00:00' AS status_timestamp",
                                "concat('batch_00001/', id % 3, '.json') AS source_file").write.parquet(f"{tmp_path}/status_feed.parquet")
    landed = landing.land_feeds(Tables(spark, str(tmp_path)), (STATUS,), f"{tmp_path}/landing", f"{tmp_path}/landed")
    assert asked == [100]
    assert sorted(row.rows for row in landed.collect()) == [331, 332, 332]
    assert spark.read.option("recursiveFileLookup", "true").json(f"{tmp_path}/landing/status").distinct().count() == 995


def test_listing_many_folders_takes_a_task_per_core(spark, tmp_path):
    for i in range(3 * spark.sparkContext.defaultParallelism):
        write_lines(f"{tmp_path}/batch_{i:05}", "orders.json", [{"order_id": i}])
    threshold = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "2")
    spark.sparkContext.setJobGroup("listing", "many folders")
    try:
        assert infer_schema(spark, str(tmp_path)).names == ["order_id"]
    finally:
        spark.conf.set(threshold, before)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    tasks = [tracker.getStageInfo(stage).numTasks for job in tracker.getJobIdsForGroup("listing") for stage in tracker.getJobInfo(job).stageIds]
    assert len(tasks) > 1 and max(tasks) <= spark.sparkContext.defaultParallelism


def test_landing_holds_no_rows_back(spark, tmp_path):
    rows = spark.range(30_000).selectExpr("id AS order_id", "'SHIPPED' AS status", "'2026-05-01 10:00:00' AS status_timestamp",
                                          "concat('batch_0000', id % 2, '/', id % 7, '.json') AS source_file")
    landed = land_feed(rows, STATUS, str(tmp_path), 2)
    assert "Sort" not in landed._jdf.queryExecution().executedPlan().toString()
    assert {row.file: row.rows for row in landed.collect()} == {
        row.source_file: row["count"] for row in rows.groupBy("source_file").count().collect()}
    found = scan_landed(spark, f"{tmp_path}/status", STATUS, infer_schema(spark, f"{tmp_path}/status"))
    assert found.distinct().count() == found.count() == 30_000
    assert found.filter("source_file != concat(order_id % 7, '.json')").count() == 0
