"""The table store: replaced, rebuilt and merged tables."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stratum import datasets
from stratum.session import side_by_side
from stratum.sources.tables import PART, TableStore
from stratum.streaming.jobs import append_to_table, table_stream
from tests import scenario
from tests.conftest import data_dir, normalized


@pytest.fixture
def without_markers(spark):
    """Some clusters write no ``_SUCCESS`` files."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    yield
    conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path), f"store_{tmp_path.name[-12:].strip('_').replace('-', '_')}")


def values(df):
    return sorted(row[0] for row in df.collect())


def test_replaced_tables_need_no_success_markers(spark, store, without_markers):
    for last in (3, 5):
        store.overwrite(spark.range(last), "numbers")
        assert values(store.read("numbers")) == values(spark.table(f"{store.database}.numbers")) == list(range(last))
    with pytest.raises(Exception, match="stop"):
        store.overwrite(spark.range(9).where(F.when(F.col("id") == 8, F.raise_error(F.lit("stop"))).otherwise(True)), "numbers")
    again = TableStore(spark, store.root, store.database)
    assert values(again.read("numbers")) == list(range(5))
    again.overwrite(again.read("numbers").where("id > 2"), "numbers")      # a table may be replaced by its own rows
    assert values(store.read("numbers")) == [3, 4]


def test_earlier_versions_can_be_restored(spark, store):
    for last in (3, 5):
        store.overwrite(spark.range(last), "numbers")
        store.overwrite(spark.range(last).select(F.col("id").cast("string").alias("name")), "names")
    with pytest.raises(ValueError, match="numbers has no version 9"):
        store.restore({"names": 1, "numbers": 9})
    assert store.read("names").count() == store.read("numbers").count() == 5
    for number, count in ((1, 3), (2, 5)):
        store.restore({"names": number, "numbers": number})
        assert values(store.read("numbers")) == values(spark.table(f"{store.database}.numbers")) == list(range(count))
        assert spark.table(f"{store.database}.names").count() == count
    store.restore({"names": 1})
    store.overwrite(store.read("names").limit(1), "names")
    assert store.version_details("names") == {"version": 3} and store.read("names").count() == 1


def test_a_record_cut_short_does_not_count(spark, store):
    store.overwrite(spark.range(3), "numbers")
    store.files.write_text(f"{store.commits.folder}/00000099.json", '{"numbers": {"vers')
    assert values(store.read("numbers")) == [0, 1, 2]
    store.overwrite(spark.range(4), "numbers")
    assert values(store.read("numbers")) == [0, 1, 2, 3]
    with pytest.raises(Exception, match="(?i)exist"):      # a second writer at the same time fails
        store.files.write_text(f"{store.commits.folder}/00000100.json", "{}", replace=False)


def test_tables_can_be_written_side_by_side(spark, store):
    names = [f"numbers{i}" for i in range(6)]
    side_by_side(spark, *(lambda i=i, name=name: store.overwrite(spark.range(i), name) for i, name in enumerate(names)))
    assert [store.read(name).count() for name in names] == list(range(6))
    again = TableStore(spark, store.root, store.database)
    assert {again.version_details(name)["version"] for name in names} == {1}


def copy_new(spark, store, source, target):
    append_to_table(table_stream(spark, store, source, store.schema(source)), store, target)


def add(spark, store, start, end):
    """Append numbers to ``numbers`` as a flow with a source of its own would."""
    inbox = f"{store.root}/inbox"
    spark.range(start, end, numPartitions=4).write.mode("append").parquet(inbox)
    append_to_table(spark.readStream.schema("id long").parquet(inbox), store, "numbers")


def test_merged_files_disturb_no_reader(spark, store):
    for start in range(0, 40, 10):
        add(spark, store, start, start + 10)
        copy_new(spark, store, "numbers", "copies")
    before = store.file_sizes("numbers").count()
    store.merge_files("numbers")
    assert before >= 4 and store.file_sizes("numbers").count() == 1
    copy_new(spark, store, "numbers", "copies")
    assert values(store.read("copies")) == values(store.read("numbers")) == list(range(40))
    add(spark, store, 40, 50)
    copy_new(spark, store, "numbers", "copies")
    assert values(store.read("copies")) == values(spark.table(f"{store.database}.numbers")) == list(range(50))
    assert store.file_sizes("numbers").count() > 1
    store.merge_files("numbers", target_bytes=1 << 30)
    assert store.file_sizes("numbers").count() == 1 and values(store.read("numbers")) == list(range(50))
    assert PART not in spark.table(f"{store.database}.numbers").columns


def test_a_snapshot_keeps_the_rows_without_copying_them(spark, store):
    add(spark, store, 0, 5)
    store.overwrite(spark.range(3), "replaced")
    kept = datasets._snapshot(SimpleNamespace(spark=spark, read=store.read), ("numbers", "replaced"))
    assert all(f"/{store.database}/" in file for rows in kept.values() for file in rows.inputFiles())
    add(spark, store, 5, 9)
    store.merge_files("numbers")
    store.overwrite(spark.range(7), "replaced")
    assert values(kept["numbers"]) == list(range(5)) and values(kept["replaced"]) == list(range(3))
    assert store.read("numbers").count() == 9 and store.read("replaced").count() == 7


def test_rebuilt_tables_replace_the_earlier_ones_together(spark, store):
    add(spark, store, 0, 5)
    copy_new(spark, store, "numbers", "copies")
    with pytest.raises(RuntimeError), store.rebuilding(["copies"]):
        copy_new(spark, store, "numbers", "copies")
        raise RuntimeError("stopped")
    assert values(store.read("copies")) == list(range(5))
    with store.rebuilding(["copies"]):
        twice = table_stream(spark, store, "numbers", store.schema("numbers")).select((F.col("id") * 2).alias("id"))
        append_to_table(twice, store, "copies")
        assert values(spark.table(f"{store.database}.copies")) == list(range(5))
    assert values(store.read("copies")) == values(spark.table(f"{store.database}.copies")) == [0, 2, 4, 6, 8]
    add(spark, store, 5, 7)
    copy_new(spark, store, "numbers", "copies")
    assert values(store.read("copies")) == [0, 2, 4, 5, 6, 6, 8]


def test_a_rebuild_shows_the_current_lookup(spark, tmp_path):
    house = scenario.new_house(spark, str(tmp_path))
    scenario.land(spark, house.landing_root, 0, 1)
    house.refresh()
    tables = {name: normalized(house.read(name).collect()) for name in ("orders_silver", "customers_scd2", "order_status_events_streaming")}
    house.store.overwrite(house.store.read("ref_countries").withColumn("capital", F.lit("moved")), "ref_countries")
    house.refresh()
    assert "moved" not in {row.capital for row in house.read("orders_enriched_silver").collect()}
    assert house.rebuild(["orders_enriched_silver"]) == {"orders_enriched_silver"}
    assert {row.capital for row in house.read("orders_enriched_silver").where("country_name IS NOT NULL").collect()} == {"moved"}
    assert tables == {name: normalized(house.read(name).collect()) for name in tables}
    before = scenario.sizes(house)
    assert house.rebuild(["orders_bronze", "customers_cdc_bronze"]) >= {"orders_silver", "order_status_events_streaming", "customers_scd1"}
    house.refresh()
    assert scenario.sizes(house) == before
    assert tables["customers_scd2"] == normalized(house.read("customers_scd2").collect())
    scenario.land(spark, house.landing_root, 2)
    house.refresh()
    after = scenario.sizes(house)
    assert (after["orders_bronze"], after["orders_silver"], after["customers_cdc_bronze"]) == (8, 7, 8)
    with pytest.raises(ValueError, match="no streaming tables: gold_orders_by_date"):
        house.rebuild(["gold_orders_by_date"])


def test_merging_after_refreshes_changes_no_row(spark):
    found = datasets.stored_file_compaction(spark, data_dir("sf0.001"), refreshes=2).collect()
    assert len(found) == 8 and {(row.files_after, row.changed_rows) for row in found} == {(1, 0)}
    assert all(row.files_before > 1 for row in found)


def test_only_sums_and_means_are_compared_to_twelve_digits(spark):
    def changed(column: str) -> int:
        one, other = (datasets._rounded(spark.createDataFrame([(value,)], f"{column} double")) for value in (0.1 + 0.2, 0.3))
        return datasets._compare(one, other).first().extra_rows

    assert (changed("total_amount"), changed("avg_order_amount"), changed("amount")) == (0, 0, 1)
