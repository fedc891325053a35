"""The command line computes a dataset and writes it."""

from stratum.__main__ import main
from tests.conftest import data_dir


def test_dataset_command_writes_parquet(spark, tmp_path, capsys):
    out = str(tmp_path / "gold")
    assert main(["dataset", "gold_orders_by_date", "--input", data_dir("sf0.001"), "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["order_date", "total_orders", "total_amount", "avg_order_amount", "max_order_amount"]
    assert written.count() > 0


def test_list_names_every_dataset(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "customers_scd2" in names and "refresh_by_run" in names
