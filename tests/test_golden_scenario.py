"""Three refreshes over the small scenario: every dataset's size after each, and the final contents, by hand."""

import datetime as dt

import pytest

from stratum.plans import orders as plans
from tests import scenario

# Rows per dataset after refreshes 1, 2 and 3.
EXPECTED = {
    "orders_bronze": (5, 7, 8), "orders_strict_validation": (5, 7, 8), "orders_silver": (4, 6, 7),
    "orders_enriched_silver": (4, 6, 7), "full_order_info_gold": (4, 6, 7), "orders_gold_input": (3, 4, 5),
    "gold_orders_by_date": (2, 2, 3),                       # the order without a valid time has a row of its own
    "status_bronze": (5, 6, 7), "status_silver": (4, 5, 6), "latest_status": (3, 4, 4),
    "delivered_orders_gold": (0, 0, 2), "cancelled_orders_gold": (1, 1, 1),
    "order_status_events_streaming": (2, 5, 5),             # the order sent again meets its two statuses again
    "customers_cdc_bronze": (4, 7, 8), "customers_scd1": (3, 2, 3), "customers_scd2": (4, 5, 6),
    "cdc_rejected_events": (0, 1, 1), "malformed_value_quarantine": (1, 1, 1), "lookup_staleness": (4, 8, 8),
}


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    house = scenario.new_house(spark, str(tmp_path_factory.mktemp("golden")))
    sizes = []
    for i in range(3):
        if i == 1:
            scenario.edit_lookup(spark, house)
        scenario.land(spark, house.landing_root, i)
        house.refresh(run_id=i + 1, started_at=dt.datetime(2026, 4, 21 + i))
        silver = house.read("orders_silver")
        derived = {
            "orders_gold_input": plans.gold_input(silver), "latest_status": plans.latest_status(house.read("status_silver")),
            "lookup_staleness": plans.lookup_staleness(
                house.read("orders_enriched_silver"), house.read("full_order_info_gold"),
                spark.createDataFrame([("PT",)], "country_code string"))}
        sizes.append({name: (derived[name] if name in derived else house.read(name)).count() for name in EXPECTED})
    return house, sizes


def test_sizes_after_each_refresh(refreshed):
    assert {name: tuple(s[name] for s in refreshed[1]) for name in EXPECTED} == EXPECTED


def test_final_contents(spark, refreshed):
    house = refreshed[0]
    by_date = {row["order_date"]: row for row in house.read("gold_orders_by_date").collect()}
    first = by_date[dt.date(2026, 4, 10)]
    assert (first["total_orders"], first["total_amount"], first["max_order_amount"]) == (3, 72.5, 30.0)
    assert by_date[None]["total_amount"] == 40.0 and by_date[dt.date(2026, 4, 15)]["avg_order_amount"] == 60.0
    delays = sorted((row["order_id"], row["status"], row["status_delay"]) for row in house.read("order_status_events_streaming").collect())
    assert delays == [(71, "CREATED", dt.timedelta(seconds=5))] * 2 + [(71, "SHIPPED", dt.timedelta(days=1))] * 2 + [
        (76, "LOST", dt.timedelta(hours=6, minutes=30))]
    capitals = {(row["order_id"], row["capital"]) for row in house.read("orders_enriched_silver").collect() if row["country_code"] == "PT"}
    assert capitals == {(71, "Lisbon"), (73, "Lisbon"), (76, "Porto"), (71, "Porto")}
    assert {row["capital"] for row in house.read("full_order_info_gold").collect() if row["country_code"] == "PT"} == {"Porto"}
    failed = {(row["run_id"], row["rule"]): row["failed"] for row in house.read("quality_metrics").collect()}
    assert failed == {(1, "valid_notifications"): 1, (1, "valid_customer_id"): 1, (1, "valid_order_id"): 1, (1, "known_status"): 0,
                      (2, "valid_notifications"): 0, (2, "valid_customer_id"): 0, (2, "valid_order_id"): 0, (2, "known_status"): 1,
                      (3, "valid_notifications"): 0, (3, "valid_customer_id"): 0, (3, "valid_order_id"): 0, (3, "known_status"): 0}


def test_sql_users_read_the_same_rows_by_name(spark, refreshed):
    house = refreshed[0]
    for name in set(EXPECTED) - {"orders_gold_input", "latest_status", "lookup_staleness"}:
        assert spark.table(f"{house.store.database}.{name}").count() == EXPECTED[name][2], name
    current = {tuple(row) for row in spark.table(f"{house.store.database}.customers_scd1").collect()}
    assert current == {(501, "Noor Vale", "PT", "noor@example.org"), (502, "Ole Brandt", "IE", None), (504, "Quin Moss", "PT", "quin@example.org")}
    history = {(row.customer_id, row.country, row.valid_from, row.valid_to)
               for row in spark.table(f"{house.store.database}.customers_scd2").collect()}
    assert history == {(501, "PT", 10, None), (502, "NO", 3, 5), (502, "PL", 5, 8), (502, "IE", 8, None), (503, "PL", 1, 2),
                       (504, "PT", 6, None)}
