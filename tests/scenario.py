"""A small order system over three refreshes.  All orders, people and places' edits are made up for the tests."""

import datetime as dt
import uuid

from stratum.sources.feeds import CUSTOMERS, ORDERS, STATUS
from stratum.sources.landing import land_feed
from stratum.sources.tables import TableStore
from stratum.streaming.refresh import Lakehouse

LANDED = dt.datetime(2026, 4, 20)
ORDER_SCHEMA = ("order_id bigint, order_timestamp string, customer_id bigint, country_code string, amount double, "
                "notifications string, source_file string, landed_at timestamp")
STATUS_SCHEMA = "order_id bigint, status string, status_timestamp string, source_file string, landed_at timestamp"
CDC_SCHEMA = ("customer_id bigint, name string, country string, email string, operation string, sequence bigint, "
              "source_file string, landed_at timestamp")

COUNTRIES = [("NO", "Norway", "Oslo"), ("PT", "Portugal", "Lisbon"), ("PL", "Poland", "Warsaw"), ("IE", "Ireland", "Dublin")]

# By refresh.
ORDER_ROWS = [
    [(71, "2026-04-10 08:00:00", 501, "PT", 30.0, "Y"),
     (72, "2026-04-10T21:30:00", 502, "NO", 12.5, "N"),
     (73, "2026-04-11 06:45:00", 501, "PT", 7.25, "maybe"),      # kept with a warning
     (74, "2026-04-12 10:00:00", None, "IE", 99.0, "Y"),         # dropped: no customer
     (75, "tomorrow", 503, "PL", 40.0, "Y")],                    # malformed time
    [(76, "2026-04-14 12:00:00", 504, "PT", -5.0, "Y"),          # a refund
     (71, "2026-04-10 08:00:00", 501, "PT", 30.0, "Y")],         # sent again
    [(77, "2026-04-15 09:00:00", 502, "NO", 60.0, "N")],
]
STATUS_ROWS = [
    [(71, "CREATED", "2026-04-10 08:00:05"),
     (71, "SHIPPED", "2026-04-11 08:00:00"),                     # exactly one day after the order
     (72, "CANCELLED", "2026-04-12 00:00:00"),                   # more than a day after
     (None, "CREATED", "2026-04-10 09:00:00"),                   # dropped: no order
     (79, "DELIVERED", "2026-04-11 10:00:00")],                  # an order that never lands
    [(76, "LOST", "2026-04-14 18:30:00")],                       # kept with a warning
    [(71, "DELIVERED", "2026-04-15 11:00:00")],
]
CHANGE_ROWS = [
    [(501, "Noor Vale", "PT", "noor@example.org", "INSERT", 10),
     (502, "Ole Brandt", "NO", None, "INSERT", 3),
     (502, "Ole Brandt", "IE", None, "UPDATE", 8),
     (503, "Pia Lund", "PL", "pia@example.org", "INSERT", 1)],
    [(502, "Ole B.", "PL", None, "UPDATE", 5),                   # arrives after sequence 8
     (503, None, None, None, "DELETE", 2),
     (None, "Nobody", None, None, "INSERT", 4)],                 # rejected: no key
    [(504, "Quin Moss", "PT", "quin@example.org", "UPDATE", 6)],
]


def _landed(rows, name, refresh):
    return [(*row, f"batch_{refresh + 1:05}/{name}.json", LANDED) for row in rows]


def changes(spark, refreshes=range(3)):
    return spark.createDataFrame([r for i in refreshes for r in _landed(CHANGE_ROWS[i], "customers", i)], CDC_SCHEMA)


def land(spark, root, *refreshes):
    """Land the files of the given refreshes."""
    for i in refreshes:
        for rows, schema, feed in ((ORDER_ROWS, ORDER_SCHEMA, ORDERS), (STATUS_ROWS, STATUS_SCHEMA, STATUS),
                                   (CHANGE_ROWS, CDC_SCHEMA, CUSTOMERS)):
            land_feed(spark.createDataFrame(_landed(rows[i], feed.folder, i), schema), feed, root).collect()


def new_house(spark, root, **options):
    store = TableStore(spark, f"{root}/tables", f"t{uuid.uuid4().hex[:8]}")
    house = Lakehouse(spark, f"{root}/landing", store, **options)
    house.create_lookup(spark.createDataFrame(COUNTRIES, "country_code string, country_name string, capital string"))
    return house


def edit_lookup(spark, house):
    house.apply_lookup_edits(spark.createDataFrame(
        [("PT", "Porto", dt.datetime(2026, 4, 13))], "country_code string, capital string, updated_at timestamp"))


def sizes(house):
    return {row["dataset"]: row["rows"] for row in house.sizes().collect()}
