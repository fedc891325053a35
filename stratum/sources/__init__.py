"""Feed tables, JSON landing and ingest, stored tables."""

from stratum.sources.feeds import CUSTOMERS, FEEDS, ORDERS, STATUS, Feed, Tables, bronze_rows
from stratum.sources.json_ingest import infer_schema, saved_schema, scan_landed, schema_rows, stream_landed
from stratum.sources.landing import land_feed, land_feeds
from stratum.sources.tables import TableStore

__all__ = ["CUSTOMERS", "FEEDS", "ORDERS", "STATUS", "Feed", "Tables", "bronze_rows",
           "infer_schema", "saved_schema", "scan_landed", "schema_rows", "stream_landed",
           "land_feed", "land_feeds", "TableStore"]
