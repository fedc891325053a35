"""stratum: an order-data lakehouse built on Spark DataFrames and Structured Streaming.

Raw order, status and customer-change feeds land as JSON-lines files.  The
library ingests them incrementally into bronze tables, types and checks them
into silver tables with named data-quality rules, keeps customers as type 1
and type 2 slowly changing dimensions, joins the order and status streams under
watermarks, and recomputes gold views and reports over the current state.

Subpackages:

* ``functions``  column expressions (ISO time parsing, file names)
* ``operators``  reusable DataFrame operators (quality rules, change data
  capture, latest row per key, interval joins, run assignment, ordered pairs)
* ``sources``    feed tables, JSON landing and ingest, table writes
* ``plans``      the order datasets and reports composed from the operators
* ``streaming``  the Structured Streaming jobs and the refresh runner
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
