"""Applying the customer change stream to the type 1 and type 2 targets.

Both targets are views of one stored history: every version of every customer, deletions included.  A micro-batch only
appends its events to a change log, so a refresh costs what its new events cost, however long the history is.  Readers see
the history with the newer events merged in: customers without new events as stored, the others restated from their
stored versions and the new ones.

Once the newer events are more than a tenth of the history, the merged rows are written as its next version, and the log
before that is done with.  So each event is rewritten a bounded number of times on average, and all stored versions
together take a bounded multiple of the last one's space.  Versions are told apart by customer and range of sequence
numbers in every step, so a customer with very many spreads over several tasks and files.

What the views show is a function of the set of events: late events restate their customers, and a repeated batch
replaces its own part of the log and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stratum.operators.cdc import ChangeSpec, rejected_events
from stratum.sources.tables import PART, TableStore
from stratum.streaming.jobs import run_available

CURRENT_COLUMNS = "customer_id bigint, name string, country string, email string"
HISTORY_COLUMNS = f"{CURRENT_COLUMNS}, valid_from bigint, valid_to bigint"
REJECTED_COLUMNS = f"{CURRENT_COLUMNS}, operation string, sequence bigint, source_file string, reason string"
#: New events are merged into the stored history when they are more than this share of it, and more than a few.
MERGE_SHARE, MERGE_LEAST = 0.1, 10_000

LOG, HISTORY, REJECTED, FLOW = "customers_change_log", "customers_history", "customers_rejected_log", "customers_cdc_flow"

#: Every version of every customer: those of ``stored``, restated for customers with events in ``new``.
MERGED_HISTORY = """
WITH stored AS ({stored}), new AS ({new}),
changed AS (SELECT DISTINCT {key} FROM new),
events AS (
  SELECT {key}, {sequence}, {sequence} DIV {range} AS slot, max(deleted) AS deleted, max(struct({payload})) AS image
  FROM (SELECT {key}, {sequence}, deleted, {payload} FROM stored LEFT SEMI JOIN changed USING ({key})
        UNION ALL SELECT {key}, {sequence}, deleted, {payload} FROM new)
  GROUP BY {key}, {sequence}),
slots AS (
  SELECT {key}, slot, lead(min({sequence})) OVER (PARTITION BY {key} ORDER BY slot) AS next_slot_start
  FROM events GROUP BY {key}, slot)
SELECT {key}, {sequence}, deleted, {images},
       coalesce(lead({sequence}) OVER (PARTITION BY {key}, slot ORDER BY {sequence}), next_slot_start) AS valid_to
FROM events JOIN slots USING ({key}, slot)
UNION ALL
SELECT {key}, {sequence}, deleted, {payload}, valid_to FROM stored LEFT ANTI JOIN changed USING ({key})
"""


class ChangeApplier:
    """``foreachBatch`` handler keeping both customer targets current."""

    #: What has to start anew when the targets are rebuilt.
    storage = (LOG, HISTORY, REJECTED, FLOW)

    def __init__(self, spark: SparkSession, store: TableStore, spec: ChangeSpec = ChangeSpec(), scd1_name: str = "customers_scd1",
                 scd2_name: str = "customers_scd2", rejected_name: str = "cdc_rejected_events"):
        self.spark = spark
        self.store = store
        self.spec = spec
        self.tables = (scd1_name, scd2_name, rejected_name)
        self.scd1_name, self.scd2_name, self.rejected_name = self.tables

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spec = self.spec
        deleted = F.coalesce(F.col(spec.operation) == F.lit(spec.delete_value), F.lit(False))
        valid = batch.filter(F.col(spec.key).isNotNull() & F.col(spec.sequence).isNotNull())
        for name, rows in ((REJECTED, rejected_events(batch, spec)),
                           (LOG, valid.select(spec.key, spec.sequence, deleted.alias("deleted"), *spec.payload))):
            rows.write.mode("overwrite").parquet(f"{self.store.path(name)}/{PART}={batch_id}")

    def _merged_events(self) -> int:
        """The last batch whose events the stored history has."""
        return self.store.version_details(HISTORY).get("through", -1)

    def _history(self) -> str | None:
        """A query of every version of every customer; none before the first batch."""
        spec, through = self.spec, self._merged_events()
        stored = [f"SELECT * FROM parquet.`{path}`" for path, _ in self.store.sources(HISTORY) if through >= 0]
        if self.store.next_part(LOG) <= through + 1:
            return stored[0] if stored else None
        payload = ", ".join(spec.payload)
        new = f"SELECT {spec.key}, {spec.sequence}, deleted, {payload} FROM parquet.`{self.store.path(LOG)}` WHERE {PART} > {through}"
        nothing = f"SELECT *, {spec.sequence} AS valid_to FROM ({new}) WHERE false"
        return MERGED_HISTORY.format(stored=stored[0] if stored else nothing, new=new, key=spec.key, sequence=spec.sequence,
                                     range=spec.sequence_bucket, payload=payload, images=", ".join(f"image.{c}" for c in spec.payload))

    def merge(self, share: float = MERGE_SHARE, least: int = MERGE_LEAST) -> bool:
        """Write the merged history if it lacks more than ``least`` events and ``share`` of its rows; says whether it did."""
        through, last = self._merged_events(), self.store.next_part(LOG) - 1
        if last <= through or self.store.is_rebuilding(HISTORY):
            return False
        new = self.spark.read.parquet(self.store.path(LOG)).filter(F.col(PART) > through).count()
        if new <= max(least, share * self.store.version_details(HISTORY).get("rows", 0)):
            return False
        merged, counted = self.spark.sql(self._history()), Observation()
        merged = merged.observe(counted, F.count(F.lit(1)).alias("rows"))
        self.store.write_version(merged, HISTORY, details=lambda: {"through": last, "rows": counted.get["rows"]})
        return True

    def publish(self) -> None:
        """Let SQL users read both targets and the rejected events by name."""
        if self.store.is_rebuilding(HISTORY):
            return
        history, spec = self._history(), self.spec
        columns = ", ".join((spec.key, *spec.payload))
        for name, listed, keep, ddl, comment in (
                (self.scd1_name, columns, "valid_to IS NULL", CURRENT_COLUMNS, "Current row of every live customer"),
                (self.scd2_name, f"{columns}, {spec.sequence} AS valid_from, valid_to", "true", HISTORY_COLUMNS, "Every version of every customer")):
            if history:
                self.store.publish_query(name, f"SELECT {listed} FROM ({history}) WHERE NOT deleted AND {keep}", comment, "silver")
            else:
                self.store.publish(name, ddl, [], comment, "silver")
        self.store.publish(self.rejected_name, REJECTED_COLUMNS, self.store.sources(REJECTED), "Change events without a key or sequence")

    def read(self, name: str) -> DataFrame:
        self.publish()
        return self.spark.table(f"{self.store.database}.{name}")

    def read_current(self) -> DataFrame:
        return self.read(self.scd1_name)

    def read_history(self) -> DataFrame:
        return self.read(self.scd2_name)


def apply_change_stream(spark: SparkSession, store: TableStore, changes: DataFrame,
                        applier: ChangeApplier | None = None, flow: str = FLOW,
                        stop_after_batches: int | None = None):
    """Run the change stream through the applier until everything available is applied."""
    applier = applier or ChangeApplier(spark, store)
    writer = (changes.writeStream.queryName(flow).foreachBatch(applier)
              .option("checkpointLocation", store.checkpoint(flow)))
    try:
        run_available(writer, None, stop_after_batches)
        applier.merge()
    finally:
        applier.publish()
    return applier
