"""Change data capture into slowly changing dimensions of type 1 and 2.

A change event carries a key, a sequence number, an operation and a full row
image.  The sequence decides, never the arrival order:

* events with a NULL key or sequence cannot be applied and are rejected;
* an event is a delete only when its operation is exactly ``DELETE``; every
  other event (lower case, NULL) is an upsert of its full image, NULLs included;
* events with the same key and sequence collapse to one: a delete if any copy
  is one, else the copy with the greatest image (binary text order, NULL
  lowest);
* type 1 keeps, per key, the event with the greatest sequence, unless it is a
  delete;
* type 2 opens a version at every upsert, valid from its sequence to the
  sequence of the key's next event (exclusive; NULL while open); a delete
  opens none.

Everything is a function of the set of events, so arrival order, batch splits
and replays cannot change the result, and a late lower sequence can never
revive a deleted key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.operators.ordering import with_successor


@dataclass(frozen=True)
class ChangeSpec:
    """Column roles of a change log."""

    key: str = "customer_id"
    sequence: str = "sequence"
    operation: str = "operation"
    delete_value: str = "DELETE"
    payload: tuple[str, ...] = ("name", "country", "email")
    # Sequence numbers per type-2 bucket when ordering very long histories.
    sequence_bucket: int = 4096


def rejected_events(events: DataFrame, spec: ChangeSpec = ChangeSpec()) -> DataFrame:
    """Events that cannot be applied, with a reason: missing_key or missing_sequence."""
    reason = (F.when(F.col(spec.key).isNull(), F.lit("missing_key"))
              .when(F.col(spec.sequence).isNull(), F.lit("missing_sequence")))
    return events.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def collapse_events(events: DataFrame, spec: ChangeSpec = ChangeSpec()) -> DataFrame:
    """One event per (key, sequence): columns key, sequence, is_delete and the payload.

    An aggregate with map-side pre-aggregation, so repeated copies are merged
    before the shuffle.
    """
    valid = events.filter(F.col(spec.key).isNotNull() & F.col(spec.sequence).isNotNull())
    is_delete = F.coalesce(F.col(spec.operation) == F.lit(spec.delete_value), F.lit(False))
    image = F.struct(*[F.col(c) for c in spec.payload])
    grouped = valid.groupBy(spec.key, spec.sequence).agg(
        F.max(is_delete).alias("is_delete"), F.max(image).alias("_image"))
    return grouped.select(spec.key, spec.sequence, "is_delete",
                          *[F.col(f"_image.{c}").alias(c) for c in spec.payload])


def scd1(events: DataFrame, spec: ChangeSpec = ChangeSpec()) -> DataFrame:
    """Current row per live key (type 1): key and payload columns."""
    return current_from_collapsed(collapse_events(events, spec), spec)


def current_from_collapsed(collapsed: DataFrame, spec: ChangeSpec = ChangeSpec()) -> DataFrame:
    """Type 1 from events already collapsed by :func:`collapse_events`."""
    latest = collapsed.groupBy(spec.key).agg(
        F.max(F.struct(F.col(spec.sequence), F.col("is_delete"),
                       *[F.col(c) for c in spec.payload])).alias("_last"))
    return (latest.filter(~F.col("_last.is_delete"))
            .select(spec.key, *[F.col(f"_last.{c}").alias(c) for c in spec.payload]))


def scd2(events: DataFrame, spec: ChangeSpec = ChangeSpec()) -> DataFrame:
    """Every version of every key (type 2): key, payload, valid_from, valid_to.

    The successor sequence of each event is found per (key, sequence bucket),
    so a key with a very long history is spread over many tasks.
    """
    return history_from_collapsed(collapse_events(events, spec), spec)


def history_from_collapsed(collapsed: DataFrame, spec: ChangeSpec = ChangeSpec()) -> DataFrame:
    """Type 2 from events already collapsed by :func:`collapse_events`."""
    bucket = F.floor(F.col(spec.sequence) / F.lit(spec.sequence_bucket))
    with_next = with_successor(collapsed, [spec.key], F.col(spec.sequence), bucket, out="valid_to")
    return (with_next.filter(~F.col("is_delete"))
            .select(spec.key, *spec.payload,
                    F.col(spec.sequence).alias("valid_from"), "valid_to"))


def open_versions(history: DataFrame, spec: ChangeSpec = ChangeSpec()) -> DataFrame:
    """Open (current) versions of a type-2 history."""
    return history.filter(F.col("valid_to").isNull()).select(spec.key, *spec.payload, "valid_from")
