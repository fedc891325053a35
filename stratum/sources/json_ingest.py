"""Reading landed JSON-lines files: schema inference, batch scans and incremental streams.

Landing folders hold ``batch_NNNNN`` subfolders, so every read sets
``recursiveFileLookup`` (without it a file stream silently finds nothing).
A file stream needs a schema up front: it is inferred once from the files
already landed, saved beside the stream's checkpoint and reused unchanged on
every later run.  Fields that first appear in later files are ignored until a
new schema is supplied.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratum.session import few_listing_tasks
from stratum.sources.feeds import Feed
from stratum.sources.files import SharedFiles

SCHEMA_FILE = "schema.json"


def infer_schema(spark: SparkSession, landing: str, sampling_ratio: float = 1.0) -> StructType:
    """Infer field names and types from the JSON files under ``landing``.

    Whole numbers give bigint, numbers with a fraction double, anything else
    string; time text stays string (timestamp inference is off).
    """
    reader = (spark.read.option("recursiveFileLookup", "true")
              .option("samplingRatio", str(sampling_ratio))
              .option("prefersDecimal", "false")
              .option("inferTimestamp", "false"))
    with few_listing_tasks(spark):
        return reader.json(landing).schema


def saved_schema(spark: SparkSession, landing: str, schema_dir: str,
                 explicit: StructType | None = None) -> StructType:
    """The schema saved under ``schema_dir``, inferring and saving it on first use.

    An explicit schema replaces whatever was saved.
    """
    files, path = SharedFiles(spark), f"{schema_dir}/{SCHEMA_FILE}"
    if explicit is not None:
        files.write_text(path, explicit.json())
        return explicit
    if files.exists(path):
        return StructType.fromJson(json.loads(files.read_text(path)))
    schema = infer_schema(spark, landing)
    if not schema.fields:
        raise ValueError(f"no landed file under {landing} to infer a schema from; supply one")
    files.write_text(path, schema.json())
    return schema


def schema_rows(spark: SparkSession, feed: str, schema: StructType) -> DataFrame:
    """One row per field: feed, field, type (Spark SQL type names)."""
    return spark.createDataFrame([(feed, f.name, f.dataType.simpleString()) for f in schema.fields],
                                 "feed string, field string, type string")


def _payload(df: DataFrame, feed: Feed, schema: StructType) -> list:
    present = {f.name for f in schema.fields}
    return [F.col(c) if c in present else F.lit(None).alias(c) for c in feed.columns]


def scan_landed(spark: SparkSession, landing: str, feed: Feed, schema: StructType) -> DataFrame:
    """Batch read of a whole landing folder: payload columns plus the file's base name."""
    with few_listing_tasks(spark):
        df = spark.read.schema(schema).option("recursiveFileLookup", "true").json(landing)
    return df.select(*_payload(df, feed, schema), F.col("_metadata.file_name").alias("source_file"))


def stream_landed(spark: SparkSession, landing: str, feed: Feed, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Incremental read of new files under ``landing`` as bronze rows.

    Adds ``processing_time`` (the micro-batch's ingest time) and
    ``source_file`` (base name of the file that held the line).
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.json(landing)
    return df.select(*_payload(df, feed, schema),
                     F.current_timestamp().alias("processing_time"),
                     F.col("_metadata.file_name").alias("source_file"))
