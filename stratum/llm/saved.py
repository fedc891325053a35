"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from stratum.session import work_root


def new_folder(df: DataFrame, name: str) -> str:
    """A path of its own for this call, in the folder that the driver and all executors share."""
    return f"{work_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back: later steps don't compute it again, also after an executor is lost."""
    path = new_folder(df, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or with underscores after it if ``df`` has such a column, whatever its case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
