"""Stored datasets: Parquet tables in a database folder, readable by name.

Replaceable tables (materialized views and lookups) are written as a whole to a new version folder.  Streaming tables grow
by parts: a flow appends them and keeps its progress in a checkpoint.  A commit log says which version of a table counts,
which generation of a streaming table, and which of its parts have been merged into larger files.  It is written last, so
a job may replace a table that it reads, and one that fails leaves the earlier rows readable.  Nothing is ever deleted.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratum.sources.files import CommitLog, SharedFiles

#: Partition column of streaming tables: a later part has a higher number.
PART = "_part"
MERGED_FILE_BYTES = 128 << 20


class TableStore:
    """Tables of one database under ``root/<database>``; checkpoints under ``checkpoint_root``
    (default ``root/_checkpoints``).  One job at a time may write to a database; any number may read."""

    def __init__(self, spark: SparkSession, root: str, database: str = "orders_lake",
                 checkpoint_root: str | None = None):
        self.spark = spark
        self.files = SharedFiles(spark)
        self.root = root
        self.database = database
        self.checkpoint_root = checkpoint_root or f"{root}/_checkpoints"
        self.commits = CommitLog(self.files, f"{root}/{database}/_commits")
        self.schemas: dict[str, StructType] = {}
        self._described: dict[str, tuple[str | None, str | None]] = {}
        self._rebuilding: dict[str, str] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/{database}'")

    # places --------------------------------------------------------------------
    def _generation(self, name: str) -> str:
        """Name of the current generation's folders; while a table is rebuilt, its flows work on the next one."""
        generation = self._rebuilding.get(name) or self.commits.entry(name).get("generation")
        return f"{name}__{generation}" if generation else name

    def path(self, name: str) -> str:
        """Folder that a streaming table's flow appends to."""
        return f"{self.root}/{self.database}/{self._generation(name)}"

    def checkpoint(self, flow: str) -> str:
        return f"{self.checkpoint_root}/{self._generation(flow)}"

    def _version(self, name: str, number: int) -> str:
        return f"{self.root}/{self.database}/_versions/{name}/{number}"

    def _numbers(self, folder: str, prefix: str = "") -> list[int]:
        found = (name.removeprefix(prefix) for name in self.files.names(folder) if name.startswith(prefix))
        return sorted(int(number) for number in found if number.isdigit())

    def next_part(self, name: str) -> int:
        """A number for rows about to be appended, higher than that of any earlier part."""
        return max(self._numbers(self.path(name), f"{PART}="), default=-1) + 1

    def sources(self, name: str) -> list[tuple[str, str]]:
        """The folders that hold a table's rows, with the condition for those that count; none if nothing is written."""
        entry = self.version_details(name)
        if "version" in entry:
            return [(self._version(name, entry["version"]), "true")]
        found = [(self._version(name, entry["merged"]), "true")] if "merged" in entry else []
        if self.next_part(name) > (after := entry.get("through", -1)) + 1:
            found.append((self.path(name), f"{PART} > {after}"))
        return found

    # reading -------------------------------------------------------------------
    def schema(self, name: str) -> StructType:
        """The table's schema as registered, else as stored in its files."""
        return self.schemas.get(name) or self._stored(*self.sources(name)[0]).drop(PART).schema

    def _stored(self, path: str, condition: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema:
            reader = reader.schema(schema if condition == "true" else StructType([*schema]).add(PART, "long"))
        return reader.parquet(path).where(condition)

    def read(self, name: str) -> DataFrame:
        """Current rows of a table; one without any file yet reads as no rows with its schema."""
        schema, out = self.schema(name), None
        for path, condition in self.sources(name):
            rows = self._stored(path, condition, schema).select(*schema.names)
            out = rows if out is None else out.unionByName(rows)
        return self.spark.createDataFrame([], schema) if out is None else out

    def file_sizes(self, name: str) -> DataFrame:
        """Path and bytes of every data file that holds rows of the table."""
        out = self.spark.createDataFrame([], "path string, bytes long")
        for path, condition in self.sources(name):
            held = self._stored(path, condition).select("_metadata.file_path", "_metadata.file_size").distinct()
            out = out.union(held)
        return out

    # writing -------------------------------------------------------------------
    def register(self, name: str, schema_ddl: str, comment: str | None = None, quality: str | None = None) -> None:
        """Let SQL users read a streaming table's current rows by name, with comment and quality tier.

        While a table is rebuilt, its name goes on standing for the earlier rows.
        """
        self.schemas[name] = StructType.fromDDL(schema_ddl)
        self._described[name] = (comment, quality)
        if name not in self._rebuilding:
            self.publish(name, schema_ddl, self.sources(name), comment, quality)

    def overwrite(self, df: DataFrame, name: str, comment: str | None = None, quality: str | None = None) -> DataFrame:
        """Replace a table's content with ``df``; returns the stored rows."""
        self.write_version(df, name)
        self.schemas[name] = df.schema
        self._described[name] = (comment, quality)
        self.publish(name, df.schema.toDDL(), self.sources(name), comment, quality)
        return self.read(name)

    def write_version(self, df: DataFrame, name: str, key: str = "version", details: Callable[[], dict] = dict) -> None:
        """Write ``df`` to a new folder, and then let ``key`` of the table's entry in the commit log name it.

        The entry keeps the generation and gets the ``details``, which are asked for once the rows are written.
        """
        number = max(self._numbers(f"{self.root}/{self.database}/_versions/{name}"), default=0) + 1
        df.write.parquet(self._version(name, number))
        generation = {k: v for k, v in self.commits.entry(name).items() if k == "generation"}
        self.commits.commit({name: generation | details() | {key: number}})

    def version_details(self, name: str) -> dict:
        """What :meth:`write_version` noted about the current rows; nothing for a table that is being rebuilt."""
        return {} if name in self._rebuilding else self.commits.entry(name)

    def is_rebuilding(self, name: str) -> bool:
        return name in self._rebuilding

    def restore(self, versions: dict[str, int]) -> None:
        """Let replaceable tables hold earlier versions again, all at once.  This can be undone by another restore."""
        for name, number in versions.items():
            if not self.files.exists(self._version(name, number)):
                raise ValueError(f"{name} has no version {number}")
        self.commits.commit({name: {"version": number} for name, number in versions.items()})
        for name in versions:
            rows = self._stored(*self.sources(name)[0])
            self.schemas[name] = rows.schema
            self.publish(name, rows.schema.toDDL(), self.sources(name), *self._described.get(name, (None, None)))

    def publish(self, name: str, columns: str, sources: Iterable[tuple[str, str]], comment: str | None = None,
                quality: str | None = None) -> None:
        """Let SQL users read the ``columns`` (as DDL) of some folders by name, of the rows that meet each one's condition."""
        fields = StructType.fromDDL(columns).fields
        listed = ", ".join(f"`{f.name}`" for f in fields)
        empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
        query = " UNION ALL ".join(f"SELECT {listed} FROM parquet.`{path}` WHERE {keep}" for path, keep in sources)
        empty = f"SELECT {empty} WHERE false"
        try:
            self.publish_query(name, query or empty, comment, quality)
        except AnalysisException as failure:
            if "unable to infer schema" not in str(failure).lower():      # its condition depends on whether a part's folder is there
                raise
            self.publish_query(name, empty, comment, quality)      # a flow failed before it completed a file

    def publish_query(self, name: str, query: str, comment: str | None = None, quality: str | None = None) -> None:
        props = f" TBLPROPERTIES ('quality' = '{quality}')" if quality else ""
        note = f" COMMENT '{comment}'" if comment else ""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name}{note}{props} AS {query}")

    # upkeep of streaming tables ---------------------------------------------------
    @contextmanager
    def rebuilding(self, names: Iterable[str]) -> Iterator[None]:
        """Flows that run inside write the named tables anew, from the start of their inputs.

        ``names`` are tables and flows.  Readers see the earlier rows until all is complete, and then all new tables at
        once; if something fails, the earlier ones stay with their progress.  Later flows go on from the new ones.
        """
        generation = uuid.uuid4().hex[:8]
        self._rebuilding = dict.fromkeys(names, generation)
        try:
            yield
            self.commits.commit({name: {"generation": generation} for name in self._rebuilding})
        finally:
            names, self._rebuilding = list(self._rebuilding), {}
            for name in names:
                if name in self._described:
                    self.register(name, self.schemas[name].toDDL(), *self._described[name])

    def merge_files(self, name: str, target_bytes: int = MERGED_FILE_BYTES) -> None:
        """Write a streaming table's rows to as few files as ``target_bytes`` allows, for readers to use instead.

        Flows that read the table go on with the parts that they haven't read, so they take no row twice.  For them, and
        for rebuilding, the merged parts stay where they are.
        """
        files, size = self.file_sizes(name).agg(F.count("path"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
        wanted = max(1, math.ceil(size / target_bytes))
        if files > wanted:
            through = self.next_part(name) - 1
            self.write_version(self.read(name).coalesce(wanted), name, "merged", lambda: {"through": through})
            self.register(name, self.schema(name).toDDL(), *self._described.get(name, (None, None)))


def write_json(df: DataFrame, path: str, mode: str = "overwrite", files: int | None = None) -> None:
    """Write ``df`` as JSON lines (dates as YYYY-MM-DD) in ``mode``.

    ``files`` caps the number of output files with a ``coalesce``; leave it
    unset for large outputs so every task writes its own file.
    """
    out = df.coalesce(files) if files else df
    out.write.mode(mode).option("dateFormat", "yyyy-MM-dd").json(path)
