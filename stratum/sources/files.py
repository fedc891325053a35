"""Small file operations of the driver in any folder that Spark can reach."""

from __future__ import annotations

import json
from threading import Lock

from pyspark.sql import SparkSession


class SharedFiles:
    """Checks and small files through the file system that a path names, local or not."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _open(self, path: str):
        target = self._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(self._conf), target

    def exists(self, path: str) -> bool:
        system, target = self._open(path)
        return system.exists(target)

    def make_folder(self, path: str) -> None:
        system, target = self._open(path)
        system.mkdirs(target)

    def names(self, path: str) -> list[str]:
        """Names in a folder; none if it doesn't exist."""
        system, target = self._open(path)
        return [entry.getPath().getName() for entry in system.listStatus(target)] if system.exists(target) else []

    def rename(self, path: str, name: str) -> None:
        """Give a file another name in its folder."""
        system, target = self._open(path)
        if not system.rename(target, self._jvm.org.apache.hadoop.fs.Path(target.getParent(), name)):
            raise OSError(f"{path} can't be renamed to {name}")

    def read_text(self, path: str) -> str:
        system, target = self._open(path)
        stream = system.open(target)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str, replace: bool = True) -> None:
        """Write a small file; with ``replace`` off, fail if it exists."""
        system, target = self._open(path)
        stream = system.create(target, replace)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()


class CommitLog:
    """What counts now, by name: numbered records in a folder, of which the newest complete one holds.

    Data is written first and its record last, so readers see all of a change or none of it, and a change may name
    several tables.  A record is never replaced: of two jobs that write at the same time, the second fails.  Threads that
    share a log take turns.
    """

    def __init__(self, files: SharedFiles, folder: str):
        self.files = files
        self.folder = folder
        self._turn = Lock()

    def _newest(self) -> tuple[int, dict]:
        """The highest number in use, and the newest complete record."""
        numbers = sorted((int(name.removesuffix(".json")) for name in self.files.names(self.folder) if name.endswith(".json")), reverse=True)
        for number in numbers:
            try:
                return numbers[0], json.loads(self.files.read_text(f"{self.folder}/{number:08}.json"))
            except ValueError:      # its writer was stopped
                continue
        return max(numbers, default=0), {}

    def entry(self, name: str) -> dict:
        return self._newest()[1].get(name, {})

    def commit(self, changes: dict[str, dict]) -> None:
        """Replace the entries of the names in ``changes``, all at once."""
        with self._turn:
            number, record = self._newest()
            self.files.write_text(f"{self.folder}/{number + 1:08}.json", json.dumps(record | changes, sort_keys=True), replace=False)
