"""Stored tables in versions: readers always find a whole one.

A version is written to a folder of its own. Only when all its tables are complete does an
empty file with the next number name it, and that file appears at once or not at all. So
readers see the version before until the new one is whole, and nothing of a run that
stopped. One run at a time may write to a folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession


class Versions:
    """The versions of one or several tables below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _file(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/_named/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _named(self) -> list[tuple[int, str]]:
        """Each number given so far and the version it names, in order."""
        system, folder = self._file("")
        if not system.exists(folder):
            return []
        names = [status.getPath().getName().partition("=") for status in system.listStatus(folder)]
        return sorted((int(number), version) for number, _, version in names)

    def complete(self) -> list[str]:
        """All complete versions, oldest first."""
        return list(dict.fromkeys(version for _, version in self._named()))

    def current(self) -> str | None:
        """The version that readers get, or None before the first."""
        named = self._named()
        return named[-1][1] if named else None

    def path(self, version: str, table: str = "table") -> str:
        return f"{self.folder}/{version}/{table}"

    def read(self, table: str = "table", version: str | None = None) -> DataFrame:
        """A table of the given version, or of the current one."""
        return self.spark.read.parquet(self.path(version or self.current(), table))

    def make_current(self, version: str) -> None:
        """Let readers get this complete version, a new or an earlier one."""
        named = self._named()
        system, path = self._file(f"{named[-1][0] + 1 if named else 1:09d}={version}")
        system.create(path, False).close()

    def publish(self, tables: Mapping[str, DataFrame], kind: str = "v") -> str:
        """Store ``tables`` by name as a new version and make it current once all are complete."""
        # The last part keeps the remains of a stopped run apart from the next one.
        version = f"{kind}{len(self.complete()) + 1:06d}-{uuid.uuid4().hex[:8]}"
        for name, table in tables.items():
            table.write.parquet(self.path(version, name))
        self.make_current(version)
        return version

    def replace(self, write: Callable[[str], None]) -> str:
        """Let ``write`` fill one of two folders in turn, and make it current when it is done.

        For outputs of which only the latest counts: what readers have is left alone until
        the run after the next.
        """
        version = "b" if self.current() == "a" else "a"
        write(self.path(version))
        self.make_current(version)
        return self.path(version)
