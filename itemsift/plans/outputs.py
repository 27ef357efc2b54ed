"""Where the named jobs store what they produce, and how.

A job's result is written once as Parquet under its own folder and read back, so
that the text exports and the caller's action both read the stored table instead
of computing it again. A rerun takes the place of the earlier result once it is whole:
until then, and after a run that failed, readers have the earlier one.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from itemsift.session import job_folder
from itemsift.sources.files import write_lines, write_table
from itemsift.sources.versions import Versions


def table_path(folder: str, name: str) -> str:
    """The Parquet file of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Give every core a share of a table that arrives in a single split.

    A Parquet file with one row group is read by one task, which would then parse every
    line alone. At most one split is dealt out; any larger table passes unchanged.
    """
    try:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # A remote (Spark Connect) session exposes neither; leave the plan as it is.
        return df
    return df.repartition(parallelism) if splits == 1 else df


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spread(spark.read.parquet(table_path(folder, name)))


def stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the stored table."""
    write_table(df, path)
    return spark.read.parquet(path)


class JobOutput:
    """The folder of one named job and helpers to store its parts there.

    Each input folder has an output folder of its own: a rerun replaces only what came
    from the same input.
    """

    def __init__(self, spark: SparkSession, job: str, source: str = ""):
        self.spark = spark
        name = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
        self.folder = job_folder(spark, f"{job}/of-{name}" if source else job)

    def part(self, part: str) -> Versions:
        """Where part ``part`` is kept; its current version is what readers get."""
        return Versions(self.spark, f"{self.folder}/{part}")

    def existing(self, part: str) -> DataFrame | None:
        """Parquet part ``part`` of an earlier run, if one was completed."""
        kept = self.part(part)
        return kept.read() if kept.current() else None

    def table(self, part: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as Parquet part ``part`` and return it as stored."""
        return self.spark.read.parquet(self.report(part, df))

    def text(self, part: str, lines: DataFrame, in_order: bool = False) -> str:
        """Store a one-column table of lines as text part ``part`` (sorted on request) and return where."""
        return self.part(part).replace(lambda path: write_lines(lines, path, in_order))

    def report(self, part: str, rows: DataFrame) -> str:
        """Store rows for review, such as those a layout could not carry, and return where."""
        return self.part(part).replace(lambda path: write_table(rows, path))
