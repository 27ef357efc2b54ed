"""Intermediate tables on the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from itemsift.session import checkpoint_dir


# The tables made in each part of a run whose tables only serve that part.
_passing: list[list[str]] = []


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that are stored inside once the part ends, also if it fails."""
    _passing.append([])
    try:
        yield
    finally:
        remove(spark, _passing.pop())


def remove(spark: SparkSession, made: list[str]) -> None:
    """Delete tables that this run has stored."""
    for path in made:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def new_path(spark: SparkSession, name: str) -> str:
    """A folder of its own for table ``name``, below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/text-jobs/{uuid.uuid4().hex}/{name}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its running tasks. Every call uses a folder of its own: a
    later run never meets the tables of an earlier one. Within ``passing_tables`` the
    table is deleted at the end.
    """
    spark = df.sparkSession
    path = new_path(spark, name)
    if _passing:
        _passing[-1].append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
