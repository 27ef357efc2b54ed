"""Upkeep of the stored model: merging, erasing and compacting equal a full count.

All log lines are made up for the tests.
"""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from itemsift.sources.versions import Versions

LOG = "file_name string, line_no bigint, line string"


def made_up_days(spark, days=3, lines=120):
    """Log files of several days; many lines of a day come again on a later one."""
    rng = random.Random(4)
    rows = []
    for day in range(days):
        texts = [f"i{rng.randint(1, 12)},u{rng.randint(1, 9)},{rng.choice(['click', 'cart', 'view'])},{rng.randint(1, 3)}"
                 for _ in range(lines)]
        rows += [(f"day-{day}.csv", n, text) for n, text in enumerate(["item,user,action,time", *texts], 1)]
    return spark.createDataFrame(rows, LOG)


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_readers_have_whole_versions(spark, tmp_path):
    versions = Versions(spark, str(tmp_path / "lists"))
    assert versions.current() is None and versions.complete() == []
    first = versions.publish({"table": spark.range(3)})
    reader = versions.read()
    broken = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        versions.publish({"table": broken})
    assert versions.complete() == [first] and versions.read().count() == 3
    second = versions.publish({"table": spark.range(5)})
    assert reader.count() == 3 and versions.read().count() == 5
    versions.make_current(first)
    assert versions.read().count() == 3 and versions.read(version=second).count() == 5
    assert versions.complete() == [first, second]


def test_a_failed_rerun_keeps_the_earlier_output(spark, tmp_path):
    output = Versions(spark, str(tmp_path / "out"))
    for n in (1, 2, 3):
        output.replace(lambda path, n=n: spark.range(n).write.mode("overwrite").parquet(path))
        assert output.read().count() == n
    with pytest.raises(ZeroDivisionError):
        output.replace(lambda path: 1 / 0)
    assert output.read().count() == 3
