"""Places of rows in the order of their groups, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemsift.llm.storage import stored


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with each row's place in its ``group``, from 0, in the ``order`` given.

    The rows are sorted over many tasks and stored, so that a lost executor can't renumber
    them. A row's place is its place in its task plus the rows of its group in earlier
    tasks. A group of any size is so spread over as many tasks as it fills.
    """
    placed = stored(rows.orderBy(group, *order).select(
        "*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_at")), "sorted")
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy("_task", group).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows")).select(
        "_task", F.col(group).alias("_group"),
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    # One row for each task and group that begins in it or goes on there.
    same = (placed["_task"] == runs["_task"]) & placed[group].eqNullSafe(runs["_group"])
    return placed.join(F.broadcast(runs), same).select(
        *[placed[c] for c in rows.columns], (F.col("_at") + F.col("_shift")).alias(name))
