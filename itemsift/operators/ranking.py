"""Stage 6: rank each user's scored items and keep the best."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_K = 10


def rank_items(scores: DataFrame, k: int | None = None) -> DataFrame:
    """Number each user's items by score descending, ties by item_id ascending.

    Tied items take separate positions. With ``k`` only ranks 1 to ``k`` are kept;
    Spark then plans a per-task group limit before the shuffle, so at most ``k``
    rows per user and task move. Columns ``user_id, rank, item_id, score``.
    """
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id").asc())
    ranked = scores.select("user_id", "item_id", "score").withColumn("rank", F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select("user_id", F.col("rank").cast("bigint").alias("rank"), "item_id", "score")


def top_k(ranked: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Keep at most ``k`` ranked items per user; short lists stay short."""
    return ranked.where(F.col("rank") <= k)


def recommendation_lists(ranked: DataFrame) -> DataFrame:
    """One row per user: ``recs`` holds (rank, item_id, score) structs in rank order."""
    return ranked.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("rank").cast("bigint").alias("rank"), "item_id", F.col("score").cast("double").alias("score")
        ))).alias("recs"))


def exclude_held(scores: DataFrame, prefs: DataFrame) -> DataFrame:
    """Remove candidates the user already holds (a row of ``P``)."""
    return scores.join(prefs.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")


def popular_items(audience: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` items with the most users; ties by total_pref, then item_id.

    The limit is taken as a distributed top-k, and only its ``k`` rows are numbered.
    """
    order = [F.col("users").desc(), F.col("total_pref").desc(), F.col("item_id").asc()]
    top = audience.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), "item_id", "users", "total_pref")


def sorted_positions(df: DataFrame, key: str, position: str = "pos") -> DataFrame:
    """Number every row 1, 2, ... by ascending ``key`` across the whole table.

    The table is range-sorted over many tasks; each row's number is its place in its
    sorted partition plus the rows of all earlier partitions. The sorted rows are
    checkpointed first, so the numbers stay fixed even if an executor is lost and a
    part is recomputed. Only one row per partition reaches the small offset table.
    """
    from itemsift.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    placed = df.orderBy(F.col(key).asc()).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
    placed = placed.checkpoint(eager=True)
    parts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = placed.join(F.broadcast(offsets), "_part")
    value = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint")
    return numbered.select(value.alias(position), *[F.col(c) for c in df.columns])
