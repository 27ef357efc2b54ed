"""Structured Streaming upkeep of preferences and recommendations from the action feed.

The feed lands as Parquet files in a folder. ``run_preference_stream`` reads them
as a stream and keeps ``P`` current:

* rows with a null ID or action, or an action without a weight, are dropped
  without state;
* ``dropDuplicates`` on the action columns (everything but ``landed_at``) keeps
  each action once, however late a repeat lands; its state holds every action
  seen, so a state store that spills to disk (RocksDB) is the right setting for
  large feeds;
* a streaming sum per user and item, in update mode, emits only the changed
  preferences of each micro-batch.

Each micro-batch's changes are written to ``changes/batch=<id>``, replacing any
earlier attempt of the same batch, so a restart after a failure rewrites rather
than duplicates. The current ``P`` is the latest change of every key. The stream's
checkpoint holds its progress and state, so a restarted stream neither loses nor
re-counts rows.

``run_recommend_stream`` adds a publishing step: after each micro-batch it ranks
every user's top items from the current ``P`` and replaces the published lists.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsift.functions.weights import weight_of
from itemsift.operators.feed import ACTION_COLUMNS

FEED_SCHEMA = ("item_id string, user_id string, action string, action_time timestamp, "
               "landed_at timestamp, channel string, detail string")


def preference_changes(feed: DataFrame, weights: Mapping[str, int] | None = None) -> DataFrame:
    """The streaming plan: distinct weighted actions summed per user and item."""
    known = (feed.where(F.col("item_id").isNotNull() & F.col("user_id").isNotNull()
                        & F.col("action").isNotNull())
             .withColumn("weight", weight_of("action", weights))
             .where(F.col("weight").isNotNull()))
    distinct = known.dropDuplicates(ACTION_COLUMNS)
    return distinct.groupBy("user_id", "item_id").agg(F.sum("weight").cast("bigint").alias("pref"))


def current_preferences(spark: SparkSession, changes_path: str) -> DataFrame:
    """``P`` as of the last finished micro-batch: the latest change of every key."""
    changes = spark.read.parquet(changes_path)
    return changes.groupBy("user_id", "item_id").agg(F.max_by("pref", "batch").alias("pref"))


def _write_changes(changes_path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("user_id", "item_id", "pref").write.mode("overwrite") \
            .parquet(f"{changes_path}/batch={batch_id}")
    return write


def _start(spark: SparkSession, landing: str, checkpoint: str, sink: Callable[[DataFrame, int], None],
           weights, files_per_batch: int, once: bool):
    feed = (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))
    writer = (preference_changes(feed, weights).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_preference_stream(spark: SparkSession, landing: str, checkpoint: str, changes_path: str,
                          weights: Mapping[str, int] | None = None, files_per_batch: int = 1,
                          once: bool = True):
    """Keep ``P`` current from feed files landing in ``landing``.

    With ``once`` the stream processes what has landed and stops (the query is
    returned after it ends); otherwise it keeps running and the query is returned
    at once.
    """
    query = _start(spark, landing, checkpoint, _write_changes(changes_path), weights, files_per_batch, once)
    if once:
        query.awaitTermination()
    return query


def run_recommend_stream(spark: SparkSession, landing: str, checkpoint: str, changes_path: str,
                         lists_path: str, k: int = 10, weights: Mapping[str, int] | None = None,
                         files_per_batch: int = 1, once: bool = True):
    """Keep ``P`` current and publish every user's top ``k`` after each micro-batch.

    The lists are ranked from the current ``P`` (``C`` depends on every user, so
    any new action can move anyone's list) and written to ``lists_path`` as
    Parquet, replacing the previous lists.
    """
    from itemsift.plans.recommend import recommend_from_prefs

    write_changes = _write_changes(changes_path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, batch_id)
        session = batch.sparkSession
        # The ranking keeps P in memory while it runs; drop any copy from an earlier
        # batch so that this batch's changes are seen, and release it afterwards.
        session.catalog.refreshByPath(changes_path)
        current = current_preferences(session, changes_path)
        recommend_from_prefs(current, k=k).write.mode("overwrite").parquet(lists_path)
        current.unpersist()

    query = _start(spark, landing, checkpoint, publish, weights, files_per_batch, once)
    if once:
        query.awaitTermination()
    return query
