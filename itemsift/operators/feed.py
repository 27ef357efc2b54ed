"""The typed action feed: rows of ``item_id, user_id, action, action_time, landed_at,
channel, detail`` as they land, some delivered twice.

A delivery repeated later differs only in ``landed_at``, so one action is the set of
all other columns (nulls equal to nulls, as grouping treats them).
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemsift.functions.weights import weight_of

# The columns that identify one action; landed_at only records its delivery.
ACTION_COLUMNS = ["item_id", "user_id", "action", "action_time", "channel", "detail"]


def instant(ts: datetime | str) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return F.lit(ts.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per action with its first ``landed_at``; rows holding nulls are kept.

    A hash aggregate on the action columns, partial before the shuffle, so a row
    delivered many times costs one row per task.
    """
    return (events.groupBy(*ACTION_COLUMNS).agg(F.min("landed_at").alias("landed_at"))
            .select("item_id", "user_id", "action", "action_time", "landed_at", "channel", "detail"))


def feed_interactions(events: DataFrame, weights: Mapping[str, int] | None = None) -> DataFrame:
    """Distinct weighted actions: ``item_id, user_id, weight`` plus the action columns.

    Rows with a null ID or action, or an action without a weight, are dropped first
    (Spark pushes these filters into the scan); then each action counts once.
    """
    known = (events.where(F.col("item_id").isNotNull() & F.col("user_id").isNotNull()
                          & F.col("action").isNotNull())
             .select(*ACTION_COLUMNS)
             .withColumn("weight", weight_of("action", weights))
             .where(F.col("weight").isNotNull()))
    return known.distinct()


def feed_preferences(events: DataFrame, weights: Mapping[str, int] | None = None) -> DataFrame:
    """``P`` from the feed: summed weights of distinct actions per user and item."""
    return (feed_interactions(events, weights).groupBy("user_id", "item_id")
            .agg(F.sum("weight").cast("bigint").alias("pref")))
