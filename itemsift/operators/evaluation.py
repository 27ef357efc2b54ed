"""Offline evaluation: lists built from earlier actions, checked against later ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hit_rate(lists: DataFrame, later: DataFrame, k: int) -> DataFrame:
    """One row: ``users_evaluated, users_hit, hit_rate, precision_at_<k>``.

    ``lists`` holds ranked ``user_id, item_id`` rows; ``later`` the ``user_id,
    item_id`` of each user's later actions. A user is evaluated when they have a
    list and at least one later action; a hit is a listed item the user later acted
    on. Everything is a join or a sum; no list is gathered in one place.
    """
    later_pairs = later.select("user_id", "item_id").distinct()
    later_users = later_pairs.select("user_id").distinct()
    listed = lists.select("user_id", "item_id").distinct()
    evaluated = listed.select("user_id").distinct().join(later_users, "user_id", "left_semi")
    hits = listed.join(later_pairs, ["user_id", "item_id"], "left_semi")
    per_user = hits.groupBy("user_id").agg(F.count(F.lit(1)).alias("hits"))
    # Every user with a hit is evaluated, so one left join and one aggregate suffice.
    totals = evaluated.join(per_user, "user_id", "left").agg(
        F.count(F.lit(1)).cast("bigint").alias("users_evaluated"),
        F.count("hits").cast("bigint").alias("users_hit"),
        F.coalesce(F.sum("hits"), F.lit(0)).cast("bigint").alias("hits"))
    return totals.select(
        "users_evaluated", "users_hit",
        F.try_divide(F.col("users_hit").cast("double"), F.col("users_evaluated").cast("double")).alias("hit_rate"),
        F.try_divide(F.col("hits").cast("double"), (F.lit(k) * F.col("users_evaluated")).cast("double"))
        .alias(f"precision_at_{k}"))
