"""Stage 2: user-item preferences ``P`` and user vectors."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsift.operators.cleaning import skip_headers
from itemsift.operators.interactions import weighted_interactions
from itemsift.operators.joins import DEFAULT_BROADCAST_BYTES

P_SCHEMA = "user_id string, item_id string, pref bigint"


def user_item_preferences(weighted: DataFrame) -> DataFrame:
    """``P``: the sum of action weights per user and item, as a 64-bit integer.

    Repeats add up with no cap or decay. The sum is partial before the shuffle.
    """
    return (weighted.groupBy("user_id", "item_id")
            .agg(F.sum("weight").cast("bigint").alias("pref")))


def preferences_from_log(lines: DataFrame, weights: Mapping[str, int] | None = None,
                         dedupe: bool = True, on_malformed: str = "drop",
                         max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``P`` straight from raw log lines (``file_name, line_no, line``).

    Blank lines and headers go first; then lines are parsed and weighted, and with
    ``dedupe`` each distinct line counts once. ``dedupe=False`` lets every copy add
    its weight again.
    """
    body = skip_headers(lines, max_broadcast_bytes)
    weighted = weighted_interactions(body.select("line"), weights, on_malformed)
    if dedupe:
        # All fields follow from the text, so the texts alone move and are parsed again.
        weighted = weighted_interactions(weighted.select("line").distinct(), weights, on_malformed)
    return user_item_preferences(weighted)


def preferences_from_cleaned(cleaned: DataFrame, weights: Mapping[str, int] | None = None,
                             on_malformed: str = "drop") -> DataFrame:
    """``P`` from an already cleaned log (one row per distinct ``line``)."""
    return user_item_preferences(weighted_interactions(cleaned.select("line"), weights, on_malformed))


def user_vectors(prefs: DataFrame) -> DataFrame:
    """Gather each user's preferences into one sparse vector ``prefs map<item, pref>``."""
    return prefs.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("item_id", "pref"))).alias("prefs"))


def explode_user_vectors(vectors: DataFrame) -> DataFrame:
    """Unnest user vectors into one row per user and item."""
    return vectors.select("user_id", F.explode("prefs").alias("item_id", "pref"))


def merge_preferences(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert: add new preferences to stored ones, a missing side counting zero."""
    s = stored.select("user_id", "item_id", F.col("pref").alias("_s"))
    n = new.select("user_id", "item_id", F.col("pref").alias("_n"))
    return (s.join(n, ["user_id", "item_id"], "full_outer")
            .select("user_id", "item_id",
                    (F.coalesce("_s", F.lit(0)) + F.coalesce("_n", F.lit(0))).cast("bigint").alias("pref")))


def item_audience(prefs: DataFrame) -> DataFrame:
    """Per item, how many users hold it and their total preference."""
    return prefs.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("users"), F.sum("pref").cast("bigint").alias("total_pref"))


def user_profile_sizes(prefs: DataFrame) -> DataFrame:
    """Per user, items held, total preference, and the pair rows the user causes."""
    return (prefs.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("items"), F.sum("pref").cast("bigint").alias("total_pref"))
            .withColumn("pair_rows", F.col("items") * F.col("items")))
