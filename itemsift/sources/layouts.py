"""Writers of the stored text layouts, with the rows each layout cannot carry.

The layouts use tab, comma and colon as delimiters and do not escape them, so an ID
holding one of them would corrupt its line. Each ``*_lines`` function therefore
returns two DataFrames: the lines it can write faithfully, and the rows it leaves
out (so that a job can report them instead of losing them silently).

Numbers in the score layouts are printed as Java prints a double: a whole number
below ten million as its digits plus ``.0`` (``14.0``), from ten million up in the
shortest scientific form with one digit before the point (``2.5E9``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemsift.functions.text import double_text, holds_any


def _entries_text(entries: Column) -> Column:
    """Join already formatted ``x,`` entries of an array into one string."""
    return F.array_join(entries, "")


def recommendation_lines(ranked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One line per user: ``user<TAB>item:score,item:score,``, best first.

    ``ranked`` has ``user_id, rank, item_id, score``. A user whose ID holds a tab, or
    whose list holds an item ID with a colon, comma or tab, is left out; the second
    DataFrame lists those users (``user_id``).
    """
    lists = ranked.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "item_id", "score"))).alias("recs"),
        F.max(holds_any("item_id", ":,\t").cast("int")).alias("_bad_item"))
    bad = holds_any("user_id", "\t") | (F.col("_bad_item") == 1)
    body = _entries_text(F.transform("recs", lambda r: F.concat(r["item_id"], F.lit(":"),
                                                                  double_text(r["score"]), F.lit(","))))
    good = lists.where(~bad).select(F.concat(F.col("user_id"), F.lit("\t"), body).alias("line"))
    return good, lists.where(bad).select("user_id")


def user_vector_lines(prefs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One line per user: ``user<TAB>item:pref,item:pref,``, items in ascending order.

    ``prefs`` has ``user_id, item_id, pref``. A user whose ID, or any of whose item
    IDs, holds a tab, colon or comma is left out and listed in the second DataFrame.
    """
    vectors = prefs.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("item_id", "pref"))).alias("entries"),
        F.max(holds_any("item_id", ":,\t").cast("int")).alias("_bad_item"))
    bad = holds_any("user_id", ":,\t") | (F.col("_bad_item") == 1)
    body = _entries_text(F.transform("entries", lambda e: F.concat(e["item_id"], F.lit(":"),
                                                                     e["pref"].cast("string"), F.lit(","))))
    good = vectors.where(~bad).select(F.concat(F.col("user_id"), F.lit("\t"), body).alias("line"))
    return good, vectors.where(bad).select("user_id")


def map_vector_lines(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``user_vector_lines`` for vectors held as ``user_id, prefs map``."""
    return user_vector_lines(vectors.select("user_id", F.explode("prefs").alias("item_id", "pref")))


def cooccurrence_lines(cooc: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One line per cell: ``itemA:itemB<TAB>count``; cells with a colon, tab or comma
    in an item ID are left out and listed (``item_a, item_b, cooc``)."""
    bad = holds_any("item_a", ":,\t") | holds_any("item_b", ":,\t")
    good = cooc.where(~bad).select(
        F.concat("item_a", F.lit(":"), "item_b", F.lit("\t"), F.col("cooc").cast("string")).alias("line"))
    return good, cooc.where(bad).select("item_a", "item_b", "cooc")


def score_lines(scores: DataFrame, value: str = "score") -> tuple[DataFrame, DataFrame]:
    """One line per row: ``user<TAB>item,score``, the number printed as a double.

    Also used for partial scores (``value='partial'``). Rows whose user or item ID
    holds a tab or comma are left out and listed.
    """
    bad = holds_any("user_id", "\t,") | holds_any("item_id", "\t,")
    good = scores.where(~bad).select(
        F.concat("user_id", F.lit("\t"), "item_id", F.lit(","), double_text(value)).alias("line"))
    return good, scores.where(bad).select("user_id", "item_id", value)
