"""Stages 4 and 5: partial scores and the sparse product ``R = P . C``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsift.operators.joins import (
    DEFAULT_BLOCK_ROWS,
    DEFAULT_BROADCAST_BYTES,
    fits_broadcast,
    grid_join,
    join_small,
    reuse,
)

R_SCHEMA = "user_id string, item_id string, score double"

# Partial scores that one task sums: their candidates fit into its share of memory.
PARTIALS_PER_PARTITION = 2_000_000

# Items in one row of a neighbour list, so that a few thousand rows fit into memory at once.
LIST_ITEMS = 1_000


def join_preferences(prefs: DataFrame, cooc: DataFrame, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                     block: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Inner join of ``P.item_id = C.item_a``: ``user_id, item_id, pref, item_a, item_b, cooc``.

    ``C`` is broadcast when its counted size allows; then no row of ``P`` moves.
    Otherwise both sides shuffle on the item, with popular items split into blocks
    (users on one side, neighbours on the other) so that an item whose audience
    times neighbours explodes is spread over many tasks.
    """
    p = prefs.select("user_id", "item_id", "pref")
    c = reuse(cooc.select("item_a", "item_b", "cooc"))
    if fits_broadcast(c, broadcast_bytes):
        return p.join(F.broadcast(c), p["item_id"] == c["item_a"], "inner")
    return grid_join(p, c, "item_id", "item_a", "user_id", "item_b", block=block)


def score_contributions(prefs: DataFrame, cooc: DataFrame, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                        block: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One partial score per user, held item and candidate: ``pref * cooc`` (exact 64-bit).

    The candidate is the pair's second item. Columns ``user_id, source_item,
    item_id, partial``.
    """
    joined = join_preferences(prefs, cooc, broadcast_bytes, block)
    return joined.select(
        "user_id",
        F.col("item_a").alias("source_item"),
        F.col("item_b").alias("item_id"),
        (F.col("pref").cast("bigint") * F.col("cooc").cast("bigint")).alias("partial"),
    )


def sum_scores(contributions: DataFrame) -> DataFrame:
    """``R``: partial scores summed per user and item; every row counts, repeats too.

    The sum is exact in 64-bit integers and returned as a double.
    """
    return (contributions.groupBy("user_id", "item_id")
            .agg(F.sum("partial").cast("double").alias("score")))


def neighbour_lists(prefs: DataFrame, cooc: DataFrame) -> DataFrame:
    """``C`` packed for scoring: ``item_a, cooc, items, users``, kept for reuse.

    ``items`` lists neighbours of ``item_a`` that share one count, so a cell takes the
    space of one item; long lists take several rows. ``users`` is how many rows of ``P`` hold ``item_a``; items that
    nobody holds are left out.
    """
    missing = F.array_repeat(F.lit(None).cast(cooc.schema["item_b"].dataType),
                             (F.count(F.lit(1)) - F.count("item_b")).cast("int"))
    lists = cooc.groupBy("item_a", "cooc").agg(F.concat(F.collect_list("item_b"), missing).alias("items"))
    users = prefs.groupBy(F.col("item_id").alias("item_a")).agg(F.count(F.lit(1)).alias("users"))
    first = F.explode(F.sequence(F.lit(1), F.size("items"), F.lit(LIST_ITEMS))).alias("_first")
    rows = join_small(lists, users, "item_a").select("item_a", "cooc", "items", "users", first)
    return reuse(rows.select("item_a", "cooc", F.slice("items", F.col("_first"), LIST_ITEMS).alias("items"), "users"))


def lists_by_user(prefs: DataFrame, lists: DataFrame, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Bring each user's items and their neighbour lists together, partitioned by user:
    ``user_id, item_id, pref, cooc, items``.

    The lists of the items with most users are broadcast, as many as the byte budget
    holds: they would otherwise move once for each of those users. The other lists move
    packed. There are enough partitions for one user's candidates to be summed in memory.
    """
    p = prefs.select("user_id", "item_id", "pref")
    width = 4 if lists.schema["items"].dataType.elementType.typeName() == "integer" else 32
    level = F.floor(F.log2("users") * 4)
    cells = F.size("items").cast("long")
    levels = (lists.groupBy(level.alias("level"))
              .agg(F.sum(cells * width + 64).alias("bytes"), F.sum(cells * F.col("users")).alias("partials"))
              .orderBy(F.desc("level")).collect())
    parts = max(int(p.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                sum(r["partials"] for r in levels) // PARTIALS_PER_PARTITION + 1)
    lowest, taken = None, 0
    for r in levels:
        taken += r["bytes"]
        if taken > broadcast_bytes:
            break
        lowest = r["level"]
    columns = ["user_id", "item_id", "pref", "cooc", "items"]
    if levels and lowest == levels[-1]["level"]:
        dealt = p.repartition(parts, "user_id")
        return dealt.join(F.broadcast(lists), dealt["item_id"] == lists["item_a"]).select(*columns)
    moved = lists if lowest is None else lists.where(level < lowest)
    met = p.join(moved, p["item_id"] == moved["item_a"], "inner" if lowest is None else "left")
    dealt = met.select(*columns).repartition(parts, "user_id")
    if lowest is None:
        return dealt
    # An item's lists are either all broadcast or all moved, so each row finds them once.
    popular = lists.where(level >= lowest).select(
        F.col("item_a").alias("_item"), F.col("cooc").alias("_cooc"), F.col("items").alias("_items"))
    return (dealt.join(F.broadcast(popular), dealt["item_id"] == popular["_item"], "left")
            .select("user_id", "item_id", "pref", F.coalesce("_cooc", "cooc").alias("cooc"),
                    F.coalesce("_items", "items").alias("items"))
            .where(F.col("items").isNotNull()))


def sum_lists(listed: DataFrame, exclude_seen: bool = False) -> DataFrame:
    """``R`` from ``lists_by_user``, summed where the rows are: no partial score moves.

    With ``exclude_seen`` the items that a user holds are left out. They are known by the
    diagonal of ``C``, which leads from a held item to itself.
    """
    partials = listed.select(
        "user_id", F.col("item_id").alias("_source"), F.explode("items").alias("item_id"),
        (F.col("pref").cast("bigint") * F.col("cooc").cast("bigint")).alias("partial"))
    if not exclude_seen:
        return sum_scores(partials)
    summed = partials.groupBy("user_id", "item_id").agg(
        F.sum("partial").cast("double").alias("score"),
        F.max(F.col("_source").eqNullSafe(F.col("item_id"))).alias("_held"))
    return summed.where(~F.col("_held")).drop("_held")


def score_items(prefs: DataFrame, cooc: DataFrame, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``R = P . C``: ``user_id, item_id, score`` for every candidate of every user."""
    return sum_lists(lists_by_user(prefs, neighbour_lists(prefs, cooc), broadcast_bytes))


def fanout_by_item(prefs: DataFrame, cooc: DataFrame) -> DataFrame:
    """Per item, its users, neighbours (cells with it as item_a) and partial-score rows."""
    users = prefs.groupBy("item_id").agg(F.count(F.lit(1)).alias("users"))
    neighbours = cooc.groupBy(F.col("item_a").alias("item_id")).agg(F.count(F.lit(1)).alias("neighbours"))
    return (users.join(neighbours, "item_id", "left")
            .select("item_id", "users",
                    F.coalesce("neighbours", F.lit(0)).cast("bigint").alias("neighbours"))
            .withColumn("contributions", F.col("users") * F.col("neighbours")))


def explain_scores(ranked: DataFrame, listed: DataFrame) -> DataFrame:
    """Per recommended item, the user's own items that led to it: ``user_id, rank,
    item_id, source_item, partial``, where ``partial`` is ``pref * cooc``.

    ``listed`` comes from ``lists_by_user``. Each user's few ranked items are looked up in
    the lists of that user's items, so only the cells that explain something become rows.
    """
    best = ranked.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("rank", "item_id"))).alias("_best"))
    found = listed.join(best, "user_id").select(
        "user_id", "_best", F.col("item_id").alias("source_item"),
        (F.col("pref").cast("bigint") * F.col("cooc").cast("bigint")).alias("partial"),
        F.explode(F.array_intersect("items", F.col("_best.item_id"))).alias("item_id"))
    place = F.array_position(F.col("_best.item_id"), F.col("item_id")).cast("int")
    return found.select("user_id", F.get("_best", place - 1)["rank"].alias("rank"), "item_id", "source_item", "partial")
