"""End-to-end recommendation: raw log lines to each user's best items."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsift.operators.cooccurrence import item_cooccurrence
from itemsift.operators.joins import DEFAULT_BLOCK_ROWS, DEFAULT_BROADCAST_BYTES, deal_by_user, fits_broadcast, reuse
from itemsift.operators.preferences import preferences_from_log
from itemsift.operators.ranking import DEFAULT_K, exclude_held, rank_items, sorted_positions
from itemsift.operators.scoring import explain_scores, lists_by_user, neighbour_lists, sum_lists
from itemsift.operators.user_sums import rank_user_lists


@dataclass(frozen=True)
class Tuning:
    """Physical knobs; none of them changes a result."""

    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES
    block: int = DEFAULT_BLOCK_ROWS
    # Score with the numbers of the sorted item IDs.
    encode_items: bool = True


DEFAULT_TUNING = Tuning()


def recommend_from_prefs(prefs: DataFrame, k: int | None = DEFAULT_K, exclude_seen: bool = False,
                         min_cooc: int | None = None, users: DataFrame | None = None,
                         tuning: Tuning = DEFAULT_TUNING, cooc: DataFrame | None = None) -> DataFrame:
    """Top ``k`` items per user from preferences ``P``, or all of them if ``k`` is None.

    ``C`` is always built from every user (or given, when already computed).
    ``min_cooc`` drops weaker cells before scoring; ``exclude_seen`` drops items the
    user holds; ``users`` (a DataFrame with ``user_id``) restricts scoring to an
    audience.

    With ``tuning.encode_items`` item IDs are replaced by their number in sorted order
    until the lists are cut, so pairs, neighbour lists and sums hold 4-byte items. The
    numbers sort like the IDs, so ties break alike, and only ranked rows are turned back.
    Lists without a cut use numbers only if these can be broadcast, so that no score moves.
    Those lists are summed and ranked with numpy; lists with a cut need no Python.
    """
    prefs = reuse(prefs)
    codes = item_codes(prefs, cooc) if tuning.encode_items else None
    if codes is not None and k is None and not fits_broadcast(codes, tuning.broadcast_bytes):
        codes = None
    if codes is not None:
        prefs = with_codes(prefs, codes, ["item_id"], tuning.broadcast_bytes)
        if cooc is not None:
            cooc = with_codes(cooc, codes, ["item_a", "item_b"], tuning.broadcast_bytes)
    built = cooc is None
    if built:
        cooc = item_cooccurrence(deal_by_user(prefs), tuning.block)
    if min_cooc is not None:
        cooc = cooc.where(F.col("cooc") >= min_cooc)
    scored_prefs = prefs
    if users is not None:
        audience = users.select("user_id").distinct()
        scored_prefs = prefs.join(audience, "user_id", "left_semi")
    listed = lists_by_user(scored_prefs, neighbour_lists(scored_prefs, cooc), tuning.broadcast_bytes)
    # A matrix built here has its whole diagonal; a given one may lack cells.
    if codes is not None and k is None and (built or not exclude_seen):
        ranked = rank_user_lists(listed, k, exclude_seen)
    else:
        scores = sum_lists(listed, exclude_seen and built)
        if exclude_seen and not built:
            scores = exclude_held(scores, scored_prefs)
        ranked = rank_items(scores, k)
    return ranked if codes is None else with_items(ranked, codes, tuning.broadcast_bytes)


def item_codes(prefs: DataFrame, cooc: DataFrame | None = None) -> DataFrame:
    """``code, item_id``: every item of ``P`` (and of ``C``, if given) numbered in sorted order."""
    items = prefs.select("item_id")
    if cooc is not None:
        items = items.union(cooc.select("item_a")).union(cooc.select("item_b"))
    numbered = sorted_positions(items.distinct(), "item_id", "code")
    return numbered.select(F.col("code").cast("int").alias("code"), "item_id")


def with_codes(rows: DataFrame, codes: DataFrame, columns: list[str],
               broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``rows`` with the items in ``columns`` replaced by their codes."""
    small = fits_broadcast(codes, broadcast_bytes)
    for column in columns:
        named = codes.select(F.col("code").alias("_code"), F.col("item_id").alias("_item"))
        named = F.broadcast(named) if small else named
        rows = (rows.join(named, F.col(column).eqNullSafe(F.col("_item")))
                .select(*[F.col("_code").alias(c) if c == column else F.col(c) for c in rows.columns]))
    return rows


def with_items(rows: DataFrame, codes: DataFrame, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
               columns: tuple[str, ...] = ("item_id",)) -> DataFrame:
    """``rows`` with the codes in ``columns`` turned back into items."""
    small = fits_broadcast(codes, broadcast_bytes)
    for column in columns:
        named = codes.select(F.col("code").alias("_code"), F.col("item_id").alias("_item"))
        named = F.broadcast(named) if small else named
        rows = (rows.join(named, F.col(column) == F.col("_code"))
                .select(*[F.col("_item").alias(c) if c == column else F.col(c) for c in rows.columns]))
    return rows


def score_from_prefs(prefs: DataFrame, users: DataFrame | None = None, tuning: Tuning = DEFAULT_TUNING) -> DataFrame:
    """``R`` for every user of ``P``, or for an audience, with ``C`` built from every user.

    Items are scored by code if the codes can be broadcast: turning them back then moves
    no score.
    """
    prefs = reuse(prefs)
    codes = item_codes(prefs) if tuning.encode_items else None
    if codes is not None and not fits_broadcast(codes, tuning.broadcast_bytes):
        codes = None
    if codes is not None:
        prefs = with_codes(prefs, codes, ["item_id"], tuning.broadcast_bytes)
    scored = prefs if users is None else prefs.join(users.select("user_id").distinct(), "user_id", "left_semi")
    lists = neighbour_lists(scored, item_cooccurrence(deal_by_user(prefs), tuning.block))
    listed = lists_by_user(scored, lists, tuning.broadcast_bytes)
    if codes is None:
        return sum_lists(listed)
    return with_items(rank_user_lists(listed).drop("rank"), codes, tuning.broadcast_bytes)


def explain_from_prefs(prefs: DataFrame, k: int = DEFAULT_K, tuning: Tuning = DEFAULT_TUNING) -> DataFrame:
    """Each user's top ``k`` items with the own items that led to them (see ``explain_scores``)."""
    prefs = reuse(prefs)
    codes = item_codes(prefs)
    prefs = with_codes(prefs, codes, ["item_id"], tuning.broadcast_bytes)
    lists = neighbour_lists(prefs, item_cooccurrence(deal_by_user(prefs), tuning.block))
    listed = lists_by_user(prefs, lists, tuning.broadcast_bytes)
    ranked = reuse(rank_user_lists(listed, k))
    return with_items(explain_scores(ranked, listed), codes, tuning.broadcast_bytes, ("item_id", "source_item"))


def recommend(lines: DataFrame, weights: Mapping[str, int] | None = None, k: int | None = DEFAULT_K,
              dedupe: bool = True, on_malformed: str = "drop", exclude_seen: bool = False,
              min_cooc: int | None = None, users: DataFrame | None = None,
              tuning: Tuning = DEFAULT_TUNING) -> DataFrame:
    """The whole job: log lines (``file_name, line_no, line``) to ranked top-``k`` rows.

    Columns ``user_id, rank, item_id, score``. ``dedupe=False`` reproduces a log
    whose repeated lines each add their weight again.
    """
    prefs = preferences_from_log(lines, weights, dedupe=dedupe, on_malformed=on_malformed,
                                 max_broadcast_bytes=tuning.broadcast_bytes)
    return recommend_from_prefs(prefs, k=k, exclude_seen=exclude_seen, min_cooc=min_cooc,
                                users=users, tuning=tuning)


def cap_preferences(prefs: DataFrame, max_items_per_user: int) -> DataFrame:
    """Each user's ``max_items_per_user`` items of largest pref (ties: item_id)."""
    from pyspark.sql import Window

    w = Window.partitionBy("user_id").orderBy(F.col("pref").desc(), F.col("item_id").asc())
    return (prefs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_items_per_user)
            .drop("_r"))


def cap_neighbours(cooc: DataFrame, max_neighbours: int) -> DataFrame:
    """Each item_a's ``max_neighbours`` cells of largest cooc (ties: item_b), diagonal included."""
    from pyspark.sql import Window

    w = Window.partitionBy("item_a").orderBy(F.col("cooc").desc(), F.col("item_b").asc())
    return (cooc.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_neighbours)
            .drop("_r"))


def recommend_capped_fanout(prefs: DataFrame, max_items_per_user: int = 50, max_neighbours: int = 100,
                            k: int = DEFAULT_K, tuning: Tuning = DEFAULT_TUNING) -> DataFrame:
    """Top ``k`` with the fan-out bounded on purpose: ``C`` comes from the full ``P``,
    then only each user's strongest items and each item's strongest neighbours score.
    """
    prefs = reuse(prefs)
    codes = item_codes(prefs)
    prefs = with_codes(prefs, codes, ["item_id"], tuning.broadcast_bytes)
    cooc = cap_neighbours(item_cooccurrence(deal_by_user(prefs), tuning.block), max_neighbours)
    capped = reuse(cap_preferences(prefs, max_items_per_user))
    listed = lists_by_user(capped, neighbour_lists(capped, cooc), tuning.broadcast_bytes)
    return with_items(rank_user_lists(listed, k), codes, tuning.broadcast_bytes)
