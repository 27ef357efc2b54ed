"""Stage 3: item co-occurrence ``C`` and what is derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemsift.operators.joins import DEFAULT_BLOCK_ROWS, DEFAULT_BROADCAST_BYTES, fits_broadcast, grid_join, reuse

C_SCHEMA = "item_a string, item_b string, cooc bigint"


def item_pairs(prefs: DataFrame, block: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every ordered pair of items held by the same user, with each item paired with itself.

    A self equi-join on user: a user with ``n`` items gives ``n * n`` rows. Users with
    more than ``block`` items are split into blocks (see ``grid_join``), so a crawler
    account does not put its square into one task.
    """
    held = prefs.select("user_id", "item_id")
    a = held.select("user_id", F.col("item_id").alias("item_a"))
    b = held.select("user_id", F.col("item_id").alias("item_b"))
    return grid_join(a, b, "user_id", "user_id", "item_a", "item_b", block=block, self_join=True) \
        .select("user_id", "item_a", "item_b")


def item_cooccurrence(prefs: DataFrame, block: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``C``: for each ordered item pair, the number of users holding both.

    Both orders and the diagonal are present; the diagonal is the item's audience.
    Counting is partial before the shuffle, so a pair shared by many users in one
    task costs one row. Only one order of each pair is counted and moved; the other has
    the same count and is added afterwards.
    """
    # A null item sorts first, so its pairs are counted too.
    one_order = F.coalesce(F.col("item_a") <= F.col("item_b"), F.col("item_a").isNull())
    counted = item_pairs(prefs, block).where(one_order).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("cooc"))
    pair, turned = F.struct("item_a", "item_b"), F.struct(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"))
    orders = F.when(F.col("item_a").eqNullSafe(F.col("item_b")), F.array(pair)).otherwise(F.array(pair, turned))
    return counted.select(F.explode(orders).alias("pair"), "cooc").select("pair.item_a", "pair.item_b", "cooc")


def cooccurrence_change(held: DataFrame, block: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """What ``C`` gains or loses when users' items change: ``item_a, item_b, change``.

    ``held`` lists the items of every changed user as ``user_id, item_id, before, after``,
    each true if the user held the item then. Only items that came or went are paired with
    the user's others, so pairs that nobody gained or lost are not counted again.
    """
    mine = held.select("user_id", F.col("item_id").alias("item_a"), F.col("before").alias("before_a"), F.col("after").alias("after_a"))
    other = held.select("user_id", F.col("item_id").alias("item_b"), F.col("before").alias("before_b"), F.col("after").alias("after_b"))
    met = grid_join(mine.where("before_a != after_a"), other, "user_id", "user_id", "item_a", "item_b", block=block)
    change = (F.col("after_a") & F.col("after_b")).cast("long") - (F.col("before_a") & F.col("before_b")).cast("long")
    pair = F.struct("item_a", "item_b")
    # An item that stays never comes first in the join, so its pair is turned round here.
    turned = F.struct(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"))
    pairs = F.when(F.col("before_b") == F.col("after_b"), F.array(pair, turned)).otherwise(F.array(pair))
    return (met.select(F.explode(pairs).alias("pair"), change.alias("change")).groupBy("pair.item_a", "pair.item_b")
            .agg(F.sum("change").alias("change")).where("change != 0"))


def diagonal(cooc: DataFrame) -> DataFrame:
    """Each item's diagonal count ``item, d``."""
    return cooc.where(F.col("item_a") == F.col("item_b")).select(
        F.col("item_a").alias("item"), F.col("cooc").alias("d"))


def check_cooccurrence(cooc: DataFrame) -> DataFrame:
    """Cells of a stored matrix that break its laws: ``item_a, item_b, problem, cooc``.

    ``asymmetric``: the mirror cell is missing or holds another count (a diagonal
    cell is its own mirror). ``exceeds_diagonal``: the count is larger than the
    diagonal of either item, a missing diagonal counting as zero.
    """
    cells = cooc.select("item_a", "item_b", "cooc")
    mirror = cells.select(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"),
                          F.col("cooc").alias("_mirror"))
    asym = (cells.join(mirror, ["item_a", "item_b"], "left")
            .where(F.col("_mirror").isNull() | (F.col("_mirror") != F.col("cooc")))
            .select("item_a", "item_b", F.lit("asymmetric").alias("problem"), "cooc"))
    diag = diagonal(cells)
    da = diag.select(F.col("item").alias("item_a"), F.col("d").alias("_da"))
    db = diag.select(F.col("item").alias("item_b"), F.col("d").alias("_db"))
    over = (cells.join(da, "item_a", "left").join(db, "item_b", "left")
            .where((F.col("cooc") > F.coalesce("_da", F.lit(0))) | (F.col("cooc") > F.coalesce("_db", F.lit(0))))
            .select("item_a", "item_b", F.lit("exceeds_diagonal").alias("problem"), "cooc"))
    return asym.unionByName(over)


def similar_items(cooc: DataFrame, k: int = 10) -> DataFrame:
    """Each item's ``k`` most co-occurring other items: ``item_a, rank, item_b, cooc``."""
    w = Window.partitionBy("item_a").orderBy(F.col("cooc").desc(), F.col("item_b").asc())
    return (cooc.where(F.col("item_a") != F.col("item_b"))
            .withColumn("rank", F.row_number().over(w).cast("bigint"))
            .where(F.col("rank") <= k)
            .select("item_a", "rank", "item_b", "cooc"))


def similar_items_cosine(cooc: DataFrame, k: int = 10, audience: DataFrame | None = None,
                         broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Each item's ``k`` most similar other items by cosine of their audiences.

    similarity = cooc(a,b) / sqrt(cooc(a,a) * cooc(b,b)). Within one item_a the
    order equals that of cooc^2 / cooc(b,b), a single correctly rounded division,
    so fractions that are exactly equal compare as ties and fall to item_b order.

    ``audience`` (``item_id, users``) may give the diagonal when ``P`` is at hand, which
    saves a pass over ``C``.
    """
    diag = reuse(diagonal(cooc) if audience is None else
                 audience.select(F.col("item_id").alias("item"), F.col("users").alias("d")))
    diag = F.broadcast(diag) if fits_broadcast(diag, broadcast_bytes) else diag
    # The audience of item_a does not change the order, so only the rows kept meet it.
    da = diag.select(F.col("item").alias("item_a"), F.col("d").alias("_da"))
    db = diag.select(F.col("item").alias("item_b"), F.col("d").alias("_db"))
    cells = cooc.where(F.col("item_a") != F.col("item_b")).join(db, "item_b", "inner")
    order_key = (F.col("cooc").cast("double") * F.col("cooc").cast("double")) / F.col("_db").cast("double")
    w = Window.partitionBy("item_a").orderBy(order_key.desc(), F.col("item_b").asc())
    return (cells
            .withColumn("rank", F.row_number().over(w).cast("bigint"))
            .where(F.col("rank") <= k)
            .join(da, "item_a", "inner")
            .select("item_a", "rank", "item_b", "cooc",
                    (F.col("cooc") / F.sqrt(F.col("_da").cast("double") * F.col("_db").cast("double")))
                    .alias("similarity")))
