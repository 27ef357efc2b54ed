"""Join strategies that stay safe when one key holds a large share of the rows.

* ``join_small`` broadcasts a side only after measuring it, and otherwise leaves the
  choice to Spark (sort-merge, which adaptive execution may still turn into a
  broadcast or split when skewed).
* ``grid_join`` handles keys whose *output* explodes: a user with ``n`` items makes
  ``n * n`` pairs, and a popular item makes audience times neighbours partial
  scores. Adaptive skew handling only sees input bytes and can miss these, so keys
  with more than ``block`` rows on a side are split into hash blocks on that side
  while the other side is copied to every block. Each matching pair of rows still
  meets in exactly one task, so results are unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsift.session import checkpoint_dir

# Largest measured size, in bytes, of a side that may be broadcast. A co-occurrence
# matrix of about a million cells fits; beyond that the sort-merge path with hot-key
# blocks takes over.
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024

# Rows of one key on one side above which the key is split into blocks. A task then
# joins at most about block * block row pairs.
DEFAULT_BLOCK_ROWS = 4_000



def measured_bytes(df: DataFrame) -> int:
    """Bytes that the rows of ``df`` take in Spark's binary row format, summed where they
    are: each task sends one number."""
    width = F.lit(8 * (1 + len(df.columns)))
    for field in df.schema.fields:
        if field.dataType.typeName() in ("string", "binary"):
            width = width + F.coalesce(F.octet_length(field.name), F.lit(0))
        elif field.dataType.typeName() in ("array", "map", "struct"):
            width = width + F.coalesce(F.octet_length(F.to_json(F.struct(field.name))), F.lit(0))
    return df.agg(F.sum(width.cast("long"))).first()[0] or 0


def fits_broadcast(df: DataFrame, max_bytes: int) -> bool:
    """True when ``df`` is measured to fit the broadcast budget."""
    return measured_bytes(df) <= max_bytes


def by_user(prefs: DataFrame) -> DataFrame:
    """``P`` kept for reuse and hash-partitioned by user (see ``deal_by_user``).

    ``P`` is already summed, so a heavy user adds one row per distinct item, not
    per action.
    """
    return deal_by_user(reuse(prefs))


def deal_by_user(prefs: DataFrame) -> DataFrame:
    """``P`` hash-partitioned by user, so that the self-join on user needs no other shuffle."""
    # What is kept does not remember its partitioning, so each use deals it out anew: few
    # rows move, and none of the many made from them later. With a stated number, adaptive
    # execution leaves the partitions apart.
    parts = int(prefs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return prefs.repartition(parts, "user_id")


def reuse(df: DataFrame) -> DataFrame:
    """Compute a DataFrame that several branches read, once, into the shared checkpoint
    folder.

    The result stands for the rows as they are now. Tables kept in memory would be found
    again by the path they were read from, also after that table was replaced; a
    checkpoint never is. It also outlives lost executors.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it is proven small."""
    small = reuse(small)
    if fits_broadcast(small, max_bytes):
        small = F.broadcast(small)
    return big.join(small, on, how)


def _hot_keys(side: DataFrame, key: str, block: int, name: str) -> DataFrame:
    counts = side.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > block).select(
        key, F.ceil(F.col("_n") / F.lit(block)).cast("int").alias(name))


def grid_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              left_spread: str, right_spread: str, block: int = DEFAULT_BLOCK_ROWS,
              max_bytes: int = DEFAULT_BROADCAST_BYTES, self_join: bool = False) -> DataFrame:
    """Inner equi-join of ``left.left_key = right.right_key`` that splits hot keys.

    ``left_spread`` and ``right_spread`` name columns whose hash places a row in a
    block; they should take many values within a hot key (for a self-join on user,
    the item). The result holds the columns of both sides; the helper columns used
    for blocking are dropped. ``self_join`` says both sides hold the same rows per
    key (a table paired with itself), so keys are counted once.
    """
    if self_join:
        # Both sides hold the same rows per key: count once, split both alike.
        hot = reuse(_hot_keys(left, left_key, block, "_gl").select(
            F.col(left_key).alias("_hk"), "_gl", F.col("_gl").alias("_gr")))
    else:
        hot_left = _hot_keys(left, left_key, block, "_gl").withColumnRenamed(left_key, "_hk")
        hot_right = _hot_keys(right, right_key, block, "_gr").withColumnRenamed(right_key, "_hk")
        hot = reuse(hot_left.join(hot_right, "_hk", "full_outer").select(
            "_hk",
            F.coalesce("_gl", F.lit(1)).alias("_gl"),
            F.coalesce("_gr", F.lit(1)).alias("_gr"),
        ))
    hot_bytes = measured_bytes(hot)
    if hot_bytes == 0:
        return left.join(right, F.col(left_key) == F.col(right_key), "inner") if left_key != right_key \
            else left.join(right, left_key, "inner")
    hot_side = F.broadcast(hot) if hot_bytes <= max_bytes else hot

    def with_blocks(side: DataFrame, key: str) -> DataFrame:
        return side.join(hot_side, side[key] == hot_side["_hk"], "left").drop("_hk").select(
            "*").fillna({"_gl": 1, "_gr": 1})

    lb = with_blocks(left, left_key)
    lb = lb.select(
        *[c for c in left.columns],
        F.pmod(F.xxhash64(F.col(left_spread)), F.col("_gl")).cast("int").alias("_bl"),
        F.explode(F.sequence(F.lit(0), F.col("_gr") - 1)).alias("_br"),
    )
    rb = with_blocks(right, right_key)
    rb = rb.select(
        *[F.col(c).alias("_r_" + c) for c in right.columns],
        F.explode(F.sequence(F.lit(0), F.col("_gl") - 1)).alias("_rbl"),
        F.pmod(F.xxhash64(F.col(right_spread)), F.col("_gr")).cast("int").alias("_rbr"),
    )
    cond = ((lb[left_key] == rb["_r_" + right_key]) & (lb["_bl"] == rb["_rbl"]) & (lb["_br"] == rb["_rbr"]))
    joined = lb.join(rb, cond, "inner")
    out_cols = [lb[c] for c in left.columns]
    for c in right.columns:
        if left_key == right_key and c == right_key:
            continue
        out_cols.append(rb["_r_" + c].alias(c))
    return joined.select(*out_cols)
