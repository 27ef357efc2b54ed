"""Exact search for the vectors with the largest inner product, without random access.

Each component of the candidates is a list sorted by value. A query reads every list
from the end that raises its score, all to the same depth. From what has been read
follow a lower and an upper bound of every candidate's score: an unread component
lies between the list's far end and the value reached. Candidates whose upper bound
is below the k-th best lower bound are out. Reading goes deeper until few are left;
their final scores are then resolved.

Candidates and queries are cut into blocks of bounded size. Each pair of blocks is
one group, which finds its own best; these meet per query in a last, small ranking.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemsift.llm.storage import stored, table

CANDIDATE_BLOCK = 8_192
QUERY_BLOCK = 1_024
# How much of each list is read before the bounds are compared, round by round.
DEPTHS = (0.5, 0.8, 0.9, 0.95, 0.98, 0.99)
# Pairs of query and candidate whose scores are resolved together; bounds memory only.
PAIRS_AT_ONCE = 1 << 17


def whole_components(vector: Column, scale: int = 64) -> Column:
    """The vector with each component times ``scale``, rounded down; null if the vector
    or a component is null or not finite."""
    good = F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)), F.lit(False))
    return F.when(good, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def best_products(queries: np.ndarray, rows: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int):
    """For each query its ``k`` best ``ids`` and their scores.

    ``rows`` come in the order of their ``ids``; an ID with several rows counts with its
    best. ``own`` marks rows that are the query itself (queries x rows) and take no part.
    Ties go to the smaller ID.
    """
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))

    def best_of_ids(scores: np.ndarray) -> np.ndarray:
        return scores if len(starts) == len(ids) else np.maximum.reduceat(scores, starts, axis=1)

    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    ordered = np.sort(rows, axis=0)
    least, most = ordered[0], ordered[-1]
    left = ~own
    k_th = len(starts) - min(k, len(starts))
    for depth in DEPTHS:
        read = int(len(rows) * depth)
        if read <= k or len(rows) - read < 1:
            continue
        # Values reached in each list, from its top and from its bottom.
        high, low = ordered[len(rows) - read], ordered[read - 1]
        upper = up @ np.maximum(rows, high).T + down @ np.minimum(rows, low).T
        lower = up @ np.where(rows >= high, rows, least).T + down @ np.where(rows <= low, rows, most).T
        lower[~left] = -np.inf
        bar = np.partition(best_of_ids(lower), k_th, axis=1)[:, k_th]
        left &= upper >= bar[:, None]
        if left.sum() <= 4 * k * len(queries):
            break
    scores = np.full(left.shape, -np.inf, queries.dtype)
    q, r = np.nonzero(left)
    for at in range(0, len(q), PAIRS_AT_ONCE):
        some = slice(at, at + PAIRS_AT_ONCE)
        scores[q[some], r[some]] = np.einsum("ij,ij->i", queries[q[some]], rows[r[some]])
    scores = best_of_ids(scores)
    bar = np.partition(scores, k_th, axis=1)[:, k_th]
    q, r = np.nonzero((scores >= bar[:, None]) & np.isfinite(scores))
    s = scores[q, r]
    order = np.lexsort((r, -s, q))
    q, r, s = q[order], r[order], s[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return q[place < k], ids[starts[r[place < k]]], s[place < k]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    values = column.combine_chunks()
    sizes = values.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values.flatten().to_numpy()
    return out


def top_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row of ``vectors``.

    ``vectors`` holds ``vec_id`` and whole-number ``components``. Rows with a null in
    either take no part. A query never finds rows with its own ID; shorter vectors
    count as ending in zeros. Returns ``query_id, rank, vec_id, score``; ties go to
    the smaller ``vec_id``. If an ID has several rows, its best answer counts once.
    """
    rows = stored(vectors.where("vec_id is not null and components is not null")
                  .select("vec_id", "components", is_query.alias("is_query"))
                  .groupBy("vec_id", "components").agg(F.max("is_query").alias("is_query")), "vectors")
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    blocks, query_blocks = -(-max(n, 1) // CANDIDATE_BLOCK), -(-max(n_queries, 1) // QUERY_BLOCK)

    def spread(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    every = rows.select("vec_id", "components", F.lit(False).alias("asks"), spread(blocks).alias("block"),
                        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    asking = rows.where("is_query").select("vec_id", "components", F.lit(True).alias("asks"),
                                           F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                                           spread(query_blocks).alias("query_block"))

    def search(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy()
        ids = group["vec_id"].to_numpy()
        width = max(1, int(group["components"].combine_chunks().value_lengths().to_numpy().max(initial=1)))
        values = _matrix(group["components"], width)
        largest = np.abs(values).max(initial=0)
        if largest * largest * width < 2 ** 24:  # then sums are exact in single precision
            values = values.astype(np.float32)
        places = np.flatnonzero(~asks)
        places = places[np.argsort(ids[places], kind="stable")]
        query_ids, row_ids = ids[asks], ids[places]
        if len(query_ids) and len(row_ids):
            q, found, s = best_products(values[asks], values[places], query_ids[:, None] == row_ids, row_ids, k)
        else:
            q = found = s = np.empty(0, np.int64)
        return pa.table({"query_id": query_ids[q], "vec_id": found, "score": s.astype(np.int64)})

    found = (every.unionByName(asking).groupBy("block", "query_block")
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")) if _repeats(rows) else found
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _repeats(rows: DataFrame) -> bool:
    """True if an ID has several rows."""
    return not rows.groupBy("vec_id").count().where("count > 1").isEmpty()


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding the 20 others with the largest inner product."""
    vectors = table(spark, folder, "embeddings").select("vec_id", whole_components(F.col("embedding")).alias("components"))
    return top_products(vectors, F.col("vec_id") % 20 == 0)
