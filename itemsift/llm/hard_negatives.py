"""Mine hard negatives: rows of another label that score nearly as high as a true match.

Each positive of an anchor sets a window of scores: up to its own score and down to a
share of it. The windows of an anchor overlap, so the positives' scores, as upper limits,
cut the scores into slots that don't. One pass over all rows keeps the best few of every
slot, first in each task, then over all. A window holds whole slots from its upper limit
down, so merging the slots from the lowest up answers all windows of the anchor.

Anchors are taken in blocks of bounded size that every task gets whole. All rows stay
where they are; only the best few of each task move.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemsift.llm.storage import stored, table
from itemsift.llm.top_products import _matrix, whole_components

# Anchors that every task gets at once.
ANCHOR_BLOCK = 8_192
# Rows that meet the anchors together, and scores held at once; bound memory only.
ROWS_AT_ONCE = 8_192
SCORES_AT_ONCE = 1 << 21


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner products of whole-number rows, exact up to 64 bits."""
    largest = np.abs(a).max(initial=0).astype(float) * np.abs(b).max(initial=0)
    # Below these bounds, sums of whole numbers are exact in floating point, which is faster.
    kind = np.float32 if largest * a.shape[1] < 2 ** 24 else np.float64 if largest * a.shape[1] < 2 ** 53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def best_places(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The row and column of each row's ``k`` highest allowed scores; ties go to the earlier column."""
    masked = np.where(allowed, scores, np.iinfo(np.int64).min)
    if masked.shape[1] > k:
        bar = np.partition(masked, masked.shape[1] - k, axis=1)[:, [masked.shape[1] - k]]
        allowed = allowed & (masked >= bar)
    row, column = np.nonzero(allowed)
    return _first(k, row, -scores[row, column], column, row, column)


def _first(k: int, group: np.ndarray, score: np.ndarray, tie: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """The ``columns`` of each group's first ``k`` rows, by ``score`` and then ``tie``."""
    order = np.lexsort((tie, score, group))
    group = group[order]
    order = order[np.arange(len(group)) - np.searchsorted(group, group) < k]
    return tuple(c[order] for c in columns)


def _best_rows(rows: DataFrame, anchors: np.ndarray, width: int, slots: int, k: int,
               allowed: Callable[[np.ndarray, slice, np.ndarray, np.ndarray], Iterable[np.ndarray]]) -> DataFrame:
    """The ``k`` best rows for every anchor and slot: ``anchor, slot, vec_id, score``.

    ``allowed`` says for scores (anchors x rows), the anchors' places, and the rows' IDs and
    labels which of them belong to each slot in turn.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((4, 0), np.int64)  # anchor * slots + slot, -score, vec_id, score
        for some in _together(batches):
            ids, labels = some["vec_id"].to_numpy(), some["label"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, labels, vectors = ids[order], labels[order], _matrix(some["components"], width)[order]
            # Of equal rows only the first few can be among the best (one may be the anchor itself).
            _, same = np.unique(np.column_stack([labels, vectors]), axis=0, return_inverse=True)
            few, = _first(k + 1, same.ravel(), ids, ids, np.arange(len(ids)))
            few.sort()
            ids, labels, vectors = ids[few], labels[few], vectors[few]
            step = max(1, SCORES_AT_ONCE // len(ids))
            for at in range(0, len(anchors), step):
                part = slice(at, at + step)
                scores = products(anchors[part], vectors)
                for slot, mask in enumerate(allowed(scores, part, ids, labels)):
                    a, r = best_places(scores, mask, k)
                    s = scores[a, r]
                    kept = np.hstack([kept, np.stack([(a + at) * slots + slot, -s, ids[r], s])])
            kept = np.stack(_first(k, kept[0], kept[1], kept[2], *kept))
        yield pa.record_batch({"anchor": kept[0] // slots, "slot": kept[0] % slots, "vec_id": kept[2], "score": kept[3]})

    found = rows.mapInArrow(search, "anchor long, slot long, vec_id long, score long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def _together(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            held.append(batch.slice(at, ROWS_AT_ONCE))
            size += len(held[-1])
            if size >= ROWS_AT_ONCE:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def merged_windows(limits: list[tuple[int, int]], slots: dict[int, list[tuple[int, int]]], k: int,
                   least_percent: int) -> Iterator[tuple[int, int, int, int, int]]:
    """For an anchor's positives ``(vec_id, score)``, best first, each window's best rows:
    ``positive_id, rank, vec_id, positive_score, score``. ``slots`` holds the best rows
    ``(vec_id, score)`` of the slot below each distinct score."""
    below: list[tuple[int, int]] = []
    merged = {}
    levels = sorted({score for _, score in limits}, reverse=True)
    for slot in range(len(levels) - 1, -1, -1):
        # All scores of a slot are above those of the next one.
        below = (slots.get(slot, []) + below)[:k]
        merged[levels[slot]] = below
    for positive, limit in limits:
        inside = [row for row in merged[limit] if 100 * row[1] >= least_percent * limit]
        for rank, (vec_id, score) in enumerate(inside, 1):
            yield positive, rank, vec_id, limit, score


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """Each anchor's ``positives`` best rows of its own label, and for each of these the
    ``negatives`` best rows of other labels that score at most as high and at least
    ``least_percent`` percent as high.

    ``vectors`` holds ``vec_id``, ``label`` and whole-number ``components``; rows with a null
    in any of them take no part. Scores are inner products with the anchor, ties go to the
    smaller ``vec_id``, and shorter vectors count as ending in zeros. Of an anchor's repeated
    rows one asks; other repeated rows are all found. A positive whose window is empty, as
    below a negative score, has no rows. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.
    """
    spark = vectors.sparkSession
    rows = stored(vectors.where("vec_id is not null and label is not null and components is not null").select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), "components", is_anchor.alias("is_anchor")), "vectors")
    asking = rows.where("is_anchor").dropDuplicates(["vec_id"])
    count, width = asking.count(), rows.agg(F.max(F.size("components"))).first()[0] or 1
    blocks = -(-max(count, 1) // ANCHOR_BLOCK)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    answers = spark.createDataFrame([], schema)
    rows = rows.select("vec_id", "label", "components")
    for block in range(blocks):
        ours = asking.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toArrow()
        answers = answers.unionByName(stored(_answers(
            rows, ours["vec_id"].to_numpy(), ours["label"].to_numpy(), _matrix(ours["components"], max(1, width)),
            positives, negatives, least_percent, schema), "answers"))
    return answers


def _answers(rows: DataFrame, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, positives: int, negatives: int,
             least_percent: int, schema: str) -> DataFrame:
    """The hard negatives of one block of anchors."""
    width = anchors.shape[1]

    def same_label(scores, part, row_ids, row_labels):
        yield (labels[part, None] == row_labels) & (ids[part, None] != row_ids)

    matches = _best_rows(rows, anchors, width, 1, positives, same_label).orderBy("anchor", "place").toArrow()
    found: dict[int, list[tuple[int, int]]] = {}
    for anchor, vec_id, score in zip(*(matches[c].to_pylist() for c in ("anchor", "vec_id", "score")), strict=True):
        found.setdefault(anchor, []).append((vec_id, score))
    # The distinct scores of each anchor's positives, best first. A slot goes from one of
    # them down to the next, and no further than the lowest score that its window allows.
    top = np.full((len(ids), positives), np.iinfo(np.int64).min)
    for anchor, limits in found.items():
        levels = sorted({score for _, score in limits}, reverse=True)
        top[anchor, :len(levels)] = levels
    used = top > np.iinfo(np.int64).min
    least = -(np.where(used, -top, 0) * least_percent // 100) - 1
    bottom = np.maximum(np.hstack([top[:, 1:], np.full((len(ids), 1), np.iinfo(np.int64).min)]), least)

    def in_slots(scores, part, row_ids, row_labels):
        other = labels[part, None] != row_labels
        for slot in range(positives):
            yield other & used[part, slot, None] & (scores <= top[part, slot, None]) & (scores > bottom[part, slot, None])

    best = _best_rows(rows, anchors, width, positives, negatives, in_slots)
    lists = best.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("slot", "place", "vec_id", "score"))).alias("best"))

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for anchor, rows_found in zip(batch["anchor"].to_pylist(), batch["best"].to_pylist(), strict=True):
                slots: dict[int, list[tuple[int, int]]] = {}
                for row in rows_found:
                    slots.setdefault(row["slot"], []).append((row["vec_id"], row["score"]))
                out += [(ids[anchor], *row) for row in merged_windows(found[anchor], slots, negatives, least_percent)]
            columns = np.array(out, np.int64).reshape(-1, 6).T
            anchor_id, positive_id, rank, negative_id, positive_score, negative_score = columns
            yield pa.record_batch({
                "anchor_id": anchor_id, "positive_id": positive_id, "rank": rank.astype(np.int32), "negative_id": negative_id,
                "positive_score": positive_score, "negative_score": negative_score})

    return lists.mapInArrow(merge, schema)


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding. Labels of every seventh row are moved
    on by one, as a share of wrong labels that mining has to live with."""
    vec_id, label = F.col("vec_id"), F.col("label")
    vectors = table(spark, folder, "embeddings").select(
        "vec_id", F.when(vec_id % 7 == 0, (label + 1) % 10).otherwise(label).alias("label"),
        whole_components(F.col("embedding"), 256).alias("components"))
    return hard_negatives(vectors, vec_id % 100 == 0)
