"""Deal documents to shards of nearly equal bytes, with equal texts in one shard.

Largest differencing: a partial partition holds the bytes of each of its shards. The two
with the largest spread between their fullest and their emptiest shard are combined, the
fullest of one with the emptiest of the other, until a single partition is left. Each task
does so with its groups of equal texts; the few partitions that remain are combined in the
same way, over as many tasks as they need.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsift.llm.places import numbered
from itemsift.llm.storage import stored, table

# Partial partitions that one task combines at once; bounds memory only.
AT_ONCE = 100_000
# Groups with more than this share of all rows are told to every task, 1,000 at most.
COMMON_SHARE = 0.001


def differenced(sums: np.ndarray) -> np.ndarray:
    """Combine partial partitions into one and say where the shards of each end up.

    A row of ``sums`` holds the bytes of one partition's shards in ascending order. Its
    shard ``p`` becomes part of shard ``moved[row, p]`` of the result, whose shards ascend too.
    """
    sums, (n, shards) = sums.copy(), sums.shape
    heap = [(first - last, i) for i, (first, last) in enumerate(zip(sums[:, 0].tolist(), sums[:, -1].tolist(), strict=True))]
    heapq.heapify(heap)
    steps, orders = [], np.empty((n, shards), np.uint8)
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        b = heap[0][1]
        total = sums[a] + sums[b][::-1]
        order = total.argsort(kind="stable")
        sums[a] = total = total[order]
        orders[len(steps)] = order
        steps.append((a, b))
        heapq.heapreplace(heap, (int(total[0]) - int(total[-1]), a))
    moved, back = np.empty((n, shards), np.uint8), np.empty(shards, np.uint8)
    moved[heap[0][1]] = np.arange(shards)
    for (a, b), order in zip(reversed(steps), orders[:len(steps)][::-1], strict=True):
        back[order] = moved[a]
        moved[a] = back
        moved[b] = back[::-1]
    return moved


def _portions(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Up to ``AT_ONCE`` rows at a time, each portion with a number of its own."""
    number, held, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        for at in range(0, len(batch), AT_ONCE):
            part = batch.slice(at, AT_ONCE)
            if size + len(part) > AT_ONCE:
                yield number, pa.Table.from_batches(held)
                number, held, size = number + 1, [], 0
            held.append(part)
            size += len(part)
    if size:
        yield number, pa.Table.from_batches(held)


def _numbers(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)


def _combined(partials: DataFrame, shards: int) -> DataFrame:
    """``part, moved``: the last shard of each shard of the partial partitions ``part, sums``."""
    tasks = -(-2 * max(1, partials.count()) // AT_ONCE)

    def combine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole, rows in _portions(batches):
            sums = _numbers(rows["sums"], shards)
            moved = differenced(sums)
            total = np.zeros(shards, np.int64)
            np.add.at(total, moved.ravel(), sums.ravel())
            yield pa.RecordBatch.from_arrays(
                [rows["part"].combine_chunks(), pa.repeat(pa.scalar(whole, pa.int64()), len(rows)),
                 pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * shards, moved.ravel().astype(np.int32)),
                 pa.array([total] + [None] * (len(rows) - 1), pa.list_(pa.int64()))],
                names=["part", "whole", "moved", "total"])

    merged = stored(partials.repartition(tasks).mapInArrow(
        combine, "part long, whole long, moved array<int>, total array<long>"), "combined")
    wholes = merged.where("total is not null").select(F.col("whole").alias("part"), F.col("total").alias("sums"))
    if wholes.count() <= 1:
        return merged.select("part", "moved")
    rest = _combined(wholes, shards).select(F.col("part").alias("whole"), F.col("moved").alias("further"))
    return merged.join(rest, "whole").select("part", F.transform("moved", lambda p: F.get("further", p)).alias("moved"))


def balanced(groups: DataFrame, shards: int) -> DataFrame:
    """``groups`` (with their ``bytes``) with a ``shard`` from 0, so that shards hold nearly equal bytes."""

    def combine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _portions(batches):
            sums = np.zeros((len(rows), shards), np.int64)
            sums[:, -1] = rows["bytes"].to_numpy()
            place = differenced(sums)[:, -1].astype(np.int32)
            for batch in rows.append_column("part", pa.repeat(pa.scalar(part, pa.int64()), len(rows))).append_column(
                    "place", pa.array(place)).combine_chunks().to_batches():
                yield batch

    placed = stored(groups.mapInArrow(combine, groups.select("*").schema.add("part", "long").add("place", "integer")), "groups")
    sums = placed.groupBy("part", "place").agg(F.sum("bytes").alias("bytes")).groupBy("part").agg(
        F.array_sort(F.collect_list("bytes")).alias("sums"))
    # Shards that got nothing come first, as they ascend.
    empty = F.array_repeat(F.lit(0).cast("long"), shards - F.size("sums"))
    moves = _combined(sums.select("part", F.concat(empty, "sums").alias("sums")), shards)
    return placed.join(moves, "part").select(*groups.columns, F.get("moved", F.col("place")).alias("shard"))


def sharded(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for each row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 8 for the row itself; a null text is empty.
    Texts of equal size and checksum share a shard: all equal texts, and rarely a few others.
    A group larger than a shard's part fills a shard alone. ``slot`` numbers a shard's rows
    from 0, by ``doc_id``.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = stored(docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")),
                   "sized")
    same = ["size", "text_crc32"]
    groups = sized.groupBy(*same).agg(F.count(F.lit(1)).alias("copies")).select(
        *same, "copies", (F.col("size") * F.col("copies")).alias("bytes"))
    placed = stored(balanced(groups.sortWithinPartitions(*same), shards), "placed")
    common = placed.where(F.col("copies") > sized.count() * COMMON_SHARE).select(*same, "shard")
    rest = placed.join(F.broadcast(common), same, "left_anti").select(*same, "shard")
    told = sized.join(F.broadcast(common), same).unionByName(sized.join(F.broadcast(common), same, "left_anti").join(rest, same))
    return numbered(told.select("doc_id", *same, "shard"), "shard", ["doc_id", *same], "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return sharded(table(spark, folder, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
