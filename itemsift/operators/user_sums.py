"""Partial scores summed and ranked per user with numpy, many users at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Partial scores that a task sums at once. A user with more is summed in several steps.
PIECE = 1_000_000


def rank_user_lists(listed: DataFrame, k: int | None = None, exclude_seen: bool = False) -> DataFrame:
    """Each user's items by summed partial score: ``user_id, rank, item_id, score``.

    ``listed`` comes from ``lists_by_user``, with items given as numbers from 0 to 2^31 - 1.
    Sums are exact in 64-bit integers. Ties go to the smaller number. With ``k`` only ranks
    1 to ``k`` are kept, and with ``exclude_seen`` no item that the user holds: the diagonal
    of ``C`` leads from such an item to itself.

    A task keeps the sums of one unfinished user at a time, so its memory is bounded by one
    user's candidates.
    """
    name = listed.schema["user_id"].dataType.simpleString()

    # Functions inside this one travel to the tasks whole, so these need no copy of the package.
    def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """The rows of ``batch`` in turn, each time with at most ``PIECE`` listed items, or one row."""
        ends = np.cumsum(batch.column("items").value_lengths().to_numpy())
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + PIECE, side="right")))
            yield batch.slice(first, last - first)
            first = last

    def sums_of(user: np.ndarray, item: np.ndarray, partial: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, ...]:
        """The sum of each user and item, in the order of both, and whether the user holds the item."""
        key = user << 32 | item
        order = np.argsort(key)
        key = key[order]
        starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        key = key[starts]
        return (key >> 32, key & 0xFFFFFFFF, np.add.reduceat(partial[order], starts),
                np.logical_or.reduceat(held[order], starts))

    def ranked(names: pa.Array, user, item, score, held) -> pa.RecordBatch:
        if exclude_seen:
            user, item, score = user[~held], item[~held], score[~held]
        score = score.astype(np.float64)
        order = np.lexsort((-score, user))
        user, item, score = user[order], item[order], score[order]
        rank = np.arange(1, len(user) + 1) - np.searchsorted(user, user)
        kept = slice(None) if k is None else rank <= k
        return pa.RecordBatch.from_arrays(
            [names.take(pa.array(user[kept])), pa.array(rank[kept]), pa.array(item[kept].astype(np.int32)), pa.array(score[kept])],
            ["user_id", "rank", "item_id", "score"])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rest = None, None  # the user whose rows may go on, and its sums so far
        for batch in (piece for whole in batches for piece in pieces(whole)):
            users, lists = batch.column("user_id"), batch.column("items")
            coded = users.dictionary_encode(null_encoding="encode").indices.to_numpy()
            starts = np.concatenate(([True], coded[1:] != coded[:-1]))
            found = users.take(pa.array(np.flatnonzero(starts)))
            goes_on = names is not None and names[0].as_py() == found[0].as_py()
            if names is not None and not goes_on:
                yield ranked(names, *rest)
            row = np.repeat(np.arange(len(coded)), lists.value_lengths().to_numpy())
            item = lists.flatten().to_numpy().astype(np.int64)
            columns = ((np.cumsum(starts) - 1)[row], item, batch.column("partial").to_numpy()[row],
                       batch.column("item_id").to_numpy()[row] == item)
            if goes_on:
                columns = tuple(np.concatenate(both) for both in zip(rest, columns))
            sums = sums_of(*columns)
            done = np.searchsorted(sums[0], len(found) - 1)
            if done:
                yield ranked(found, *(column[:done] for column in sums))
            names = found[-1:]
            rest = (np.zeros(len(sums[0]) - done, np.int64), *(column[done:] for column in sums[1:]))
        if names is not None:
            yield ranked(names, *rest)

    partial = (F.col("pref").cast("bigint") * F.col("cooc").cast("bigint")).alias("partial")
    return (listed.select("user_id", "item_id", partial, "items").sortWithinPartitions("user_id")
            .mapInArrow(rank, f"user_id {name}, rank bigint, item_id int, score double"))
