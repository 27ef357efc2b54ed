"""Near copies: groups of documents whose word shingles are almost the same.

Candidates come from MinHash with tensored banding. Instead of computing new hashes
for every table, each document gets two small collections of half keys; a table's key
is one half from each, so 2 m half keys serve m * m tables. Rows are grouped by the
first half alone and carry all second halves along, so the tables are never written
out. Documents that share a table's key form families. The full shingle sets of a
family's members are then compared, exactly, and the links found give the groups.

Very large families are compared in blocks, so no task holds a whole family. Each block
also holds the same few documents of its family, which join true copies across blocks;
only documents that stay outside then meet the rest of the family.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from itemsift.llm.components import connected, roots
from itemsift.llm.storage import stored, table

# Half keys in each collection and hashes in each. Two sets with a similarity of 0.8
# meet in at least one of HALVES ** 2 tables with a chance above 0.998.
HALVES, HASHES = 18, 5
# Members of a family compared in one task, and the shingles in their sets.
BLOCK, BLOCK_SHINGLES = 1_500, 5_000_000
# The part of a block that its family's leads fill.
LEADS = 0.1
_RNG = np.random.default_rng(20)
_FACTORS = _RNG.integers(0, 2**31, 2 * HALVES * HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
# Shingles hashed at a time, so that all their values stay in a core's cache.
_AT_ONCE = 512
_VALUES = np.empty((len(_FACTORS), _AT_ONCE), np.uint32)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# What each byte adds to its word's hash: A-Z as a-z; words end at these six blanks.
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of the whole text, lower-cased in A-Z."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    at = np.flatnonzero(~_BLANK[raw])
    if not len(at):
        return np.empty(0, np.uint64)
    starts = np.flatnonzero(np.append(True, np.diff(at) > 1))
    sizes = np.diff(np.append(starts, len(at)))
    # A letter counts by its place in the word: by a power of an odd number.
    powers = np.full(sizes.max(), _STEP)
    powers[0] = 1
    place = np.arange(len(at)) - np.repeat(starts, sizes)
    return _mixed(np.add.reduceat(_BYTE_VALUES[raw[at]] * np.multiply.accumulate(powers)[place], starts))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the text's distinct runs of ``words`` words; one hash of all its
    words if they are fewer, none if it has none."""
    codes = word_hashes(text)
    if not len(codes):
        return codes
    size = min(words, len(codes))
    out = np.full(len(codes) - size + 1, size, np.uint64)
    for k in range(size):
        out = out * _STEP + codes[k:len(codes) - size + k + 1]
        out ^= out >> np.uint64(29)
    out = np.sort(_mixed(out))
    return out[np.append(True, out[1:] != out[:-1])]


def half_keys(shingles: np.ndarray) -> np.ndarray:
    """The half keys of both collections, each from the least values of a few hashes."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for k in range(0, len(short), _AT_ONCE):
        part = short[k:k + _AT_ONCE]
        here = np.multiply(_FACTORS[:, None], part, out=_VALUES[:, :len(part)])
        np.minimum(least, here.min(axis=1), out=least)
    keys = np.zeros(2 * HALVES, np.uint64)
    for row in least.reshape(2 * HALVES, HASHES).T:
        keys = _mixed(keys * np.uint64(3) + row)
    return keys + np.arange(2 * HALVES, dtype=np.uint64)


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def describe(docs: DataFrame, words: int) -> DataFrame:
    """For each row of ``doc_id, text`` the size of its shingle set, the set's own hash
    (null if empty) and the half keys: firsts as numbers, seconds as bytes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, firsts, seconds = [], [], [], []
            for text in batch["text"]:
                found = shingle_set(text.as_py(), words)
                sizes.append(len(found))
                if not len(found):
                    names.append(None), firsts.append(None), seconds.append(None)
                    continue
                keys = half_keys(found)
                names.append(xxhash.xxh3_128_digest(found.tobytes()))
                firsts.append(_signed(keys[:HALVES]))
                seconds.append((keys[HALVES:] >> np.uint64(32)).astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                 pa.array(firsts, pa.list_(pa.int64())), pa.array(seconds, pa.binary())],
                names=["doc_id", "n_shingles", "set_id", "firsts", "seconds"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_id binary, firsts array<long>, seconds binary")


def candidate_links(sketches: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all documents with a common table key.

    ``sketches`` holds ``doc_id, firsts, seconds``. Rows with the same first half come
    one after the other; each second half then links its rows to the first of them. A
    group that runs on beyond a batch also passes on its first rows, which a last
    aggregation joins, so groups of any size need only a batch of memory.
    """
    rows = sketches.select("doc_id", "seconds", F.explode("firsts").alias("first"))
    # Ranges over both columns split a half key that many documents have.
    rows = rows.repartitionByRange("first", "doc_id").sortWithinPartitions("first", "doc_id")

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            first, ids = batch["first"].to_numpy(), batch["doc_id"].to_numpy()
            same = first[1:] == first[:-1]
            edge = (first == first[0]) | (first == first[-1])
            use = np.flatnonzero(np.append(same, False) | np.append(False, same) | edge)
            seconds = np.frombuffer(b"".join(batch["seconds"].take(pa.array(use)).to_pylist()), np.uint32)
            seconds = seconds.reshape(-1, HALVES).astype(np.uint64)
            keys = _mixed(first[use].view(np.uint64)[:, None] * np.uint64(3) + seconds
                          + (np.arange(HALVES, dtype=np.uint64) << np.uint64(32))).ravel()
            row = np.repeat(np.arange(len(use)), HALVES)
            order = np.argsort(keys, kind="stable")
            keys, row = keys[order], row[order]
            start = np.append(True, keys[1:] != keys[:-1])
            leader = row[np.maximum.accumulate(np.where(start, np.arange(len(keys)), 0))]
            ours = ids[use]
            pairs = np.unique(np.stack([row, leader])[:, row != leader], axis=1)
            pairs = _forest(len(use), pairs)
            open_end = start & edge[use][row]
            yield pa.record_batch({
                "a": pa.array(np.concatenate([ours[pairs[0]], ours[row[open_end]]])),
                "b": pa.array(np.concatenate([ours[pairs[1]], np.zeros(open_end.sum(), np.int64)])),
                "key": pa.array(np.concatenate([np.zeros(pairs.shape[1], np.int64), _signed(keys[open_end])]),
                                mask=np.arange(pairs.shape[1] + open_end.sum()) < pairs.shape[1])})

    found = stored(rows.mapInArrow(link, "a long, b long, key long"), "candidates")
    opened = found.where("key is not null")
    across = opened.join(opened.groupBy("key").agg(F.min("a").alias("least"), F.count(F.lit(1)).alias("n"))
                         .where("n > 1"), "key").select("a", F.col("least").alias("b"))
    return found.where("key is null").select("a", "b").union(across).where("a != b").distinct()


def _forest(n: int, pairs: np.ndarray) -> np.ndarray:
    """As few of the pairs as keep the same rows together: each row with its root."""
    root = roots(n, pairs[0], pairs[1])
    rows = np.flatnonzero(root != np.arange(n))
    return np.stack([rows, root[rows]])


def similar_rows(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the least place among the sets it is linked with, directly or by others.

    Sets are linked if 100 times their intersection is at least ``percent`` times their
    union. Intersections of all pairs come from products of the sets' incidence matrix,
    a stretch of shingles at a time.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(n), sizes)
    codes, column = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(column, minlength=len(codes)) > 1
    number = np.cumsum(shared) - 1
    row, column = row[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), np.float32)
    width = max(64, 4_000_000 // n)
    for k in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [k, k + width])
        part = np.zeros((n, width), np.float32)
        part[row[a:b], column[a:b] - k] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    a, b = np.nonzero(np.triu(100 * common >= percent * (sizes[:, None] + sizes - common), 1))
    return roots(n, a, b)


def _compared(groups: GroupedData, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` that join the similar documents of each group, as few as do. Groups
    without a row marked ``open`` have nothing left to find."""

    def compare(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_numpy()
        if not pc.any(group["open"]).as_py():
            ids = ids[:0]
        root = similar_rows([shingle_set(t.as_py(), words) for t in group["text"]], percent) if len(ids) > 1 else ids * 0
        rows = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"a": ids[rows], "b": ids[root[rows]]})

    return groups.applyInArrow(compare, "a long, b long")


def _own_block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), blocks).cast("int")


def _all_blocks(blocks: Column) -> Column:
    return F.sequence(F.lit(0), blocks - 1)


def verified_links(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` that join all similar documents of each family, found on whole sets.

    ``members`` holds ``doc_id, text, n_shingles, family, members, load``: the family's
    number of documents and how many blocks they fill. Each block is compared within itself and with the family's
    leads, a few documents that all its blocks hold. In a family of true copies that
    joins nearly all rows, at a cost that grows with the family and not with its square.
    What stays outside a family's main component then meets the whole family.
    """
    blocks = F.ceil("load").cast("int")
    leads = F.pmod(F.xxhash64("doc_id", F.lit("lead")), F.lit(1 << 20)) * F.col("load") < LEADS * (1 << 20)
    first = members.select("doc_id", "text", "family", F.lit(True).alias("open"), F.explode(
        F.when(leads, _all_blocks(blocks)).otherwise(F.array(_own_block(blocks)))).alias("block"))
    links = stored(_compared(first.groupBy("family", "block"), words, percent), "links")
    large = members.where("load > 1")
    outside = stored(_outside(large.select("doc_id", "family", "load"), links), "outside")
    if outside.isEmpty():
        return links
    rests = outside.groupBy("family").agg(F.count(F.lit(1)).alias("rests"))
    every = large.join(rests, "family").join(outside.select("doc_id", F.lit(True).alias("open")), "doc_id", "left")
    # Sets whose sizes lie more than one band apart can't be similar enough, so a document
    # meets its own band and the next one.
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / math.log(100 / percent) + 1e-9).cast("int")
    # No more blocks of rests than of members: a rest is as large as any member.
    rest_blocks = F.least(blocks, F.ceil(F.col("load") * F.col("rests") / F.col("members") + 1)).cast("int")
    as_member = F.transform(_all_blocks(rest_blocks), lambda x: F.struct(x.alias("x"), _own_block(blocks).alias("y")))
    as_rest = F.transform(_all_blocks(blocks), lambda y: F.struct(_own_block(rest_blocks).alias("x"), y.alias("y")))
    placed = every.withColumn("low", F.explode(F.array(band, band - 1))).select(
        "doc_id", "text", "family", "low", F.coalesce("open", F.lit(False)).alias("open"),
        F.explode(F.when(F.col("open"), F.array_union(as_member, as_rest)).otherwise(as_member)).alias("at"))
    return links.union(_compared(placed.groupBy("family", "low", "at.x", "at.y"), words, percent))


def _outside(members: DataFrame, links: DataFrame) -> DataFrame:
    """The rows of ``doc_id, family`` that the links don't join to most of their family."""
    if members.isEmpty():
        return members.select("doc_id", "family")
    groups = connected(links)
    placed = stored(members.join(groups, members["doc_id"] == groups["id"], "left").select(
        "doc_id", "family", F.coalesce("root", "doc_id").alias("part")), "parts")
    sizes = placed.groupBy("family", "part").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("family").agg(F.max_by("part", F.struct("n", "part")).alias("main"))
    return placed.join(main, "family").where("part != main").select("doc_id", "family")


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each document of ``docs``.

    Documents are linked if their sets of ``words``-word shingles (lower-cased in A-Z)
    have a similarity of at least ``percent`` per cent; a component is what links join,
    named by its smallest ID, whose document is kept. Texts without a word are null or
    empty sets, linked with nothing. Rows that repeat an ID are one document; their
    largest set counts. Rows without an ID can't be named and are left out.
    """
    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(describe(known, words), "described")
    # Equal sets need no comparison: each goes with the smallest ID that has it.
    one = described.groupBy("set_id").agg(F.min("doc_id").alias("same"), F.max("n_shingles").alias("n_shingles"),
                                          F.min_by(F.struct("firsts", "seconds"), "doc_id").alias("keys"))
    one = stored(one.where("set_id is not null"), "distinct")
    candidates = candidate_links(one.select(F.col("same").alias("doc_id"), "keys.*"))
    family = stored(connected(candidates), "families")
    sized = family.join(one.select(F.col("same").alias("id"), "n_shingles"), "id").select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("root").alias("family"))
    members = F.count(F.lit(1))
    loads = sized.groupBy("family").agg(members.alias("members"), F.greatest(
        members / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES).alias("load"))
    sized = stored(sized.join(loads, "family"), "sized")
    links = verified_links(known.join(sized, "doc_id"), words, percent)
    groups = stored(connected(stored(links, "links")), "groups")
    equal = described.join(one.select("set_id", "same"), "set_id", "left")
    ids = equal.join(groups, equal["same"] == groups["id"], "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "same", "doc_id").alias("component_id"))
    return ids.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents, by three-word shingles and 85 per cent."""
    return near_copies(table(spark, folder, "documents"), 3, 85)


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies of a document with a smaller ID, with the
    columns they came with. Rows without an ID stay."""
    gone = stored(near_copies(docs, words, percent).where("not kept").select(F.col("doc_id").alias("gone")), "copies")
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")
