"""A manifest of a data set as hash trees, with a proof for every row.

The rows of each part (such as a language) are the leaves of one tree; the roots of the
parts are the leaves of a last tree, whose root names the whole data set. A row's proof
holds the digests beside its way up. With it anyone can check that the row belongs to the
data set as it was, from the row and the root alone.

Each tree is cut into blocks of equally many leaves. A block hashes its own subtree. Then
the blocks exchange roots in rounds: aligned groups of ``fanout`` blocks tell each other
their roots, and each of them hashes the root of all. Blocks that hold the same subtree
do the same work side by side, so every block comes to know its way up to the root and
nothing has to be sent down again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from itemsift.llm.places import numbered
from itemsift.llm.storage import stored, table

FANOUT = 2
# The leaves of a block are the largest power of the fanout up to this.
BLOCK_LEAVES = 4_096
PROOF = "array<struct<before: string, after: string>>"


def record_digest(*columns: Column | str) -> Column:
    """The lowercase hex SHA-256 of the values, each as its length in UTF-8 bytes, ``:`` and
    itself, or ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """The SHA-256 of a proof's digests in their order, as hex text."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def subtree(leaves: list[str], fanout: int, least_levels: int) -> list[list[str]]:
    """The nodes of each level from the leaves to a single node, ``least_levels`` levels up at least."""
    levels = [leaves]
    while len(levels[-1]) > 1 or len(levels) <= least_levels:
        below = levels[-1]
        levels.append([sha256("".join(below[i:i + fanout]).encode()).hexdigest() for i in range(0, len(below), fanout)])
    return levels


def exchanged(nodes: DataFrame, fanout: int) -> DataFrame:
    """For the subtree roots ``tree, block, node`` of each tree: ``root`` and the ``path`` to it.

    A block takes part in as many rounds as its tree has levels left. Blocks beyond a
    tree's last one, up to a full power of the fanout, take part without leaves: they pass
    on what the others would otherwise miss.
    """
    sizes = nodes.groupBy("tree").agg((F.max("block") + 1).alias("blocks"))
    most = sizes.agg(F.max("blocks")).first()[0] or 1
    rounds = 0
    while fanout ** rounds < most:
        rounds += 1
    left = sum(((F.col("blocks") > fanout ** r).cast("int") for r in range(rounds)), F.lit(0))
    full = F.expr(f"cast(power({fanout}, rounds) as long)")
    sizes = sizes.select("tree", "blocks", left.alias("rounds"))
    helpers = sizes.where(F.col("blocks") < full).select(
        "tree", F.explode(F.sequence("blocks", full - 1)).alias("block"), F.lit(None).cast("string").alias("node"), "rounds")
    state = nodes.join(sizes, "tree").select("tree", "block", "node", "rounds").unionByName(helpers).withColumn(
        "path", F.array().cast(PROOF))
    for r in range(rounds):
        goes_on = F.col("rounds") > r
        own = F.when(goes_on, F.floor(F.col("block") / fanout ** r) % fanout).otherwise(0)
        groups = state.groupBy("tree", (F.col("block") - own * fanout ** r).alias("_group")).agg(
            F.array_sort(F.collect_list(F.struct("block", "node", "rounds", "path"))).alias("_all"))
        members = groups.select("tree", F.transform("_all", lambda m: F.coalesce(m["node"], F.lit(""))).alias("_nodes"),
                                F.posexplode("_all").alias("_place", "_own"))
        together = F.array_join("_nodes", "")
        beside = F.struct(
            F.array_join(F.slice("_nodes", F.lit(1), F.col("_place")), "").alias("before"),
            F.array_join(F.slice("_nodes", F.col("_place") + 2, F.lit(fanout)), "").alias("after"))
        goes_on = F.col("_own.rounds") > r
        state = members.select(
            "tree", "_own.block",
            F.when(goes_on & (together != ""), F.sha2(together, 256)).otherwise(F.col("_own.node")).alias("node"),
            "_own.rounds",
            F.when(goes_on, F.concat("_own.path", F.array(beside))).otherwise(F.col("_own.path")).alias("path"))
    return state.join(sizes.select("tree", "blocks"), "tree").where("block < blocks").select(
        "tree", "block", F.col("node").alias("root"), "path")


def manifest(rows: DataFrame, part: str, order: list[str], keep: list[str], fanout: int = FANOUT) -> DataFrame:
    """The columns ``keep`` of ``rows`` with ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``rows`` holds a digest ``leaf``. The leaves of each ``part`` stand in the given
    ``order``, equal ones in that of their digests; nulls come first. While several nodes
    remain, every ``fanout`` consecutive ones become the digest of their hex texts in a row,
    also if the last ones are fewer. So ``subroot`` is the part's last node, and ``root`` the
    last node over the parts in bytewise order, null first. ``proof`` holds for each level
    the hex texts before and after the row's own way; ``folded`` leads from a leaf to the root.
    """
    height = 0
    while fanout ** (height + 1) <= BLOCK_LEAVES:
        height += 1
    width = fanout ** height
    # A null part comes before the empty text.
    tree = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    leaves = stored(rows.select(tree.alias("tree"), F.struct(*order).alias("order"), "leaf", F.struct(*keep).alias("kept")),
                    "leaves")
    placed = numbered(leaves, "tree", ["order", "leaf"], "place")
    blocks = stored(placed.groupBy("tree", F.floor(F.col("place") / width).alias("block")).agg(
        F.collect_list(F.struct("place", "leaf", "kept")).alias("rows")), "blocks")

    def levels_of(block: int, rows: pa.StructArray) -> list[list[str]]:
        # A first block that isn't full is a whole tree; all others go up to full height.
        return subtree(rows.field("leaf").to_pylist(), fanout, height if block else 0)

    def in_order(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.StructArray]]:
        for block, rows in zip(batch["block"].to_pylist(), batch["rows"], strict=True):
            yield block, rows.values.take(pa.array(np.argsort(rows.values.field("place").to_numpy())))

    def roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = [levels_of(block, rows)[-1][0] for block, rows in in_order(batch)]
            yield pa.RecordBatch.from_arrays([batch["tree"], batch["block"], pa.array(tops, pa.string())],
                                             names=["tree", "block", "node"])

    nodes = stored(blocks.mapInArrow(roots, "tree string, block long, node string"), "roots")
    ways = stored(exchanged(nodes, fanout), "ways")
    parts = numbered(ways.where("block = 0").select("tree", "root", F.lit("").alias("all")), "all", ["tree"], "place")
    last = exchanged(parts.select(F.col("all").alias("tree"), F.col("place").alias("block"), F.col("root").alias("node")), fanout)
    last = parts.join(last.select(F.col("block").alias("place"), F.col("root").alias("last"), F.col("path").alias("rest")), "place")
    ways = stored(ways.join(last.select("tree", "last", "rest"), "tree").select(
        "tree", "block", F.col("root").alias("subroot"), F.col("last").alias("root"), F.concat("path", "rest").alias("path")), "ways")

    def prove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (block, rows), subroot, root, path in zip(
                    in_order(batch), batch["subroot"], batch["root"], batch["path"].to_pylist(), strict=True):
                kept = rows.field("kept")
                yield pa.RecordBatch.from_arrays(
                    [*kept.flatten(), rows.field("leaf"), pa.repeat(subroot, len(rows)), pa.repeat(root, len(rows)),
                     proofs(levels_of(block, rows), path, fanout)],
                    names=[*keep, "leaf", "subroot", "root", "proof"])

    schema = rows.select(*keep).schema.add("leaf", "string").add("subroot", "string").add("root", "string")
    schema = schema.add("proof", ArrayType(StructType().add("before", "string").add("after", "string")))
    return blocks.join(ways, ["tree", "block"]).select("block", "rows", "subroot", "root", "path").mapInArrow(prove, schema)


def proofs(levels: list[list[str]], path: list[dict], fanout: int) -> pa.ListArray:
    """The proof of every leaf: what stands beside its way through ``levels``, then ``path``."""
    before, after, at = [], [], []
    leaf = np.arange(len(levels[0]))
    for height, nodes in enumerate(levels[:-1]):
        at.append(len(before) + leaf // fanout ** height)
        for i in range(len(nodes)):
            start = i - i % fanout
            before.append("".join(nodes[start:i]))
            after.append("".join(nodes[i + 1:start + fanout]))
    for level in path:
        at.append(np.full(len(leaf), len(before)))
        before.append(level["before"])
        after.append(level["after"])
    beside = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], names=["before", "after"])
    places = np.stack(at, axis=1).ravel() if at else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(leaf) + 1) * len(at), pa.int32()), beside.take(pa.array(places)))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the manifest, and whether its proof still leads to the root.

    Documents are the leaves, by language. To show that a change comes to light, the check
    sees about a seventh of them with one character more in ``n_chars``.
    """
    doc_id, n_chars = F.col("doc_id"), F.col("n_chars")
    altered = F.crc32(doc_id.cast("string").cast("binary")) % 7 == 0
    rows = table(spark, folder, "documents").select(
        "doc_id", "lang", record_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
        F.when(altered & n_chars.isNotNull(), record_digest("doc_id", "source", "lang", n_chars + 1, "text")).alias("altered"))
    proven = manifest(rows, "lang", ["doc_id"], ["doc_id", "altered"])
    return proven.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
        folded(F.coalesce("altered", "leaf"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
