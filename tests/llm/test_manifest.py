"""The manifest against a plain tree over all rows, and changed rows against their proofs."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from itemsift.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_root(nodes, fanout):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize(("fanout", "block"), [(2, 4), (3, 5), (2, 4096)])
def test_roots_and_proofs(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(manifest, "BLOCK_LEAVES", block)
    rng = random.Random(3)
    sizes = {None: 3, "": 1, "a": 16, "b": 29, "c": 4, "ä": 2}
    rows = [(i, part) for i, part in enumerate(p for p, n in sizes.items() for _ in range(n))]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "id long, part string").withColumn("leaf", manifest.record_digest("id", "part"))
    got = manifest.manifest(docs, "part", ["id"], ["id", "part"], fanout).withColumn(
        "again", manifest.folded(F.col("leaf"), F.col("proof"))).withColumn(
        "changed", manifest.folded(manifest.record_digest(F.col("id") + 1, "part"), F.col("proof"))).collect()

    def leaf(i, part):
        return digest(f"{len(str(i))}:{i}" + ("-" if part is None else f"{len(part.encode())}:{part}"))

    subroots = {part: plain_root([leaf(i, p) for i, p in sorted(rows, key=lambda r: r[0]) if p == part], fanout) for part in sizes}
    root = plain_root([subroots[p] for p in sorted(sizes, key=lambda p: (p is not None, (p or "").encode()))], fanout)
    assert sorted(r["id"] for r in got) == list(range(len(rows)))
    for r in got:
        assert (r["leaf"], r["subroot"], r["root"], r["again"]) == (leaf(r["id"], r["part"]), subroots[r["part"]], root, root)
        assert r["changed"] != root


def test_repeated_and_null_rows_and_none_at_all(spark):
    rows = spark.createDataFrame([(None, None), (1, "x"), (1, "x"), (1, None)], "id long, tree string")
    rows = rows.withColumn("leaf", manifest.record_digest("id", "tree")).withColumn("place", F.lit(7))
    got = manifest.manifest(rows, "tree", ["id"], ["id", "tree", "place"])
    assert got.where(manifest.folded(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 4
    assert manifest.manifest(rows.limit(0), "tree", ["id"], ["id"]).count() == 0


def test_document_proofs(spark, odd_docs, tmp_path):
    odd_docs.withColumn("n_chars", F.when(F.col("doc_id") != 5, F.length("text"))).write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest.document_proofs(spark, str(tmp_path)).collect()
    assert len(got) == odd_docs.count() and len({r["root"] for r in got}) == 1
    changed = {r["doc_id"] for r in spark.read.parquet(f"{tmp_path}/documents.parquet").where(
        "n_chars is not null and crc32(cast(string(doc_id) as binary)) % 7 = 0").collect()}
    assert {r["doc_id"] for r in got if not r["verified"]} == changed
