"""Shards of nearly equal bytes."""

import random
import zlib

import numpy as np
import pytest

from itemsift.llm import shards


def test_differencing_accounts_for_every_part():
    rng = np.random.default_rng(1)
    sums = np.sort(rng.integers(0, 1000, (50, 5)), axis=1)
    moved = shards.differenced(sums)
    assert all(sorted(m) == list(range(5)) for m in moved)
    total = np.zeros(5, int)
    np.add.at(total, moved.ravel(), sums.ravel())
    assert list(total) == sorted(total) and total.max() - total.min() < total.mean() / 1000


def test_differencing_beats_filling_the_emptiest():
    # The classic example: two shards, difference 2, while the greedy way leaves 4.
    sums = np.array([[0, x] for x in (8, 7, 6, 5, 4)])
    total = np.zeros(2, int)
    np.add.at(total, shards.differenced(sums).ravel(), sums.ravel())
    assert sorted(total) == [14, 16]


@pytest.mark.parametrize("at_once", [7, 100_000])
def test_shards_of_documents(spark, monkeypatch, at_once):
    monkeypatch.setattr(shards, "AT_ONCE", at_once)
    rng = random.Random(1)
    texts = ["x" * rng.randint(0, 900) + str(i % 90) for i in range(300)] + ["the same text"] * 150 + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as size", "2 as part", "3 as place")
    got = shards.sharded(docs, 6).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(len(texts)))
    held, place = {}, {}
    for r in sorted(got, key=lambda r: r["doc_id"]):
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 8, zlib.crc32(text))
        assert place.setdefault(text, r["shard"]) == r["shard"]
        assert r["slot"] == len(held.setdefault(r["shard"], []))
        held[r["shard"]].append(r["size"])
    sizes = [sum(s) for s in held.values()]
    assert len(sizes) == 6 and max(sizes) - min(sizes) < 100


def test_few_rows_and_none(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "doc_id long, text string")
    got = shards.sharded(docs, 4).collect()
    assert len(got) == 3 and len({r["shard"] for r in got}) == 2
    assert shards.sharded(docs.limit(0), 4).count() == 0
