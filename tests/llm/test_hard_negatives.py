"""Mined negatives against a search through all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from itemsift.llm import hard_negatives

VECTORS = "vec_id long, label int, components array<long>, score int"


def plain(rows, k, n, least):
    rows = [r[:3] for r in rows if None not in r[:3]]
    for a, own, v in rows:
        if a % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), b, label) for b, label, w in rows if b != a)
        for p, positive, _ in [s for s in scored if s[2] == own][:k]:
            window = [s for s in scored if s[2] != own and least * -p <= 100 * -s[0] <= 100 * -p]
            for rank, (s, b, _) in enumerate(window[:n], 1):
                yield a, positive, rank, b, -p, -s


@pytest.mark.parametrize(("block", "at_once"), [(3, 8), (8192, 8192)])
def test_negatives_of_every_window(spark, monkeypatch, block, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", at_once)
    rng = random.Random(5)
    rows = [(i, rng.randint(0, 2), [rng.randint(-3, 9) for _ in range(4)], 0) for i in range(80)]
    # Many equal rows, ties, nulls, a zero vector, huge values.
    rows += [(i, i % 3, [5, 5, 5, 5], 0) for i in range(80, 140)]
    rows += [(140, None, [1, 1, 1, 1], 0), (145, 1, None, 0), (150, 1, [0, 0, 0, 0], 0), (155, 2, [2 ** 30, 1, 0, 0], 0)]
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 5 == 0, 3, 4, 70).collect()
    assert sorted(map(tuple, got)) == sorted(plain(rows, 3, 4, 70))


def test_nothing_to_find(spark):
    one = spark.createDataFrame([(0, 1, [1], 0), (0, 1, [1], 0)], VECTORS)
    assert hard_negatives.hard_negatives(one, F.col("vec_id") == 0).count() == 0
    assert hard_negatives.hard_negatives(one.limit(0), F.col("vec_id") == 0).count() == 0
