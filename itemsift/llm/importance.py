"""Select documents that read like a target collection, by importance resampling.

Two generative models count hashed n-grams of bytes: one of texts known to be good,
one of all texts. A document's importance is the ratio of the probabilities that the
two models give it. Of all documents the ``k`` with the largest logarithm of this
ratio plus Gumbel noise are kept, which samples without replacement in proportion to
importance. ``k`` is the number of documents that the target model explains better.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsift.llm.storage import stored, table
from itemsift.llm.toxicity import labelled_texts

NGRAM = 4
BUCKETS = 1 << 18
# Labelled documents that the target model is fitted to, at most (about).
MAX_LABELLED = 30_000
# A text this little likelier under the other model (natural logarithm) still counts as
# explained equally well; a few dozen letters tell no more.
EVEN = 10.0


def ngram_buckets(text: str | None) -> np.ndarray:
    """The bucket of each n-gram of bytes; texts shorter than one have none."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    if len(raw) < NGRAM:
        return np.empty(0, np.uint32)
    code = raw[:-3] | (raw[1:-2] << 8) | (raw[2:-1] << 16) | (raw[3:] << 24)
    return (code * np.uint32(2654435761)) >> np.uint32(14)


def ngram_totals(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all of ``docs.text``; one array, whatever the rows."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, size = np.zeros(BUCKETS, np.int64), [], 0
        for batch in batches:
            for text in batch["text"]:
                waiting.append(ngram_buckets(text.as_py()))
                size += len(waiting[-1])
                if size > 4 * BUCKETS:
                    total += np.bincount(np.concatenate(waiting), minlength=BUCKETS)
                    waiting, size = [], 0
        if waiting:
            total += np.bincount(np.concatenate(waiting), minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.record_batch({"bucket": at, "n": total[at]})

    rows = (docs.select("text").mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(BUCKETS)
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Per bucket the logarithm of its probability in the target over that in the raw
    text. The target's counts are smoothed by the raw distribution, so that an n-gram
    that is rare in both says little."""
    raw_share = (raw + 1) / (raw.sum() + BUCKETS)
    strength = 0.05 * target.sum()
    return np.log((target + strength * raw_share + 1e-9) / (target.sum() + strength + 1e-9 * BUCKETS)) - np.log(raw_share)


def log_importance(ratios: np.ndarray) -> Column:
    """The logarithm of the importance of ``text``; 0 for null and very short texts."""
    ratios = ratios.astype(np.float32)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: float(ratios[ngram_buckets(text)].sum(dtype=np.float64)))

    return score("text")


def kth_largest(rows: DataFrame, value: str, k: int, bins: int = 1_000) -> float:
    """The ``k``-th largest value, found by counting ever narrower ranges of values."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while high > low:
        width = (high - low) / bins
        place = F.least(F.floor((F.col(value) - low) / width), F.lit(bins - 1))
        inside = rows.where(F.col(value).between(low, high))
        counted = inside.groupBy(place.alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min(value).alias("low"), F.max(value).alias("high")).collect()
        for row in sorted(counted, key=lambda r: -r["bin"]):
            if k <= row["n"]:
                break
            k -= row["n"]
        if (row["low"], row["high"]) == (low, high):
            break
        low, high = row["low"], row["high"]
    return low


def drawn(docs: DataFrame, labels: DataFrame, keep: list[str], max_labelled: int = MAX_LABELLED) -> DataFrame:
    """The documents that are drawn: the columns ``keep`` of ``docs`` as a struct ``row``,
    and ``importance``, the logarithm of their importance.

    The target model learns from texts whose ``quality`` in ``labels`` is 1; without
    any, all rows stay. Null and very short texts have importance 1 (logarithm 0) and
    count as explained equally well; the noise decides on them as on any other.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    good = labelled_texts(docs, labels.where("quality = 1"), "quality", max_labelled)
    target = ngram_totals(good)
    if not target.sum():
        return docs.select(row, F.lit(0.0).alias("importance"))
    ratios = log_ratios(target, ngram_totals(docs))
    chance = (F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 30)) + 0.5) / float(1 << 30)
    scored = stored(docs.select(row, log_importance(ratios).alias("importance"), (-F.log(-F.log(chance))).alias("noise"))
                    .withColumn("key", F.col("importance") + F.col("noise")), "scored")
    k = scored.where(F.col("importance") >= -EVEN).count()
    least = kth_largest(scored, "key", k) if k else float("inf")
    return scored.where(F.col("key") >= least).select("row", "importance")


def resample(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """The rows of ``docs`` that are drawn, with the columns they came with."""
    return drawn(docs, labels, docs.columns, max_labelled).select("row.*")


def selected_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id`` and ``importance`` of the documents that read like those labelled good."""
    docs = table(spark, folder, "documents")
    return drawn(docs, table(spark, folder, "labels"), ["doc_id"]).select("row.doc_id", "importance")
