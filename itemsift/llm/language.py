"""Language identification by rank-order n-gram profiles.

Each language has a profile: its most frequent n-grams of one to three letters, in
order. A document gets a profile of its own; its distance to a language is the sum
of how far each of its n-grams stands from its place there, with the largest
distance for an n-gram the language's profile lacks. The nearest language wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemsift.llm.letters import SPACE, folded, lower_letters
from itemsift.llm.storage import table

PROFILE_SIZE = 400
# Documents of each language that profiles are learned from, at most (about).
MAX_DOCS_PER_LANGUAGE = 1_000
UNDETERMINED = "und"


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The text's n-grams as codes, in order of code, and how often each occurs."""
    c = folded(text, lower_letters()).astype(np.int64)
    letter = c != SPACE
    one = c[letter]
    two = (c[:-1] | (c[1:] << 21))[letter[:-1] | letter[1:]]
    three = (c[:-2] | (c[1:-1] << 21) | (c[2:] << 42))[letter[1:-1]]
    codes = np.sort(np.concatenate([one, two, three]))
    if not len(codes):
        return codes, codes
    starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    return codes[starts], np.diff(np.append(starts, len(codes)))


def profile_of(text: str | None, size: int = PROFILE_SIZE) -> np.ndarray:
    """The text's ``size`` most frequent n-grams, best first; ties by code."""
    codes, counts = ngram_counts(text)
    return codes[np.argsort(-counts, kind="stable")[:size]]


@dataclass
class Profiles:
    """Profiles of all languages: for each known n-gram its place in each of them."""

    languages: list[str]
    codes: np.ndarray
    places: np.ndarray  # languages x codes; ``size`` where a profile lacks the n-gram
    size: int

    @classmethod
    def build(cls, ranked: dict[str, list[int]], size: int) -> Profiles:
        languages = sorted(ranked)
        codes = np.unique(np.array([c for v in ranked.values() for c in v], np.int64))
        places = np.full((len(languages), len(codes)), size, np.int64)
        for row, language in enumerate(languages):
            mine = np.array(ranked[language], np.int64)
            places[row, np.searchsorted(codes, mine)] = np.arange(len(mine))
        return cls(languages, codes, places, size)

    def identify(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and the share it has when distances are weighed
        against each other (0 to 1)."""
        mine = profile_of(text, self.size)
        if not len(mine) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.codes, mine), len(self.codes) - 1)
        known = self.codes[at] == mine
        apart = np.abs(self.places[:, at] - np.arange(len(mine)))
        apart[(self.places[:, at] == self.size) | ~known] = self.size
        distance = apart.mean(axis=1) / self.size
        weight = np.exp(-(distance - distance.min()) / 0.02)
        best = int(np.argmin(distance))
        return self.languages[best], float(weight[best] / weight.sum())


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE,
                   max_docs: int = MAX_DOCS_PER_LANGUAGE) -> Profiles:
    """Learn from the columns ``text`` and ``lang`` of ``docs``; rows with a null in
    either are left out. ``max_docs`` bounds the documents read of each language:
    they are chosen by a hash of ``doc_id`` and text, so a rerun learns the same and
    copies of a text are chosen one by one."""
    known = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return Profiles.build({}, size)
    parts = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, max_docs / n))])
    chosen = known.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < parts[F.col("lang")] * 1_000_000)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list] = {}
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                by_lang.setdefault(lang, []).append(ngram_counts(text))
            for lang, found in by_lang.items():
                codes, back = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
                n = np.bincount(back, np.concatenate([k for _, k in found]), len(codes)).astype(np.int64)
                yield pa.record_batch({"lang": pa.array([lang] * len(codes), pa.string()), "code": codes, "n": n})

    totals = (chosen.select("text", "lang").mapInArrow(count, "lang string, code long, n long")
              .groupBy("lang", "code").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = totals.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
    ranked: dict[str, list[int]] = {lang: [] for lang in sizes}
    for row in sorted(top.collect(), key=lambda r: r["place"]):
        ranked[row["lang"]].append(row["code"])
    return Profiles.build({k: v for k, v in ranked.items() if v}, size)


def identify_languages(docs: DataFrame, profiles: Profiles, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``lang_pred`` and ``score`` of each text.

    A null text and one without a letter are undetermined, with score 0. Repeated
    rows are each answered.
    """
    schema = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.identify(t.as_py()) for t in batch["_text"]]
            yield pa.RecordBatch.from_arrays(
                [batch[k] for k in keep] + [pa.array([x for x, _ in found], pa.string()),
                                            pa.array([x for _, x in found], pa.float64())],
                names=[*keep, "lang_pred", "score"])

    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(predict, schema)


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """True for rows whose key, as text, falls in the given fold; a null key is in none."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by profiles learned from three quarters of them."""
    docs = table(spark, folder, "documents").withColumn("held_out", in_fold(F.col("doc_id"), 4, 2))
    profiles = learn_profiles(docs.where(~F.col("held_out")))
    return identify_languages(docs, profiles, ["doc_id", "held_out"])
