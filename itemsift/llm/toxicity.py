"""Toxicity by a weighted lexicon that is learned from labelled documents.

Texts are folded first (accents, letters of other scripts and digits that stand for
Latin letters), so that disguised spellings meet the same entries. An entry is the
start of a word; one Aho-Corasick pass finds all entries of a text. Exception
phrases, words that begin like an entry but are harmless, cancel the hits inside
them. The weights found are set against the text's length and turned into a score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsift.llm.language import in_fold
from itemsift.llm.letters import as_text, folded, plain_letters
from itemsift.llm.storage import stored, table

# Labelled documents that the lexicon is learned from, at most (about).
MAX_LABELLED = 30_000
SHORTEST, LONGEST = 3, 10
MIN_TOXIC_DOCS = 4
# Entries are this much likelier (natural logarithm) in a toxic than in a clean document.
MIN_WEIGHT = 2.5
MAX_ENTRIES = 5_000
TOXIC_FROM = 0.7


def words_of(text: str | None) -> str:
    """The text's folded words, each between two single spaces."""
    return as_text(folded(text, plain_letters()))


@dataclass
class Lexicon:
    """Entries (word starts) with weights, harmless words, and the density from which
    a text counts as toxic."""

    entries: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    threshold: float = 1.0
    _automaton: object = field(default=None, repr=False)

    def __getstate__(self):
        return {**self.__dict__, "_automaton": None}

    def hits(self, words: str) -> Iterator[tuple[str, str, float]]:
        """Each entry found in folded ``words``: the entry, its whole word, its weight.
        Of the entries that begin a word only the longest counts."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for entry, weight in self.entries.items():
                self._automaton.add_word(" " + entry, (entry, weight))
            self._automaton.make_automaton()
        if not self.entries:
            return
        longest: dict[int, tuple[str, float]] = {}
        for end, (entry, weight) in self._automaton.iter(words):
            longest[end - len(entry) + 1] = (entry, weight)
        for start, (entry, weight) in longest.items():
            yield entry, words[start:words.index(" ", start)], weight

    def density(self, words: str) -> float:
        """Weight of the hits outside exceptions, against the text's length in words.
        Length counts by its logarithm: one insult in a long text still tells."""
        weight = sum(w for _, word, w in self.hits(words) if word not in self.exceptions)
        return weight / math.log2(4 + words.count(" ")) if weight else 0.0

    def score(self, text: str | None) -> float:
        """0 to 1; ``TOXIC_FROM`` at the threshold. Null and empty texts score 0."""
        found = self.density(words_of(text))
        return found / (found + self.threshold * (1 - TOXIC_FROM) / TOXIC_FROM)


def starts(words: str) -> set[str]:
    """The distinct word starts of a folded text."""
    return {word[:n] for word in set(words.split(" ")) for n in range(SHORTEST, min(len(word), LONGEST) + 1)}


def choose_entries(counts: list[tuple[str, int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Weights of the word starts that mark toxic documents.

    ``counts`` holds word starts with the toxic and clean documents that have them.
    A longer start is dropped where a shorter one serves: the shorter is as sure and
    found more often.
    """
    weight = {start: math.log((t + 0.5) / (toxic + 1)) - math.log((c + 0.5) / (clean + 1)) for start, t, c in counts}
    sure = {start for start, t, c in counts if weight[start] >= MIN_WEIGHT and t >= 10 * c}
    chosen = [s for s in sure if not any(s[:n] in sure for n in range(SHORTEST, len(s)))]
    best = sorted(chosen, key=lambda s: (-weight[s], s))[:MAX_ENTRIES]
    return {s: weight[s] for s in best}


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_labelled: int) -> DataFrame:
    """``text`` and ``label`` of labelled documents, stored; rows with a null are left out.

    ``max_labelled`` bounds how many are used (about). A hash of the document's ID
    chooses them, so a rerun uses the same. The chosen labels are few enough to send
    to every task, so the texts are not shuffled.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", label)
    part = min(1.0, max_labelled / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part * 1_000_000)
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return stored(texts.select("text", label), "labelled")


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Lexicon:
    """Learn from ``text`` of ``docs`` and ``toxic`` (0 or 1) of ``labels``, joined by
    ``doc_id``. Without labels of both kinds the lexicon is empty."""
    rows = labelled_texts(docs, labels, "toxic", max_labelled)
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return Lexicon({})

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (Counter(), Counter())
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                found[toxic == 1].update(starts(words_of(text)))
            keys = list(found[0] | found[1])
            yield pa.record_batch({"start": pa.array(keys, pa.string()),
                                   "toxic": pa.array([found[1][k] for k in keys], pa.int64()),
                                   "clean": pa.array([found[0][k] for k in keys], pa.int64())})

    counts = (rows.mapInArrow(count, "start string, toxic long, clean long")
              .groupBy("start").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where((F.col("toxic") >= MIN_TOXIC_DOCS) & (F.col("toxic") >= 10 * F.col("clean")))
              .orderBy(F.desc(F.col("toxic") - F.col("clean")), "start").limit(20 * MAX_ENTRIES).collect())
    lexicon = Lexicon(choose_entries([tuple(r) for r in counts], sizes[1], sizes[0]))
    return _calibrated(rows, lexicon)


def _calibrated(rows: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Add the exceptions and the threshold that part the labelled rows best."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                words = words_of(text)
                out.append((int(toxic == 1), lexicon.density(words), sorted({w for _, w, _ in lexicon.hits(words)})))
            yield pa.record_batch({"toxic": pa.array([x[0] for x in out], pa.int64()),
                                   "density": pa.array([x[1] for x in out], pa.float64()),
                                   "words": pa.array([x[2] for x in out], pa.list_(pa.string()))})

    found = rows.mapInArrow(measure, "toxic long, density double, words array<string>").where("density > 0").collect()
    harmful, harmless = Counter(), Counter()
    for row in found:
        (harmful if row["toxic"] else harmless).update(row["words"])
    exceptions = frozenset(w for w, n in harmless.items() if n >= 2 and n > harmful[w])
    toxic = np.sort([r["density"] for r in found if r["toxic"] and not exceptions.issuperset(r["words"])])
    clean = np.sort([r["density"] for r in found if not r["toxic"] and not exceptions.issuperset(r["words"])])
    threshold = 1.0
    if len(toxic):
        # Rows right when all from toxic[i] on count as toxic; half of the best start,
        # where nothing clean lies between, leaves room for weaker cases.
        right = np.arange(len(toxic), 0, -1) - (len(clean) - np.searchsorted(clean, toxic))
        start = toxic[int(np.argmax(right))]
        below = clean[clean < start]
        threshold = max(start / 2, (start + below[-1]) / 2 if len(below) else 0.0)
    return Lexicon(lexicon.entries, exceptions, float(threshold))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``score`` and ``predicted`` of each text."""
    schema = docs.select(*keep).schema.add("score", "double").add("predicted", "integer")

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [lexicon.score(t.as_py()) for t in batch["_text"]]
            yield pa.RecordBatch.from_arrays(
                [batch[k] for k in keep] + [pa.array(scores, pa.float64()),
                                            pa.array([int(s >= TOXIC_FROM) for s in scores], pa.int32())],
                names=[*keep, "score", "predicted"])

    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(predict, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from two thirds of the labels."""
    docs = table(spark, folder, "documents").withColumn("held_out", in_fold(F.col("doc_id"), 3, 1))
    labels = table(spark, folder, "labels").where(~in_fold(F.col("doc_id"), 3, 1))
    return score_toxicity(docs, learn_lexicon(docs, labels), ["doc_id", "held_out"])
