"""Byte-level BPE: whole texts to token IDs and back, for any rank file.

A text is cut into pieces by the vocabulary's split pattern, and each piece is merged
on its own: of all neighbouring tokens the pair with the lowest rank joins first, the
leftmost among equals. A segment tree over the piece's byte positions holds the
leftmost lowest rank, so a merge costs a few point updates of logarithmic depth
instead of a new search. Many pieces are merged side by side as rows of one array.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from itemsift.llm.storage import table

# How the rank files' vocabularies split text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPLITTER = regex.compile(SPLIT_PATTERN)
BLANK_PAIR = re.compile(r"\s\s")
WORD_START = re.compile(r"(?<=\S)(?= \S)")
CLOSING = frozenset(".,;:!?")
# Distinct words remembered with their tokens before starting anew; bounds memory only.
MAX_REMEMBERED = 500_000
CHARS_AT_ONCE = 2_000_000
BYTES_AT_ONCE = 1 << 15  # of pieces merged side by side; their arrays fit a core's cache
NONE = np.iinfo(np.int64).max


def gathered(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``flat`` with the given starts and sizes, one after the other."""
    ends = np.cumsum(sizes)
    return flat[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class _Words(dict):
    """Numbers for words, in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def split_word(word: str) -> list[str]:
    """The pieces of a text or part of one. Most words are a blank and letters, perhaps
    with a closing sign, and need no search."""
    if word[1:].isalpha() and (word[0] == " " or word[0].isalpha()):
        return [word]
    if word[-1] in CLOSING and word[1:-1].isalpha() and (word[0] == " " or word[0].isalpha()):
        return [word[:-1], word[-1]]
    return SPLITTER.findall(word)


class BytePairCodec:
    """Encoder and decoder for a vocabulary, given as the bytes of each token by rank."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self._forget()

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        """Read a rank file: in each line a token in base64 and its rank."""
        with open(path, "rb") as lines:
            ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
        return cls([ranks.get(i, b"") for i in range(max(ranks) + 1)])

    def __reduce__(self):
        return BytePairCodec, (self.tokens,)

    def _forget(self) -> None:
        self._words = _Words()
        self._ids, self._starts, self._sizes = (np.empty(0, np.int64) for _ in range(3))

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        return {token: rank for rank, token in enumerate(self.tokens) if token}

    @cached_property
    def _bytes(self) -> np.ndarray:
        return np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of tokens that join into a token, as sorted codes, with its rank."""
        ranks, size = self.ranks, len(self.tokens)
        found = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left * size + right] = rank
        codes = np.array(sorted(found), np.int64)
        return codes, np.array([found[c] for c in codes.tolist()], np.int64)

    @cached_property
    def _spelled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.array([len(t) for t in self.tokens])
        return np.frombuffer(b"".join(self.tokens), np.uint8), np.cumsum(sizes) - sizes, sizes

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's union; ``NONE`` where there is none or a side is missing."""
        codes, ranks = self._pairs
        wanted = left * len(self.tokens) + right
        at = np.searchsorted(codes, wanted)
        at[at == len(codes)] = 0
        return np.where((codes[at] == wanted) & (left >= 0) & (right >= 0), ranks[at], NONE)

    def _merge(self, pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of pieces of at most ``width`` bytes (a power of two), one piece
        after the other, and how many each has."""
        n, wide = len(pieces), width + 2
        rows = np.arange(n)
        sizes = np.array([len(p) for p in pieces])
        # Two more places at each row's end stand for "no neighbour" after and before.
        token = np.full((n, wide), -1, np.int64)
        token[:, :width][np.arange(width) < sizes[:, None]] = self._bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, wide + 1), (n, 1))
        after[rows, sizes - 1] = width
        before = np.tile(np.arange(-1, wide - 1), (n, 1))
        before[:, 0] = width + 1
        # Leaves hold rank * width + position: the least is the leftmost lowest rank.
        tree = np.full((n, 2 * width), NONE, np.int64)
        rank = self._rank_of(token[:, :width].ravel(), token[:, 1:width + 1].ravel()).reshape(n, width)
        tree[:, width:] = np.where(rank == NONE, NONE, rank * width + np.arange(width))
        for level in range(width.bit_length() - 2, -1, -1):
            first = 1 << level
            tree[:, first:2 * first] = np.minimum(tree[:, 2 * first:4 * first:2], tree[:, 2 * first + 1:4 * first:2])
        token, after, before, tree = (x.ravel() for x in (token, after, before, tree))
        live = rows[tree[rows * 2 * width + 1] != NONE]
        while len(live):
            row, root = live * wide, live * (2 * width)
            least = tree[root + 1]
            joined = least // width
            here = least - joined * width
            gone, behind = after[row + here], before[row + here]
            ahead = after[row + gone]
            token[row + here] = joined
            token[row + gone] = -1
            after[row + here] = ahead
            before[row + ahead] = here
            rank = self._rank_of(joined, token[row + ahead])
            back = self._rank_of(token[row + behind], joined)
            # The place of a missing neighbour has no leaf; the merged place stands in.
            leaf = np.where(behind <= width, behind, here)
            tree[root + width + leaf] = np.where(back == NONE, NONE, back * width + behind)
            tree[root + width + gone] = NONE
            tree[root + width + here] = np.where(rank == NONE, NONE, rank * width + here)
            node = np.stack([leaf, gone, here]) + width
            for _ in range(width.bit_length() - 1):
                node >>= 1
                below = root + 2 * node
                tree[root + node] = np.minimum(tree[below], tree[below + 1])
            live = live[tree[root + 1] != NONE]
        token = token.reshape(n, wide)
        return token[token >= 0], (token >= 0).sum(axis=1)

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of all pieces, with each piece's start among them and its number."""
        whole = np.array([self.ranks.get(p, -1) for p in pieces], np.int64)
        sizes, starts = np.ones(len(pieces), np.int64), np.arange(len(pieces))
        parts, filled = [whole], len(pieces)
        by_width: dict[int, list[int]] = {}
        for i in np.flatnonzero(whole < 0).tolist():
            by_width.setdefault(max(2, 1 << (len(pieces[i]) - 1).bit_length()), []).append(i)
        for width, group in by_width.items():
            step = max(1, BYTES_AT_ONCE // width)
            for k in range(0, len(group), step):
                some = group[k:k + step]
                ids, counts = self._merge([pieces[i] for i in some], width)
                sizes[some], starts[some] = counts, filled + np.cumsum(counts) - counts
                parts.append(ids)
                filled += len(ids)
        return np.concatenate(parts), starts, sizes

    def _learn(self, words: list[str]) -> None:
        """Remember the tokens of new words."""
        numbers: dict[str, int] = {}
        uses, counts = [], []
        for word in words:
            found = split_word(word) if word else []
            counts.append(len(found))
            uses += [numbers.setdefault(piece, len(numbers)) for piece in found]
        ids, starts, sizes = self._encode_pieces([p.encode("utf-8", "replace") for p in numbers])
        uses = np.array(uses, np.int64)
        word = np.repeat(np.arange(len(words)), counts)
        of_word = np.bincount(word, sizes[uses], len(words)).astype(np.int64)
        self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(of_word) - of_word])
        self._sizes = np.concatenate([self._sizes, of_word])
        self._ids = np.concatenate([self._ids, gathered(ids, starts[uses], sizes[uses])])

    def number_words(self, words: list[str]) -> np.ndarray:
        """Numbers for stretches of text that begin and end where pieces do. They hold
        until a later call finds too many remembered and starts anew."""
        return np.fromiter(map(self._words.__getitem__, words), np.int64, len(words))

    def learn_new(self) -> None:
        """Merge the words numbered since the last call."""
        if len(self._words) > len(self._sizes):
            self._learn(list(islice(self._words, len(self._sizes), None)))

    def tokens_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token IDs of numbered words, one after the other, and how many each has."""
        sizes = self._sizes[numbers]
        return gathered(self._ids, self._starts[numbers], sizes), sizes

    def make_room(self) -> bool:
        """Forget all words if they are too many to keep; true if so."""
        full = len(self._words) > MAX_REMEMBERED
        if full:
            self._forget()
        return full

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token IDs of each whole text."""
        self.make_room()
        numbers = []
        for text in texts:
            # A single blank between two other signs always begins a piece, so the words
            # between such blanks can be looked up. With other blanks, the search decides.
            if BLANK_PAIR.search(text):
                words = WORD_START.split(text)
            else:
                first, *rest = text.split(" ")
                words = [first] if first else []
                words += [" " + word for word in rest]
            numbers.append(self.number_words(words))
        self.learn_new()
        return [self.tokens_of(n)[0] for n in numbers]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the token IDs stand for."""
        letters, starts, sizes = self._spelled
        return gathered(letters, starts[ids], sizes[ids]).tobytes()


def _portions(texts: list[str]) -> Iterator[list[str]]:
    """The texts in portions of bounded length, or one by one where they are longer."""
    portion, size = [], 0
    for text in texts:
        if portion and size + len(text) > CHARS_AT_ONCE:
            yield portion
            portion, size = [], 0
        portion.append(text)
        size += len(text)
    if portion:
        yield portion


def with_tokens(docs: DataFrame, codec: BytePairCodec, keep: list[str], ids: str = "token_ids") -> DataFrame:
    """The columns ``keep`` of ``docs`` with an array of the whole text's token IDs.
    A null text has none."""
    schema = docs.select(*keep).schema.add(ids, ArrayType(IntegerType()))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for portion in _portions([t or "" for t in batch["_text"].to_pylist()]):
                rows = batch.slice(at, len(portion))
                at += len(portion)
                yield pa.RecordBatch.from_arrays(
                    [rows[k] for k in keep] + [pa.array(codec.encode(portion), pa.list_(pa.int32()))],
                    names=[*keep, ids])

    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(encode, schema)


def token_digests(docs: DataFrame, codec: BytePairCodec, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with the number of tokens of each whole text and
    digests of its IDs and of the bytes they decode to, to compare tokenizers by.
    A null text counts as empty; a text is held as tokens only while it is digested."""
    schema = (docs.select(*keep).schema.add("n_tokens", "long")
              .add("ids_sha256", "string").add("decoded_sha256", "string"))
    digits = np.char.encode(np.arange(len(codec.tokens)).astype(str), "ascii")
    widths = np.char.str_len(digits) + 1
    numbers = np.frombuffer(b",".join(digits.tolist()) + b",", np.uint8)
    starts = np.cumsum(widths) - widths

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, of_ids, of_bytes = [], [], []
            for portion in _portions([t or "" for t in batch["_text"].to_pylist()]):
                for ids in codec.encode(portion):
                    sizes.append(len(ids))
                    of_ids.append(hashlib.sha256(gathered(numbers, starts[ids], widths[ids])[:-1]).hexdigest())
                    of_bytes.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch[k] for k in keep] + [pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()),
                                            pa.array(of_bytes, pa.string())],
                names=[*keep, "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(digest, schema)


def default_codec(tokenizers: str | None = None) -> BytePairCodec:
    """The multilingual vocabulary of the folder ``tokenizers`` (default: TOKENIZER_DIR)."""
    return BytePairCodec.from_file(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(table(spark, folder, "documents"), default_codec(), ["doc_id"])
