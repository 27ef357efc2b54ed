"""Whole texts as arrays of folded characters, for the operators that work on letters."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np

SPACE = 32
_TABLE_SIZE = 0x110000

# Letters of other scripts that look like a Latin letter, each with that letter.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
    "у": "y", "х": "x", "ѕ": "s", "і": "i", "ј": "j", "ԁ": "d", "ո": "n", "ɡ": "g",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
# Digits and signs written in place of a letter.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a"}


@lru_cache(maxsize=None)
def lower_letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space where it is no letter."""
    out = np.full(_TABLE_SIZE, SPACE, np.uint32)
    for code in range(_TABLE_SIZE):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            out[code] = ord(low) if len(low) == 1 else code
    return out


@lru_cache(maxsize=None)
def plain_letters() -> np.ndarray:
    """As ``lower_letters``, with accents removed, and lookalikes and digits that
    stand for letters turned into them. The letters l and i are one letter here,
    because the digit 1 stands for either."""
    out = lower_letters().copy()
    for code in np.flatnonzero(out != SPACE):
        base = unicodedata.normalize("NFKD", chr(out[code]))[0].lower()
        if len(base) == 1 and base.isalpha():
            out[code] = ord(LOOKALIKES.get(base, base))
    for char, letter in SUBSTITUTES.items():
        out[ord(char)] = ord(letter)
    out[out == ord("l")] = ord("i")
    return out


def folded(text: str | None, letters: np.ndarray) -> np.ndarray:
    """The text through the table ``letters``, with one space before, between and
    after its words. Null and texts without a letter give one space."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    out = np.empty(len(codes) + 2, np.uint32)
    out[0] = out[-1] = SPACE
    out[1:-1] = letters[codes]
    blank = out == SPACE
    keep = np.ones(len(out), bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    return out[keep]


def as_text(codes: np.ndarray) -> str:
    return codes.tobytes().decode("utf-32-le", "surrogatepass")
