"""Hashes of words and word shingles for many texts at once, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SHINGLE_WORDS = 5
_DRAW = np.random.default_rng(5)
_BYTE_CODES = _DRAW.integers(1, 1 << 63, 256, np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Multipliers of the MinHash functions.
MULTIPLIERS = _DRAW.integers(1 << 32, 1 << 63, 64, np.uint64) | np.uint64(1)
#: Hash of a shingle that would span two texts; no function's minimum.
NONE = np.uint64(0)


@dataclass
class Shingles:
    """Shingle i begins at word i; ``text`` and ``word`` say in which text that is, and at which of its words."""

    hashes: np.ndarray
    text: np.ndarray
    word: np.ndarray


def shingles(texts: list[str | None], size: int = SHINGLE_WORDS) -> Shingles:
    """Shingles of ``size`` words of all texts in a row.

    Words are runs of letters and digits (any character beyond ASCII counts as a letter), in lower
    case.  Shingles that begin at a text's last words are NONE; null texts have no word.
    """
    encoded = [(t or "").lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
    inside = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return Shingles(*(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64)))
    lengths = ends - starts
    letters = np.flatnonzero(inside)
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(firsts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP, np.uint64))
    words = mixed(np.add.reduceat(_BYTE_CODES[data[letters]] * powers[place], firsts))
    text = np.searchsorted(np.cumsum([len(e) + 1 for e in encoded]), starts, side="right")
    hashes = np.full(len(words), NONE)
    if (whole := len(words) - size + 1) > 0:
        joined = np.zeros(whole, np.uint64)
        for i in range(size):
            joined = joined * _STEP + words[i : i + whole]
        hashes[:whole] = np.where(text[:whole] == text[size - 1 :], np.maximum(mixed(joined), np.uint64(1)), NONE)
    return Shingles(hashes, text, np.arange(len(words)) - np.searchsorted(text, text))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(29)


def ranked(hashes: np.ndarray, function: int) -> np.ndarray:
    """The order in which a MinHash function looks at shingles; NONE comes last."""
    return np.where(hashes == NONE, np.uint64(0xFFFFFFFFFFFFFFFF), hashes * MULTIPLIERS[function])
