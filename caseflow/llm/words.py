"""64-bit hashes of words and word n-grams, computed a whole text at a time."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

# ASCII white space parts words.
SPACE = re.compile(rb"[\x20\x09-\x0D]")
_IS_WORD = bytes(b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256))
_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
_BASE, _STEP = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
STRETCH = 1 << 18


def lower_ascii(text: bytes) -> bytes:
    """Lower-case A-Z and leave every other byte as it is."""
    return text.translate(_LOWER)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(29))) * _STEP
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of the base and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full((1 << bits) - 1, b, np.uint64)],
                            dtype=np.uint64)
                 for b in (np.uint64(_BASE), np.uint64(pow(_BASE, -1, 1 << 64))))


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of a UTF-8 text, in order; equal words have equal hashes."""
    if len(text) > STRETCH and (cut := SPACE.search(text, STRETCH)) and cut.start() < len(text) - 1:
        parts, start = [], 0
        while start < len(text):
            cut = SPACE.search(text, start + STRETCH)
            end = cut.end() if cut else len(text)
            parts.append(_stretch_hashes(text[start:end]))
            start = end
        return np.concatenate(parts)
    return _stretch_hashes(text)


def _stretch_hashes(text: bytes) -> np.ndarray:
    """A word's hash is its share of the text's polynomial, shifted back to place 0."""
    raw = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = np.frombuffer(text.translate(_IS_WORD), bool)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _powers(max(19, len(raw).bit_length()))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw + np.uint64(1)) * powers[:len(raw)], out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * inverse[starts])


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash per window of ``n`` consecutive words (none if there are fewer)."""
    count = max(0, len(words) - n + 1)
    hashes = np.full(count, n, np.uint64)
    for i in range(n):
        hashes = hashes * _STEP + words[i:i + count]
    return _mix(hashes)
