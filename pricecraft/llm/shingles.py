"""Five-word shingles of a batch of texts as 64-bit hashes, computed with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

SHINGLE = 5
#: Text bytes hashed at a time.
CHUNK = 500_000

#: Lower-cases A-Z and blanks every ASCII byte that is no letter or digit.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(size: int) -> list[np.ndarray]:
    if len(_powers[0]) < size:
        for k, base in enumerate((_BASE, _INVERSE)):
            with np.errstate(over="ignore"):
                _powers[k] = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)])
    return _powers


def chunks(texts: pd.Series) -> Iterator[tuple[int, list[bytes]]]:
    """Whole texts as UTF-8 (null: empty), about ``CHUNK`` bytes together, with the first one's position."""
    held, size, first = [], 0, 0
    for text in texts:
        raw = text.encode() if text else b""
        held.append(raw)
        size += len(raw)
        if size >= CHUNK:
            yield first, held
            first, held, size = first + len(held), [], 0
    if held:
        yield first, held


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every word, in order."""
    data = np.frombuffer(b" " + b" ".join(texts).translate(PLAIN) + b" ", np.uint8)
    starts = np.cumsum([1] + [len(t) + 1 for t in texts[:-1]])
    solid = data != 32
    edges = np.flatnonzero(solid[1:] != solid[:-1]) + 1
    begin, end = edges[::2], edges[1::2]
    power, inverse = _power_tables(len(data) + 1)
    with np.errstate(over="ignore"):
        total = np.cumsum(_BYTES[data] * power[: len(data)])
        words = (total[end - 1] - total[begin - 1]) * inverse[begin]
    return np.searchsorted(starts, begin, side="right") - 1, mix(words)


def shingle_hashes(of: np.ndarray, words: np.ndarray, weights: np.ndarray | None = None):
    """Text number, hash and mean word weight of every run of five words.

    A text with fewer words, but not none, is one shingle.
    """
    if weights is None:
        weights = np.ones(len(words))
    first = np.searchsorted(of, of, side="left")
    last = np.searchsorted(of, of, side="right")
    length = np.minimum(SHINGLE, last - first)
    at = np.flatnonzero(np.arange(len(of)) + length <= last)
    at = at[(length[at] == SHINGLE) | (at == first[at])]
    size = length[at]
    total, weight = np.zeros(len(at), np.uint64), np.zeros(len(at))
    for k in range(SHINGLE):
        inside = k < size
        there = np.where(inside, at + k, at)
        with np.errstate(over="ignore"):
            total = np.where(inside, mix(total * np.uint64(31) + words[there]), total)
        weight += np.where(inside, weights[there], 0)
    return of[at], total, weight / size
