"""Words and word windows of whole texts as 64-bit numbers, for numpy code inside tasks.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. ``bytes.split`` cuts UTF-8 text at exactly these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

#: Texts handled together in one numpy pass; a longer text forms a pass of its own.
PASS_CHARS = 3_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def passes(texts: list[str | None], limit: int = PASS_CHARS) -> Iterator[tuple[int, int]]:
    """Cut ``texts`` into ranges of at most ``limit`` characters (or one text)."""
    start = size = 0
    for i, text in enumerate(texts):
        length = len(text or "")
        if i > start and size + length > limit:
            yield start, i
            start, size = i, 0
        size += length
    if start < len(texts):
        yield start, len(texts)


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Words of a text in UTF-8; ``lower`` folds A-Z only."""
    if not text:
        return []
    data = text.encode("utf-8", "surrogatepass")
    return (data.lower() if lower else data).split()


def word_hashes(texts: list[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in a row, and the number of words of each text."""
    words: list[bytes] = []
    counts = np.zeros(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        own = split_words(text, lower)
        counts[i] = len(own)
        words += own
    return hash_words(words), counts


def hash_words(words: list[bytes]) -> np.ndarray:
    if not words:
        return np.zeros(0, dtype=np.uint64)
    values = np.empty(len(words), dtype=object)
    values[:] = words
    return pd.util.hash_array(values, categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (one-to-one)."""
    values = (values ^ (values >> _HALF)) * _MIX
    return values ^ (values >> _HALF)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` word hashes, built by doubling: windows of 1, 2, 4, ...
    words are combined as the binary digits of ``size`` ask for."""
    total = len(words) - size + 1
    if total <= 0:
        return np.zeros(0, dtype=np.uint64)
    power, width, done, out = words, 1, 0, None
    while True:
        if size & width:
            part = power[done : done + total]
            out = part if out is None else mix(out * _ODD + part)
            done += width
        if done == size:
            return mix(out + np.uint64(size))
        power = mix(power[: len(power) - width] * _ODD + power[width:])
        width *= 2


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest value of every window of ``size`` values."""
    width = 1
    while width * 2 <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for whole numbers several times as fast as ``numpy.unique``."""
    ranked = np.sort(values)
    return ranked[np.concatenate(([True], ranked[1:] != ranked[:-1]))] if len(ranked) else ranked


def shingle_sets(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` lower-cased words of each text, in a row and sorted within a
    text, and their number per text. A text with fewer words has one shingle, its whole
    sequence; one without words has none."""
    hashes, counts = word_hashes(texts, lower=True)
    ends = np.cumsum(counts)
    windows = window_hashes(hashes, size)
    sets = []
    for end, count in zip(ends.tolist(), counts.tolist(), strict=True):
        if count >= size:
            sets.append(distinct(windows[end - count : end - size + 1]))
        elif count:
            sets.append(window_hashes(hashes[end - count : end], count))
        else:
            sets.append(hashes[:0])
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    return (np.concatenate(sets) if sets else hashes[:0]), sizes
