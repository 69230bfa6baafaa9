"""Word shingles of whole texts, computed over Arrow buffers without a Python loop per word."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

# A random 64-bit value for every byte; capitals A-Z share the value of their small letter.
_BYTE_VALUE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
# Blanks, tabs and line ends stand between words.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUE[IS_SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_PLACE = np.uint64(0xD6E8FEB86659FD93)
# Words are hashed in runs of about this many bytes; a longer word makes its run longer.
RUN_BYTES = 1 << 18


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others, one to one."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    steps = np.full(count, _BASE), np.full(count, _BASE_INVERSE)
    for values in steps:
        values[0] = 1
        np.multiply.accumulate(values, out=values)
    return steps


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of texts, and where each text begins and the last ends."""
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[bounds[0] : bounds[-1]] if buffer else np.empty(0, np.uint8)
    return data, bounds - bounds[0]


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, lower-cased in A-Z, and the first word of each text."""
    visible = ~IS_SPACE[data]
    begins = visible.copy()
    begins[1:] &= ~visible[:-1]
    inner = bounds[:-1][bounds[:-1] < len(data)]
    begins[inner] |= visible[inner]
    words = np.flatnonzero(begins)
    if not len(words):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    cuts = np.unique(np.searchsorted(words, np.arange(0, len(data) + RUN_BYTES, RUN_BYTES)))
    ends = np.append(words, len(data))
    sums = np.empty(len(words), np.uint64)
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        run, inside = data[words[start] : ends[end]], words[start:end] - words[start]
        powers, inverses = _powers(max(2 * RUN_BYTES, 1 << int(len(run)).bit_length()))
        sums[start:end] = np.add.reduceat(_BYTE_VALUE[run] * powers[: len(run)], inside) * inverses[inside]
    return mix(sums), np.searchsorted(words, bounds)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The distinct shingles of `width` words of every text, sorted 64-bit hashes.

    A text with fewer words has one shingle, its whole sequence; a text without words,
    or a null text, has none."""
    words, first = word_hashes(*text_bytes(texts))
    factors = [mix(np.array([place + 1], np.uint64) * _PLACE)[0] | np.uint64(1) for place in range(width)]
    total = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for place, factor in enumerate(factors):
        total += words[place : place + len(total)] * factor
    total = mix(total)
    sets = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if end - start >= width:
            sets.append(np.unique(total[start : end - width + 1]))
        elif end > start:
            own = words[start:end] * np.array(factors[: end - start])
            sets.append(mix(own.sum(keepdims=True) + np.uint64(end - start)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
