"""Words of whole text columns as numpy arrays: where they lie, and a 64-bit key for each.

The key of a word is the sum of its bytes' values, each times a fixed random factor for its place in
the word, so equal words have equal keys in every task and every run.  All functions work on slices of an Arrow column, which bounds the memory they take.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits; one-to-one."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(n: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below n (at least)."""
    held = _powers.get(base)
    if held is None or len(held[0]) < n:
        size = max(n, 1 << 16)
        up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        held = np.cumprod(up), np.cumprod(down)
        if size <= 1 << 23:
            _powers[base] = held
    return held


def factors(n: int) -> np.ndarray:
    """A fixed random factor for each of n places in a word."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE))


@dataclass(frozen=True)
class WordRule:
    """Which bytes belong to words, and the value each byte adds to a word's key (0: separator)."""

    values: np.ndarray


def _rule(inside: list[bool], fold: bool) -> WordRule:
    order = np.arange(256)
    if fold:
        order[65:91] += 32
    return WordRule(np.where(inside, mix(order.astype(np.uint64) + np.uint64(1)) | np.uint64(1), np.uint64(0)))


_SPACE = {0x20, *range(0x09, 0x0E)}
#: Words between ASCII white space, as written.
SPACED = _rule([b not in _SPACE for b in range(256)], fold=False)
#: Words between ASCII white space, A-Z in lower case.
SPACED_FOLDED = _rule([b not in _SPACE for b in range(256)], fold=True)
#: Runs of ASCII letters and digits and of all characters beyond ASCII, A-Z in lower case.
ALPHANUMERIC = _rule([b >= 0x80 or chr(b).isalnum() for b in range(256)], fold=True)


@dataclass(frozen=True)
class Words:
    """Words of several texts in order; text i has the words from bounds[i] to bounds[i + 1].

    A word takes the bytes from starts up to stops, counted from the first byte of all texts.
    """

    keys: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins and the last ends; null is empty."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), ends - ends[0]
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def slices(texts: pa.Array, size: int = 1 << 21) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of a column with about size bytes each (one text at least), and their first row."""
    _, ends = column_bytes(texts)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1)
        yield row, texts.slice(row, stop - row)
        row = stop


def words(texts: pa.Array, rule: WordRule) -> Words:
    """Keys of all words of the texts."""
    data, ends = column_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(ends), np.int64), none, none)
    values = rule.values[data]
    inside = values != 0
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    filled = ends[:-1] < ends[1:]
    before[ends[:-1][filled]] = False
    after[ends[1:][filled] - 1] = False
    starts, stops = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after)
    lengths = stops + 1 - starts
    # Only bytes of words are left: the place of each in its word is its place among them less that of the first.
    places = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    keys = np.add.reduceat(values[inside] * factors(int(lengths.max(initial=0)))[places], np.cumsum(lengths) - lengths) \
        if len(starts) else np.zeros(0, np.uint64)
    return Words(mix(keys), np.searchsorted(starts, ends), starts, stops + 1)


def window_keys(keys: np.ndarray, width: int) -> np.ndarray:
    """A key for each run of width consecutive words; len(keys) - width + 1 of them."""
    if len(keys) < width:
        return np.zeros(0, np.uint64)
    up, down = powers(len(keys) + 1, 0xD6E8FEB86659FD93 | 5)
    total = np.zeros(len(keys) + 1, np.uint64)
    np.cumsum(keys * up[: len(keys)], out=total[1:])
    return mix((total[width:] - total[:-width]) * down[: len(keys) - width + 1])


def span_keys(keys: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A key for the words from each start up to its stop."""
    up, down = powers(len(keys) + 1, 0xD6E8FEB86659FD93 | 5)
    total = np.zeros(len(keys) + 1, np.uint64)
    np.cumsum(keys * up[: len(keys)], out=total[1:])
    return mix((total[stops] - total[starts]) * down[starts] + (stops - starts).astype(np.uint64))
