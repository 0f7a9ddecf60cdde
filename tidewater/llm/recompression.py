"""Recompression of word sequences: equal passages get equal symbols wherever they stand.

Each round names things by a hash of what they consist of, so every task gives the same name to
the same content without exchanging a dictionary.  The first round names maximal runs of one word;
the later ones split all symbols into left and right ones by a hash bit and name each pair of a left
symbol followed by a right one.  For every symbol the reach is kept too: the words that decided it.
Whatever copies those words has the same symbol at the same place.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tidewater.llm.words import mix

ROUNDS = 7


@dataclass
class Level:
    """Symbols of one round in order of position; reach_from and reach_to bound the deciding words."""

    names: np.ndarray
    starts: np.ndarray
    reach_from: np.ndarray
    reach_to: np.ndarray


def _named_runs(keys: np.ndarray, bounds: np.ndarray, far: int) -> Level:
    """Words with maximal runs of one word merged; text ends decide what touches them."""
    n = len(keys)
    new = np.ones(n, bool)
    new[1:] = keys[1:] != keys[:-1]
    new[bounds[:-1][bounds[:-1] < n]] = True
    starts = np.flatnonzero(new)
    stops = np.append(starts[1:], n)
    names = mix(keys[starts] + np.uint64(0x9E37) * (stops - starts).astype(np.uint64))
    level = Level(names, starts, starts - 1, stops + 1)
    first = np.searchsorted(starts, bounds[:-1][np.diff(bounds) > 0])
    last = np.append(first[1:], len(starts)) - 1
    level.reach_from[first] = -far
    level.reach_to[last] = far
    return level


def _named_pairs(level: Level, ends: np.ndarray, salt: int) -> tuple[Level, np.ndarray]:
    """One round of pair naming; ends marks the last symbol of each text."""
    n = len(level.names)
    left = (mix(level.names + np.uint64(salt)) >> np.uint64(63)).astype(bool)
    joined = np.zeros(n, bool)  # with the next symbol
    joined[:-1] = left[:-1] & ~left[1:] & ~ends[:-1]
    taken = np.zeros(n, bool)
    taken[1:] = joined[:-1]
    nxt, prev = np.minimum(np.arange(n) + 1, n - 1), np.maximum(np.arange(n) - 1, 0)
    names = np.where(joined, mix(level.names * np.uint64(0xD1342543DE82EF95 | 1) + mix(level.names[nxt])), level.names)
    # A lone left symbol was decided by the next symbol as well, a lone right one by the one before.
    reach_to = np.where(left, np.maximum(level.reach_to, level.reach_to[nxt]), level.reach_to)
    reach_from = np.where(left, level.reach_from, np.minimum(level.reach_from, level.reach_from[prev]))
    keep = ~taken
    kept_ends = ends | (joined & ends[nxt])
    return Level(names[keep], level.starts[keep], reach_from[keep], reach_to[keep]), kept_ends[keep]


def anchors(keys: np.ndarray, bounds: np.ndarray, width: int, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """For the window of width words from each word on: the name and first word of its anchor.

    The anchor is the first symbol of the highest round whose reach lies in the window, so equal
    windows have equal anchors at equal distances.  A window without any has the name 0 and itself
    as the place.  Windows that leave their text are to be ignored.
    """
    n = len(keys)
    names, places = np.zeros(n, np.uint64), np.arange(n)
    if not n:
        return names, places
    far = n + width + 2
    level = _named_runs(keys, bounds, far)
    ends = np.zeros(len(level.names), bool)
    ends[np.searchsorted(level.starts, bounds[1:][np.diff(bounds) > 0], "left") - 1] = True
    for k in range(rounds + 1):
        if k:
            level, ends = _named_pairs(level, ends, k)
        # Symbol i is the first of its round in the windows from past the reach of symbol i - 1 up to its own.
        ok = (level.reach_from >= 0) & (level.reach_to <= n) & (level.reach_to - level.reach_from <= width)
        stops = level.reach_from[ok]
        starts = np.maximum(level.reach_to[ok] - width, 0)
        if not len(stops):
            continue
        starts[1:] = np.maximum(starts[1:], stops[:-1] + 1)
        lengths = np.maximum(stops + 1 - starts, 0)
        total = int(lengths.sum())
        which = np.repeat(np.arange(len(stops)), lengths)
        at = np.arange(total) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(starts, lengths)
        names[at] = mix(level.names[ok] + np.uint64(k))[which]
        places[at] = level.starts[ok][which]
    return names, places
