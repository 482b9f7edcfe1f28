"""Recompression: parse a word sequence so that equal substrings get equal interior symbols.

Each round first replaces every run of one symbol with a new symbol, and then every pair of a "left"
and a "right" symbol (Jeż, "Recompression: a simple and powerful technique for word equations", 2016).
A symbol's name is a hash of what it replaces, and a hash of that name determines its side. Names are
therefore consistent across the cluster, with no dictionary to shuffle between rounds.

Near the ends of a substring, the parse depends on the surrounding words. Each symbol therefore tracks
its context, the range of words it depends on, and is *interior* to the windows that contain that range.
"""

from itertools import count
from typing import NamedTuple

import numpy as np

from bellsift.llm.arrays import differs_from_previous, splitmix64

_UNBOUNDED_DISTANCE = 1 << 29
_PRIORITY_BITS = 10


class Symbols(NamedTuple):
    """One level of the parse: each symbol's hash, the position of its first word, and its context range."""

    name: np.ndarray
    place: np.ndarray
    needs_from: np.ndarray
    needs_to: np.ndarray


def _merge_symbols(
    prev: Symbols,
    starts: np.ndarray,
    stops: np.ndarray,
    lookbehind: np.ndarray | bool,
    lookahead: np.ndarray | bool,
) -> Symbols:
    """Merge each range of symbols into one, whose context covers theirs and that of any inspected neighbour."""
    context_starts = np.append(-_UNBOUNDED_DISTANCE, prev.needs_from)[
        starts + 1 - lookbehind
    ]
    context_stops = np.append(prev.needs_to, _UNBOUNDED_DISTANCE)[stops - 1 + lookahead]
    return Symbols(prev.name[starts], prev.place[starts], context_starts, context_stops)


def compress_runs(prev: Symbols) -> tuple[Symbols, np.ndarray]:
    """Collapse each run of a repeated symbol. Return the next level and the indexes of its new symbols."""
    starts = np.flatnonzero(differs_from_previous(prev.name))
    stops = np.append(starts[1:], len(prev.name))
    symbols = _merge_symbols(prev, starts, stops, True, True)
    new_idx = np.flatnonzero(stops - starts > 1)
    symbols.name[new_idx] = splitmix64(
        splitmix64(symbols.name[new_idx]) + (stops - starts)[new_idx].astype(np.uint64)
    )
    return symbols, new_idx


def compress_pairs(prev: Symbols, level: int) -> tuple[Symbols, np.ndarray]:
    """Merge each adjacent left-right pair of symbols. Return the next level and the indexes of its new symbols."""
    is_left = splitmix64(prev.name + level) >= 1 << 63
    starts = np.flatnonzero(np.append(True, ~is_left[:-1] | is_left[1:]))
    stops = np.append(starts[1:], len(prev.name))
    symbols = _merge_symbols(prev, starts, stops, ~is_left[starts], is_left[stops - 1])
    new_idx = np.flatnonzero(stops - starts > 1)
    symbols.name[new_idx] = splitmix64(
        splitmix64(symbols.name[new_idx]) + prev.name[starts[new_idx] + 1]
    )
    return symbols, new_idx


class _RangeMaxima:
    """A reverse sparse table that tracks, for each position, the maximum over all range updates covering it.

    Each range is stored as two overlapping ranges whose length is a power of two.
    """

    def __init__(self, initial_values: np.ndarray, max_length: int) -> None:
        self._by_power = np.zeros(
            (max_length.bit_length(), len(initial_values)), initial_values.dtype
        )
        self._by_power[0] = initial_values

    def offer(self, starts: np.ndarray, stops: np.ndarray, values: np.ndarray) -> None:
        power = np.frexp(stops - starts)[1] - 1
        row_offset = power * self._by_power.shape[1]
        np.maximum.at(self._by_power.ravel(), row_offset + starts, values)
        np.maximum.at(self._by_power.ravel(), row_offset + stops - (1 << power), values)

    def highest(self) -> np.ndarray:
        for power in range(len(self._by_power) - 1, 0, -1):
            parents = self._by_power[power]
            children = self._by_power[power - 1]
            half_length = 1 << (power - 1)
            np.maximum(children, parents, out=children)
            np.maximum(
                children[half_length:],
                parents[:-half_length],
                out=children[half_length:],
            )
        return self._by_power[0]


def interior_symbols(words: np.ndarray, window: int) -> np.ndarray:
    """Select a representative high-level interior symbol for every window of 64-bit word hashes.

    Symbols spanning an eighth of the window are preferred, since they rarely match by chance. Among those,
    the one interior to the most windows is chosen, so that few are needed. A window with no such symbol, such
    as part of a longer run, falls back to its first word. The result depends only on the window's own words.
    """
    n_windows = len(words) - window + 1
    positions = np.arange(len(words))
    symbols = Symbols(words, positions, positions, positions + 1)
    window_maxima = _RangeMaxima(words[:n_windows] >> _PRIORITY_BITS, window)
    for level in count():
        symbols, new_idx = (
            compress_pairs(symbols, level) if level % 2 else compress_runs(symbols)
        )
        slack = window - (symbols.needs_to - symbols.needs_from)
        if slack.max() < 0:
            return window_maxima.highest()
        new_idx = new_idx[slack[new_idx] >= 0]
        width = (
            np.append(symbols.place, len(words))[new_idx + 1] - symbols.place[new_idx]
        )
        priority = (
            np.minimum(width, min(window // 8, 15)) * 64 + slack[new_idx] * 64 // window
        )
        window_maxima.offer(
            np.maximum(symbols.needs_to[new_idx] - window, 0),
            np.minimum(symbols.needs_from[new_idx] + 1, n_windows),
            (priority.astype(np.uint64) << (64 - _PRIORITY_BITS))
            | (symbols.name[new_idx] >> _PRIORITY_BITS),
        )
