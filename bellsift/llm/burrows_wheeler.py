"""Find long repeated substrings in a shard of text fragments using its Burrows-Wheeler transform (BWT).

The LCP array is built as in Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common
prefix array based on the Burrows-Wheeler transform" (2013), but capped at the minimum repeat length.
"""

import numpy as np

from bellsift.llm.arrays import sizes_to_bounds, differs_from_previous, expand_ranges

# Shard alphabet: 0 pads past the end, the separator terminates each fragment, and byte values come next.
SEPARATOR = 1
_FIRST_BYTE = 2
# A label before each fragment breaks ties between equal fragments, which would otherwise extend into the next ones.
_FIRST_LABEL = _FIRST_BYTE + 256
_SYMBOL_BITS = 9
_FIRST_DEPTH = 5


def _sort_by_key(
    keys: np.ndarray, key_bits: int, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys and values by key. Pairs that fit are packed into one int64, which sorts several times faster."""
    if key_bits + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = (keys << value_bits) | values
    packed.sort()
    return packed >> value_bits, packed & ((1 << value_bits) - 1)


def build_suffix_array(symbols: np.ndarray, max_depth: int | None = None) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied.

    Suffixes that share their first `max_depth` symbols may be left in any order. They fall in the same
    interval for any string up to that length, so the BWT still maps those intervals to their extensions.
    """
    size = len(symbols)
    index_bits = size.bit_length()
    depth = min(_FIRST_DEPTH, (63 - index_bits) // _SYMBOL_BITS)
    keys = np.zeros(size, np.int64)
    key_bits = _SYMBOL_BITS * depth
    for offset in range(depth):
        keys <<= _SYMBOL_BITS
        keys[: max(size - offset, 0)] |= symbols[offset:]
    suffix_array = np.empty(size, np.int64)
    bucket_ids = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int32)
    rows = suffixes = np.arange(size)
    while len(rows):
        keys, suffixes = _sort_by_key(keys, key_bits, suffixes, index_bits)
        suffix_array[rows] = suffixes
        if max_depth and depth >= max_depth:
            break
        bucket_ids[rows] = rank[suffixes] = (
            np.maximum.accumulate(rows * differs_from_previous(keys)) + 1
        )
        # Re-sort a bucket only if its suffixes have different next ranks, which is rare for duplicated text.
        next_rank = rank.take(suffix_array + depth, mode="clip")
        needs_split = np.zeros(size + 1, bool)
        needs_split[
            bucket_ids.compress(
                differs_from_previous(next_rank) & ~differs_from_previous(bucket_ids)
            )
        ] = True
        rows = np.flatnonzero(needs_split.take(bucket_ids))
        keys = (bucket_ids.take(rows) << index_bits) | next_rank.take(rows)
        suffixes = suffix_array.take(rows)
        key_bits, depth = 2 * index_bits, 2 * depth
    return suffix_array


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the common prefix length of each BWT row's suffix and the previous row's, capped at `max_lcp`.

    Suffixes that start with the same string form an interval of rows. Prepending a byte to the string
    maps it to another interval. The first interval to end at a row sets that row's LCP to the length
    of the string that was extended. A breadth-first search finds these lengths in increasing order, so
    it can stop at `max_lcp`. Common prefixes never cross a separator.

    All rows in a run of equal bytes share one LF-mapping offset, so intervals are processed run by run.
    """
    size = len(bwt)
    is_run_start = differs_from_previous(bwt) | (bwt == SEPARATOR)
    run_bounds = np.append(np.flatnonzero(is_run_start), size)
    row_to_run = np.cumsum(is_run_start, dtype=np.int32) - 1
    run_symbols = bwt.compress(is_run_start)
    run_order = np.argsort(run_symbols, kind="stable")
    is_bucket_start = differs_from_previous(run_symbols[run_order]) | (
        run_symbols[run_order] == SEPARATOR
    )
    lf_starts = sizes_to_bounds(np.diff(run_bounds)[run_order])[:-1]
    lf_offsets, prev_symbol_run, next_symbol_run = np.empty(
        (3, len(run_symbols)), np.int32
    )
    lf_offsets[run_order] = lf_starts - run_bounds[run_order]
    prev_symbol_run[run_order] = np.where(is_bucket_start, -1, np.roll(run_order, 1))
    next_symbol_run[run_order] = np.where(
        np.roll(is_bucket_start, -1), size, np.roll(run_order, -1)
    )
    (
        prev_symbol_run[run_symbols == SEPARATOR],
        next_symbol_run[run_symbols == SEPARATOR],
    ) = (size, -1)

    def map_endpoints(
        endpoints: np.ndarray,
        selected: np.ndarray,
        run_edges: np.ndarray,
        clip: np.ufunc,
    ) -> np.ndarray:
        run_ids = runs.take(selected)
        return np.sort(
            clip(
                run_edges.take(run_ids),
                endpoints.take(interval_ids.take(selected)),
                dtype=np.int32,
            )
            + lf_offsets.take(run_ids)
        )

    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[[0, size]] = 0
    starts = lf_starts[is_bucket_start]
    stops = np.append(starts[1:], size)
    for length in range(max_lcp):
        unvisited = np.flatnonzero(lcp.take(stops) == max_lcp)
        if not len(unvisited):
            break
        starts = starts.take(unvisited)
        stops = stops.take(unvisited)
        lcp[stops] = length
        # A byte's first and last runs in an interval give the endpoints of its extension. Extensions never
        # overlap, so sorting starts and stops separately pairs them up again.
        first_run = row_to_run.take(starts)
        last_run = row_to_run.take(stops - 1)
        interval_ids, runs = expand_ranges(first_run, last_run - first_run + 1)
        starts = map_endpoints(
            starts,
            np.flatnonzero(prev_symbol_run.take(runs) < first_run.take(interval_ids)),
            run_bounds,
            np.maximum,
        )
        stops = map_endpoints(
            stops,
            np.flatnonzero(next_symbol_run.take(runs) > last_run.take(interval_ids)),
            run_bounds[1:],
            np.minimum,
        )
    return lcp[:size]


def find_repeat_starts(
    data: np.ndarray, bounds: np.ndarray, min_length: int
) -> np.ndarray:
    """Return a mask of the positions that start a `min_length`-byte substring occurring elsewhere in the fragments."""
    labels = _FIRST_LABEL + np.arange(len(bounds) - 1) % (
        (1 << _SYMBOL_BITS) - _FIRST_LABEL
    )
    delimiters = np.column_stack([labels, np.full_like(labels, SEPARATOR)]).ravel()
    symbols = np.insert(
        data.astype(np.int16) + _FIRST_BYTE, np.repeat(bounds, 2)[1:-1], delimiters
    )
    suffix_array = build_suffix_array(symbols, min_length)
    matches_previous = (
        build_lcp_array(symbols[suffix_array - 1], min_length) == min_length
    )
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[suffix_array] = matches_previous | np.roll(matches_previous, -1)
    return is_repeated[(symbols >= _FIRST_BYTE) & (symbols < _FIRST_LABEL)]
