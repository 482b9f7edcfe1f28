"""Vectorized helpers for processing batches of text within a task.

A batch is stored as one flat array of bytes or words plus an offsets array, `bounds`: text i spans
`bounds[i]` to `bounds[i + 1]`. Ranges are half-open: the start is inclusive and the stop is exclusive.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

CHUNK_BYTES = 2 << 20


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totaling at most `max_size`. An oversized item gets its own slice."""
    bounds = sizes_to_bounds(sizes)
    start = 0
    while start < len(sizes):
        stop = max(start + 1, int(find_item_indexes(bounds, bounds[start] + max_size)))
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive texts totaling about `chunk_bytes` bytes each."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `chunk_bytes` bytes of `text` to bound a task's memory use."""
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"], chunk_bytes):
            yield batch[row_slice]


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative offsets, starting at zero."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def find_item_indexes(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the item that contains each position."""
    return np.searchsorted(bounds, positions, side="right") - 1


def expand_ranges(
    starts: np.ndarray | int, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into (range index, position) arrays, with one entry per position in each range."""
    range_indexes = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indexes,
        np.arange(len(range_indexes))
        + (starts - np.cumsum(sizes) + sizes)[range_indexes],
    )


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def merge_ranges(
    group_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent or overlapping ranges within each group, returning (group, start, stop) in ascending order."""
    group_offsets = group_ids.astype(np.int64) << 32
    starts = np.sort(starts + group_offsets)
    stops = np.sort(stops + group_offsets)
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = starts[1:] > stops[:-1]
    return (
        starts[is_new_range] >> 32,
        starts[is_new_range] & 0xFFFFFFFF,
        stops[np.roll(is_new_range, -1)] & 0xFFFFFFFF,
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of each 64-bit value with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_ranges(
    tokens: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each range of tokens."""
    view = memoryview(tokens)
    hashes = [
        xxh3_64_intdigest(view[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    return np.array(hashes, np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their bounds. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def build_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat bytes and bounds. The inverse of `text_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def split_words(
    data: np.ndarray, bounds: np.ndarray, word_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split each text into maximal runs of `word_mask` bytes. Return the words and the text bounds as word offsets."""
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
    is_continuation[bounds] = False
    starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
    stops = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1
    return build_binary_array(
        data[word_mask], sizes_to_bounds(stops - starts)
    ), np.searchsorted(starts, bounds)


def build_struct_lists(
    row_indexes: np.ndarray, num_rows: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build one list of structs per row from flat field arrays, which must be sorted by `row_indexes`."""
    offsets = np.searchsorted(row_indexes, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def flatten_struct_lists(lists: pa.Array, *field_names: str) -> tuple[np.ndarray, ...]:
    """Invert `build_struct_lists`: return each struct's row index, then the named fields. Null lists count as empty."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    structs = lists.flatten()
    return np.repeat(np.arange(len(sizes)), sizes), *(
        structs.field(name).to_numpy() for name in field_names
    )
