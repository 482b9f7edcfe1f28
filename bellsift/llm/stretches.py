"""Group identical token windows across a corpus without shuffling one row per window.

A window is a fixed number of consecutive tokens (words or bytes) in one document. Its *anchor* depends
only on its content, so identical windows have the same anchor. Adjacent windows usually share an
anchor and are shuffled together as one *stretch*: `count` windows starting at token `first`. The
*context* of a stretch is a hash of all its tokens.

Stretches are considered equal if both the anchor and the 64-bit context match, so hash collisions
only matter among the few stretches that share an anchor.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, bool_or, collect_set, struct

from bellsift.llm.arrays import (
    slice_by_size,
    split_batches,
    differs_from_previous,
    hash_ranges,
    flatten_struct_lists,
    merge_ranges,
    find_item_indexes,
    expand_ranges,
)
from bellsift.llm.corpus import (
    TEXT_KEY,
    join_on_text_key,
    temporary_table,
    with_version,
)
from bellsift.operators.joins import lookup_join, transform_by_ids
from bellsift.runtime.workspace import materialize

_STRETCH_SCHEMA = (
    "anchor bigint, context bigint, doc_id bigint, version int, first int, count int"
)
_CONTENT_KEY = ["anchor", "context"]
_WINDOWS_PER_BLOCK = 1 << 15


@dataclass(frozen=True)
class TokenWindows:
    """Executor-side operations on sliding windows of `size` tokens.

    `tokenize` converts a batch of texts into a flat token array and text bounds. `anchors_of(tokens, size)`
    returns the anchor of every window in a token array. `self_repeats` controls whether to check for
    duplicate windows within a single stretch.
    """

    size: int
    tokenize: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    anchors_of: Callable[[np.ndarray, int], np.ndarray]
    self_repeats: bool = False

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError("a window needs at least one token")

    def covered(
        self, stretches: pa.Array, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the stretches' merged token ranges as (text index, start, stop), plus a mask of uncovered tokens."""
        text_idx, first, count = flatten_struct_lists(stretches, "first", "count")
        stop = first + count + self.size - 1
        # Guard against out-of-bounds reads if two texts with the same ID ever share a version.
        in_bounds = stop <= np.diff(bounds)[text_idx]
        text_idx, start, stop = merge_ranges(
            text_idx[in_bounds], first[in_bounds], stop[in_bounds]
        )
        run_bounds = np.concatenate(
            [
                [0],
                (np.column_stack([start, stop]) + bounds[text_idx, None]).ravel(),
                bounds[-1:],
            ]
        )
        return (
            text_idx,
            start,
            stop,
            np.repeat(np.arange(len(run_bounds) - 1) % 2 == 0, np.diff(run_bounds)),
        )

    def _anchor_changes(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and anchors of windows whose anchor differs from the previous window's."""
        positions, new_anchors = [], []
        for block_start in range(0, len(tokens) - self.size + 1, _WINDOWS_PER_BLOCK):
            overlap = min(block_start, 1)
            anchors = self.anchors_of(
                tokens[
                    block_start
                    - overlap : block_start
                    + _WINDOWS_PER_BLOCK
                    + self.size
                    - 1
                ],
                self.size,
            )
            changes = np.flatnonzero(differs_from_previous(anchors))[overlap:]
            positions.append(changes + block_start - overlap)
            new_anchors.append(anchors[changes])
        return np.concatenate(positions), np.concatenate(new_anchors).view(np.int64)

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split texts into stretches, each short enough that its windows share at least an eighth of their tokens."""
        max_windows = self.size - self.size // 8
        for chunk in split_batches(batches):
            tokens, bounds = self.tokenize(chunk["text"])
            if len(tokens) < self.size:
                continue
            # Anchors are computed over the whole chunk; windows that cross a text boundary are dropped here.
            changes, anchors = self._anchor_changes(tokens)
            starts = np.union1d(changes, bounds[bounds < len(tokens)])
            text_idx = find_item_indexes(bounds, starts)
            stops = np.minimum(
                np.append(starts[1:], len(tokens)), bounds[text_idx + 1] - self.size + 1
            )
            run_idx, split_idx = expand_ranges(
                0, np.maximum(-((starts - stops) // max_windows), 0)
            )
            starts = starts[run_idx] + split_idx * max_windows
            counts = np.minimum(stops[run_idx] - starts, max_windows)
            rows = self._rows(
                chunk,
                tokens,
                bounds,
                anchors[find_item_indexes(changes, starts)],
                starts,
                counts,
            )
            yield rows.append_column("periodic", self._periodic(tokens, starts, counts))

    def _periodic(
        self, tokens: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> pa.Array:
        """Flag stretches in which the tokens shared by all windows recur, a necessary condition for duplicate windows."""
        if not self.self_repeats:
            return pa.repeat(False, len(starts))
        data = tokens.tobytes()
        last_starts = starts + counts - 1
        byte_offsets = (
            np.stack([last_starts, starts + self.size, last_starts + self.size])
            * tokens.itemsize
        ).tolist()
        return pa.array(
            [
                data.find(data[low:high], low + 1, end) > 0
                for low, high, end in zip(*byte_offsets)
            ],
            pa.bool_(),
        )

    def split(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Explode each text's stretches into single-window stretches."""
        for chunk in split_batches(batches):
            tokens, bounds = self.tokenize(chunk["text"])
            text_idx, anchors, first, count = flatten_struct_lists(
                chunk["stretches"], "anchor", "first", "count"
            )
            count = count * (first + count + self.size - 1 <= np.diff(bounds)[text_idx])
            for block in slice_by_size(count, _WINDOWS_PER_BLOCK):
                stretch_idx, starts = expand_ranges(
                    bounds[text_idx[block]] + first[block], count[block]
                )
                yield self._rows(
                    chunk,
                    tokens,
                    bounds,
                    anchors[block][stretch_idx],
                    starts,
                    np.ones_like(starts),
                )

    def _rows(
        self,
        chunk: pa.RecordBatch,
        tokens: np.ndarray,
        bounds: np.ndarray,
        anchors: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
    ) -> pa.RecordBatch:
        text_idx = find_item_indexes(bounds, starts)
        columns = {
            "anchor": anchors,
            "context": hash_ranges(
                tokens, starts, starts + counts + self.size - 1
            ).view(np.int64),
            **{name: chunk[name].take(text_idx) for name in TEXT_KEY},
            "first": (starts - bounds[text_idx]).astype(np.int32),
            "count": counts.astype(np.int32),
        }
        return pa.record_batch(columns)


def find_candidate_stretches(texts: DataFrame, windows: TokenWindows) -> DataFrame:
    """Return stretches that may contain duplicates: those with a non-unique anchor and those flagged `periodic`.

    Each row includes the occurrence count of its content (`copies`), the earliest occurrence (`original`, a struct
    of `doc_id`, `version` and `first`), and the number of distinct contents with the same anchor (`variants`).
    """
    all_stretches = with_version(texts.where("doc_id IS NOT NULL")).mapInArrow(
        windows.cut, f"{_STRETCH_SCHEMA}, periodic boolean"
    )
    with temporary_table(all_stretches) as stretches:
        may_repeat = ((F.count("*") > 1) | bool_or("periodic")).alias("may_repeat")
        candidate_anchors = (
            stretches.groupBy("anchor")
            .agg(may_repeat)
            .where("may_repeat")
            .select("anchor")
        )
        # Reading the anchors from a table gives them their own shuffle, so a skewed key can be split.
        with temporary_table(candidate_anchors) as anchors:
            candidates = materialize(stretches.join(anchors, "anchor", "left_semi"))
    original = F.min(struct(*TEXT_KEY, "first")).alias("original")
    with temporary_table(
        candidates.groupBy(*_CONTENT_KEY).agg(F.count("*").alias("copies"), original)
    ) as content_stats:
        variant_counts = content_stats.groupBy("anchor").agg(
            F.count("*").alias("variants")
        )
        return materialize(
            lookup_join(
                candidates,
                lookup_join(content_stats, variant_counts, ["anchor"]),
                _CONTENT_KEY,
            )
        )


def find_repeated_windows(
    texts: DataFrame, stretches: DataFrame, windows: TokenWindows
) -> DataFrame:
    """Return the individual windows that occur more than once in the stretches, each with its `first_doc_id`."""
    window_rows = with_stretches(texts, stretches, "inner", "anchor").mapInArrow(
        windows.split, _STRETCH_SCHEMA
    )
    content_stats = window_rows.groupBy(*_CONTENT_KEY).agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_doc_id")
    )
    return lookup_join(
        window_rows, content_stats.where("copies > 1").drop("copies"), _CONTENT_KEY
    )


def find_duplicate_window_hashes(
    texts: DataFrame, stretches: DataFrame, windows: TokenWindows
) -> DataFrame:
    """Return the stretches' windows that have duplicate hashes, each with its `copies` count and `original` location."""

    def explode_windows(matched_texts: DataFrame) -> DataFrame:
        return with_stretches(matched_texts, stretches, "inner", "anchor").mapInArrow(
            windows.split, _STRETCH_SCHEMA
        )

    window_rows = transform_by_ids(
        texts, stretches.select("doc_id").distinct(), explode_windows
    )
    original = F.min(struct(*TEXT_KEY, "first")).alias("original")
    content_stats = window_rows.groupBy(*_CONTENT_KEY).agg(
        F.count("*").alias("copies"), original
    )
    return materialize(
        lookup_join(window_rows, content_stats.where("copies > 1"), _CONTENT_KEY)
    )


def with_stretches(
    texts: DataFrame, stretches: DataFrame, how: str, *fields: str
) -> DataFrame:
    """Add each text's `version` and its `stretches`, an array at most a few times the length of the text.

    `is_repeated` is true if a stretch appears more than once in the input, as happens for duplicate rows.
    """
    distinct_stretches = collect_set(struct("first", "count", *fields))
    is_repeated = F.count("*") > array_size(distinct_stretches)
    stretches_by_text = stretches.groupBy(*TEXT_KEY).agg(
        distinct_stretches.alias("stretches"), is_repeated.alias("is_repeated")
    )
    return with_version(join_on_text_key(texts, stretches_by_text, how))
