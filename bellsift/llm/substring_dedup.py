"""Remove long passages that already appear in an earlier document, using recompression.

1. Recompress each text and anchor each word window on a high-level interior symbol. Identical
   windows get the same symbol, so a symbol that occurs only once rules out all of its windows.
2. Verify stretches that share a symbol as whole units. This resolves any number of exact duplicates.
3. Where a symbol occurs in different contexts, verify the earliest stretch of each variant window by
   window to find the exact boundaries of the duplicate spans.

The texts are shuffled once. Everything else is pre-aggregated before its shuffle and joined to one
row per key, so no step generates all pairs within a group.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bellsift.llm.arrays import (
    sizes_to_bounds,
    split_batches,
    hash_ranges,
    split_words,
    build_struct_lists,
    text_bytes,
)
from bellsift.llm.corpus import SPANS_TYPE, select_texts
from bellsift.llm.recompression import interior_symbols
from bellsift.llm.stretches import (
    TokenWindows,
    find_repeated_windows,
    find_candidate_stretches,
    with_stretches,
)
from bellsift.operators.frames import union_by_name

_RESULT_SCHEMA = (
    f"doc_id bigint, text string, n_words bigint, n_removed bigint, spans {SPANS_TYPE}"
)


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of `window` words that also appears in a document with a smaller ID.

    Returns `doc_id`, the remaining words joined by single spaces as `text`, `n_words`, `n_removed` and the
    removed `spans` as zero-based, end-exclusive word offsets. Words are split on ASCII whitespace and compared
    exactly. Windows are matched against the original input, and repeats within a single document are kept.

    Returns one row per input row. Null text is treated as empty. Nothing is removed from texts shorter than
    the window or from rows with a null ID. Rows that share an ID are not deduplicated against each other,
    and each has only its own duplicate spans removed. Other columns are ignored.
    Long texts are never truncated, and empty input produces empty output.
    """
    texts = select_texts(docs)
    windows = TokenWindows(window, _hash_words, interior_symbols)
    candidates = find_candidate_stretches(texts, windows)
    is_duplicate = col("doc_id") > col("original.doc_id")
    partial_matches = find_repeated_windows(
        texts, candidates.where(~is_duplicate & (col("variants") > 1)), windows
    )
    duplicates = union_by_name(
        [candidates.where(is_duplicate), partial_matches.where("doc_id > first_doc_id")]
    )
    return with_stretches(texts, duplicates, "left").mapInArrow(
        partial(_remove_covered_words, windows), _RESULT_SCHEMA
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, bounds = text_bytes(texts)
    return split_words(
        data, bounds, (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, bounds = _words(texts)
    encoded = words.dictionary_encode()
    vocab_bytes, vocab_bounds = text_bytes(encoded.dictionary)
    return (
        hash_ranges(vocab_bytes, vocab_bounds[:-1], vocab_bounds[1:])[
            encoded.indices.to_numpy()
        ],
        bounds,
    )


def _remove_covered_words(
    windows: TokenWindows, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        words, bounds = _words(chunk["text"])
        text_idx, start, stop, keep_mask = windows.covered(chunk["stretches"], bounds)
        removed_counts = np.bincount(text_idx, stop - start, len(chunk)).astype(
            np.int64
        )
        kept_words = pa.ListArray.from_arrays(
            (bounds - sizes_to_bounds(removed_counts)).astype(np.int32),
            words.filter(keep_mask),
        )
        columns = {
            "doc_id": chunk["doc_id"],
            "text": pc.binary_join(kept_words, b" ").view(pa.string()),
            "n_words": np.diff(bounds),
            "n_removed": removed_counts,
            "spans": build_struct_lists(text_idx, len(chunk), start=start, end=stop),
        }
        yield pa.record_batch(columns)
