"""A positional inverted index of a corpus, for exact phrase and proximity search.

The index is partitioned by document. A *segment* covers a few megabytes of text and stores a sorted
posting list for each of its terms. Postings are therefore never shuffled during indexing or search,
and even the posting list of a very common word is bounded by the segment size. The persisted index can
be reused across searches.

Terms are runs of digits, ASCII letters and non-ASCII characters, with ASCII letters lowercased.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from bellsift.llm.arrays import (
    CHUNK_BYTES,
    slice_by_size,
    sizes_to_bounds,
    split_batches,
    merge_ranges,
    find_item_indexes,
    split_words,
    expand_ranges,
    text_bytes,
)
from bellsift.llm.corpus import TEXT_KEY, temporary_table, select_texts, with_version
from bellsift.operators.frames import union_by_name
from bellsift.runtime.workspace import materialize

SEGMENT_BYTES = 4 << 20
PASS_BYTES = 32 << 20
_CANDIDATES_AT_ONCE = 1 << 19
_POSITION = (1 << 32) - 1

_SEGMENTS = (
    "doc_ids array<bigint>, versions array<int>, doc_sizes array<bigint>, "
    "terms array<binary>, counts array<int>, positions binary"
)
_BLOCKS = (
    "item_ids array<string>, terms array<binary>, codes binary, bounds array<bigint>, "
    "lengths array<int>, starts array<binary>, size bigint"
)
_MATCHES = "doc_id bigint, version int, item_id string, start bigint, end bigint"
# Rows are several megabytes each, so the Parquet writer must check its buffer size after every row.
_LARGE_ROWS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}

_FOLDED = np.array(
    [
        byte if byte > 127 or chr(byte).isalnum() else 0
        for byte in bytes(range(256)).lower()
    ],
    np.uint8,
)


class PhraseIndex:
    """A positional inverted index stored as Parquet at the given path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.segments = spark.read.schema(_SEGMENTS).parquet(path)

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "PhraseIndex":
        """Index all documents and write the result to `path`, which must not exist. Null text is treated as empty."""
        segments = with_version(select_texts(docs)).mapInArrow(
            partial(_build_inverted_index, segment_bytes), _SEGMENTS
        )
        segments.write.options(**_LARGE_ROWS).parquet(path)
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return the `doc_id`, `version` and `n_words` of every indexed row."""
        rows = arrays_zip("doc_ids", "versions", "doc_sizes")
        return self.segments.select(inline(rows)).toDF(*TEXT_KEY, "n_words")

    def search(
        self, items: DataFrame, window: int, slop: int = 0, pass_bytes: int = PASS_BYTES
    ) -> DataFrame:
        """Find occurrences of any `window` consecutive words of an item's `text`; a shorter item is one phrase.

        Returns `doc_id`, `version`, `item_id` as a string, and the `start` and exclusive `end` word offsets
        of each maximal matched span. `slop` is the total number of extra words allowed between a phrase's
        words, which must still appear in order. Items without words match nothing.

        The items' phrases are prepared on the executors and sent to the segments in batches of up to
        `pass_bytes`. The index is scanned once per batch.
        """
        if window < 1 or slop < 0:
            raise ValueError("window must be positive, and slop not negative")
        with temporary_table(
            build_phrase_blocks(items, window, pass_bytes), **_LARGE_ROWS
        ) as blocks_df:
            match_dfs = [
                materialize(
                    self.segments.mapInArrow(
                        partial(_search_segments, block_batch, slop), _MATCHES
                    )
                )
                for block_batch in iter_block_batches(blocks_df, pass_bytes)
            ]
        return (
            union_by_name(match_dfs)
            if match_dfs
            else items.sparkSession.createDataFrame([], _MATCHES)
        )


def build_phrase_blocks(items: DataFrame, window: int, limit: int) -> DataFrame:
    """Encode the phrases of the distinct non-empty items as one row per block, with its `number` and `size`.

    A block exceeds `limit` bytes only if it holds a single oversized item. Block numbers are stable only
    after the rows are persisted.
    """
    texts_df = items.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).where("text != ''")
    total_bytes = texts_df.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    # Every segment does a term lookup per block, so a few full blocks are cheaper than many small ones.
    coalesced_df = texts_df.distinct().coalesce(total_bytes // CHUNK_BYTES + 1)
    blocks_df = coalesced_df.mapInArrow(
        partial(_build_block_batches, window, limit), _BLOCKS
    )
    return blocks_df.withColumn("number", monotonically_increasing_id())


def iter_block_batches(blocks_df: DataFrame, limit: int) -> Iterator[pa.Table]:
    """Yield persisted phrase blocks in batches of up to `limit` bytes. An oversized block gets its own batch."""
    block_sizes = blocks_df.select("number", "size").toArrow().sort_by("number")
    for batch_slice in slice_by_size(block_sizes["size"].to_numpy(), limit):
        block_numbers = block_sizes["number"][batch_slice]
        in_batch = col("number").between(
            block_numbers[0].as_py(), block_numbers[-1].as_py()
        )
        yield blocks_df.where(in_batch).drop("number", "size").toArrow()


def _coded_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize and dictionary-encode texts. Return the vocabulary, each word's term ID and the text boundaries."""
    data, bounds = text_bytes(texts)
    normalized = _FOLDED[data]
    words, bounds = split_words(normalized, bounds, normalized != 0)
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), bounds


def _build_inverted_index(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, segment_bytes):
        terms, codes, bounds = _coded_words(chunk["text"])
        postings = np.sort((codes.astype(np.int64) << 32) | np.arange(len(codes)))
        list_columns = {
            "doc_ids": chunk["doc_id"],
            "versions": chunk["version"],
            "doc_sizes": np.diff(bounds),
            "terms": terms,
            "counts": np.bincount(codes).astype(np.int32),
        }
        row = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in list_columns.items()
        }
        yield pa.record_batch({**row, "positions": [postings.astype("<u4").tobytes()]})


class _PhraseBlock(NamedTuple):
    """Items encoded by `_coded_words`, with the start offsets of each item's distinct phrases by phrase length."""

    item_ids: pa.Array
    terms: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts_by_length: dict[int, np.ndarray]


def _load_phrase_block(load: pa.Table, row: int) -> _PhraseBlock:
    """Deserialize one phrase block from a batch of blocks."""
    item_ids, terms, bounds, lengths, starts = (
        load[name][row].values
        for name in ("item_ids", "terms", "bounds", "lengths", "starts")
    )
    codes, *starts = (
        np.frombuffer(packed.as_buffer(), "<i4")
        for packed in (load["codes"][row], *starts)
    )
    return _PhraseBlock(
        item_ids,
        terms,
        codes,
        bounds.to_numpy(),
        dict(zip(lengths.to_pylist(), starts)),
    )


def _serialize_phrase_block(items: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Encode the items as a `_PhraseBlock` serialized to a single row."""
    terms, codes, bounds = _coded_words(items["text"])
    word_counts = np.diff(bounds)
    lengths = np.minimum(word_counts, window)
    starts_by_length = {}
    for length in np.unique(lengths[lengths > 0]).tolist():
        item_idx, starts = expand_ranges(
            bounds[:-1], (word_counts - length + 1) * (lengths == length)
        )
        phrases = np.column_stack(
            [item_idx.astype(np.int32), sliding_window_view(codes, length)[starts]]
        )
        starts_by_length[length] = (
            starts[np.unique(phrases, axis=0, return_index=True)[1]]
            .astype("<i4")
            .tobytes()
        )

    def to_list_array(values: pa.Array | np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    row = {
        "item_ids": to_list_array(items["item_id"]),
        "terms": to_list_array(terms),
        "codes": [codes.astype("<i4").tobytes()],
        "bounds": to_list_array(bounds),
        "lengths": to_list_array(pa.array(list(starts_by_length), pa.int32())),
        "starts": to_list_array(pa.array(list(starts_by_length.values()), pa.binary())),
    }
    return pa.record_batch(row)


def _build_block_batches(
    window: int, limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for items in split_batches(batches, min(limit, CHUNK_BYTES)):
        block = _serialize_phrase_block(items, window)
        if block.nbytes > limit and (mid := len(items) // 2):
            yield from _build_block_batches(window, limit, [items[:mid], items[mid:]])
        else:
            yield block.append_column("size", pa.array([block.nbytes]))


class _IndexSegment:
    """An index segment loaded for searching. Positions are relative to the segment, not to each document."""

    def __init__(self, batch: pa.RecordBatch, row: int) -> None:
        self.doc_ids = batch["doc_ids"][row].values
        self.versions = batch["versions"][row].values
        self.terms = batch["terms"][row].values
        self.bounds = sizes_to_bounds(batch["doc_sizes"][row].values.to_numpy())
        self._counts = batch["counts"][row].values.to_numpy()
        self._firsts = sizes_to_bounds(self._counts)
        positions = np.frombuffer(batch["positions"][row].as_buffer(), "<u4")
        postings = (
            np.repeat(np.arange(len(self._counts)) << 32, self._counts) | positions
        )
        self._postings = np.append(postings, np.iinfo(np.int64).max)

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a position past the segment if none."""
        term_keys = terms.astype(np.int64) << 32
        return np.minimum(
            self._postings[np.searchsorted(self._postings, term_keys + positions)]
            - term_keys,
            _POSITION,
        )

    def occurrences(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield all matches for a matrix of phrases as (phrase, document, start, stop), in bounded batches."""
        rarest_first = np.argsort(self._counts[phrases], axis=1)
        rarest_terms = phrases[np.arange(len(phrases)), rarest_first[:, 0]]
        for chunk in slice_by_size(self._counts[rarest_terms], _CANDIDATES_AT_ONCE):
            local_idx, posting_idx = expand_ranges(
                self._firsts[rarest_terms[chunk]], self._counts[rarest_terms[chunk]]
            )
            phrase_idx = local_idx + chunk.start
            start = (self._postings[posting_idx] & _POSITION) - rarest_first[
                phrase_idx, 0
            ]
            for shift in range(slop + 1):
                in_bounds = start >= shift
                yield self._intersect(
                    phrases,
                    rarest_first,
                    phrase_idx[in_bounds],
                    start[in_bounds] - shift,
                    slop,
                )

    def _intersect(
        self,
        phrases: np.ndarray,
        rarest_first: np.ndarray,
        phrase_idx: np.ndarray,
        start: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, ...]:
        """Filter candidate starts by the other terms' posting lists, rarest first, then verify the term order."""
        for offsets in rarest_first.T[1:]:
            offset = offsets[phrase_idx]
            has_term = (
                self._next(phrases[phrase_idx, offset], start + offset)
                <= start + offset + slop
            )
            phrase_idx = phrase_idx[has_term]
            start = start[has_term]
        start = self._next(phrases[phrase_idx, 0], start)
        stop = start + 1
        for terms in phrases.T[1:]:
            stop = self._next(terms[phrase_idx], stop) + 1
        doc_idx = np.minimum(
            find_item_indexes(self.bounds, start), len(self.doc_ids) - 1
        )
        is_match = (stop - start <= phrases.shape[1] + slop) & (
            stop <= self.bounds[doc_idx + 1]
        )
        return phrase_idx[is_match], doc_idx[is_match], start[is_match], stop[is_match]

    def matches(self, block: _PhraseBlock, slop: int) -> pa.RecordBatch:
        """Return the merged match spans for each (document, item) pair."""
        term_ids = (
            pc.index_in(block.terms, self.terms).fill_null(-1).to_numpy()[block.codes]
        )
        unknown_cumsum = sizes_to_bounds(term_ids < 0)
        spans = np.zeros((3, 0), np.int64)
        for length, starts in block.starts_by_length.items():
            candidates = starts[
                unknown_cumsum[starts] == unknown_cumsum[starts + length]
            ]
            for phrase, doc, start, stop in self.occurrences(
                sliding_window_view(term_ids, length)[candidates], slop
            ):
                pair_keys = doc * len(block.item_ids) + find_item_indexes(
                    block.bounds, candidates[phrase]
                )
                pair_keys, start, stop = np.hstack([spans, [pair_keys, start, stop]])
                unique_keys, key_idx = np.unique(pair_keys, return_inverse=True)
                key_idx, start, stop = merge_ranges(key_idx, start, stop)
                spans = np.stack([unique_keys[key_idx], start, stop])
        doc, item = np.divmod(spans[0], max(len(block.item_ids), 1))
        columns = {
            "doc_id": self.doc_ids.take(doc),
            "version": self.versions.take(doc),
            "item_id": block.item_ids.take(item),
            "start": spans[1] - self.bounds[doc],
            "end": spans[2] - self.bounds[doc],
        }
        return pa.record_batch(columns)


def _search_segments(
    load: pa.Table, slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = [_load_phrase_block(load, row) for row in range(len(load))]
    for batch in batches:
        for row in range(len(batch)):
            segment = _IndexSegment(batch, row)
            for block in blocks:
                yield segment.matches(block, slop)
