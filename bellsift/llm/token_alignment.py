"""Align two tokenizations of a corpus to transfer embeddings or teacher scores between them.

A text is split into *groups* at the byte offsets where tokenizers A and B share a token boundary. The two
tokens ending at such a boundary form a *link*. The first pass counts links per id pair in dense vectors,
indexed by a minimal perfect hash of the distinct pairs and summed by tree reduction. The second pass realigns
the documents and looks up their link counts. Texts and tokens are never shuffled, and links are not stored.

Both passes read the output of `tokenize`. Tokenization costs more than both passes combined, so that output
is worth persisting. If storage matters more than runtime, skip persisting and each pass will retokenize.

Linked tokens end at the same offset, so one is a suffix of the other. The number of distinct pairs is thus
bounded by the suffixes in the two vocabularies (a few hundred thousand), regardless of corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from bellsift.llm.arrays import (
    build_binary_array,
    sizes_to_bounds,
    split_batches,
    slice_texts_by_bytes,
    text_bytes,
)
from bellsift.llm.corpus import temporary_table, select_texts
from bellsift.llm.perfect_hash import PerfectHash
from bellsift.llm.tokenization import CachingEncoder, Tokenizer, get_prefixed_bytes
from bellsift.llm.trees import tree_reduce

_ID_BITS = 32
_B_ID_MASK = (1 << _ID_BITS) - 1
# Separator after an id in formatted groups: within a side, after side A, after side B, at the end of a text.
_SEPARATORS = (",", "|", ";", "")
_ID_COLUMNS = ("a_ids", "b_ids")
_METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


class _TokenizedBatch(NamedTuple):
    """One tokenizer's output for a batch: token `ids`, per-text `bounds`, and a mask of tokens that end a group."""

    ids: np.ndarray
    bounds: np.ndarray
    closes: np.ndarray


class TokenizerPair:
    """Tokenizers A and B and their vocabularies as bytes. Both must use the same text prefix."""

    def __init__(self, a: Tokenizer, b: Tokenizer) -> None:
        if a.prefix != b.prefix:
            raise ValueError("only one of the tokenizers puts a blank before a text")
        self.tokenizers = (a, b)
        self.vocabularies = tuple(
            pa.array(tokenizer.token_bytes(), pa.binary()) for tokenizer in (a, b)
        )
        self.id_type = np.min_scalar_type(
            max(map(len, self.vocabularies)) - 1
        ).newbyteorder("<")

    def encoded(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode a partition's documents, replacing each text with its token ids from both tokenizers."""
        encoders = None
        for chunk in split_batches(batches):
            encoders = encoders or [
                CachingEncoder(tokenizer) for tokenizer in self.tokenizers
            ]
            encodings = [encoder.encode(chunk["text"]) for encoder in encoders]
            is_lossless = self._spell_their_texts(encodings, chunk["text"])
            columns = {"doc_id": chunk["doc_id"]}
            for name, (ids, bounds) in zip(_ID_COLUMNS, encodings):
                counts = np.diff(bounds)
                valid_ids = ids.astype(self.id_type)[np.repeat(is_lossless, counts)]
                columns[name] = build_binary_array(
                    valid_ids.view(np.uint8),
                    sizes_to_bounds(counts * is_lossless) * valid_ids.itemsize,
                )
            yield pa.record_batch(columns)

    def _spell_their_texts(
        self, encodings: list[tuple[np.ndarray, np.ndarray]], texts: pa.Array
    ) -> np.ndarray:
        expected = build_binary_array(
            *get_prefixed_bytes(texts, self.tokenizers[0].prefix)
        )
        is_lossless = np.ones(len(texts), bool)
        for vocabulary, (ids, bounds) in zip(self.vocabularies, encodings):
            decoded, offsets = text_bytes(vocabulary.take(ids))
            is_lossless &= np.asarray(
                pc.equal(build_binary_array(decoded, offsets[bounds]), expected)
            )
        return is_lossless

    def aligned(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, _TokenizedBatch, _TokenizedBatch]]:
        """Yield a partition's `encoded` documents in chunks, each with its aligned A and B tokenizations."""
        for batch in batches:
            for row_slice in slice_texts_by_bytes(batch[_ID_COLUMNS[0]]):
                yield batch[row_slice], *self._sides(batch[row_slice])

    def _sides(self, chunk: pa.RecordBatch) -> list[_TokenizedBatch]:
        encodings, end_offsets = [], []
        for name, vocabulary in zip(_ID_COLUMNS, self.vocabularies):
            packed, bounds = text_bytes(chunk[name])
            ids = packed.view(self.id_type).astype(np.int32)
            encodings.append((ids, bounds // self.id_type.itemsize))
            end_offsets.append(
                pc.binary_length(vocabulary).take(ids).to_numpy().cumsum(dtype=np.int64)
            )
        boundary_counts = np.zeros(end_offsets[0].max(initial=0) + 1, np.uint8)
        for offsets in end_offsets:
            boundary_counts[offsets] += 1
        return [
            _TokenizedBatch(*encoding, boundary_counts[offsets] == 2)
            for encoding, offsets in zip(encodings, end_offsets)
        ]


def tokenize(docs_df: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return each row's `doc_id` and the `a_ids` and `b_ids` of its full text, packed as the pair's `id_type`.

    Texts that are null, empty, or fail to round-trip through either tokenizer get no token ids. Duplicate rows
    and rows with a null `doc_id` are processed normally. Empty input returns no rows. Other columns are ignored.
    """
    schema = f"doc_id bigint, {', '.join(f'{name} binary' for name in _ID_COLUMNS)}"
    return select_texts(docs_df).mapInArrow(tokenizers.encoded, schema)


def _encode_link_keys(a: _TokenizedBatch, b: _TokenizedBatch) -> np.ndarray:
    """Pack each link's id pair into a single int64 key."""
    return a.ids.compress(a.closes).astype(np.int64) << _ID_BITS | b.ids.compress(
        b.closes
    )


@dataclass(frozen=True)
class LinkCounts:
    """Corpus-wide link counts per id pair. `counts` is indexed by the hash slots of `pairs`."""

    tokenizers: TokenizerPair
    pairs: PerfectHash
    counts: np.ndarray

    def is_best(self) -> np.ndarray:
        """Return a mask of the slots with the highest count for their B id, including ties."""
        b_ids = self.pairs.keys & _B_ID_MASK
        max_counts = np.zeros(len(self.tokenizers.vocabularies[1]), np.int64)
        np.maximum.at(max_counts, b_ids, self.counts)
        return self.counts == max_counts[b_ids]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary mapping: each linked `a_id` and `b_id` with its `count` and `is_best` flag."""
        keys = self.pairs.keys
        columns = {
            "a_id": keys >> _ID_BITS,
            "b_id": keys & _B_ID_MASK,
            "count": self.counts,
            "is_best": self.is_best(),
        }
        return spark.createDataFrame(pa.table(columns))


def count_links(tokens_df: DataFrame, tokenizers: TokenizerPair) -> LinkCounts:
    """Count links in this pair's `tokenize` output, including duplicate rows. Empty input returns no pairs."""
    partial_counts_df = tokens_df.select(*_ID_COLUMNS).mapInArrow(
        partial(_count_partition_links, tokenizers), "pair bigint, count bigint"
    )
    with temporary_table(partial_counts_df) as materialized_df:
        pairs = PerfectHash.of(
            materialized_df.select("pair").distinct().toArrow()["pair"].to_numpy()
        )
        counts = tree_reduce(materialized_df, partial(_dense_counts, pairs), np.add)
    return LinkCounts(
        tokenizers, pairs, np.zeros(0, np.int64) if counts is None else counts
    )


def _count_partition_links(
    tokenizers: TokenizerPair, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count links per id pair within one partition."""
    pairs = counts = np.zeros(0, np.int64)
    for _, a, b in tokenizers.aligned(batches):
        chunk_pairs, chunk_counts = np.unique(
            _encode_link_keys(a, b), return_counts=True
        )
        pairs, inverse = np.unique(np.append(pairs, chunk_pairs), return_inverse=True)
        counts = np.bincount(inverse, np.append(counts, chunk_counts)).astype(np.int64)
    yield pa.record_batch({"pair": pairs, "count": counts})


def _dense_counts(pairs: PerfectHash, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    counts = np.zeros(len(pairs.keys), np.int64)
    for batch in batches:
        np.add.at(
            counts, pairs.slots(batch["pair"].to_numpy()), batch["count"].to_numpy()
        )
    return counts


def align_documents(tokens_df: DataFrame, counts: LinkCounts) -> DataFrame:
    """Align each row from `tokenize` and report how frequent its links are in the counted corpus.

    Returns `doc_id`; the counts `n_a`, `n_b`, `n_groups` and `n_links`; `n_best`, the number of links with the
    highest count for their B id, including ties; `count_sum`, the sum of its link counts; and `groups`, the ids
    formatted as `a1,a2|b1;a3|b2,b3`. A link missing from `counts` fails the job with a `KeyError`.

    Each input row produces one output row, including duplicates and rows with a null `doc_id`. Long texts are
    not truncated. Texts that are null, empty, or fail to round-trip through either tokenizer have no tokens,
    so they get zero metrics and empty groups. Empty input returns no rows. Other columns are ignored.
    """
    schema = f"doc_id bigint, {', '.join(f'{name} bigint' for name in _METRIC_COLUMNS)}, groups binary"
    aligned_df = tokens_df.select("doc_id", *_ID_COLUMNS).mapInArrow(
        partial(_compute_alignment_stats, counts), schema
    )
    return aligned_df.withColumn("groups", aligned_df["groups"].cast("string"))


def _compute_alignment_stats(
    counts: LinkCounts, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    is_best = counts.is_best()
    vocab_size = max(map(len, counts.tokenizers.vocabularies))
    id_strings = pa.array(np.arange(vocab_size).repeat(len(_SEPARATORS))).cast(
        pa.string()
    )
    separators = pa.array(_SEPARATORS).take(
        np.arange(len(id_strings)) % len(_SEPARATORS)
    )
    formatted_ids = pc.binary_join_element_wise(id_strings, separators, "")
    for chunk, a, b in counts.tokenizers.aligned(batches):
        slots = counts.pairs.slots(_encode_link_keys(a, b))
        link_bounds = np.searchsorted(np.flatnonzero(a.closes), a.bounds)
        prefix_sums = (
            sizes_to_bounds(slot_values[slots])[link_bounds]
            for slot_values in (is_best, counts.counts)
        )
        metrics = dict(
            zip(
                _METRIC_COLUMNS,
                map(
                    np.diff,
                    (a.bounds, b.bounds, link_bounds, link_bounds, *prefix_sums),
                ),
            )
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                **metrics,
                "groups": _format_alignments(a, b, formatted_ids),
            }
        )


def _format_alignments(
    a: _TokenizedBatch, b: _TokenizedBatch, formatted_ids: pa.Array
) -> pa.Array:
    """Format each text's groups. `formatted_ids` is a lookup table of every id and separator combination."""
    sizes = np.column_stack(
        [np.diff(np.flatnonzero(side.closes), prepend=-1) for side in (a, b)]
    ).ravel()
    is_side_a = np.repeat(np.arange(len(sizes)) & 1 == 0, sizes)
    lookup_indices = np.empty(len(is_side_a), np.int32)
    bounds = a.bounds + b.bounds
    lookup_indices[np.flatnonzero(is_side_a)] = a.ids * len(_SEPARATORS) + a.closes
    lookup_indices[np.flatnonzero(~is_side_a)] = b.ids * len(
        _SEPARATORS
    ) + b.closes * np.int32(2)
    lookup_indices[np.unique(bounds)[1:] - 1] += 1
    data, offsets = text_bytes(formatted_ids.take(lookup_indices))
    return build_binary_array(data, offsets[bounds])
