from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from bellsift.llm import phrase_index
from bellsift.llm.arrays import CHUNK_BYTES
from bellsift.llm.corpus import temporary_table
from bellsift.llm.decontamination import drop_contaminated, find_contamination
from bellsift.llm.phrase_index import PhraseIndex
from bellsift.llm.queries import benchmark_overlap
from tests.llm import made_up
from tests.llm.brute_force import (
    compute_contamination,
    digest,
    find_proximity_matches,
    collect_row_counts,
    runs,
    extract_terms,
    sliding_windows,
)

ITEM_SCHEMA = "item_id bigint, text string"
REPORT_COLUMNS = ("doc_id", "n_words", "n_hit", "items")


def test_edge_case_documents_and_items_match_brute_force(spark, documents):
    item_words = made_up.words(50, 30)
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[15:])),
        (2, "One"),
        (2, "One"),
        (3, "ha " * 12),
        (None, "É é"),
    ]
    items += [(4, None), (5, "?!"), (6, "zzz unseen"), (7, made_up.make_text(2, 25))]
    rows = made_up.make_repetitive_corpus() + [
        (1, ",_".join(item_words[3:13]).upper()),
        (2, " ".join(item_words[:9])),
    ]
    rows += [
        (3, " ".join(item_words[9:18])),
        (4, " ".join(item_words * 2)),
        (4, " ".join(item_words * 2)),
        (None, "just one"),
    ]
    report = find_contamination(
        documents(rows), spark.createDataFrame(items, ITEM_SCHEMA)
    )
    assert collect_row_counts(report, *REPORT_COLUMNS) == Counter(
        compute_contamination(rows, items, 10)
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_matches_in_small_segments_and_blocks(
    spark, documents, output_dir, slop
):
    rows = [(seed, made_up.make_text(seed, seed, vocabulary=5)) for seed in range(60)]
    items = [
        (seed, made_up.make_text(100 + seed, 1 + seed, vocabulary=6))
        for seed in range(8)
    ]
    expected = Counter()
    for doc_id, text in rows:
        for item_id, item_text in items:
            phrases = sliding_windows(
                extract_terms(item_text), min(4, len(extract_terms(item_text)))
            )
            matched_positions = set().union(
                *(
                    find_proximity_matches(extract_terms(text), phrase, slop)
                    for phrase in phrases
                )
            )
            expected.update(
                (doc_id, str(item_id), *span) for span in runs(matched_positions)
            )
    PhraseIndex.build(documents(rows), output_dir, segment_bytes=600)
    matches = PhraseIndex(spark, output_dir).search(
        spark.createDataFrame(items, ITEM_SCHEMA), 4, slop, pass_bytes=20
    )
    assert collect_row_counts(matches, "doc_id", "item_id", "start", "end") == expected


def test_batch_exceeds_size_limit_only_for_single_oversized_item(spark):
    items = [(item_id, "é" * (1 + item_id % 40)) for item_id in range(60)] + [
        (None, "long " * 500)
    ]
    items_df = spark.createDataFrame([*items, *items, (1, None), (2, "")], ITEM_SCHEMA)
    with temporary_table(
        phrase_index.build_phrase_blocks(items_df, 10, 1000)
    ) as blocks_table:
        batches = list(phrase_index.iter_block_batches(blocks_table, 1000))
    loaded_items = Counter()
    for batch in batches:
        blocks = [
            phrase_index._load_phrase_block(batch, row_index)
            for row_index in range(len(batch))
        ]
        assert sum(len(block.item_ids) for block in blocks) == 1 or batch.nbytes <= 1000
        for block in blocks:
            words = block.terms.take(block.codes).to_pylist()
            texts = [
                b" ".join(words[start:stop]).decode()
                for start, stop in pairwise(block.bounds)
            ]
            loaded_items.update(zip(block.item_ids.to_pylist(), texts))
    assert loaded_items == Counter(
        (None if item_id is None else str(item_id), text.strip())
        for item_id, text in items
    )


def test_items_are_tokenized_only_on_executors(spark, documents, monkeypatch):
    original_coded_words = phrase_index._coded_words

    def tokenize_on_executor(texts):
        if TaskContext.get() is None:
            raise RuntimeError("texts were split outside a task")
        return original_coded_words(texts)

    monkeypatch.setattr(phrase_index, "_coded_words", tokenize_on_executor)
    items = spark.createDataFrame([(7, "two plus two")], ITEM_SCHEMA)
    report = find_contamination(documents([(1, "What is two plus two?")]), items)
    assert collect_row_counts(report, *REPORT_COLUMNS) == {(1, 5, 3, ("7",)): 1}


def test_multi_block_batch_matches_items_from_every_block(spark, documents):
    items = [
        (item_id, f"item {item_id} {'x' * 5000}")
        for item_id in range(2 * CHUNK_BYTES // 5000)
    ]
    rows = [(item_id, f"quoting {text}") for item_id, text in items[::20]]
    report = find_contamination(
        documents(rows), spark.createDataFrame(items, ITEM_SCHEMA)
    )
    assert collect_row_counts(report, *REPORT_COLUMNS) == Counter(
        (doc_id, 4, 3, (str(doc_id),)) for doc_id, _ in rows
    )


def test_drops_contaminated_documents_and_preserves_columns(spark, documents):
    clean_rows = [(1, "same id"), (2, "two and two"), (3, None), (None, "no id")]
    docs = documents(
        [(1, "What is two plus two?"), (None, "two plus two"), *clean_rows]
    )
    clean_df = drop_contaminated(
        docs, spark.createDataFrame([(1, "two plus two")], ITEM_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    assert collect_row_counts(
        clean_df, "doc_id", "text", "n_hit", "version"
    ) == Counter((*row, "n_hit", "version") for row in clean_rows)


def test_empty_tables_and_segments_without_words(spark, documents):
    items = spark.createDataFrame([(1, "word")], ITEM_SCHEMA)
    assert find_contamination(documents([]), items).collect() == []
    assert collect_row_counts(
        find_contamination(documents([(1, None)]), items), *REPORT_COLUMNS
    ) == {(1, 0, 0, ()): 1}
    assert collect_row_counts(
        find_contamination(documents([(1, "word")]), items.limit(0)), *REPORT_COLUMNS
    ) == {(1, 1, 0, ()): 1}
    punctuation_items = spark.createDataFrame([(1, "?!")], ITEM_SCHEMA)
    assert collect_row_counts(
        find_contamination(documents([(1, "word")]), punctuation_items), *REPORT_COLUMNS
    ) == {(1, 1, 0, ()): 1}


def test_query_matches_brute_force(spark, sample_dir, sample):
    items = [
        tuple(item.values())
        for item in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ]
    expected = Counter(
        (doc_id, n_words, n_hit, len(item_ids), digest(",".join(item_ids)), n_hit > 0)
        for doc_id, n_words, n_hit, item_ids in compute_contamination(sample, items, 10)
    )
    assert collect_row_counts(benchmark_overlap(spark, sample_dir)) == expected
    assert any(row[-1] for row in expected)
