from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bellsift.llm.arrays import splitmix64
from bellsift.llm.queries import passage_dedup
from bellsift.llm.recompression import interior_symbols
from bellsift.llm.substring_dedup import remove_repeated_passages
from tests.llm import made_up
from tests.llm.brute_force import digest, collect_row_counts, remove_duplicate_passages


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 4), st.integers(1, 6)), min_size=20, max_size=40),
    st.integers(1, 20),
)
def test_window_symbol_is_independent_of_context(word_runs, window):
    words = splitmix64(
        np.array([word for word, count in word_runs for _ in range(count)], np.uint64)
    )
    expected = [
        interior_symbols(words[start : start + window], window)[0]
        for start in range(len(words) - window + 1)
    ]
    assert interior_symbols(words, window).tolist() == expected


def test_symbols_are_shared_across_windows_and_rarely_collide():
    words = splitmix64(
        np.random.default_rng(0).integers(1, 30, 20_000).astype(np.uint64)
    )
    symbols = interior_symbols(words, 50)
    assert len(np.intersect1d(symbols[:9900], symbols[10_000:])) < 10
    assert len(np.unique(symbols)) < len(words) / 10


def test_varied_duplicate_patterns_match_brute_force(documents):
    rows = made_up.make_repetitive_corpus()
    rows += [rows[9], (None, rows[9][1]), (None, None)]
    assert collect_row_counts(remove_repeated_passages(documents(rows))) == Counter(
        remove_duplicate_passages(rows, 50)
    )


@pytest.mark.parametrize("window", [1, 9])
def test_removes_frequent_duplicates_in_small_vocabulary_corpus(
    documents, cluster_spark, window
):
    rows = [
        (seed, made_up.make_text(seed, 10 * seed, vocabulary=3)) for seed in range(30)
    ]
    deduped_df = remove_repeated_passages(documents(rows, cluster_spark), window)
    assert collect_row_counts(deduped_df) == Counter(
        remove_duplicate_passages(rows, window)
    )


def test_removes_duplicate_spans_per_row_when_ids_are_shared(documents):
    rows = [(1, "a b c d"), (2, "x a b c y"), (2, "p q r s t"), (2, "p q r b c d")]
    deduped_df = remove_repeated_passages(documents(rows), 3)
    assert collect_row_counts(deduped_df, "doc_id", "text") == Counter(
        [(1, "a b c d"), (2, "x y"), (2, "p q r s t"), (2, "p q r")]
    )


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_passages(documents([])).collect() == []


def test_query_matches_brute_force_and_shuffles_text_column_once(
    spark, sample_dir, sample
):
    expected = (
        (row[0], row[2], row[3], digest(row[1]))
        for row in remove_duplicate_passages(sample, 50)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = passage_dedup(session, sample_dir)
    assert Counter(map(tuple, result.collect())) == Counter(expected)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert any(
        "ReusedExchange" in line and "text#" in line for line in plan.splitlines()
    )
