from collections import Counter

import pytest

from bellsift.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from bellsift.llm.queries import line_dedup
from tests.llm import made_up
from tests.llm.brute_force import collect_row_counts, remove_duplicate_lines


@pytest.mark.parametrize(
    "min_lines, lone_lines", [(1, True), (3, True), (5, True), (3, False)]
)
def test_removes_all_duplicate_line_sequences(
    documents, cluster_spark, min_lines, lone_lines
):
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        "a\n\n b\r\nc\nd\ne",
        "top\na\nb\n \nc\nd\ne\n",
        "same\n" * 30,
    ]
    texts += [
        "\n".join(made_up.words(seed, 3 * seed, vocabulary=4)) for seed in range(25)
    ]
    texts.append("\n".join(made_up.words(0, 30_000, vocabulary=40)))
    rows = [(doc_id * 7 % 41, text) for doc_id, text in enumerate(texts)]
    rows += [
        (100 + seed, "\n\n".join(made_up.words(50 + seed, 3 * seed, vocabulary=5)))
        for seed in range(25)
    ]
    deduped_df = remove_repeated_lines(
        documents(rows, cluster_spark), min_lines, lone_lines
    )
    assert collect_row_counts(deduped_df) == Counter(
        remove_duplicate_lines(rows, min_lines, lone_lines)
    )


@pytest.mark.parametrize("line", ["Home", "All rights reserved."])
def test_keeps_only_first_occurrence_of_frequent_single_line(
    documents, cluster_spark, line
):
    # The pages and their shared line are synthetic test data.
    rows = [
        (doc_id, f"above {doc_id}\n{line}\nbelow {doc_id}") for doc_id in range(300)
    ]
    expected = [
        (*rows[0], 0),
        *((doc_id, f"above {doc_id}\nbelow {doc_id}", 1) for doc_id in range(1, 300)),
    ]
    deduped_df = remove_repeated_lines(documents(rows, cluster_spark))
    assert collect_row_counts(deduped_df, "doc_id", "text", "n_removed") == Counter(
        expected
    )


def test_removes_one_and_two_line_duplicates(documents):
    passage = made_up.make_text(1, 60)
    rows = [
        (1, passage),
        (2, f"x\n{passage}\ny"),
        (3, passage),
        (4, "p\nq"),
        (5, "p\nq"),
        (6, "z\n\nz"),
    ]
    expected = [
        (1, passage, 0),
        (2, "x\ny", 1),
        (3, "", 1),
        (4, "p\nq", 0),
        (5, "", 2),
        (6, "z\n", 1),
    ]
    assert collect_row_counts(
        remove_repeated_lines(documents(rows)), "doc_id", "text", "n_removed"
    ) == Counter(expected)


def test_deduplicates_lines_across_rows_with_same_id(documents):
    deduped_df = remove_repeated_lines(
        documents([(1, "a\n\n\nb\nc"), (1, "x\na\nb\nc")])
    )
    assert collect_row_counts(deduped_df, "text") == Counter([("a\n\n\nb\nc",), ("x",)])


def test_duplicate_rows_and_null_ids(documents):
    rows = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (None, "a\nb\nc"),
        (2, "x\na\nb\nc"),
        (2, "p\nq"),
    ]
    expected = [
        (1, "a\nb\nc", 0),
        (1, "a\nb\nc", 0),
        (None, "a\nb\nc", 0),
        (2, "x", 3),
        (2, "p\nq", 0),
    ]
    assert collect_row_counts(
        remove_repeated_lines(documents(rows)), "doc_id", "text", "n_removed"
    ) == Counter(expected)


def test_drops_documents_emptied_by_dedup_and_preserves_schema(documents):
    docs = documents(
        [(1, "a\nb\nc"), (2, "a\nb\nc\n"), (3, "new é\na\nb\nc"), (4, None), (5, "")]
    )
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [(1, "a\nb\nc", 5), (3, "new é", 5), (4, None, 0), (5, "", 0)]
    assert collect_row_counts(
        deduped_df, "doc_id", "text", "n_chars", "repeated"
    ) == Counter((*row, "repeated") for row in expected)


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_lines(documents([])).collect() == []


def test_query_matches_brute_force(spark, sample_dir, sample):
    expected = Counter(
        (row[0], row[2], row[3], row[1], row[5])
        for row in remove_duplicate_lines(sample, 3)
    )
    assert collect_row_counts(line_dedup(spark, sample_dir)) == expected
