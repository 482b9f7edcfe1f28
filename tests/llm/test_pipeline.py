import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import made_up
from tests.llm.brute_force import (
    connected_components,
    compute_contamination,
    collect_row_counts,
    simhash,
    remove_duplicate_lines,
)


def read_stage_rows(output_dir, stage_name):
    table = pq.read_table(f"{output_dir}/{stage_name}-1", columns=["doc_id", "text"])
    return dict(zip(*table.to_pydict().values()))


@pytest.fixture
def corpus_dir(documents, tmp_path):
    def write_corpus(rows):
        documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
        pq.write_table(
            pa.table({"item_id": [1], "text": ["a made up question"]}),
            f"{tmp_path}/benchmark.parquet",
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_processes_previous_stage_output(
    spark, sample_dir, sample, output_dir
):
    mixed_rows = corpus_pipeline.run(spark, sample_dir, output_dir).collect()
    identified, line_deduped, near_deduped, decontaminated = (
        read_stage_rows(output_dir, name) for name, _ in corpus_pipeline.STAGES[:4]
    )
    assert identified.items() <= {row[:2] for row in sample} and len(
        identified
    ) > 0.99 * len(sample)
    assert line_deduped == {
        row[0]: row[1]
        for row in remove_duplicate_lines(identified.items(), 3)
        if row[1].strip()
    }
    components = connected_components(
        {doc_id: simhash(text) for doc_id, text in line_deduped.items()}, 2
    )
    assert near_deduped == {
        doc_id: line_deduped[doc_id] for doc_id in components.values()
    }
    items = [
        tuple(item.values())
        for item in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ]
    assert decontaminated == {
        row[0]: near_deduped[row[0]]
        for row in compute_contamination(near_deduped.items(), items, 10)
        if not row[2]
    }
    # The sample has no near-duplicates left after line dedup. The next test covers one that only SimHash detects.
    assert len(identified) > len(line_deduped) and len(near_deduped) > len(
        decontaminated
    )
    assert all(decontaminated[row.doc_id] == row.text for row in mixed_rows)
    assert sorted(row.position for row in mixed_rows) == list(
        range(1, len(mixed_rows) + 1)
    )


def test_rewrapped_copy_passes_line_dedup_and_is_dropped_as_near_duplicate(
    spark, documents
):
    words = made_up.words(1, 200)
    stages = dict(corpus_pipeline.STAGES)
    rows = [
        (1, " ".join(words)),
        (2, f"{' '.join(words[:90])}\n{' '.join(words[90:])}"),
        (3, made_up.make_text(2, 200)),
    ]
    line_deduped = (
        stages["line_dedup"](spark, documents(rows), "")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(line_deduped) == rows
    assert collect_row_counts(
        stages["simhash_near_dedup"](spark, documents(line_deduped), ""), "doc_id"
    ) == {(1,): 1, (3,): 1}


def test_removes_single_shared_line_without_dropping_documents(spark, documents):
    # The footer is synthetic test data.
    footer = "All rights reserved."
    passage = made_up.make_text(1, 60)
    rows = [(doc_id, f"{passage}\nown {doc_id}\n{footer}") for doc_id in range(30)]
    expected = [rows[0], *((doc_id, f"own {doc_id}") for doc_id in range(1, 30))]
    deduped_df = dict(corpus_pipeline.STAGES)["line_dedup"](spark, documents(rows), "")
    assert collect_row_counts(deduped_df, "doc_id", "text", "n_chars") == {
        (doc_id, text, len(text)): 1 for doc_id, text in expected
    }


def test_resumes_after_failure_and_preserves_columns_of_edge_case_rows(
    spark, documents, corpus_dir, output_dir, monkeypatch
):
    rows = [
        *enumerate(made_up.EDGE_CASE_TEXTS),
        (20, made_up.make_text(0, 50_000)),
        (21, "one A made-up question"),
    ]
    rows += [
        (22, "one two w1", None, None),
        (22, "one two w1", None, None),
        (None, "w2 w3"),
    ]
    data_dir = corpus_dir(rows)
    stages = corpus_pipeline.STAGES
    failing_stage = (
        stages[1][0],
        lambda spark, docs, sf_dir: docs.selectExpr(
            "raise_error('stopped') IS NULL AS x"
        ),
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stages[0], failing_stage])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(stages[0][0], None), *stages[1:]])
    mixed_df = corpus_pipeline.run(spark, data_dir, output_dir)

    clean_df = spark.read.parquet(f"{output_dir}/decontamination-1")
    assert clean_df.dtypes == documents([]).dtypes and mixed_df.columns == [
        *clean_df.columns,
        "position",
        "epoch",
    ]
    assert set(collect_row_counts(clean_df, "doc_id").items()) == {
        ((doc_id,), 1) for doc_id in (3, 4, 5, 6, 7, 20, 22, None)
    }
    assert set(collect_row_counts(mixed_df, *made_up.CONFLICTING_COLUMN_NAMES)) == {
        tuple(made_up.CONFLICTING_COLUMN_NAMES)
    }


def test_rerun_ingests_newly_appended_documents(
    spark, documents, corpus_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, sf_dir: docs)]
    )
    data_dir = corpus_dir([(1, "first")])
    corpus_pipeline.run(spark, data_dir, output_dir)
    documents([(2, "second")]).write.mode("append").parquet(
        f"{data_dir}/documents.parquet"
    )
    assert collect_row_counts(
        corpus_pipeline.run(spark, data_dir, output_dir), "doc_id"
    ) == {(1,): 1, (2,): 1}


def test_empty_input_returns_no_rows(spark, corpus_dir):
    assert corpus_pipeline.run(spark, corpus_dir([])).collect() == []
