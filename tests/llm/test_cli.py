import gzip

import pytest
from pyspark.errors import AnalysisException

from bellsift.llm.cli import EXIT_CODE_FINDINGS, main
from tests.llm.brute_force import collect_row_counts
from tests.llm.test_warc import flip_bit, record


def test_report_includes_all_documents_and_does_not_overwrite_output(
    spark, sample_dir, sample, output_dir
):
    arguments = [
        "report",
        "benchmark-overlap",
        "--input",
        sample_dir,
        "--output",
        output_dir,
    ]
    assert main(arguments) == 0
    with pytest.raises(AnalysisException, match="already exists"):
        main(arguments)
    assert spark.read.parquet(output_dir).count() == len(sample)


def test_incremental_scan_appends_only_new_texts_to_ledger_and_reports_findings(
    spark, tmp_path
):
    def run_scan(output_name, rows):
        spark.createDataFrame(
            rows, "path string, revision int, text string"
        ).write.parquet(f"{tmp_path}/in", "append")
        path_args = [
            "--versions",
            f"{tmp_path}/in",
            "--ledger",
            f"{tmp_path}/ledger",
            "--output",
            f"{tmp_path}/{output_name}",
        ]
        return main(["scan-secrets", *path_args, "--located-by", "path", "revision"])

    assert run_scan("first", [("a.conf", 1, "debug = true")]) == 0
    # The password is a dummy test value.
    assert (
        run_scan(
            "second",
            [("a.conf", 2, "password = made.up"), ("a.conf", 3, "debug = true")],
        )
        == EXIT_CODE_FINDINGS
    )
    findings = collect_row_counts(
        spark.read.parquet(f"{tmp_path}/second"),
        "location.revision",
        "kind",
        "start",
        "end",
    )
    assert (
        findings == {(2, "assign", 0, 18): 1}
        and spark.read.parquet(f"{tmp_path}/ledger").count() == 2
    )


def test_audit_archives_reports_corrupt_record_and_healthy_replica(spark, tmp_path):
    members = [gzip.compress(record(index), mtime=0) for index in range(5)]
    valid_archive = b"".join(members)
    for name, content in (
        ("one", valid_archive),
        ("two", valid_archive),
        ("three", flip_bit(valid_archive, len(members[0]) + 99)),
    ):
        (tmp_path / name).mkdir()
        (tmp_path / name / "crawl.warc.gz").write_bytes(content)
    replica_a, replica_b, corrupt_replica = (
        f"{tmp_path}/{name}" for name in ("one", "two", "three")
    )
    assert (
        main(["audit-archives", replica_a, replica_b, "--output", f"{tmp_path}/clean"])
        == 0
    )
    assert (
        main(
            [
                "audit-archives",
                replica_a,
                replica_b,
                corrupt_replica,
                "--output",
                f"{tmp_path}/found",
            ]
        )
        == EXIT_CODE_FINDINGS
    )
    findings = collect_row_counts(
        spark.read.parquet(f"{tmp_path}/found"),
        "replica",
        "offset",
        "verdict",
        "repair_from",
    )
    assert findings == {(corrupt_replica, len(members[0]), "unreadable", replica_a): 1}


def test_documents_are_packed_into_sequences(
    spark, documents, tokenizer_dir, tmp_path, output_dir
):
    documents([(1, "one two"), (2, None)]).write.parquet(f"{tmp_path}/docs")
    options = [
        "--tokenizer",
        f"{tokenizer_dir}/piece_bpe_32k.model",
        "--end-id",
        "2",
        "--capacity",
        "4",
    ]
    assert (
        main(
            [
                "pack",
                "--documents",
                f"{tmp_path}/docs",
                *options,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    (sequence,) = spark.read.parquet(output_dir).collect()
    assert [piece.doc_id for piece in sequence.pieces] == [1, 2] and sequence.ids[
        8:
    ] == b"\2\0\0\0" * 2
