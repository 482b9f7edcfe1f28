"""Tests for batch and streaming ingestion of saved response files. The corrupt files and logs are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bellsift.cli import main
from bellsift.jobs import response_import
from bellsift.jobs.response_import import ResponseImport
from bellsift.plans.pages_sql import FEED_PAGE_SCAN
from bellsift.sources import feed
from bellsift.sources.response_files import FeedStreamReader, ResponseFolder
from bellsift.sources.responses import PAGE_SPECS, read_feed_stream
from bellsift.sources.tables import get_table_path
from bellsift.streaming.ingest import FeedIngest
from tests.support.compare import (
    assert_same_rows,
    list_data_files,
    create_sql_connection,
    fetch_sql_rows,
    collect_tuples,
)
from tests.support.made_up import (
    DAY,
    MARKET_OPEN,
    make_feed_body,
    make_grid_html,
    make_usable_details,
)

FEED_PAGE = {
    "drain_id": 1,
    "run_date": DAY,
    "min_lot": 5000,
    "price_from": 60,
    "http_status": 200,
}


def save_capture(folder: Path, source: str, **page) -> None:
    """Save a page as a fetcher would: write the response file, then append its capture log entry."""
    folder.mkdir(parents=True, exist_ok=True)
    if (content := page.pop(PAGE_SPECS[source].content, None)) is not None:
        page["file"] = f"{source} {page['page_id']}%.gz"
        (folder / page["file"]).write_bytes(content.encode())
    entry = json.dumps(
        {"source": source, "fetched_at": MARKET_OPEN, **page},
        default=lambda value: value.isoformat(),
    )
    with (folder / "captures.jsonl").open("a") as log:
        print(entry, file=log)


def read_source_pages(data_dir, source):
    return pq.read_table(get_table_path(data_dir, PAGE_SPECS[source].table)).to_pylist()


def test_pages_round_trip_after_interrupted_import(
    cluster_spark, odd_dir, tmp_path, output_dir, monkeypatch
):
    pages_by_source = {
        source: read_source_pages(odd_dir, source) for source in PAGE_SPECS
    }
    edge_cases = enumerate(["", "", "﻿ a\r\n\0😀\n"], start=-3)
    pages_by_source["detail"] += [
        {"page_id": n, "symbol": text, "fetched_at": MARKET_OPEN, "html": text}
        for n, text in edge_cases
    ]
    job = ResponseImport(cluster_spark, output_dir)
    responses_dir = tmp_path / "saved"
    original_add_edition = response_import.add_edition

    def save_batch(batch_index):
        for source, pages in pages_by_source.items():
            for page in pages[batch_index::2]:
                save_capture(
                    responses_dir.joinpath(*["deep=er"] * (page["page_id"] % 3)),
                    source,
                    **page,
                )

    def fail_on_screener_pages(df, path, edition):
        if "screener_pages" in path:
            raise InterruptedError
        original_add_edition(df, path, edition)

    save_batch(0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(response_import, "add_edition", fail_on_screener_pages)
        job.load_new(str(responses_dir))
    initial_files = list_data_files(get_table_path(output_dir, "feed_pages"))
    save_batch(1)
    mtimes_before = {file: file.stat().st_mtime_ns for file in responses_dir.rglob("*")}
    job.load_new(str(responses_dir))
    for source, pages in pages_by_source.items():
        assert_same_rows(job.pages(source), pages)
    assert job.quarantine().isEmpty() and initial_files < list_data_files(output_dir)
    assert mtimes_before == {
        file: file.stat().st_mtime_ns for file in responses_dir.rglob("*")
    }


def test_invalid_captures_are_quarantined_until_resolved(spark, tmp_path, output_dir):
    job = ResponseImport(spark, output_dir)
    responses_dir = tmp_path / "saved"
    view = {"summary_mode": "daily", "flow_method": "non-retail", "liquid_only": False}
    save_capture(responses_dir, "detail", page_id=1, **make_usable_details("AAAAA")[0])
    save_capture(responses_dir, "detail", page_id=1, symbol="AGAIN")
    save_capture(responses_dir, "detail", page_id="one", symbol="AAAAA")
    save_capture(responses_dir, "grid", page_id=1, file="late.html", **view)
    save_capture(
        responses_dir,
        "feed",
        page_id=1,
        file="half.json",
        size_bytes=len(make_feed_body({})),
        **FEED_PAGE,
    )
    for name in ("half.json", "stray.html", ".still being written"):
        (responses_dir / name).touch()
    job.load_new(str(responses_dir))
    permanent_errors = [
        ("bad_entry", None),
        ("repeated_page", None),
        ("unlisted_file", "stray.html"),
    ]
    transient_errors = [("incomplete_file", "half.json"), ("missing_file", "late.html")]
    assert collect_tuples(job.quarantine(), "reason", "path") == sorted(
        permanent_errors + transient_errors
    )

    (responses_dir / "late.html").write_text(make_grid_html([["AAAAA", "100"]]))
    (responses_dir / "half.json").write_text(make_feed_body({}))
    main(
        ["import-responses", "--responses", str(responses_dir), "--output", output_dir]
    )
    assert collect_tuples(job.quarantine(), "reason", "path") == permanent_errors
    assert (
        main(["end-of-day", "--input", output_dir, "--output", f"{tmp_path}/screens"])
        == 0
    )
    for report in ("daily", "lot_5000"):
        assert collect_tuples(
            spark.read.parquet(f"{tmp_path}/screens/reports/{report}"), "symbol"
        ) == [("AAAAA",)]


def test_stream_resumes_mid_drain_and_matches_batch_scan(
    spark, sample_dir, tmp_path, output_dir
):
    pages_by_drain = {}
    responses_dir = tmp_path / "saved"
    for page in read_source_pages(sample_dir, "feed"):
        pages_by_drain.setdefault(f"{page['run_date']}/{page['drain_id']}", []).append(
            page
        )
    for page_slice in (slice(0, 2), slice(2, None)):
        for drain_path, pages in pages_by_drain.items():
            for page in pages[page_slice]:
                save_capture(responses_dir / drain_path, "feed", **page)
        prints_df = feed.explode_prints(
            feed.parse_pages(
                read_feed_stream(spark, str(responses_dir), log_bytes_per_task=4000)
            )
        )
        writer = prints_df.writeStream.trigger(availableNow=True).option(
            "checkpointLocation", f"{tmp_path}/checkpoint"
        )
        writer.start(output_dir).awaitTermination()
    assert_same_rows(
        spark.read.parquet(output_dir),
        fetch_sql_rows(create_sql_connection(sample_dir), FEED_PAGE_SCAN),
    )
    offset = json.loads(
        (tmp_path / "checkpoint/offsets/0").read_text().splitlines()[-1]
    )
    expected_cursors = {
        f"{drain_path}/captures.jsonl": pages[:2][-1]["cursor_sent"]
        for drain_path, pages in pages_by_drain.items()
    }
    assert {
        log_path: position["cursor"] for log_path, position in offset.items()
    } == expected_cursors and any(expected_cursors.values())


def test_response_arriving_after_its_log_entry_is_ingested_once(
    spark, tmp_path, output_dir
):
    responses_dir = tmp_path / "saved"
    cli_args = [
        "stream",
        "feed-ingest",
        "--responses",
        str(responses_dir),
        "--output",
        output_dir,
    ]
    save_capture(responses_dir, "feed", page_id=1, body=make_feed_body({}), **FEED_PAGE)
    save_capture(responses_dir, "feed", page_id=2, file="late.json", **FEED_PAGE)
    with pytest.raises(StreamingQueryException, match="late.json"):
        main(cli_args)
    (responses_dir / "late.json").write_text(make_feed_body({}))
    main(cli_args)
    assert collect_tuples(FeedIngest(spark, output_dir).result(), "page_id") == [
        (1,),
        (2,),
    ]


def test_reader_partitions_long_log_and_defers_incomplete_line(tmp_path):
    for page_id in range(100):
        save_capture(
            tmp_path,
            "feed",
            page_id=page_id,
            cursor_sent=str(page_id),
            body=str(page_id),
        )
    with (tmp_path / "captures.jsonl").open("a") as log:
        log.write('{"source": "feed", "cursor_sent": "unfinished"' + " " * 10_000)
    reader = FeedStreamReader(ResponseFolder(str(tmp_path)), task_bytes=777)
    end_offset = reader.latestOffset()
    partitions = reader.partitions(reader.initialOffset(), end_offset)
    contents = [
        content
        for partition in partitions
        for batch in reader.read(partition)
        for content in batch["content"]
    ]
    assert len(partitions) > 10 and [
        int(content.as_py()) for content in contents
    ] == list(range(100))
    assert (
        end_offset["captures.jsonl"]["cursor"] == "99"
        and reader.latestOffset() == end_offset
    )


@pytest.mark.parametrize("lines", [1, 3])
def test_reader_rejects_rewritten_log(tmp_path, lines):
    reader = FeedStreamReader(ResponseFolder(str(tmp_path)), task_bytes=1000)
    save_capture(tmp_path, "feed", page_id=1, cursor_sent="10")
    start_offset = reader.latestOffset()
    (tmp_path / "captures.jsonl").write_text("")
    for _ in range(lines):
        save_capture(tmp_path, "feed", page_id=1, cursor_sent="2")
    with pytest.raises(ValueError, match="rewritten"):
        [
            list(reader.read(partition))
            for partition in reader.partitions(start_offset, reader.latestOffset())
        ]
