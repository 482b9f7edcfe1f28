"""Tests for tables, run logs and sheets: idempotent writes, failure recovery and lossless round trips."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from bellsift.runtime import workspace
from bellsift.runtime.session import run_concurrently
from bellsift.sources import feed
from bellsift.storage import feed_export, tables
from bellsift.storage.ledger import RunLog
from bellsift.storage.sheets import AppendSheet, CsvSheet
from bellsift.storage.tables import DatePartitionedTable, AppendTable
from tests.support.compare import list_data_files, create_df, collect_tuples
from tests.support.made_up import day

SCHEMA = "run_date date, symbol string, lots int"


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(
        spark, SCHEMA, [(day(offset), *rest) for offset, *rest in values]
    )


@pytest.fixture
def table(spark, output_dir, rows):
    partitioned_table = DatePartitionedTable(spark, output_dir, SCHEMA)
    partitioned_table.replace(rows((0, "A", 1), (1, "B", 2)))
    return partitioned_table


@pytest.fixture
def growing(spark, output_dir, rows):
    append_table = AppendTable(spark, output_dir, SCHEMA)
    append_table.append_batch(rows((0, "A", 1), (1, "B", 2)), 0)
    return append_table


def doubled(stored):
    return stored.withColumn("lots", col("lots") * 2)


def test_new_table_is_empty_with_expected_schema(spark, output_dir, rows):
    empty_df = DatePartitionedTable(spark, output_dir, SCHEMA).read()
    assert empty_df.dtypes == rows().dtypes and empty_df.isEmpty()


def test_replace_preserves_files_in_other_partitions(table, rows):
    files_before = list_data_files(f"{table.path}/run_date={day(0)}")
    table.replace(rows((1, "C", 3)).select("lots", "symbol", "run_date"))
    assert collect_tuples(table.read()) == collect_tuples(
        rows((0, "A", 1), (1, "C", 3))
    )
    assert list_data_files(f"{table.path}/run_date={day(0)}") == files_before


def test_replace_can_clear_partition(table, rows):
    table.replace(rows((0, "C", 3)), [day(0), day(1), day(2)])
    assert collect_tuples(table.read()) == collect_tuples(rows((0, "C", 3)))
    assert table.read([day(1)]).isEmpty()


def test_only_missing_keys_are_inserted(growing, rows):
    for _ in range(2):
        growing.insert_missing(rows((0, "A", 9), (0, "B", 9), (0, None, 9)), ["symbol"])
    assert collect_tuples(growing.read()) == collect_tuples(
        rows((0, "A", 1), (0, "B", 9), (0, None, 9), (1, "B", 2))
    )


def test_orphaned_files_from_killed_job_are_not_committed(growing, rows):
    orphaned_path = (
        f"{growing.path}/_temporary/0/task_1_0001_m_000000/run_date={day(5)}"
    )
    rows((5, "A", 9)).drop("run_date").write.parquet(orphaned_path)
    growing.insert_missing(rows((5, "A", 9)), ["symbol"])
    assert collect_tuples(growing.read([day(5)])) == collect_tuples(rows((5, "A", 9)))


def test_append_batch_is_idempotent(spark, output_dir, rows):
    table = AppendTable(spark, output_dir, SCHEMA)
    for batch_id in (0, 1, 1):
        table.append_batch(rows((0, "A", batch_id)), batch_id)
    assert collect_tuples(table.read()) == collect_tuples(
        rows((0, "A", 0), (0, "A", 1))
    )


def test_merge_is_idempotent_per_load_id(table, rows):
    for load_id in ("a/1", "b", "a/1"):
        table.merge([day(1)], doubled, load_id)
    assert collect_tuples(table.read()) == collect_tuples(
        rows((0, "A", 1), (1, "B", 8))
    )


@pytest.mark.parametrize("next_load, lots", [("first", 2), ("second", 4)])
def test_interrupted_merge_is_completed_on_next_run(
    table, rows, monkeypatch, next_load, lots
):
    original_replace = table.replace

    def fail_after_partial_write(staged_df, *_):
        original_replace(staged_df.where(col("run_date") == day(0)), [day(0), day(1)])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "replace", fail_after_partial_write)
        table.merge([day(0), day(1)], doubled, "first")
    table.merge([day(0), day(1)], doubled, next_load)
    assert collect_tuples(table.read()) == collect_tuples(
        rows((0, "A", lots), (1, "B", 2 * lots))
    )


def test_merge_can_clear_partition(table, rows):
    table.merge([day(0), day(1)], lambda stored: stored.where("symbol = 'B'"))
    assert collect_tuples(table.read()) == collect_tuples(rows((1, "B", 2)))


def test_interrupted_compaction_is_completed_on_next_run(growing, rows, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_BETWEEN", (2, 2))
    growing.append_batch(rows((0, "C", 3), (1, "D", 4)), 1)
    expected = collect_tuples(growing.read())
    original_put_in_place = growing._put_in_place

    def fail_after_partial_write(staged_df, dates):
        original_put_in_place(staged_df.where(col("run_date") == day(0)), dates)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(growing, "_put_in_place", fail_after_partial_write)
        growing.compact([day(0), day(1)], 2)
    growing.compact([], 2)
    assert (
        collect_tuples(growing.read()) == expected
        and len(growing.read().inputFiles()) == 2
    )


def test_batch_key_range_is_pushed_down_to_scan(growing, rows):
    matching_df = growing.read_matching(rows((1, "B", 0), (1, "C", 0)), ["symbol"])
    assert collect_tuples(matching_df) == collect_tuples(rows((1, "B", 2)))
    scan = matching_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert (
        "GreaterThanOrEqual(symbol,B), LessThanOrEqual(symbol,C)"
        in scan.metadata().apply("PushedFilters")
    )


def test_read_matching_handles_multi_year_batch(growing, rows):
    multi_year_df = rows(*((offset, "B", 0) for offset in range(1500)))
    assert collect_tuples(
        growing.read_matching(multi_year_df, ["symbol"])
    ) == collect_tuples(rows((1, "B", 2)))


def test_run_log_keeps_all_entries_from_concurrent_writes(spark, output_dir):
    run_log = RunLog(spark, output_dir, "run_date date, note string")
    assert run_log.read().isEmpty()
    run_concurrently(
        spark,
        lambda: run_log.record((day(0), "a"), (day(1), None)),
        lambda: run_log.record((day(0), "a")),
    )
    assert collect_tuples(run_log.read(), "run_date", "note") == [
        (day(0), "a"),
        (day(0), "a"),
        (day(1), None),
    ]


def test_sheet_appends_after_last_used_row(spark, output_dir, rows):
    AppendSheet(spark, output_dir, SCHEMA).append(
        rows((0, "B", 1), (0, "A", 1)), ["symbol"], 1
    )
    initial_files = list_data_files(output_dir)
    sheet = AppendSheet(spark, output_dir, SCHEMA)
    sheet.append(rows(), ["symbol"], 2)
    sheet.append(rows((0, "A", 1)), ["symbol"], 3)
    assert collect_tuples(sheet.read(), "sheet_row", "batch_no", "symbol") == [
        (2, 1, "A"),
        (3, 1, "B"),
        (4, 3, "A"),
    ]
    assert initial_files < list_data_files(output_dir)


def test_csv_sheet_round_trips_special_characters(spark, output_dir):
    texts = [
        " padded ",
        "\t",
        'a,"b"',
        '"',
        '""',
        "two\nlines",
        "crlf\r\nend\r",
        "\n",
        "\\",
        '\\"',
        "#no comment",
    ]
    texts += ["é😀", "\ufeffmark", "nul\x00", "null", "text", None]
    sheet = CsvSheet(spark, output_dir, "text string, again string")
    sheet.publish(create_df(spark, "text string, again string", [("old", "old")]))
    sheet.publish(
        create_df(spark, "text string, again string", [(text, text) for text in texts])
    )
    assert set(collect_tuples(sheet.read())) == {(text, text) for text in texts}


def test_csv_sheet_does_not_overwrite_unrelated_files(spark, tmp_path, rows):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        CsvSheet(spark, str(tmp_path), SCHEMA).publish(rows((0, "A", 1)))
    assert (tmp_path / "notes.txt").exists()


def test_exported_pages_can_be_read_as_feed_pages(spark, frame, output_dir):
    prints_df = frame(
        "trade_prints",
        [{"trade_number": 50 - number, "lot": f"5,00{number}"} for number in range(6)],
    )
    feed_export.write_pages(
        feed_export.paginate_prints(prints_df, page_size=3), output_dir
    )
    manifest_df = feed_export.build_page_manifest(
        feed_export.read_pages(spark, output_dir)
    )
    pages = collect_tuples(
        manifest_df, "page_no", "cursor_sent", "first_number", "last_number"
    )
    assert pages == [(1, None, 45, 47), (2, 47, 48, 50)]

    bodies = [
        {"body": body}
        for (body,) in collect_tuples(spark.read.text(output_dir), "value")
    ]
    columns = ("trade_number", *feed.PRINT_FIELD_MAP.values())
    assert collect_tuples(
        feed.explode_prints(feed.parse_pages(frame("feed_pages", bodies))), *columns
    ) == collect_tuples(prints_df, *columns)


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    (tmp_path / "not ours").mkdir()
    with workspace.scratch_scope(spark):
        materialized_df = workspace.materialize(spark.range(3))
        assert materialized_df.count() == 3 and all(
            str(tmp_path) in file for file in materialized_df.inputFiles()
        )
    assert list(tmp_path.iterdir()) == [tmp_path / "not ours"]


def test_shared_folder_is_required_unless_session_is_local(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.bellsift.test.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert Path(workspace.shared_folder(spark)).is_dir()
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError):
        workspace.shared_folder(spark)
