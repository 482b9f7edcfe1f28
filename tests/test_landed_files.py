"""Test that jobs ingest each landed file once and process any backlog in bounded batches."""

import pytest

from bellsift.jobs.loads import CurrentTrades
from bellsift.storage import landed_files
from bellsift.storage.landed_files import ProcessedFileLog
from tests.support.compare import collect_tuples
from tests.support.made_up import write_table
from tests.support.scans import count_scanned_rows


@pytest.fixture
def backlog(tmp_path, monkeypatch):
    """Write five files, each with one print of the same trade (latest first), and set the batch size to two files."""
    monkeypatch.setattr(landed_files, "LOAD_FILES", 2)
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    for i in range(5):
        write_table(
            landing_dir / f"{i}.parquet",
            "trade_prints",
            [{"row_id": 4 - i, "trade_number": 7}],
        )
    return str(landing_dir)


def test_interrupted_ingestion_resumes_from_failed_batch(spark, backlog, output_dir):
    def process_batch(df):
        batches.append([row_id for (row_id,) in collect_tuples(df, "row_id")])
        assert count_scanned_rows(df) == len(batches[-1])
        if len(batches) == 2:
            raise InterruptedError

    batches = []
    file_log = ProcessedFileLog(spark, output_dir)
    with pytest.raises(InterruptedError):
        file_log.take_new(backlog, "trade_prints", process_batch)
    for _ in range(2):
        file_log.take_new(backlog, "trade_prints", process_batch)
    assert batches == [[3, 4], [1, 2], [1, 2], [0]]


def test_trade_spanning_multiple_batches_keeps_latest_print(spark, backlog, output_dir):
    trades = CurrentTrades(spark, output_dir)
    trades.load_new(backlog)
    assert collect_tuples(trades.table.read(), "trade_number", "row_id", "copies") == [
        (7, 4, 5)
    ]
