"""Tests for streaming feed pages into a prints table for downstream jobs, exactly once per trade across restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from bellsift.plans.trades import trade_shortlist
from bellsift.streaming.relay import FeedRelay
from bellsift.streaming.screens import TradeShortlist
from tests.support.compare import list_data_files, collect_tuples
from tests.support.made_up import after_open, day, make_feed_body, write_table


@pytest.fixture
def serve(tmp_path):
    """Return a helper that writes pages to the landing directory and runs the job until it catches up."""
    landing_dir = tmp_path / "pages"
    landing_dir.mkdir()

    def land_and_run(job, batch_number, *pages):
        numbered_pages = [
            {"page_id": 100 * batch_number + index} | page
            for index, page in enumerate(pages)
        ]
        write_table(
            landing_dir / f"{batch_number}.parquet", "feed_pages", numbered_pages
        )
        job.start(str(landing_dir)).awaitTermination()

    return land_and_run


def make_feed_page(*trade_numbers, **overrides):
    return {
        "body": make_feed_body(
            *({"trade_number": number, **overrides} for number in trade_numbers)
        )
    }


def test_trades_are_deduplicated_and_written_in_fetch_order(
    cluster_spark, output_dir, serve
):
    job = FeedRelay(cluster_spark, output_dir)
    serve(
        job,
        0,
        make_feed_page(3, 2, None),
        make_feed_page(2, 1, None, lot="N/A"),
        {"http_status": 500},
    )
    serve(
        job,
        1,
        make_feed_page(1, 4, lot="9") | {"min_lot": 1000},
        make_feed_page(1) | {"run_date": day(1)},
    )
    actual = [
        row[1:] for row in collect_tuples(job.result(), "row_id", "trade_number", "lot")
    ]
    assert actual == [
        (3, "5,000"),
        (2, "5,000"),
        (None, "5,000"),
        (1, "N/A"),
        (None, "N/A"),
        (4, "9"),
        (1, "5,000"),
    ]
    assert collect_tuples(job.quarantine.read(), "page_id", "reason") == [
        (2, "http_error")
    ]


def test_trade_times_are_parsed_in_market_timezone(cluster_spark, output_dir, serve):
    times = ["09:00:05", "00:00:00", None, "", "24:00:00", "9:00:05", "09:00:05\n", 905]
    body = make_feed_body(
        *({"trade_number": number, "time": time} for number, time in enumerate(times))
    )
    job = FeedRelay(cluster_spark, output_dir)
    serve(job, 0, {"body": body, "fetched_at": after_open(60)})
    expected = [
        (number, traded_at, after_open(60))
        for number, traded_at in enumerate(
            [after_open(5), after_open(-9 * 3600), *[None] * 6]
        )
    ]
    assert (
        collect_tuples(job.result(), "trade_number", "traded_at", "received_at")
        == expected
    )


@pytest.mark.parametrize("has_landed", [False, True])
def test_downstream_job_counts_each_trade_once_when_relay_fails_mid_batch(
    spark, output_dir, serve, has_landed
):
    relay, failing_relay = (FeedRelay(spark, f"{output_dir}/relay") for _ in range(2))
    shortlist_job = TradeShortlist(spark, f"{output_dir}/live")
    original_move = failing_relay._folder.move

    def fail_on_move(*args):
        if has_landed:
            original_move(*args)
        raise InterruptedError

    serve(relay, 0, make_feed_page(1, 2))
    failing_relay._folder.move = fail_on_move
    with pytest.raises(StreamingQueryException):
        serve(failing_relay, 1, make_feed_page(2, 3))
    shortlist_job.start(relay.landing_dir).awaitTermination()
    assert collect_tuples(shortlist_job.result(), "total_count") == [(2 + has_landed,)]

    files_before = list_data_files(relay.landing_dir)
    serve(relay, 2, make_feed_page(1, 3, 4, price="120"))
    shortlist_job.start(relay.landing_dir).awaitTermination()
    assert files_before < list_data_files(relay.landing_dir)
    for shortlist_df in (
        shortlist_job.result(),
        trade_shortlist(spark, relay.output_dir),
    ):
        assert collect_tuples(shortlist_df, "symbol", "total_count", "price") == [
            ("AAAAA", 4, 120)
        ]
