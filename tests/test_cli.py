"""End-to-end CLI tests, from argument parsing to output tables."""

import pytest

from bellsift.cli import main
from bellsift.plans.catalog import get_named_queries
from tests.support import made_up
from tests.support.compare import collect_tuples
from tests.support.made_up import (
    day,
    make_exchange_cells,
    make_exchange_html,
    make_feed_body,
    make_grid_html,
    make_usable_details,
)


@pytest.fixture
def landed(spark, land):
    daily_rows = [{"run_date": day(offset), "trade_number": 1} for offset in range(2)]
    return land(
        trade_prints=[
            row | {"received_at": made_up.after_open(86_400)} for row in daily_rows
        ],
        exchange_rows=daily_rows,
        screener_rows=daily_rows[1:],
        feed_pages=[
            row | {"drain_id": n, "body": make_feed_body({"trade_number": 1})}
            for n, row in enumerate(daily_rows)
        ],
        exchange_pages=[{"html": make_exchange_html([make_exchange_cells()])}],
        screener_pages=[{"html": make_grid_html([["AAAAA", "100"]])}],
        detail_pages=make_usable_details("AAAAA"),
    )


def test_lists_all_queries_with_descriptions(capsys):
    assert main(["queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_named_queries()) and all(
        line.endswith(".") for line in lines
    )


def test_query_saves_result(spark, landed, output_dir):
    main(["query", "trade_shortlist", "--input", landed, "--save", output_dir])
    assert spark.read.parquet(output_dir).count() == 2


def test_end_of_day_selects_screeners_and_dates(spark, landed, output_dir, capsys):
    args = [
        "end-of-day",
        "--input",
        landed,
        "--output",
        output_dir,
        "--screener",
        "trades",
        "--run-id",
        "r",
    ]
    for _ in range(2):
        assert (
            main(
                [*args, "--from", str(day(1)), "--link-base", "https://charts.example"]
            )
            == 0
        )
    assert capsys.readouterr().out == "trades: finished\ntrades: skipped\n"
    report = spark.read.parquet(f"{output_dir}/reports/lot_5000")
    assert collect_tuples(report, "run_date", "link") == [
        (day(1), "https://charts.example/stock_detail/AAAAA")
    ]


def test_end_of_day_returns_nonzero_exit_code_on_failure(spark, tmp_path, output_dir):
    assert main(["end-of-day", "--input", str(tmp_path), "--output", output_dir]) == 1


@pytest.mark.parametrize(
    "command, table, rows",
    [
        (["screen", "accumulation"], "reports/daily", 1),
        (["backfill", "--to", str(day(0))], "shortlist_history", 1),
        (["queue", "--to", str(day(0))], "message_queue", 2),
        (["correct"], "corrections", 1),
        (["load", "quote-rows"], "quote_history", 2),
        (["load", "quote-pages"], "quote_history", 1),
        (["load", "grid-rows"], "grid_history", 1),
        (["load", "grid-pages"], "grid_history", 1),
        (["load", "served-trades"], "served_trades", 2),
        (["load", "current-trades"], "current_trades", 2),
    ],
)
def test_jobs_write_plain_parquet_tables(
    spark, landed, output_dir, command, table, rows
):
    assert main([*command, "--input", landed, "--output", output_dir]) == 0
    assert spark.read.parquet(f"{output_dir}/{table}").count() == rows


def test_stream_processes_available_data_and_stops(spark, frame, tmp_path, output_dir):
    frame("trade_prints", [{}, {}]).write.parquet(str(tmp_path / "landing"))
    main(
        [
            "stream",
            "symbol-totals",
            "--landing",
            str(tmp_path / "landing"),
            "--output",
            output_dir,
        ]
    )
    assert collect_tuples(
        spark.read.parquet(f"{output_dir}/totals"), "total_count"
    ) == [(2,)]


def test_watchlist_stream_requires_grid_rows(
    spark, frame, landed, tmp_path, output_dir
):
    frame("trade_prints", [{"run_date": day(2), "lot": "50,000"}]).write.parquet(
        str(tmp_path / "landing")
    )
    args = [
        "stream",
        "watchlist-alerts",
        "--landing",
        str(tmp_path / "landing"),
        "--output",
        output_dir,
    ]
    with pytest.raises(SystemExit):
        main(args)
    main([*args, "--grid-rows", f"{landed}/screener_rows.parquet"])
    assert collect_tuples(
        spark.read.parquet(f"{output_dir}/outbox"), "symbol", "list_date"
    ) == [("AAAAA", day(1))]


def test_query_accepts_output_option_only_if_it_writes_tables(
    spark, landed, output_dir
):
    with pytest.raises(SystemExit):
        main(["query", "trade_shortlist", "--input", landed, "--output", output_dir])
    main(["query", "trade_quarantine", "--input", landed, "--output", output_dir])
    assert spark.read.parquet(f"{output_dir}/prints").count() == 2


def test_screener_accepts_custom_size_filter_and_attaches_only_existing_files(
    spark, land, output_dir
):
    pages = [
        {
            "min_lot": 200,
            "price_from": 90,
            "body": make_feed_body({"lot": "200"}, {"lot": "199"}),
        }
    ]
    screenshots = [{"file_path": f"D:\\shots\\{day(0)}_AAAAA_bp.png"}]
    data_dir = land(
        feed_pages=pages,
        detail_pages=make_usable_details("AAAAA"),
        page_shots=screenshots,
    )
    options = [
        "--min-lot",
        "200",
        "--min-price",
        "90",
        "--file-listing",
        f"{data_dir}/page_shots.parquet",
    ]
    assert (
        main(
            ["screen", "trades", "--input", data_dir, "--output", output_dir, *options]
        )
        == 0
    )
    assert collect_tuples(
        spark.read.parquet(f"{output_dir}/reports/lot_200_from_90"), "total_lot"
    ) == [(200,)]
    summary, message = collect_tuples(
        spark.read.parquet(f"{output_dir}/outbox"), "attachments", "has_caption", "body"
    )
    assert summary == (
        [],
        False,
        "<b>2025-09-01 - TOP MIN 200 LOT PRICE > 90 FILTERED</b>\n\nAAAAA",
    )
    assert message[:2] == (["D:/shots/2025-09-01_AAAAA_bp.png"], False)
    assert collect_tuples(
        spark.read.parquet(f"{output_dir}/missing_files"), "slot"
    ) == [(0,), (1,), (3,)]


def test_incremental_load_processes_each_print_exactly_once(
    spark, tmp_path, output_dir
):
    def write_and_load(file_name, *prints):
        rows = [
            {"row_id": row_id, "trade_number": trade_number}
            for row_id, trade_number in prints
        ]
        made_up.write_table(
            tmp_path / "trade_prints.parquet" / file_name, "trade_prints", rows
        )
        assert (
            main(
                [
                    "load",
                    "current-trades",
                    "--input",
                    str(tmp_path),
                    "--output",
                    output_dir,
                ]
            )
            == 0
        )
        return collect_tuples(
            spark.read.parquet(f"{output_dir}/current_trades"), "trade_number", "copies"
        )

    (tmp_path / "trade_prints.parquet").mkdir()
    assert write_and_load("a.parquet", (1, 10)) == [(10, 1)]
    assert write_and_load("b.parquet", (2, 20), (3, 10)) == [(10, 2), (20, 1)]
    assert write_and_load("b.parquet", (2, 20), (3, 10), (4, 30)) == [
        (10, 2),
        (20, 1),
        (30, 1),
    ]


def test_builds_retry_queue_from_stored_queue(spark, landed, tmp_path, output_dir):
    main(["queue", "--input", landed, "--output", f"{tmp_path}/queued"])
    receipts_path = f"{landed}/delivery_receipts.parquet"
    main(
        [
            "retry",
            "--queued",
            f"{tmp_path}/queued",
            "--receipts",
            receipts_path,
            "--output",
            output_dir,
        ]
    )
    assert collect_tuples(
        spark.read.parquet(f"{output_dir}/retry_queue"), "retry_pos"
    ) == list(zip(range(1, 7)))
