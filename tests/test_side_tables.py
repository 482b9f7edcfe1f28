"""Tests for the side tables that queries write alongside their results. The malformed pages are synthetic."""

import pytest

from bellsift.plans import grids, messages, pages, studies
from bellsift.sources.exchange import EXPECTED_HEADERS
from tests.support.compare import collect_tuples
from tests.support.made_up import (
    JSON_SUFFIXES,
    after_open,
    day,
    make_detail_html,
    make_exchange_cells,
    make_exchange_html,
    make_feed_body,
    make_grid_html,
)


def test_invalid_grid_pages_are_quarantined(spark, land, output_dir):
    input_pages = [
        {"html": make_grid_html([["A", "100"]])},
        {"html": None},
        {
            "html": make_grid_html([["A", "100"]], title="[2025-02-30]"),
            "fetched_at": after_open(15 * 3600),
        },
        {"html": make_grid_html([["A", "100", "one too many"]])},
    ]
    assert collect_tuples(
        pages.screener_grid_scan(spark, land(screener_pages=input_pages), output_dir),
        "page_id",
    ) == [(1,)]
    quarantined = collect_tuples(
        spark.read.parquet(f"{output_dir}/screener_pages_quarantine"),
        "page_id",
        "reason",
        "run_date",
    )
    assert quarantined == [
        (2, "no_headers", day(0)),
        (3, "no_date", day(1)),
        (4, "bad_width", day(0)),
    ]


def test_invalid_exchange_pages_are_quarantined(spark, land, output_dir):
    html_pages = [
        make_exchange_html([make_exchange_cells()]),
        "<h1>502</h1>",
        make_exchange_html([], EXPECTED_HEADERS[1:]),
        make_exchange_html([["1"]]),
    ]
    data_dir = land(exchange_pages=[{"html": html} for html in html_pages])
    assert collect_tuples(
        pages.exchange_table_scan(spark, data_dir, output_dir), "page_id"
    ) == [(1,)]
    quarantined = collect_tuples(
        spark.read.parquet(f"{output_dir}/exchange_pages_quarantine"),
        "page_id",
        "reason",
        "raw_value",
    )
    assert quarantined == [
        (2, "no_table", None),
        (3, "missing_header", "Kode Saham"),
        (4, "bad_width", ""),
    ]


def test_invalid_feed_pages_are_quarantined(spark, land, output_dir):
    input_pages = [
        {"body": make_feed_body({})},
        {"body": "{}"},
        {"body": make_feed_body({})[:-1]},
        {"http_status": None},
    ]
    assert collect_tuples(
        pages.feed_page_scan(spark, land(feed_pages=input_pages), output_dir), "page_id"
    ) == [(1,)]
    quarantined = collect_tuples(
        spark.read.parquet(f"{output_dir}/feed_pages_quarantine"), "page_id", "reason"
    )
    assert quarantined == [(3, "bad_json"), (4, "http_error")]


def test_picks_without_usable_detail_page_as_of_run_date_are_quarantined(
    spark, land, output_dir
):
    detail_pages = [
        {
            "symbol": "AAAAA",
            "fetched_at": after_open(86_400),
            "html": make_detail_html(),
        },
        {
            "symbol": "AAAAA",
            "fetched_at": after_open(3 * 86_400),
            "html": make_detail_html(body="<body>"),
        },
    ]
    data_dir = land(
        screener_rows=[{"run_date": day(offset)} for offset in range(4)],
        detail_pages=detail_pages,
    )
    assert collect_tuples(
        grids.shortlist_detail_enrichment(spark, data_dir, output_dir), "run_date"
    ) == [(day(1),), (day(2),)]
    quarantined = collect_tuples(
        spark.read.parquet(f"{output_dir}/picks_quarantine"), "run_date", "reason"
    )
    assert quarantined == [(day(0), "no_detail_page"), (day(3), "unusable_detail_page")]


def test_missing_screenshots_are_recorded(spark, land, output_dir):
    names = ["AAAAA_tc_detail", "AAAAA_bp", "AAAAA_pc", "nr_daily"]
    data_dir = land(
        screener_rows=[{}],
        shot_files=[{"file_path": f"D:\\runs\\{day(0)}_{name}.png"} for name in names],
    )
    attachments = collect_tuples(
        messages.message_attachments(spark, data_dir, output_dir),
        "list_pos",
        "slot",
        "has_caption",
    )
    assert attachments == [(0, 0, True), (1, 1, False), (1, 2, False), (1, 3, False)]
    missing_files = collect_tuples(
        spark.read.parquet(f"{output_dir}/missing_files"), "file_name"
    )
    assert missing_files == [
        ("2025-09-01_AAAAA_tc_overview.png",),
        ("2025-09-01_m_daily.png",),
    ]


def test_feed_page_with_trailing_data_after_json_is_quarantined(
    spark, land, output_dir
):
    data_dir = land(
        feed_pages=[{"body": make_feed_body({}) + suffix} for suffix in JSON_SUFFIXES]
    )
    assert pages.feed_page_scan(spark, data_dir, output_dir).isEmpty()
    quarantined = collect_tuples(
        spark.read.parquet(f"{output_dir}/feed_pages_quarantine"), "reason"
    )
    assert quarantined == [("bad_json",)] * len(JSON_SUFFIXES)


SCREENSHOT_NAMES = [
    "nr_daily",
    "m_daily",
    "AAAAA_tc_overview",
    "AAAAA_tc_detail",
    "AAAAA_bp",
    "AAAAA_pc",
]
REPAIRED_TABLES = {
    "screener_pages": [
        {"html": make_grid_html([["A", "100"]]), "fetched_at": after_open(86_400)}
    ],
    "exchange_pages": [{"html": make_exchange_html([])}],
    "feed_pages": [{"body": make_feed_body()}],
    "detail_pages": [{"symbol": "AAAAA", "html": make_detail_html()}],
    "shot_files": [{"file_path": f"{day(0)}_{name}.png"} for name in SCREENSHOT_NAMES],
    "screener_rows": [{}],
}


@pytest.mark.parametrize(
    "query, table",
    [
        (pages.screener_grid_scan, "screener_pages_quarantine"),
        (pages.exchange_table_scan, "exchange_pages_quarantine"),
        (pages.feed_page_scan, "feed_pages_quarantine"),
        (grids.shortlist_detail_enrichment, "picks_quarantine"),
        (messages.message_attachments, "missing_files"),
    ],
)
def test_rerun_with_repaired_input_clears_side_table(
    spark, land, output_dir, query, table
):
    invalid_fields = {"html": None, "body": None, "file_path": "stray"}
    query(
        spark,
        land(
            **{
                name: [row | invalid_fields for row in rows]
                for name, rows in REPAIRED_TABLES.items()
            }
        ),
        output_dir,
    )
    assert not spark.read.parquet(f"{output_dir}/{table}").isEmpty()
    query(spark, land(**REPAIRED_TABLES), output_dir)
    assert spark.read.parquet(f"{output_dir}/{table}").isEmpty()


def test_backtest_writes_ledger_and_equity_stays_zero_after_total_loss(
    spark, land, output_dir
):
    quotes = [
        {"open_price": "1.000", "penutupan": "1.500"},
        {"kode_saham": "HALTED", "open_price": "0"},
    ]
    data_dir = land(
        screener_rows=[
            {},
            {"symbol": "HALTED"},
            {"symbol": "GONE"},
            {"run_date": day(3)},
            {"run_date": day(5)},
        ],
        exchange_rows=[
            *(quote | {"run_date": day(3)} for quote in quotes),
            *({"run_date": day(offset), "penutupan": "0"} for offset in (4, 5)),
        ],
    )
    equity_curve = collect_tuples(
        studies.shortlist_backtest(spark, data_dir, output_dir),
        "session_date",
        "picks_due",
        "equity",
    )
    assert equity_curve == [(day(3), 3, 1.5), (day(4), 1, 0.0), (day(5), 0, 0.0)]
    ledger_df = spark.read.parquet(f"{output_dir}/trade_ledger").where(
        f"run_date = '{day(0)}'"
    )
    trades = collect_tuples(ledger_df, "symbol", "buy_price", "skipped")
    assert trades == [
        ("AAAAA", 1000, None),
        ("GONE", None, "no_quote"),
        ("HALTED", None, "no_open_price"),
    ]
