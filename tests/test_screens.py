"""Unit tests for individual screening rules, using small synthetic inputs."""

from bellsift.reports.messages import AccumulationFormat, NonregFormat, TradeFormat
from bellsift.screens import accumulation, nonreg, trades
from bellsift.screens.lists import build_shortlists
from bellsift.sources.prints import SizeFilter, typed_prints
from bellsift.sources.quotes import get_latest_quotes
from tests.support.compare import collect_tuples
from tests.support.made_up import NON_REGULAR_CELLS


def test_actions_other_than_exact_buy_count_as_sells(frame):
    prints_df = frame(
        "trade_prints",
        [{"trade_action": action} for action in ("buy", "BUY", "buy ", "cross", None)],
    )
    assert collect_tuples(
        trades.aggregate_totals_by_report(prints_df),
        "buy_count",
        "sell_count",
        "sell_lot",
    ) == [(1, 4, 20_000)]


def test_last_price_and_change_skip_nulls_independently(frame):
    prices_and_changes = [("100", "-1%"), ("200", None), ("N/A", ""), (None, None)]
    prints_df = frame(
        "trade_prints",
        [
            {"price": price, "price_change": change}
            for price, change in prices_and_changes
        ],
    )
    totals_df = trades.symbol_totals(typed_prints(prints_df))
    metrics = collect_tuples(
        totals_df, "price", "price_change", "total_count", "total_value", "sell_value"
    )
    assert metrics == [(200, "", 4, 1_500_000, 0)]


def test_shortlist_is_ordered_by_screen_and_breaks_ties_by_symbol(frame):
    def make_prints(code, buy_count, sell_count, **overrides):
        return [
            {"code": code, "trade_action": action, **overrides}
            for action in ["buy"] * buy_count + ["sell"] * sell_count
        ]

    prints = [
        *make_prints("BUSY2", 0, 20),
        *make_prints("BUSY1", 0, 20),
        *make_prints("HEAVY", 0, 1, lot="900,000"),
        *make_prints("DIP", 6, 5, price_change="-1%"),
        *make_prints("FEW", 6, 4, price_change="-1%"),
        *make_prints("MINUS", 6, 5, price_change="−1%"),
        *make_prints("CLEAN", 3, 0),
        *make_prints("CLEAN", 0, 1, lot="4,999"),
        *make_prints("TWO", 2, 0),
    ]
    shortlist_df = build_shortlists(
        trades.picks(
            trades.aggregate_totals_by_report(frame("trade_prints", prints)), top=1
        ),
        "screen",
    )
    assert collect_tuples(shortlist_df, "list_pos", "symbol", "screen") == [
        (1, "BUSY1", "top_count"),
        (2, "HEAVY", "top_lot"),
        (3, "DIP", "buy_dominant"),
        (4, "CLEAN", "no_sells"),
    ]


def test_picks_with_identical_metrics_are_kept_unless_deduplicated(frame):
    prints_df = frame(
        "trade_prints",
        [{"code": code, "price_change": None} for code in ("TWIN-2", "TWIN")],
    )
    picks_df = trades.picks(trades.aggregate_totals_by_report(prints_df))
    assert collect_tuples(picks_df, "symbol") == [("TWIN",), ("TWIN-2",)]
    assert collect_tuples(
        trades.deduplicate_by_metrics(picks_df), "symbol", "dropped"
    ) == [("TWIN", 1)]


def test_size_filters_are_configurable(frame):
    prints_df = frame("trade_prints", [{"lot": "10"}, {"lot": "300"}])
    comparison_df = trades.compare_size_filters(
        prints_df, [SizeFilter("lot_10", 10, 1), SizeFilter("lot_200", 200, 101)]
    )
    assert collect_tuples(comparison_df, "lot_10", "lot_200") == [(310, None)]


def test_zero_divisors_yield_null_metrics_and_no_picks(frame):
    halted_df = get_latest_quotes(
        frame(
            "exchange_rows",
            [NON_REGULAR_CELLS | {"volume": "0", "nilai": "0", "tertinggi": "0"}],
        )
    )
    assert collect_tuples(
        nonreg.with_metrics(halted_df), "value_ratio", "avg_price", "premium_pct"
    ) == [(0.0, None, None)]
    assert nonreg.picks(halted_df).isEmpty()


def test_later_capture_removes_pick_only_if_parseable(frame):
    captures = [
        *(NON_REGULAR_CELLS | {"kode_saham": symbol} for symbol in ("STAYS", "GOES")),
        {"kode_saham": "STAYS", "volume": "12,5"},
        {"kode_saham": "GOES"},
    ]
    picks_df = nonreg.picks(get_latest_quotes(frame("exchange_rows", captures)))
    assert collect_tuples(picks_df, "symbol", "report") == [
        ("STAYS", "higher_price"),
        ("STAYS", "non_regular"),
    ]


def test_price_filter_uses_only_first_listing_per_symbol(frame):
    rows = [
        {"symbol": "LATE", "flow_method": "market maker"},
        {"symbol": "CHEAP", "liquid_only": True},
        {"symbol": "CHEAP", "price": "50"},
        {"symbol": "BEST"},
        *(
            {"symbol": symbol, "summary_mode": "cumulative"}
            for symbol in ("BEST", "CHEAP")
        ),
    ]
    shortlists_df = build_shortlists(
        accumulation.picks(
            accumulation.get_first_listings(frame("screener_rows", rows))
        )
    )
    assert collect_tuples(shortlists_df, "report", "list_pos", "symbol") == [
        ("cumulative", 1, "CHEAP"),
        ("daily", 1, "BEST"),
        ("daily", 2, "LATE"),
    ]


def bodies(formatter, picks_df):
    return [
        body
        for _, body in collect_tuples(
            formatter.messages(build_shortlists(picks_df, *formatter.columns)),
            "list_pos",
            "body",
        )
    ]


def test_trade_report_message_format(frame):
    picks_df = trades.picks(
        trades.aggregate_totals_by_report(
            frame("trade_prints", [{"price": "1,250", "price_change": None}])
        )
    )
    assert bodies(TradeFormat("https://charts.example"), picks_df) == [
        "<b>2025-09-01 - TOP MIN 5000 LOT FILTERED</b>\n\nAAAAA",
        "<a href = 'https://charts.example/stock_detail/AAAAA'>AAAAA</a>\n\n"
        "<b>Price</b>: 1250 ()\n<b>Total Count</b>: 1\n"
        "<b>Total Lot</b>: 5,000 Lot\n<b>Total Value</b>: Rp6,250,000 Ribu\n\n"
        "<b>Buy Count</b>: 1\n<b>Sell Count</b>: 0\n\n"
        "<b>Buy Lot</b>: 5,000 Lot\n<b>Sell Lot</b>: 0 Lot\n\n"
        "<b>Buy Value</b>: Rp6,250,000 Ribu\n<b>Sell Value</b>: Rp0 Ribu",
    ]


def test_nonreg_summary_uses_last_trade_date(frame):
    picks_df = nonreg.picks(
        get_latest_quotes(frame("exchange_rows", [NON_REGULAR_CELLS])),
        [nonreg.HIGHER_PRICE],
    )
    summary, message = bodies(NonregFormat(), picks_df)
    assert summary == "<b>01-9-2025 - TOP NON REGULAR HIGHER PRICE</b>\n\nAAAAA"
    assert "<b>Avg Non Reg Price</b>: 125 (+25.0%)" in message and message.endswith(
        "Ratio</b>: 5.0x"
    )


def test_flow_method_without_symbols_renders_empty_section(frame):
    summary, _ = bodies(
        AccumulationFormat(), accumulation.get_daily_picks(frame("screener_rows", [{}]))
    )
    assert (
        summary
        == "<b>2025-09-01 - TOP DAILY ACUM</b>\n\n<b>NON RETAIL</b>\nAAAAA\n\n<b>MARKET MAKER</b>\n"
    )
