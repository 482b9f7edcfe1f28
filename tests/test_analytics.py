"""Tests for the iterative analytics, using synthetic inputs that exercise the code paths for very large groups."""

import random

import pytest

from bellsift.analytics import baskets
from bellsift.analytics.baskets import find_symbol_components
from bellsift.analytics.cutoffs import compute_lot_cutoffs
from bellsift.analytics.feed import validate_pagination_chains
from bellsift.plans.pages_sql import FEED_CURSOR_WALK
from bellsift.plans.trades_sql import ADAPTIVE_LOT_CUTOFF, BASKET_SYMBOL_GROUPS
from bellsift.runtime.workspace import materialize
from bellsift.sources.tables import read_table
from tests.support.compare import (
    assert_same_rows,
    create_sql_connection,
    fetch_sql_rows,
    collect_tuples,
)
from tests.support.made_up import after_open, day


def test_lot_cutoffs_match_sql_for_wide_histograms(spark, odd_dir):
    cutoffs = compute_lot_cutoffs(read_table(spark, odd_dir, "trade_prints"), narrow=11)
    assert_same_rows(
        cutoffs, fetch_sql_rows(create_sql_connection(odd_dir), ADAPTIVE_LOT_CUTOFF)
    )


def test_lot_cutoff_retains_lot_of_exactly_four_times_the_mean(frame):
    lots_by_code = {"EDGE": [1, 1, 1, 1, 16], "OVER": [1, 1, 1, 1, 17], "ZERO": [0]}
    prints = frame(
        "trade_prints",
        [
            {"code": code, "lot": str(lot)}
            for code, lots in lots_by_code.items()
            for lot in lots
        ],
    )
    assert collect_tuples(compute_lot_cutoffs(prints)) == [
        ("EDGE", 0, 5, 0, 16, 4.0),
        ("OVER", 1, 4, 1, 1, 1.0),
        ("ZERO", 0, 1, 0, 0, 0.0),
    ]


def test_pagination_validation_matches_sql_for_long_chains(spark, odd_dir):
    expected = fetch_sql_rows(create_sql_connection(odd_dir), FEED_CURSOR_WALK)
    assert {row["outcome"] for row in expected} == {"complete", "broken", "loop"}
    assert_same_rows(
        validate_pagination_chains(
            read_table(spark, odd_dir, "feed_pages"), short_chain=2
        ),
        expected,
    )


def test_detects_baskets_among_auctions_and_random_cooccurrences(spark, land):
    rng = random.Random(4)
    symbols = [f"S{number:03d}" for number in range(300)]
    symbol_baskets = [rng.sample(symbols, rng.choice([2, 2, 3])) for _ in range(90)]
    prints = [
        {"run_date": day(offset), "traded_at": after_open(second), "code": code}
        for offset in range(6)
        for second, codes in enumerate(
            [
                rng.sample(symbols, 70 if offset < 4 else 5),
                *rng.sample(symbol_baskets, 30),
            ]
        )
        for code in codes
    ]
    data_dir = land(trade_prints=prints + prints[:100])
    expected = fetch_sql_rows(create_sql_connection(data_dir), BASKET_SYMBOL_GROUPS)
    assert len({row["group_symbol"] for row in expected}) > 5
    assert_same_rows(
        find_symbol_components(read_table(spark, data_dir, "trade_prints")), expected
    )


def test_two_market_wide_auctions_do_not_cause_pair_explosion(spark):
    num_symbols = 40_000
    prints = spark.range(3 * num_symbols).selectExpr(
        f"date_add(date'2025-09-01', int(id div {num_symbols})) AS run_date",
        f"timestamp_seconds(if(id < {2 * num_symbols}, 0, id div 2)) AS traded_at",
        f"string(id % {num_symbols}) AS code",
    )
    assert collect_tuples(
        find_symbol_components(prints).groupBy("group_size", "links").count()
    ) == [(2, 1, num_symbols)]


@pytest.mark.parametrize(
    "auction_days, chance_days",
    [((0, 0, 0), (1, 2)), ((0, 0, 1, 1), (2,)), ((0, 1, 2), ())],
)
def test_materialized_rows_scale_linearly_with_auction_size(
    frame, monkeypatch, auction_days, chance_days
):
    def count_materialized_rows_and_links(num_symbols):
        prints = [
            (offset, second, code)
            for second, offset in enumerate(auction_days)
            for code in range(num_symbols)
        ]
        prints += [
            (offset, (code + offset) % num_symbols // 2, code)
            for offset in chance_days
            for code in range(num_symbols)
        ]
        rows = [
            dict(run_date=day(offset), traded_at=after_open(second), code=str(code))
            for offset, second, code in prints
        ]
        materialized = []
        monkeypatch.setattr(
            baskets,
            "materialize",
            lambda df: materialized.append(materialize(df)) or materialized[-1],
        )
        link_counts = collect_tuples(
            find_symbol_components(frame("trade_prints", rows)).groupBy("links").count()
        )
        return sum(df.count() for df in materialized), link_counts

    (small_count, _), (large_count, link_counts) = count_materialized_rows_and_links(
        2000
    ), count_materialized_rows_and_links(4000)
    assert large_count <= 2.1 * small_count
    assert link_counts == {2: [], 1: [(1, 4000)], 0: [(3999, 4000)]}[len(chance_days)]
