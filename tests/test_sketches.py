"""Test sketch estimates against exact results, using inputs large enough to force approximation."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from bellsift.analytics import sketches
from bellsift.sources.prints import large_prints, parse_valid_prints
from bellsift.sources.quotes import get_latest_quotes
from bellsift.sources.tables import read_table
from tests.support.compare import collect_tuples


@pytest.fixture(scope="module")
def prints(spark, odd_dir):
    """Return the edge-case prints plus skewed synthetic data: one hot symbol, a few frequent ones and a long tail."""
    skewed_df = spark.range(300_000, numPartitions=16).selectExpr(
        "date_add(date'2025-09-01', int(id % 4) * 3) AS run_date",
        "if(id % 3 = 0, 'HOT', string(if(id % 7 = 0, int(sqrt(pmod(hash(id), 300))), pmod(hash(id), 90000)))) AS code",
        "string(4000 + pmod(hash(id, 1), 500000)) AS lot",
        "'100' AS price",
        "'buy' AS trade_action",
    )
    return (
        read_table(spark, odd_dir, "trade_prints")
        .select(skewed_df.columns)
        .unionByName(skewed_df)
    )


def test_lot_quantiles_are_observed_values_within_rank_tolerance(prints):
    lots_by_symbol = defaultdict(list)
    for symbol, lot in collect_tuples(parse_valid_prints(prints), "symbol", "lot"):
        lots_by_symbol[symbol].append(lot)
    estimates = collect_tuples(sketches.estimate_lot_quantiles(prints))
    assert [row[:2] for row in estimates] == [
        (symbol, len(lots)) for symbol, lots in lots_by_symbol.items()
    ]
    for symbol, count, *quantiles in estimates:
        for probability, lot in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect_left(lots_by_symbol[symbol], lot)
            upper_rank = bisect_right(lots_by_symbol[symbol], lot)
            assert (
                lower_rank < upper_rank
                and lower_rank / count <= probability + 0.005
                and upper_rank / count >= probability - 0.005
            )


def test_buying_breadth_is_within_five_percent(prints):
    buys_by_day = defaultdict(list)
    for day, symbol in collect_tuples(
        large_prints(prints).where("is_buy"), "run_date", "symbol"
    ):
        buys_by_day[day].append(symbol)
    estimates = collect_tuples(sketches.estimate_buying_breadth(prints))
    assert [row[:2] for row in estimates] == [
        (day, len(symbols)) for day, symbols in buys_by_day.items()
    ]
    for run_date, _, *counts in estimates:
        for window_days, estimate in zip((1, 7, 1000), counts):
            exact_count = len(
                set().union(
                    *(
                        symbols
                        for day, symbols in buys_by_day.items()
                        if 0 <= (run_date - day).days < window_days
                    )
                )
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_duplicate_prints_do_not_change_breadth_estimates(prints):
    baseline_df, duplicated_df = (
        sketches.estimate_buying_breadth(df).drop("prints")
        for df in (prints.coalesce(1), prints.union(prints))
    )
    assert collect_tuples(baseline_df) == collect_tuples(duplicated_df)


def test_heavy_hitters_include_all_frequent_symbols_and_exclude_rare_ones(prints):
    exact_counts = Counter(
        collect_tuples(prints.where(col("code").isNotNull()), "run_date", "code")
    )
    daily_totals = Counter(day for day, _ in exact_counts.elements())
    heavy_hitters = collect_tuples(sketches.find_heavy_hitters(prints))
    assert {row[:2] for row in heavy_hitters} >= {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * daily_totals[key[0]]
    }
    for day, symbol, total, estimate in heavy_hitters:
        assert total == daily_totals[day] and exact_counts[day, symbol] >= 0.005 * total
        assert abs(estimate - exact_counts[day, symbol]) <= 0.005 * total


@pytest.mark.parametrize("tables", ["large_sample_dir", "odd_dir"])
def test_ratio_percentiles_are_monotonic_and_within_tolerance(spark, request, tables):
    quotes_df = get_latest_quotes(
        read_table(spark, request.getfixturevalue(tables), "exchange_rows")
    )
    ratios, percentiles = zip(
        *collect_tuples(
            sketches.estimate_ratio_percentiles(quotes_df),
            "value_ratio",
            "ratio_percentile",
        )
    )
    assert (
        len(ratios) == quotes_df.where("traded_value > 0 AND nonreg_value > 0").count()
    )
    assert list(percentiles) == sorted(percentiles) and len(
        set(zip(ratios, percentiles))
    ) == len(set(ratios))
    assert all(
        abs(percentile - bisect_right(ratios, ratio) / len(ratios)) <= 0.01
        for ratio, percentile in zip(ratios, percentiles)
    )
