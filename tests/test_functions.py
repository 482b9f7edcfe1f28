"""Edge-case tests for column expressions. The malformed values are synthetic."""

import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import array, coalesce, lit

from bellsift.functions import dates, numbers, text
from bellsift.functions.links import detail_link
from tests.support.compare import evaluate


def test_parse_whole_number_accepts_only_ascii_digits_and_separators(spark):
    cases = {"12,500": 12_500, ",1,,2,": 12, "007": 7, "999,999,999": 999_999_999}
    cases |= dict.fromkeys(
        [
            None,
            "",
            ",",
            "1,000,000,000",
            "-5",
            "+5",
            " 5",
            "5\n",
            "1e4",
            "7.5",
            "５",
            "1|2",
        ]
    )
    assert (
        evaluate(spark, numbers.parse_whole_number("value", separator=","), cases)
        == cases
    )


def test_embedded_delimiter_does_not_mask_null_column(spark):
    all_valid = numbers.are_whole_numbers(["value", lit(None).cast("string")])
    assert evaluate(spark, all_valid, ["1|2", "1"]) == {"1|2": False, "1": False}


def test_parse_decimal_number(spark):
    cases = {"-3.25": -3.25, "12": 12.0} | dict.fromkeys(
        ["<0.01", "1,250", "1.", ".5", "+1", "NaN", "1d", "1\n", None]
    )
    assert evaluate(spark, numbers.parse_decimal_number("value"), cases) == cases


@pytest.mark.parametrize("spec", [".0f", ",.0f", ",.1f", "+.1f"])
def test_fixed_point_formats_round_exact_value_half_to_even(spark, spec):
    rng = random.Random(1)
    values = [
        0.05,
        0.15,
        0.25,
        0.35,
        0.5,
        1.5,
        2.5,
        -0.04,
        999.95,
        2**20 - 0.04,
        2**50 + 0.25,
        2.0**53 + 2,
        1e20,
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randrange(21) for _ in range(500)]
    values += [rng.randrange(1, 10**9) / 20 for _ in range(500)]
    rendered = evaluate(
        spark, text.render_template(f"{{value:{spec}}}"), values, "double"
    )
    assert rendered == {value: format(value, spec) for value in values}


def test_templates_render_null_as_empty_string_and_zero_without_sign(spark):
    assert evaluate(
        spark, text.render_template("({value:+.1f}%)"), [None, 0.0], "double"
    ) == {None: "(%)", 0.0: "(0.0%)"}


def test_parse_delimited_indexes(spark):
    cases = {"rows: 3/1/3": [2, 0, 2], ":0:x": [-1]} | dict.fromkeys(
        [None, "1/2", "rows:", "rows:1/", "rows:1/-2"]
    )
    assert evaluate(spark, numbers.parse_delimited_indexes("value"), cases) == cases


def test_localized_dates_do_not_zero_pad_september(spark):
    cases = {
        "05 September 2025": "05-9-2025",
        "1 Mei 2025": "1-05-2025",
        "05 MEI 2025": "05-MEI-2025",
        None: None,
    }
    assert evaluate(spark, dates.to_numeric_date_text("value"), cases) == cases


def test_date_parsers_require_full_match_and_valid_calendar_date(spark):
    cases = dict.fromkeys(
        ["05-9-2025", "5-09-2025", "2025-09-05"], date(2025, 9, 5)
    ) | {"29-2-2024": date(2024, 2, 29)}
    cases |= dict.fromkeys(
        [
            "29-2-2025",
            "5-9-25",
            "2025-9-5",
            "2025-09-05 ",
            "2025-09-05T00",
            "1-1-0000",
            "0-1-2025",
        ]
    )
    assert (
        evaluate(
            spark,
            coalesce(
                dates.parse_iso_date("value"), dates.parse_day_first_date("value")
            ),
            cases,
        )
        == cases
    )


def test_market_time_ignores_session_timezone_dst_gap(cluster_spark):
    timestamp = datetime(2025, 3, 8, 19, 30, 15, 999_999, tzinfo=UTC)
    labels = array(
        dates.file_stamp("value"),
        dates.month_label("value"),
        dates.to_market_date("value").cast("string"),
    )
    actual = evaluate(cluster_spark, labels, [timestamp], "timestamp")
    assert actual[timestamp] == ["20250309_023015", "Mar 2025", "2025-03-09"]


def test_date_range_is_inclusive_and_rejects_reversed_bounds():
    start, end = date(2025, 9, 1), date(2025, 9, 3)
    assert start in dates.DateRange(start, end) and end in dates.DateRange(start, end)
    assert start not in dates.DateRange(first=end)
    with pytest.raises(ValueError):
        dates.DateRange(end, start)


def test_last_word(spark):
    cases = {"a  b\n": "b", "a\u00a0c": "c", "a": "a", " ": None, None: None}
    assert evaluate(spark, text.last_word("value"), cases) == cases


def test_detail_link_handles_trailing_slash_in_base_url(spark):
    links = spark.sql("SELECT 'AAAAA' AS symbol").select(
        detail_link("https://charts.example/")
    )
    assert links.first()[0] == "https://charts.example/stock_detail/AAAAA"
