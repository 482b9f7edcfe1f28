"""Validate and cast the exchange summary. Numbers are strings with dot thousands separators, such as `1.234.567`.

A symbol may be captured several times for the same day. Its *quote* is the latest valid capture.
"""

from collections.abc import Sequence
from datetime import date
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    datediff,
    lit,
    map_filter,
    to_json,
    when,
)

from bellsift.functions.dates import parse_day_first_date, to_numeric_date_text
from bellsift.functions.numbers import are_whole_numbers, cast_validated_number
from bellsift.functions.text import is_filled
from bellsift.operators.calendar import collect_distinct_dates
from bellsift.operators.ranking import keep_last
from bellsift.sources.quarantine import to_quarantine_rows
from bellsift.sources.tables import EXCHANGE_CELLS

SHARES_PER_LOT = 100
QUOTE_KEY = ("run_date", "symbol")

# Maps the required numeric source columns to quote column names. Volumes are in shares.
MEASURE_COLUMN_MAP = {
    "penutupan": "close_price",
    "terendah": "low_price",
    "tertinggi": "high_price",
    "volume": "volume",
    "nilai": "traded_value",
    "non_regular_volume": "nonreg_volume",
    "non_regular_value": "nonreg_value",
    "non_regular_frequency": "nonreg_trades",
    "offer_volume": "offer_volume",
    "bid_volume": "bid_volume",
}
LOT_SOURCE_COLUMNS = {
    "lots": "volume",
    "nonreg_lots": "nonreg_volume",
    "offer_lots": "offer_volume",
    "bid_lots": "bid_volume",
}
TEXT_CELLS = tuple(
    cell for cell in EXCHANGE_CELLS if cell not in ("kode_saham", *MEASURE_COLUMN_MAP)
)

_THOUSANDS_SEPARATOR = "."
_MAX_DIGITS = 18


def is_readable() -> Column:
    """Check that a raw row has a symbol and all its measures are whole numbers. The result is never null."""
    return is_filled("kode_saham") & are_whole_numbers(
        list(MEASURE_COLUMN_MAP), _MAX_DIGITS, _THOUSANDS_SEPARATOR
    )


def parse_valid_quotes(raw_df: DataFrame) -> DataFrame:
    """Return the valid rows with `symbol`, numeric measures and volumes in both shares and lots."""
    return (
        raw_df.where(is_readable())
        .withColumns(
            {
                name: cast_validated_number(name, _THOUSANDS_SEPARATOR)
                for name in MEASURE_COLUMN_MAP
            }
        )
        .withColumnsRenamed({"kode_saham": "symbol", **MEASURE_COLUMN_MAP})
        .withColumns(
            {
                lots_col: col(shares_col) / SHARES_PER_LOT
                for lots_col, shares_col in LOT_SOURCE_COLUMNS.items()
            }
        )
    )


def get_latest_quotes(
    raw_df: DataFrame, order_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return the latest valid quote for each symbol and day, ignoring any later invalid captures."""
    return keep_last(parse_valid_quotes(raw_df), QUOTE_KEY, order_by)


def get_latest_quote_dates(raw_df: DataFrame, limit: int) -> list[date]:
    """Return up to `limit` dates that have a valid quote, newest first. Cells for older dates are never read."""
    dates_desc = reversed(collect_distinct_dates(raw_df))
    quote_dates = (
        day
        for day in dates_desc
        if not raw_df.where((col("run_date") == day) & is_readable()).isEmpty()
    )
    return list(islice(quote_dates, limit))


def find_invalid_cells(raw_df: DataFrame) -> DataFrame:
    """Return one row per cell that fails validation, with a `reason` of `missing` or `unreadable`."""
    required_columns = ("kode_saham", *MEASURE_COLUMN_MAP)
    cells_df = (
        raw_df.where(~is_readable())
        .withColumn("symbol", col("kode_saham"))
        .unpivot(
            ["row_id", "run_date", "symbol"],
            list(required_columns),
            "column_name",
            "raw_value",
        )
    )
    is_measure = col("column_name") != "kode_saham"
    is_number = are_whole_numbers(["raw_value"], _MAX_DIGITS, _THOUSANDS_SEPARATOR)
    reason = when(~is_filled("raw_value"), "missing").when(
        is_measure & ~is_number, "unreadable"
    )
    return cells_df.withColumn("reason", reason).where(col("reason").isNotNull())


def quarantine_invalid_rows(page_rows_df: DataFrame) -> DataFrame:
    """Return invalid page rows as quarantine rows, with the invalid measures serialized as JSON."""
    measures = create_map(
        *(expr for name in MEASURE_COLUMN_MAP for expr in (lit(name), col(name)))
    )
    invalid_measures = map_filter(
        measures,
        lambda _, value: ~are_whole_numbers([value], _MAX_DIGITS, _THOUSANDS_SEPARATOR),
    )
    rejected_df = page_rows_df.where(~is_readable()).withColumnRenamed(
        "kode_saham", "symbol"
    )
    reason = when(is_filled("symbol"), "bad_measure").otherwise("no_code")
    return to_quarantine_rows(rejected_df, "row", reason, to_json(invalid_measures))


def with_last_trade_date(df: DataFrame) -> DataFrame:
    """Add `last_trade_date`, its report-formatted `date_text` and `idle_days` since the last trade."""
    return (
        df.withColumn("date_text", to_numeric_date_text("tanggal_perdagangan_terakhir"))
        .withColumn("last_trade_date", parse_day_first_date("date_text"))
        .withColumn("idle_days", datediff("run_date", "last_trade_date"))
    )
