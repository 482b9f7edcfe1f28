"""Validate and cast trade prints. Prices and lots are strings with comma thousands separators, such as `12,500`."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from bellsift.functions.numbers import (
    are_whole_numbers,
    cast_validated_number,
    parse_whole_number,
)
from bellsift.sources.quarantine import to_quarantine_rows

_THOUSANDS_SEPARATOR = ","


@dataclass(frozen=True)
class SizeFilter:
    """Lot and price thresholds that define a large print, and the name of the corresponding report."""

    report: str
    min_lot: int
    min_price: int

    def passes(self) -> Column:
        """Check that a typed print meets both thresholds."""
        return (col("lot") >= self.min_lot) & (col("price") >= self.min_price)


LOT_5000 = SizeFilter("lot_5000", min_lot=5000, min_price=60)
LOT_1000 = SizeFilter("lot_1000", min_lot=1000, min_price=1000)


def get_size_filter(min_lot: int, min_price: int) -> SizeFilter:
    """Return the preset filter matching these thresholds, or a custom filter whose report is named after them."""
    presets = {
        (preset.min_lot, preset.min_price): preset for preset in (LOT_5000, LOT_1000)
    }
    return presets.get(
        (min_lot, min_price),
        SizeFilter(f"lot_{min_lot}_from_{min_price}", min_lot, min_price),
    )


class InvalidPrintError(ValueError):
    """Raised when a print's price or lot can't be parsed and the caller has opted to fail fast."""


def is_valid() -> Column:
    """Check that a raw print has a code and a parseable price and lot. The result is never null."""
    return col("code").isNotNull() & are_whole_numbers(
        ["price", "lot"], separator=_THOUSANDS_SEPARATOR
    )


def _with_typed_columns(raw_df: DataFrame, price: Column, lot: Column) -> DataFrame:
    is_buy = col("trade_action").eqNullSafe("buy")
    return raw_df.withColumns(
        {
            "symbol": col("code"),
            "price": price,
            "lot": lot,
            "trade_value": price * lot,
            "is_buy": is_buy,
        }
    )


def parse_valid_prints(raw_df: DataFrame) -> DataFrame:
    """Return the valid prints with `symbol`, numeric `price` and `lot`, `trade_value` and `is_buy`.

    Any action other than an exact `buy` counts as a sell. `trade_value` is price times lots, in hundreds of rupiah.
    """
    return _with_typed_columns(
        raw_df.where(is_valid()),
        cast_validated_number("price", _THOUSANDS_SEPARATOR),
        cast_validated_number("lot", _THOUSANDS_SEPARATOR),
    )


def typed_prints(raw_df: DataFrame) -> DataFrame:
    """Parse prints like `parse_valid_prints`, but keep every row and set unparseable values to null."""
    return _with_typed_columns(
        raw_df,
        parse_whole_number("price", separator=_THOUSANDS_SEPARATOR),
        parse_whole_number("lot", separator=_THOUSANDS_SEPARATOR),
    )


def large_prints(raw_df: DataFrame, size_filter: SizeFilter = LOT_5000) -> DataFrame:
    """Return the valid prints that pass the size filter."""
    return parse_valid_prints(raw_df).where(size_filter.passes())


def with_side_columns(prints_df: DataFrame) -> DataFrame:
    """Add buy and sell columns for lot and value. Columns for the print's opposite side are null."""
    is_buy = col("is_buy")
    lot = col("lot")
    value = col("trade_value")
    return prints_df.withColumns(
        {
            "buy_lot": when(is_buy, lot),
            "buy_value": when(is_buy, value),
            "sell_lot": when(~is_buy, lot),
            "sell_value": when(~is_buy, value),
        }
    )


def with_size_flags(prints_df: DataFrame) -> DataFrame:
    """Flag whether each typed print passes each of the two preset size filters."""
    return prints_df.withColumns(
        {"passes_5000": LOT_5000.passes(), "passes_1000": LOT_1000.passes()}
    )


def get_rejected_prints(raw_df: DataFrame) -> DataFrame:
    """Return the invalid raw prints, with the first failure `reason` and the offending `raw_value`."""
    is_code_missing = col("code").isNull()
    is_price_invalid = ~are_whole_numbers(["price"], separator=_THOUSANDS_SEPARATOR)
    return raw_df.where(~is_valid()).withColumns(
        {
            "reason": when(is_code_missing, "no_code")
            .when(is_price_invalid, "bad_price")
            .otherwise("bad_lot"),
            "raw_value": when(is_code_missing, None)
            .when(is_price_invalid, col("price"))
            .otherwise(col("lot")),
        }
    )


def quarantine_invalid_prints(raw_df: DataFrame) -> DataFrame:
    """Return the output of `get_rejected_prints` as quarantine rows."""
    return to_quarantine_rows(
        get_rejected_prints(raw_df).withColumnRenamed("code", "symbol"),
        "row",
        "reason",
        col("raw_value"),
    )


def validate_numeric_fields(raw_df: DataFrame) -> None:
    """Raise `InvalidPrintError` if any print has an unparseable price or lot."""
    invalid_row = raw_df.where(
        ~are_whole_numbers(["price", "lot"], separator=_THOUSANDS_SEPARATOR)
    ).first()
    if invalid_row is not None:
        raise InvalidPrintError(f"unreadable number in {invalid_row.asDict()}")
