"""Parse numbers from text cells and format them for display."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    floor,
    forall,
    format_number,
    get,
    lit,
    replace,
    split,
    transform,
    trim,
    when,
)

from bellsift.functions import ColumnOrName, as_column

_DECIMAL_NUMBER = r"\A-?[0-9]{1,9}(?:\.[0-9]+)?\z"
_EXACT_SPLIT = 2**20


def _remove_separator(text: ColumnOrName, separator: str) -> Column:
    return replace(text, lit(separator)) if separator else as_column(text)


def are_whole_numbers(
    cells: Sequence[ColumnOrName], max_digits: int = 9, separator: str = ""
) -> Column:
    """Check whether every cell is 1 to `max_digits` ASCII digits after removing the thousands separator.

    Never returns null. Signs, whitespace, exponents and full-width digits are rejected, although a cast
    would accept some of them. The cells are concatenated first, so each row needs only one regex match.
    """
    number_pattern = f"[0-9]{{1,{max_digits}}}+"
    joined = array_join(array(*cells), "|", null_replacement="")
    return _remove_separator(joined, separator).rlike(
        r"\A" + r"\|".join([number_pattern] * len(cells)) + r"\z"
    )


def cast_validated_number(cell: ColumnOrName, separator: str = "") -> Column:
    """Cast a cell already validated by `are_whole_numbers` to bigint."""
    return _remove_separator(cell, separator).try_cast("bigint")


def parse_whole_number(
    cell: ColumnOrName, max_digits: int = 9, separator: str = ""
) -> Column:
    """Parse a cell as a bigint, returning null if it fails `are_whole_numbers`."""
    return when(
        are_whole_numbers([cell], max_digits, separator),
        cast_validated_number(cell, separator),
    )


def parse_decimal_number(cell: ColumnOrName) -> Column:
    """Parse a cell such as `-3.25` as a double, returning null for other formats such as `<0.01` or `1,250`."""
    text = as_column(cell)
    return when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def format_whole(number: ColumnOrName) -> Column:
    """Format an integer with commas as thousands separators."""
    return format_number(number, 0)


def format_fixed(
    number: ColumnOrName, decimals: int, grouped: bool = False, plus: bool = False
) -> Column:
    """Format a double to a fixed number of decimal places, rounding its exact value half to even.

    A value that rounds to zero keeps its sign. `format_number` preserves only 17 significant digits
    of a double, so the value is split losslessly at a power of two and recombined as a decimal.
    The result is exact up to 2**83.
    """
    value = as_column(number)
    magnitude = F.abs(value)
    high = floor(magnitude / _EXACT_SPLIT).cast("decimal(19,0)") * _EXACT_SPLIT
    low = _remove_separator(
        format_number(magnitude % _EXACT_SPLIT, decimals), ","
    ).cast(f"decimal(18,{decimals})")
    digits = _remove_separator(
        format_number(high + low, decimals), "" if grouped else ","
    )
    sign = when(value < 0, "-").when(value > 0, "+" if plus else "").otherwise("")
    return concat(sign, digits)


def parse_delimited_indexes(text: ColumnOrName) -> Column:
    """Parse a labelled list of row numbers, such as `rows:1/4/7`, into zero-based indexes.

    Return null if the label is missing or any item is not a whole number.
    """
    items = split(get(split(text, ":"), 1), "/")
    is_valid = forall(items, lambda item: are_whole_numbers([trim(item)]))
    return when(is_valid, transform(items, lambda item: item.try_cast("int") - 1))
