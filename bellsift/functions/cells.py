"""Look up cells by header name, since column order varies between pages and tabs."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_size,
    coalesce,
    expr,
    lit,
    transform,
)

from bellsift.functions import ColumnOrName
from bellsift.functions.text import string_array_literal


def header_index(headers: ColumnOrName, name: Column | str) -> Column:
    """Return the zero-based index of the first header equal to `name`, or -1 if there is none."""
    return (array_position(headers, name) - 1).cast("int")


def header_indexes(headers: ColumnOrName, names: Sequence[str]) -> Column:
    """Return the `header_index` of each name. Compute this once per page rather than once per row."""
    return transform(
        string_array_literal(names), lambda name: header_index(headers, name)
    )


def select_cells_by_header(
    cells_col: str, indexes_col: str, names: Sequence[str]
) -> list[Column]:
    """Return one column per entry of `header_indexes`; null if the header is missing or the row is too short."""
    return [
        expr(f"get({cells_col}, {indexes_col}[{index}]) as `{name}`")
        for index, name in enumerate(names)
    ]


def has_width_mismatch(headers: ColumnOrName, rows: ColumnOrName) -> Column:
    """Check whether the longest row's length differs from the header count. False if there are no rows."""
    max_width = array_max(transform(rows, lambda cells: array_size(cells)))
    return coalesce(max_width != array_size(headers), lit(False))
