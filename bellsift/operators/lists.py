"""Ordered string aggregation of list values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    floor,
    sort_array,
    struct,
    when,
)

POSITIONS_PER_CHUNK = 4096


def _concat_sorted(order_col: str, value: Column, separator: str) -> Column:
    entries = collect_list(
        when(value.isNotNull(), struct(order_col, value.alias("value")))
    )
    return when(count(value) > 0, array_join(sort_array(entries)["value"], separator))


def concat_in_order(
    rows: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    separator: str,
    **values: Column
) -> DataFrame:
    """Concatenate each keyword column's non-null values per group in position order, or return null if there are none.

    Chunks of `POSITIONS_PER_CHUNK` positions are sorted and concatenated in parallel, so the final
    aggregation for a group only has to concatenate the partial results.
    """
    chunks_df = rows.groupBy(
        *group_cols, floor(col(position_col) / POSITIONS_PER_CHUNK).alias("_stretch")
    ).agg(
        *(
            _concat_sorted(position_col, value, separator).alias(name)
            for name, value in values.items()
        )
    )
    return chunks_df.groupBy(*group_cols).agg(
        *(
            _concat_sorted("_stretch", col(name), separator).alias(name)
            for name in values
        )
    )
