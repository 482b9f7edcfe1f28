"""The typed trade print table. Landed prints store numbers as strings, which prevents pushdown of size filters."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bellsift.sources.prints import (
    LOT_5000,
    SizeFilter,
    parse_valid_prints,
    with_side_columns,
    with_size_flags,
)
from bellsift.storage.published import PublishedTable

PRINT_SCHEMA = (
    "row_id bigint, run_date date, trade_number bigint, traded_at timestamp, symbol string, price_change string, "
    "price bigint, lot bigint, trade_value bigint, is_buy boolean, buy_lot bigint, buy_value bigint, "
    "sell_lot bigint, sell_value bigint, passes_5000 boolean, passes_1000 boolean"
)


class PrintTable(PublishedTable):
    """A table of all valid prints, including duplicates. Compacted partitions are clustered by lot, then price."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, PRINT_SCHEMA, order=("lot", "price", "row_id"))

    def load(self, raw_prints: DataFrame, batch_id: int) -> None:
        """Parse landed prints and append the valid ones as a batch."""
        self.append_batch(
            with_size_flags(with_side_columns(parse_valid_prints(raw_prints))), batch_id
        )

    def large(
        self, size_filter: SizeFilter = LOT_5000, dates: Collection[date] | None = None
    ) -> DataFrame:
        """Read the prints that pass a size filter. Compacted partitions skip files and pages below the threshold."""
        return self.read(dates).where(size_filter.passes())
