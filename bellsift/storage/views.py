"""Grid rows partitioned by view, so queries scan only the files of the views they need."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, when
from pyspark.sql.types import StringType, StructField, StructType

from bellsift.screens.accumulation import MARKET_MAKER, NON_RETAIL, REPORTS
from bellsift.storage.tables import (
    DatePartitionedTable,
    date_partition_name,
    read_or_empty,
)

# Maps each subpartition of a date to its source column and the values that get their own partition.
_PARTITION_LEVELS = {
    "mode": ("summary_mode", REPORTS),
    "method": ("flow_method", (NON_RETAIL, MARKET_MAKER)),
}


def _partition_values() -> dict[str, Column]:
    """Build the partition columns, mapping unknown modes and methods to `other` to bound the partition count."""
    return {
        level: when(col(column).isin(*known_values), col(column)).otherwise("other")
        for level, (column, known_values) in _PARTITION_LEVELS.items()
    }


class ViewPartitionedTable(DatePartitionedTable):
    """A table partitioned by date, mode and method. Rows must have `summary_mode` and `flow_method`."""

    def read_views(self, views_df: DataFrame) -> DataFrame:
        """Read the known views that match `views_df` on `run_date`, `summary_mode` and `flow_method`.

        `views_df` can be any table or join, such as a report's picks. Spark evaluates it first, then scans
        only the matching partitions (dynamic partition pruning).
        """
        partition_fields = [
            StructField(level, StringType()) for level in _PARTITION_LEVELS
        ]
        table_df = read_or_empty(
            self.spark, self.path, StructType([*self.schema, *partition_fields])
        )
        for level, (column, known_values) in _PARTITION_LEVELS.items():
            views_df = views_df.where(col(column).isin(*known_values)).withColumn(
                level, col(column)
            )
        # Safe to broadcast: at most four rows per calendar date.
        partitions_df = broadcast(
            views_df.select("run_date", *_PARTITION_LEVELS).distinct()
        )
        return table_df.join(
            partitions_df, ["run_date", *_PARTITION_LEVELS], "left_semi"
        ).select(*self.schema.names)

    def _write(self, rows: DataFrame, **subpartitions: Column | int | str) -> None:
        super()._write(rows, **_partition_values(), **subpartitions)

    def _leaf_folders(self, day: date) -> list[str]:
        folders = [date_partition_name(day)]
        for level in _PARTITION_LEVELS:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in self._folder.names(folder, f"{level}=*")
            ]
        return folders
