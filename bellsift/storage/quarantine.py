"""Quarantine table for records a job rejects from its input pages. Entries are removed once repaired."""

from pyspark.sql import DataFrame, SparkSession

from bellsift.operators.calendar import collect_distinct_dates
from bellsift.sources.quarantine import QUARANTINE_SCHEMA
from bellsift.storage.tables import DatePartitionedTable


class QuarantineTable(DatePartitionedTable):
    """Rejected pages, rows and picks, partitioned by the date of their source page."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, QUARANTINE_SCHEMA)

    def refresh(self, rejected_df: DataFrame, pages_df: DataFrame) -> None:
        """Overwrite the partitions for the dates in `pages_df` (parsed pages or rows) with `rejected_df`.

        Pages quarantined under their `fetch_date` while their title was missing are removed from that partition.
        """
        dates = collect_distinct_dates(pages_df)
        if "fetch_date" in pages_df.columns and self._folder.has():
            fallback_dates = self.held(
                set(collect_distinct_dates(pages_df, "fetch_date")) - set(dates)
            )
            self.merge(
                fallback_dates,
                lambda existing_df: existing_df.join(pages_df, "page_id", "left_anti"),
            )
        self.replace(rejected_df, dates)
