"""An index of grid pages by trading session, which is otherwise only available from each page's title."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from bellsift.functions.dates import DateRange
from bellsift.sources import grid
from bellsift.storage.landed_files import ProcessedFileLog
from bellsift.storage.tables import AppendTable


class PageDateIndex:
    """Indexes the dates in each landed file once, so later single-day runs parse only that day's pages."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.pages = AppendTable(
            spark, f"{path}/pages", "run_date date, page_id bigint"
        )
        self.files = ProcessedFileLog(spark, f"{path}/files")

    def page_ids(self, landed_path: str, dates: DateRange) -> DataFrame:
        """Index any new files and return every `page_id` indexed within the date range."""
        self.files.take_new(landed_path, "screener_pages", self._index)
        return self.pages.read().where(dates.holds()).select("page_id")

    def _index(self, pages: DataFrame) -> None:
        dated_pages = grid.with_page_dates(pages).withColumn(
            "run_date", coalesce("run_date", "fetch_date")
        )
        self.pages.append_batch(dated_pages, str(uuid.uuid4()))
