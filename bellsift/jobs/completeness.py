"""Find trades that match a size filter but are missing from the feed's responses for it.

Cursor pagination can run to completion and still skip trades. Skipped trades are detected in the pages of the
other size filter or in the stored prints. A *request* is a date and size filter for which pages were fetched.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct, when, zeroifnull

from bellsift.operators.calendar import collect_distinct_dates
from bellsift.operators.frames import union_by_name
from bellsift.operators.ranking import keep_first
from bellsift.runtime.session import run_concurrently
from bellsift.runtime.workspace import materialize, scratch_scope
from bellsift.sources import feed
from bellsift.sources.prints import typed_prints
from bellsift.sources.tables import PAGE_ORDER, string_columns_ddl
from bellsift.storage.tables import DatePartitionedTable

REQUEST_KEY = ("run_date", "min_lot", "price_from")
_REQUEST_SCHEMA = "run_date date, min_lot int, price_from int"
_TRADE_KEY = ["trade_number", *REQUEST_KEY]
_PRINT_COLUMNS = tuple(feed.PRINT_FIELD_MAP.values())
_PROVENANCE_COLUMNS = ("sighted_in", *PAGE_ORDER, "row_id")


def find_expected_trades(
    requests: DataFrame, feed_prints: DataFrame, prints: DataFrame
) -> DataFrame:
    """Return trades from any source that match each request's filter, with `is_missing` set if its pages omit them.

    Each trade keeps its largest matching print, including the `size`, raw values and provenance columns.
    """
    sources = {
        "feed_pages": feed_prints.drop("min_lot", "price_from"),
        "trade_prints": prints,
    }
    raw = union_by_name(
        df.withColumn("sighted_in", lit(name)) for name, df in sources.items()
    )
    parsed = typed_prints(
        raw.where(col("trade_number").isNotNull()).withColumn(
            "cells", struct(*_PRINT_COLUMNS)
        )
    )
    matching = parsed.join(requests, "run_date").where(
        "lot >= min_lot AND price >= price_from"
    )
    projected = matching.select(
        *_TRADE_KEY, col("lot").alias("size"), "cells.*", *_PROVENANCE_COLUMNS
    )
    largest = keep_first(projected, _TRADE_KEY, [desc("size"), *_PROVENANCE_COLUMNS])
    received_keys = (
        feed_prints.select(*_TRADE_KEY).distinct().withColumn("is_missing", lit(False))
    )
    return largest.join(received_keys, _TRADE_KEY, "left").fillna(True, ["is_missing"])


class FeedCompleteness:
    """Feed completeness results: the `missing` trades to refetch and a `summary` with one row per request."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        print_ddl = f"{string_columns_ddl(*_PRINT_COLUMNS)}, sighted_in string, page_id bigint, row_no int, row_id bigint"
        metrics_ddl = "due bigint, missing bigint, missing_lot bigint, first_missing bigint, last_missing bigint"
        trade_ddl = f"{_REQUEST_SCHEMA}, trade_number bigint, size bigint, {print_ddl}"
        self.missing = DatePartitionedTable(
            spark, f"{output_dir}/missing_trades", trade_ddl
        )
        self.summary = DatePartitionedTable(
            spark,
            f"{output_dir}/feed_completeness",
            f"{_REQUEST_SCHEMA}, {metrics_ddl}",
        )

    def check(self, pages: DataFrame, prints: DataFrame) -> None:
        """Recompute completeness for the dates in `pages`, so trades that have since arrived are no longer missing.

        Only prints for those dates are read. A request is included even if none of its pages can be parsed.
        """
        spark = self.missing.spark
        with scratch_scope(spark):
            feed_prints, requests = run_concurrently(
                spark,
                lambda: materialize(
                    feed.explode_prints(
                        feed.parse_pages(pages), "min_lot", "price_from"
                    )
                ),
                lambda: materialize(pages.select(*REQUEST_KEY).distinct()),
            )
            dates = collect_distinct_dates(requests)
            expected = materialize(
                find_expected_trades(
                    requests, feed_prints, prints.where(col("run_date").isin(dates))
                )
            )
            missing_number, missing_size = (
                when(col("is_missing"), col(name)) for name in ("trade_number", "size")
            )
            summary = (
                union_by_name([requests, expected])
                .groupBy(*REQUEST_KEY)
                .agg(
                    count("trade_number").alias("due"),
                    count(missing_number).alias("missing"),
                    zeroifnull(F.sum(missing_size)).alias("missing_lot"),
                    F.min(missing_number).alias("first_missing"),
                    F.max(missing_number).alias("last_missing"),
                )
            )
            run_concurrently(
                spark,
                lambda: self.missing.replace(expected.where("is_missing"), dates),
                lambda: self.summary.replace(summary, dates),
            )
