"""Export trade prints in the feed's format: JSON pages with keyset pagination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from bellsift.functions.numbers import cast_validated_number
from bellsift.operators.ranking import keep_first, with_row_number
from bellsift.runtime.sizing import rebalance_for_write
from bellsift.sources.feed import PRINT_FIELD_MAP
from bellsift.sources.prints import LOT_5000, SizeFilter, large_prints
from bellsift.storage.tables import partition_overwrite_writer

PAGE_SIZE = 100
PAGE_SCHEMA = (
    "run_date date, page_no bigint, cursor_sent bigint, data struct<running_trade: array<struct<"
    f"trade_number: bigint, {', '.join(f'{key}: string' for key in PRINT_FIELD_MAP)}>>>"
)


def paginate_prints(
    raw_prints: DataFrame,
    size_filter: SizeFilter = LOT_5000,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Deduplicate each day's large prints by trade number and paginate them in ascending trade number order.

    `cursor_sent` is the previous page's last trade number, which a client would send to request the page.
    """
    feed_record = struct(
        "trade_number",
        *(col(column).alias(key) for key, column in PRINT_FIELD_MAP.items()),
    )
    prints = large_prints(
        raw_prints.withColumn("record", feed_record), size_filter
    ).dropna(subset="trade_number")
    trades = keep_first(prints, ["trade_number", "run_date"], ["row_id"]).select(
        "run_date", "trade_number", "record"
    )
    numbered = with_row_number(trades, ["run_date"], ["trade_number"], "place")

    # Copy each page's last print to the next page as its cursor, to avoid a self-join.
    record_page_no = expr(f"(place - 1) div {page_size} + 1")
    target_pages = when(
        col("place") % page_size == 0, array(record_page_no, record_page_no + 1)
    ).otherwise(array(record_page_no))
    is_page_record = col("page_no") == record_page_no
    page_records = sort_array(collect_list(when(is_page_record, col("record"))))
    return (
        numbered.withColumn("page_no", explode(target_pages))
        .groupBy("run_date", "page_no")
        .agg(
            F.max(when(~is_page_record, col("trade_number"))).alias("cursor_sent"),
            struct(page_records.alias("running_trade")).alias("data"),
        )
        .where(array_size("data.running_trade") > 0)
    )


def write_pages(pages: DataFrame, path: str) -> None:
    """Write pages as JSON Lines, partitioned by `run_date`. Re-exporting a date overwrites its partition."""
    partition_overwrite_writer(rebalance_for_write(pages, "run_date"), "run_date").json(
        path
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported pages, failing on malformed records."""
    return spark.read.schema(PAGE_SCHEMA).option("mode", "FAILFAST").json(path)


def build_page_manifest(pages: DataFrame) -> DataFrame:
    """Return each page's cursor, trade number range and control totals for reconciling an export."""
    records = col("data.running_trade")
    total_lot = aggregate(
        records["lot"],
        lit(0).cast("bigint"),
        lambda acc, lot: acc + cast_validated_number(lot, ","),
    )
    return pages.select(
        "run_date",
        "page_no",
        "cursor_sent",
        element_at(records, 1)["trade_number"].alias("first_number"),
        element_at(records, -1)["trade_number"].alias("last_number"),
        array_size(records).cast("bigint").alias("prints"),
        total_lot.alias("total_lot"),
    )
