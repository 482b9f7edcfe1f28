"""Parse saved pages of the exchange's daily summary, an HTML table whose columns may be reordered or changed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    col,
    posexplode,
    sort_array,
    transform,
    when,
)

from bellsift.functions import let
from bellsift.functions.cells import (
    has_width_mismatch,
    header_indexes,
    select_cells_by_header,
)
from bellsift.functions.dates import file_stamp, to_market_date, month_label
from bellsift.functions.html import (
    Element,
    insert_implied_end_tags,
    text_of,
    tidy,
    trimmed_text_of,
)
from bellsift.functions.text import normalize_whitespace, string_array_literal
from bellsift.operators.frames import with_columns_once
from bellsift.runtime.sizing import repartition_for_parsing
from bellsift.sources.quarantine import to_quarantine_rows
from bellsift.sources.tables import EXCHANGE_CELLS

EXPECTED_HEADERS = tuple(cell.replace("_", " ").title() for cell in EXCHANGE_CELLS)
ROW_NUMBER_HEADER = "No"

_SUMMARY_TABLE = Element("table").where("id", "vgt-table")
_CALENDAR_HEADER = Element("div").where("class", "mx-calendar-header")


def _extract_header_text(header: Column, place: Column) -> Column:
    """Extract a header's text, excluding its sort button. The first header is always the row number column."""
    return when(place == 0, ROW_NUMBER_HEADER).otherwise(
        trimmed_text_of(Element("span").first_or_whole(header))
    )


def _extract_row_cells(row: Column) -> Column:
    return transform(Element("t[hd]").every(row), trimmed_text_of)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page, replacing its HTML with `headers`, `rows` of cells, `missing` headers and a `verdict`.

    `verdict` is one of `no_table`, `missing_header`, `bad_width` or `ok`.
    """
    tables_df = with_columns_once(
        repartition_for_parsing(pages),
        table=let(insert_implied_end_tags(tidy("html")), _SUMMARY_TABLE.first),
    )
    header_row = let(Element("thead").first("table"), Element("tr").first)
    parsed_df = with_columns_once(
        tables_df,
        headers=transform(let(header_row, Element("th").every), _extract_header_text),
        rows=transform(
            let(Element("tbody").first("table"), Element("tr").every),
            _extract_row_cells,
        ),
    )
    missing_headers = array_except(string_array_literal(EXPECTED_HEADERS), "headers")
    parse_status = (
        when(col("headers").isNull() | col("rows").isNull(), "no_table")
        .when(array_size(missing_headers) > 0, "missing_header")
        .when(has_width_mismatch("headers", "rows"), "bad_width")
        .otherwise("ok")
    )
    return parsed_df.withColumns(
        {"missing": missing_headers, "verdict": parse_status}
    ).drop("html", "table")


def page_rows(parsed_df: DataFrame) -> DataFrame:
    """Explode valid pages into data rows, with a string column for each of the `EXCHANGE_CELLS`."""
    valid_df = parsed_df.where(col("verdict") == "ok").withColumn(
        "places", header_indexes("headers", EXPECTED_HEADERS)
    )
    return valid_df.select("*", posexplode("rows").alias("place", "cells")).select(
        "page_id",
        (col("place") + 1).alias("row_no"),
        "run_date",
        *select_cells_by_header("cells", "places", EXCHANGE_CELLS)
    )


def quarantine_invalid_pages(parsed_df: DataFrame) -> DataFrame:
    """Return quarantine rows for pages with an invalid layout, listing any missing headers."""
    return to_quarantine_rows(
        parsed_df.where(col("verdict") != "ok"),
        "page",
        "verdict",
        array_join("missing", ", "),
    )


def build_layout_report(parsed_df: DataFrame) -> DataFrame:
    """Report each page's `verdict`, table dimensions and schema drift (missing or extra headers)."""
    header_count = array_size("headers")
    extra_headers = array_except(
        "headers", string_array_literal([ROW_NUMBER_HEADER, *EXPECTED_HEADERS])
    )
    metrics = {
        "header_count": header_count,
        "data_rows": array_size("rows"),
        "short_rows": array_size(
            F.filter("rows", lambda cells: array_size(cells) < header_count)
        ),
        "missing_headers": array_join(sort_array("missing"), ", "),
        "extra_headers": array_join(sort_array(extra_headers), ", "),
    }
    has_table = col("verdict") != "no_table"
    metric_columns = (
        when(has_table, value).alias(name) for name, value in metrics.items()
    )
    return parsed_df.select("page_id", "verdict", *metric_columns)


def check_calendar_month(pages: DataFrame) -> DataFrame:
    """Label each page in market time and check that its date picker shows the month it was fetched in.

    A mismatch means the page contains data for the right day of the wrong month.
    """
    calendar_text = normalize_whitespace(
        text_of(let(tidy("html"), _CALENDAR_HEADER.first))
    )
    labelled_df = repartition_for_parsing(pages).select(
        "page_id",
        to_market_date("fetched_at").alias("local_date"),
        month_label("fetched_at").alias("month_label"),
        file_stamp("fetched_at").alias("file_stamp"),
        calendar_text.alias("calendar_text"),
    )
    return labelled_df.withColumn(
        "same_month", col("calendar_text").eqNullSafe(col("month_label"))
    )
