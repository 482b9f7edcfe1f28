"""Parse saved accumulation grid pages: a header row, a filter row, then ranked data rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    inline,
    lit,
    posexplode,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from bellsift.functions import let
from bellsift.functions.cells import (
    has_width_mismatch,
    header_indexes,
    select_cells_by_header,
)
from bellsift.functions.dates import DateRange, extract_bracketed_date, to_market_date
from bellsift.functions.html import (
    Element,
    get_attribute,
    insert_implied_end_tags,
    text_of,
    tidy,
    trimmed_text_of,
)
from bellsift.functions.numbers import parse_delimited_indexes
from bellsift.operators.frames import with_columns_once
from bellsift.runtime.sizing import repartition_for_parsing
from bellsift.sources.quarantine import to_quarantine_rows
from bellsift.sources.tables import GRID_CELLS, VIEW_COLUMNS

_FIRST_DATA_ROW = 3
_WATCHLIST_STAR = "\N{WHITE MEDIUM STAR}"
_SUMMARY = Element("div").where("id", "market-summary")
_CELL_VALUE = Element("div").where_word("class", "dash-cell-value")


def with_page_dates(pages: DataFrame) -> DataFrame:
    """Replace each page's HTML with cleaned `markup`, and add `label_text` (the title), `run_date` and `fetch_date`.

    The session date appears only in the title, and a page may be fetched long after that date.
    """
    cleaned_df = with_columns_once(
        repartition_for_parsing(pages), markup=tidy("html")
    ).drop("html")
    labelled_df = with_columns_once(
        cleaned_df,
        label_text=text_of(let(_SUMMARY.first("markup"), Element("label").first)),
    )
    return labelled_df.withColumns(
        {
            "run_date": extract_bracketed_date("label_text"),
            "fetch_date": to_market_date("fetched_at"),
        }
    )


def _normalize_column_name(header_tag: Column) -> Column:
    """Normalize a grid header to a column name, e.g. `%1d` to `pct_1d` and `dn-0` to `dn_0`."""
    header = coalesce(get_attribute(header_tag, "data-dash-column"), lit(""))
    return replace(replace(header, lit("%"), lit("pct_")), lit("-"), lit("_"))


def _extract_cell_text(cell: Column) -> Column:
    value = let(coalesce(_CELL_VALUE.first(cell), lit("")), Element("p").first_or_whole)
    return replace(trimmed_text_of(value), lit(_WATCHLIST_STAR))


def _extract_row_cells(row: Column) -> Column:
    return transform(Element("td").every(row), _extract_cell_text)


def parse_pages(pages: DataFrame, dates: DateRange = DateRange()) -> DataFrame:
    """Parse the pages within `dates`, replacing their HTML with `headers`, `rows` of cells and a `verdict`.

    `verdict` is one of `no_headers`, `no_date`, `bad_width` or `ok`. If a page has no date, `run_date`
    falls back to its fetch date. Cells are never parsed for pages outside the date range.
    """
    dated_df = with_page_dates(pages).withColumns(
        {
            "is_dated": col("run_date").isNotNull(),
            "run_date": coalesce("run_date", "fetch_date"),
        }
    )
    html_rows_df = with_columns_once(
        dated_df.where(dates.holds()),
        lines=let(insert_implied_end_tags("markup"), Element("tr").every),
    )
    parsed_df = with_columns_once(
        html_rows_df,
        headers=transform(
            Element("th").opening_tags(get("lines", 0)), _normalize_column_name
        ),
        rows=transform(
            F.slice("lines", _FIRST_DATA_ROW, array_size("lines")), _extract_row_cells
        ),
    )
    parse_status = (
        when(get("headers", 0).isNull(), "no_headers")
        .when(~col("is_dated"), "no_date")
        .when(has_width_mismatch("headers", "rows"), "bad_width")
        .otherwise("ok")
    )
    date_columns = ("run_date", "is_dated", "fetch_date", "label_text")
    return parsed_df.select(
        "page_id",
        *date_columns,
        *VIEW_COLUMNS,
        "headers",
        "rows",
        parse_status.alias("verdict")
    )


def page_rows(parsed_df: DataFrame) -> DataFrame:
    """Explode valid pages into data rows with named columns, dropping empty rows and duplicates within each page.

    Sorting a page's rows makes duplicates adjacent, so they can be removed without a shuffle.
    """
    numbered_rows = transform(
        "rows",
        lambda cells, index: struct(cells.alias("cells"), (index + 1).alias("row_no")),
    )
    valid_df = with_columns_once(
        parsed_df.where(col("verdict") == "ok"),
        ordered=sort_array(numbered_rows),
        places=header_indexes("headers", GRID_CELLS),
    )
    distinct_rows = F.filter(
        "ordered",
        lambda row, index: ~row["cells"].eqNullSafe(get("ordered", index - 1)["cells"]),
    )
    return (
        valid_df.select("*", inline(distinct_rows))
        .where(array_size("cells") > 0)
        .select(
            "page_id",
            "row_no",
            "run_date",
            *VIEW_COLUMNS,
            *select_cells_by_header("cells", "places", GRID_CELLS)
        )
    )


def rejected_pages(parsed_df: DataFrame) -> DataFrame:
    """Return quarantine rows for pages that failed validation, including the page title."""
    return to_quarantine_rows(
        parsed_df.where(col("verdict") != "ok"), "page", "verdict", col("label_text")
    )


def extract_selected_rows(pages: DataFrame) -> DataFrame:
    """Return one row for each grid row the user selected on a page, numbered in selection order."""
    selections_df = pages.select(
        "page_id",
        posexplode(parse_delimited_indexes("ticked")).alias("place", "row_index"),
    )
    return selections_df.select(
        "page_id", (col("place") + 1).alias("item_no"), "row_index"
    )
