"""Parsing for exports of hand-edited report tabs, each with its own header row and column order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    exists,
    get,
    posexplode,
    struct,
    when,
)

from bellsift.functions.cells import header_index
from bellsift.functions.dates import parse_day_first_date, parse_iso_date
from bellsift.functions.numbers import parse_whole_number
from bellsift.functions.text import is_filled
from bellsift.operators.joins import lookup_join

HEADER_ROW = 1

# Maps each tab name to the report it contains.
TAB_TO_REPORT = {
    "Daily": "daily",
    "Cummulative": "cumulative",
    "Higher Price": "higher_price",
    "Non Regular": "non_regular",
    "> 5000 Lot": "lot_5000",
}

REPORT_KEY = ("tab_name", "report_date", "symbol")


def data_rows(sheet_rows: DataFrame) -> DataFrame:
    """Return distinct data rows with their tab's `headers`, dropping blank rows and repeated header rows."""
    headers = sheet_rows.where((col("row_no") == HEADER_ROW) & col("cells").isNotNull())
    rows = sheet_rows.where((col("row_no") > HEADER_ROW) & exists("cells", is_filled))
    with_headers = lookup_join(
        rows.distinct(),
        headers.select("tab_id", col("cells").alias("headers")).distinct(),
        ["tab_id"],
    )
    return with_headers.where(col("cells") != col("headers"))


def explode_cells_by_header(rows: DataFrame) -> DataFrame:
    """Explode each data row into one row per header. Missing cells are null and extra cells are dropped."""
    return rows.select("*", posexplode("headers").alias("place", "header")).select(
        "tab_id",
        "row_no",
        (col("place") + 1).alias("col_no"),
        "tab_name",
        "header",
        get("cells", "place").alias("cell"),
    )


def parse_sheet_rows(rows: DataFrame) -> DataFrame:
    """Parse `report_date`, `symbol` and `price` from each row, adding a rejection `reason` if any is invalid.

    The non-regular report tabs label the price column "Penutupan", the exchange's term for the closing price.
    """
    price_header = when(array_contains("headers", "price"), "price").otherwise(
        "Penutupan"
    )
    raw_date, symbol, raw_price = (
        get("cells", header_index("headers", name))
        for name in ("date", "symbol", price_header)
    )
    parsed = rows.withColumns(
        {
            "report_date": coalesce(
                parse_iso_date(raw_date), parse_day_first_date(raw_date)
            ),
            "symbol": symbol,
            "price": parse_whole_number(raw_price),
        }
    )
    reason = (
        when(col("report_date").isNull(), "bad_date")
        .when(~is_filled("symbol"), "no_symbol")
        .when(col("price").isNull(), "bad_price")
    )
    return parsed.withColumn("reason", reason)


def deduplicate_report_rows(valid_rows: DataFrame) -> DataFrame:
    """Keep the latest row for each report, date and symbol, with the number of occurrences in `copies`."""
    latest = F.max(struct("tab_id", "row_no", "price")).alias("last")
    return (
        valid_rows.groupBy(*REPORT_KEY)
        .agg(latest, count("*").alias("copies"))
        .select(*REPORT_KEY, "last.*", "copies")
    )
