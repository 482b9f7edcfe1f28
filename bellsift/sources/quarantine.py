"""Common quarantine schema for rejected pages, rows and picks, so that bad records don't fail a run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from bellsift.functions import ColumnOrName, as_column

QUARANTINE_SCHEMA = (
    "run_date date, is_dated boolean, item string, reason string, "
    "page_id bigint, row_no int, report string, symbol string, raw_value string"
)
_REFERENCE_COLUMN_TYPES = {
    "page_id": "bigint",
    "row_no": "int",
    "report": "string",
    "symbol": "string",
}


def to_quarantine_rows(
    rejected_df: DataFrame,
    item_type: str,
    reason: ColumnOrName,
    raw_value: Column | None = None,
) -> DataFrame:
    """Convert rejected `page`, `row` or `pick` records to the quarantine schema, keeping any source identifiers.

    When `is_dated` is false, the session date is unknown and `run_date` is the page's fetch date.
    """
    input_columns = rejected_df.columns
    return rejected_df.select(
        "run_date",
        "is_dated" if "is_dated" in input_columns else lit(True).alias("is_dated"),
        lit(item_type).alias("item"),
        as_column(reason).alias("reason"),
        *(
            name if name in input_columns else lit(None).cast(data_type).alias(name)
            for name, data_type in _REFERENCE_COLUMN_TYPES.items()
        ),
        lit(raw_value).cast("string").alias("raw_value"),
    )
