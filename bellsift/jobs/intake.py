"""Ingest raw rows into typed tables, quarantining invalid rows so that one bad value doesn't abort a run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bellsift.operators.calendar import collect_distinct_dates
from bellsift.runtime.session import run_concurrently
from bellsift.runtime.workspace import materialize
from bellsift.sources import prints, quotes, sheets
from bellsift.storage.tables import (
    DatePartitionedTable,
    add_edition,
    get_next_edition,
    read_or_empty,
)


def _write_valid_and_rejected(
    raw: DataFrame, valid: DataFrame, rejected: DataFrame, path: str
) -> tuple[DatePartitionedTable, DatePartitionedTable]:
    """Overwrite the partitions for the dates in `raw`, in both the table at `path` and its quarantine."""
    spark = raw.sparkSession
    dates = collect_distinct_dates(raw)
    table = DatePartitionedTable(spark, path, valid.schema)
    quarantine = DatePartitionedTable(spark, f"{path}_quarantine", rejected.schema)
    run_concurrently(
        spark,
        lambda: table.replace(valid, dates),
        lambda: quarantine.replace(rejected, dates),
    )
    return table, quarantine


def ingest_prints(
    raw: DataFrame, output_dir: str, strict: bool = False
) -> tuple[DatePartitionedTable, DatePartitionedTable]:
    """Write valid prints to a typed table and quarantine the rest with all their raw values and a reason.

    With `strict`, an unparseable number raises `InvalidPrintError` before anything is written.
    """
    if strict:
        prints.validate_numeric_fields(raw)
    return _write_valid_and_rejected(
        raw,
        prints.parse_valid_prints(raw).drop("code"),
        prints.get_rejected_prints(raw),
        f"{output_dir}/prints",
    )


def ingest_exchange_rows(
    raw: DataFrame, output_dir: str
) -> tuple[DatePartitionedTable, DatePartitionedTable]:
    """Write valid exchange rows to a typed table and quarantine one record per invalid cell."""
    invalid_cells = quotes.find_invalid_cells(raw).select(
        "row_id",
        "column_name",
        "run_date",
        col("symbol").alias("kode_saham"),
        "reason",
        "raw_value",
    )
    return _write_valid_and_rejected(
        raw, quotes.parse_valid_quotes(raw), invalid_cells, f"{output_dir}/captures"
    )


def import_sheets(exported: DataFrame, output_dir: str) -> DataFrame:
    """Import legacy report tabs into the typed `imported_reports` table and return the stored table.

    Rows without a valid date, symbol or price go to `imported_reports_quarantine` with their raw cells.
    Only missing rows are inserted, so rerunning completes an interrupted import.
    """
    spark = exported.sparkSession
    path = f"{output_dir}/imported_reports"
    parsed = materialize(
        sheets.parse_sheet_rows(sheets.data_rows(exported)).drop("headers")
    )
    valid = sheets.deduplicate_report_rows(parsed.where(col("reason").isNull()))
    rejected = parsed.where(col("reason").isNotNull()).select(
        "tab_id", "tab_name", "row_no", "reason", "cells"
    )
    run_concurrently(
        spark,
        lambda: _insert_missing_rows(valid, path, sheets.REPORT_KEY),
        lambda: _insert_missing_rows(
            rejected, f"{path}_quarantine", ("tab_id", "row_no")
        ),
    )
    return read_or_empty(spark, path, valid.schema)


def _insert_missing_rows(rows: DataFrame, path: str, key: Sequence[str]) -> None:
    existing = read_or_empty(rows.sparkSession, path, rows.schema)
    add_edition(
        rows.join(existing, list(key), "left_anti"),
        path,
        get_next_edition(rows.sparkSession, path),
    )
