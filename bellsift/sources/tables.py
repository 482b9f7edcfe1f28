"""Schemas and readers for the landed tables.

IDs reflect ingestion order. Timestamps are instants; `run_date` is the trading session.
"""

from pyspark.sql import DataFrame, SparkSession

# Ordering columns for rows parsed from pages, used in place of `row_id`.
PAGE_ORDER = ("page_id", "row_no")

# Columns of the exchange's daily summary, keeping the exchange's own names and spelling.
EXCHANGE_CELLS = (
    "kode_saham",
    "tanggal_perdagangan_terakhir",
    "open_price",
    "penutupan",
    "terendah",
    "tertinggi",
    "selisih",
    "volume",
    "nilai",
    "frekuensi",
    "non_regular_volume",
    "non_regular_value",
    "non_regular_frequency",
    "listed_shares",
    "tradeble_shares",
    "offer",
    "offer_volume",
    "bid",
    "bid_volume",
)

# Columns of the accumulation grids: flags, then the percent changes and net flows for each view type.
FLAG_CELLS = ("likuid", "pinky", "crossing", "unusual")
DAILY_FLOW_CELLS = (
    "dn_0",
    "dn_1",
    "dn_2",
    "dn_3",
    "dn_4",
    "wn_1",
    "wn_2",
    "wn_3",
    "wn_4",
)
DAILY_CELLS = ("pct_1d", *DAILY_FLOW_CELLS)
CUMULATIVE_CELLS = (
    "pct_3d",
    "pct_5d",
    "pct_10d",
    "pct_20d",
    "cn_3",
    "cn_5",
    "cn_10",
    "cn_20",
)
GRID_CELLS = ("symbol", "price", *FLAG_CELLS, *DAILY_CELLS, *CUMULATIVE_CELLS)
VIEW_COLUMNS = ("summary_mode", "flow_method", "liquid_only")
VIEW_SCHEMA = "summary_mode string, flow_method string, liquid_only boolean"


def string_columns_ddl(*names: str) -> str:
    """Build a DDL fragment that declares the given columns as strings."""
    return ", ".join(f"{name} string" for name in names)


SCHEMAS = {
    "trade_prints": (
        "row_id bigint, run_date date, trade_number bigint, traded_at timestamp, received_at timestamp, "
        "code string, trade_action string, price_change string, price string, lot string"
    ),
    "feed_pages": (
        "page_id bigint, drain_id bigint, run_date date, min_lot int, price_from int, "
        "cursor_sent string, fetched_at timestamp, http_status int, body string"
    ),
    "exchange_rows": f"row_id bigint, run_date date, fetched_at timestamp, {string_columns_ddl(*EXCHANGE_CELLS)}",
    "exchange_pages": "page_id bigint, run_date date, fetched_at timestamp, html string",
    "screener_rows": f"row_id bigint, run_date date, {VIEW_SCHEMA}, {string_columns_ddl(*GRID_CELLS)}",
    "screener_pages": f"page_id bigint, fetched_at timestamp, {VIEW_SCHEMA}, ticked string, html string",
    "detail_pages": "page_id bigint, symbol string, fetched_at timestamp, html string",
    "shot_files": "file_path string, size_bytes bigint, modified_at timestamp",
    "page_shots": "file_path string, size_bytes bigint, modified_at timestamp",
    "delivery_receipts": "receipt_id bigint, run_date date, message_no bigint, sent_at timestamp, outcome string",
    "sheet_rows": "tab_id bigint, tab_name string, row_no int, cells array<string>",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a landed table: a Parquet file or folder named after the table."""
    return f"{data_dir}/{name}.parquet"


def read_table_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a landed table from `path`. The explicit schema avoids an inference job and fails fast on type changes."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table from its default path under `data_dir`."""
    return read_table_at(spark, get_table_path(data_dir, name), name)
