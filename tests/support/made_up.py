"""Builders for raw input rows and pages. All data is synthetic."""

import json
import uuid
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from bellsift.sources.exchange import EXPECTED_HEADERS
from bellsift.sources.tables import (
    EXCHANGE_CELLS,
    SCHEMAS,
    read_table_at,
    get_table_path,
)

DAY = date(2025, 9, 1)
MARKET_OPEN = datetime(2025, 9, 1, 2, 0, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

DEFAULT_QUOTE = dict.fromkeys(EXCHANGE_CELLS, "100") | {
    "kode_saham": "AAAAA",
    "tanggal_perdagangan_terakhir": "01 September 2025",
    "volume": "1.000",
    "nilai": "100.000",
    "non_regular_volume": "0",
    "non_regular_value": "0",
    "non_regular_frequency": "0",
}
# Five times the regular turnover, priced 25% above the high, so it qualifies for both non-regular reports.
NON_REGULAR_CELLS = {
    "non_regular_volume": "4.000",
    "non_regular_value": "500.000",
    "non_regular_frequency": "1",
}

_DEFAULT_VIEW = {
    "summary_mode": "daily",
    "flow_method": "non-retail",
    "liquid_only": False,
}
_COMMON_DEFAULTS = {
    "run_date": DAY,
    "fetched_at": MARKET_OPEN,
    "traded_at": MARKET_OPEN,
    "received_at": MARKET_OPEN,
    "modified_at": MARKET_OPEN,
}
_TABLE_DEFAULTS = {
    "trade_prints": {
        "code": "AAAAA",
        "trade_action": "buy",
        "price_change": "+1.00%",
        "price": "100",
        "lot": "5,000",
    },
    "feed_pages": {
        "drain_id": 1,
        "min_lot": 5000,
        "price_from": 60,
        "http_status": 200,
    },
    "exchange_rows": DEFAULT_QUOTE,
    "screener_rows": _DEFAULT_VIEW | {"symbol": "AAAAA", "price": "100"},
    "screener_pages": _DEFAULT_VIEW,
    "sheet_rows": {"tab_id": 1, "tab_name": "Daily"},
}


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def after_open(seconds: float) -> datetime:
    return MARKET_OPEN + timedelta(seconds=seconds)


def write_table(path: str | Path, name: str, rows: list[dict]) -> None:
    """Write partial rows to Parquet, filling omitted columns with sequential IDs and default values."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[name].split(","))
        ]
    )
    defaults = _COMMON_DEFAULTS | _TABLE_DEFAULTS.get(name, {})
    records = [
        {"row_id": row_id, "page_id": row_id, **defaults, **row}
        for row_id, row in enumerate(rows, start=1)
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for name in SCHEMAS:
        write_table(get_table_path(str(folder), name), name, tables.get(name, []))
    return str(folder)


def frame(spark, folder: Path, name: str, rows: list[dict]):
    path = folder / f"{uuid.uuid4().hex}.parquet"
    write_table(path, name, rows)
    return read_table_at(spark, str(path), name)


# Trailing text after a complete JSON object that could be mistaken for the end of an enclosing array.
JSON_SUFFIXES = (
    '],"x":[1',
    '],"closed":true}',
    "]}",
    '],"bodies":[{},{}',
    ',{"seal":1}]}',
)


def make_feed_body(*prints: dict) -> str:
    defaults = {
        "code": "AAAAA",
        "action": "buy",
        "change": "+1.00%",
        "price": "100",
        "lot": "5,000",
    }
    return json.dumps(
        {"data": {"running_trade": [defaults | record for record in prints]}}
    )


def grid_cell(value: str) -> str:
    return f'<td class="dash-cell"><div class="unfocused dash-cell-value">{value}</div></td>'


def make_grid_html(
    rows,
    headers=("symbol", "price"),
    title=f"Market summary [{DAY}]",
    render_cell=grid_cell,
) -> str:
    header_row = "".join(
        f'<th data-dash-column="{header}"><span>{header}</span></th>'
        for header in headers
    )
    data_rows = "\n".join(f"<tr>{''.join(map(render_cell, row))}</tr>" for row in rows)
    return (
        f'<html><body><div id="market-summary"><div class="card"><label>{title}</label></div>'
        f'<table><tbody><tr>{header_row}</tr><tr><th><input type="text"></th></tr>{data_rows}</tbody></table>'
        "</div></body></html>"
    )


def make_exchange_cells(**overrides: str) -> list[str]:
    return [(DEFAULT_QUOTE | overrides)[cell] for cell in EXCHANGE_CELLS]


def make_exchange_html(
    rows,
    headers=EXPECTED_HEADERS,
    render_cell="<td><span>{}</span></td>".format,
    month="Sep 2025",
) -> str:
    header_row = "".join(
        f"<th><span>{header}</span> <button><span>Sort</span></button></th>"
        for header in headers
    )
    data_rows = "\n".join(
        f"<tr><th>{row_no}</th>{''.join(map(render_cell, row))}</tr>"
        for row_no, row in enumerate(rows, start=1)
    )
    return (
        f'<html><body><div class="mx-calendar-header">{month}</div>'
        f'<table id="vgt-table"><thead><tr><th></th>{header_row}</tr></thead><tbody>{data_rows}</tbody></table>'
        "</body></html>"
    )


DETAIL_PARTS = (
    '<div class="card" id="card-transaction-chart"></div>',
    '<button id="b1-maximize-transaction-chart">+</button>',
    '<section id="price-chart"></section>',
)


def make_detail_html(
    parts=DETAIL_PARTS, body='<body class="layout sidebar-open">'
) -> str:
    return f"<html>{body}{''.join(parts)}</body></html>"


def make_usable_details(*symbols: str) -> list[dict]:
    return [{"symbol": symbol, "html": make_detail_html()} for symbol in symbols]
