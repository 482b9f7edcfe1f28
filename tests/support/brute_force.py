"""Plain Python reference implementations of the HTML queries, evaluated one page at a time.

For jobs with steps downstream of parsing, the parsed rows are registered in DuckDB in place of the
history table so that the screener SQL runs against them.
"""

import base64
import binascii
import re
from collections import defaultdict
from datetime import UTC, date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from bellsift.plans import exchange_sql, grids_sql, messages_sql, pages_sql, trades_sql
from bellsift.sources.quotes import MEASURE_COLUMN_MAP
from bellsift.sources.tables import (
    EXCHANGE_CELLS,
    GRID_CELLS,
    VIEW_COLUMNS,
    get_table_path,
)
from tests.support import dom
from tests.support.compare import create_sql_connection, fetch_sql_rows

EXCHANGE_HEADERS = {
    cell: " ".join(word.capitalize() for word in cell.split("_"))
    for cell in EXCHANGE_CELLS
}
MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


def _read_table(data_dir, table_name):
    return pq.read_table(get_table_path(data_dir, table_name)).to_pylist()


def _select_fields(row, *names):
    return {name: row[name] for name in names}


def _market_time(page):
    return page["fetched_at"].astimezone(UTC) + timedelta(hours=7)


def _get_cell(headers, cells, name):
    return cells[headers.index(name)] if name in headers[: len(cells)] else None


def _parse_label_and_date(tree):
    summary = tree.first(
        "div", lambda attributes: attributes.get("id") == "market-summary"
    )
    label = summary and summary.first("label")
    text = label and label.text()
    match = re.search(r"\[([0-9]{4}-[0-9]{2}-[0-9]{2})\]", text or "")
    try:
        return text, match and date.fromisoformat(match[1])
    except ValueError:
        return text, None


def screener_page_date(data_dir):
    rows = []
    for page in _read_table(data_dir, "screener_pages"):
        label, run_date = _parse_label_and_date(dom.parse(page["html"]))
        fetch_date = _market_time(page).date()
        lag_days = (fetch_date - run_date).days if run_date else None
        rows.append(
            dict(
                page_id=page["page_id"],
                label_text=label,
                run_date=run_date,
                fetch_date=fetch_date,
                lag_days=lag_days,
            )
        )
    return rows


def _extract_grid_value(cell):
    value = cell.first(
        "div",
        lambda attributes: "dash-cell-value" in attributes.get("class", "").split(),
    )
    return (value.first("p") or value).trimmed_text().replace("⭐", "") if value else ""


def _parse_grid_layout(page):
    tree = dom.parse(page["html"])
    row_nodes, (_, run_date) = tree.every("tr"), _parse_label_and_date(tree)
    raw_headers = [
        header.attributes.get("data-dash-column", "")
        for row_node in row_nodes[:1]
        for header in row_node.every("th")
    ]
    headers = [header.replace("%", "pct_").replace("-", "_") for header in raw_headers]
    data = [
        [_extract_grid_value(cell) for cell in row_node.every("td")]
        for row_node in row_nodes[2:]
    ]
    max_width = max(map(len, data or [headers]))
    errors = {
        "no_headers": not headers,
        "no_date": not run_date,
        "bad_width": max_width != len(headers),
    }
    return (
        next((error for error, failed in errors.items() if failed), "ok"),
        run_date,
        headers,
        data,
    )


def screener_grid_scan(data_dir):
    return [
        {
            **_select_fields(page, "page_id", *VIEW_COLUMNS),
            "row_no": index + 1,
            "run_date": run_date,
        }
        | {name: _get_cell(headers, cells, name) for name in GRID_CELLS}
        for page in _read_table(data_dir, "screener_pages")
        for verdict, run_date, headers, data in [_parse_grid_layout(page)]
        if verdict == "ok"
        for index, cells in enumerate(data)
        if cells and cells not in data[:index]
    ]


def _parse_exchange_layout(page):
    table = dom.parse(page["html"]).first(
        "table", lambda attributes: attributes.get("id") == "vgt-table"
    )
    head, body = (table and table.first(name) for name in ("thead", "tbody"))
    if not (head and head.first("tr") and body):
        return "no_table", None, None
    raw_headers = [
        (header.first("span") or header).trimmed_text()
        for header in head.first("tr").every("th")
    ]
    headers = ["No", *raw_headers[1:]][: len(raw_headers)]
    data = [
        [cell.trimmed_text() for cell in row_node.every("th", "td")]
        for row_node in body.every("tr")
    ]
    if set(EXCHANGE_HEADERS.values()) - set(headers):
        return "missing_header", headers, data
    return (
        "bad_width" if data and max(map(len, data)) != len(headers) else "ok",
        headers,
        data,
    )


def exchange_table_scan(data_dir):
    return [
        {**_select_fields(page, "page_id", "run_date"), "row_no": index + 1}
        | {
            name: _get_cell(headers, cells, header)
            for name, header in EXCHANGE_HEADERS.items()
        }
        for page in _read_table(data_dir, "exchange_pages")
        for verdict, headers, data in [_parse_exchange_layout(page)]
        if verdict == "ok"
        for index, cells in enumerate(data)
    ]


def table_cells(html):
    return [
        {
            "table_no": table_no,
            "row_no": row_no,
            "col_no": col_no,
            "is_header": cell.name == "th",
        }
        | {
            "cell_text": cell.trimmed_text(),
            "first_paragraph": cell.first("p") and cell.first("p").trimmed_text(),
        }
        for table_no, table in enumerate(dom.parse(html).every("table"), start=1)
        for row_no, row in enumerate(table.every("tr"), start=1)
        for col_no, cell in enumerate(row.every("td", "th"), start=1)
    ]


def exchange_page_check(data_dir):
    rows = []
    required_headers = set(EXCHANGE_HEADERS.values())
    for page in _read_table(data_dir, "exchange_pages"):
        verdict, headers, data = _parse_exchange_layout(page)
        row = dict.fromkeys(
            [
                "header_count",
                "data_rows",
                "short_rows",
                "missing_headers",
                "extra_headers",
            ]
        )
        if verdict != "no_table":
            row = dict(
                header_count=len(headers),
                data_rows=len(data),
                short_rows=sum(len(cells) < len(headers) for cells in data),
                missing_headers=", ".join(sorted(required_headers - set(headers))),
                extra_headers=", ".join(
                    sorted(set(headers) - required_headers - {"No"})
                ),
            )
        rows.append(dict(row, page_id=page["page_id"], verdict=verdict))
    return rows


def exchange_calendar_check(data_dir):
    rows = []
    for page in _read_table(data_dir, "exchange_pages"):
        calendar_header = dom.parse(page["html"]).first(
            "div", lambda attributes: attributes.get("class") == "mx-calendar-header"
        )
        calendar_text = calendar_header and " ".join(calendar_header.text().split())
        local_time = _market_time(page)
        month_label = f"{MONTHS[local_time.month - 1]} {local_time.year}"
        rows.append(
            dict(
                page_id=page["page_id"],
                local_date=local_time.date(),
                month_label=month_label,
                calendar_text=calendar_text,
            )
            | dict(
                file_stamp=f"{local_time:%Y%m%d_%H%M%S}",
                same_month=calendar_text == month_label,
            )
        )
    return rows


def _validate_detail_page(page):
    tree = dom.parse(page["html"])
    classes = [
        class_name
        for body in tree.every("body")[:1]
        for class_name in body.attributes.get("class", "").split()
    ]
    ids = {node.attributes.get("id") for node in tree.every()}
    button = tree.first(
        "button",
        lambda attributes: "maximize-transaction-chart" in attributes.get("id", ""),
    )
    return dict(
        page_id=page["page_id"],
        sidebar_state=classes[-1] if classes else None,
        usable=bool(
            classes and button and {"card-transaction-chart", "price-chart"} <= ids
        ),
        has_balance_chart="balance-position-chart" in ids,
    )


def _captures(data_dir):
    pages_by_symbol = defaultdict(list)
    for page in sorted(
        _read_table(data_dir, "detail_pages"),
        key=lambda page: (page["fetched_at"], page["page_id"]),
    ):
        pages_by_symbol[page["symbol"]].append(page)
    return pages_by_symbol


def detail_page_status(data_dir):
    return [
        dict(_validate_detail_page(pages[-1]), symbol=symbol, captures=len(pages))
        for symbol, pages in _captures(data_dir).items()
    ]


def _decoded_size(payload):
    try:
        return len(base64.b64decode(payload, validate=True))
    except (binascii.Error, ValueError):
        return None


def detail_inline_images(data_dir):
    rows = []
    for page in _read_table(data_dir, "detail_pages"):
        images = [
            (match[1], match[2], image.attributes.get("alt"))
            for image in dom.parse(page["html"]).every("img")
            if (
                match := re.match(
                    r"(?s)data:image/([A-Za-z]+);base64,(.*)",
                    image.attributes.get("src", ""),
                )
            )
        ]
        rows += [
            dict(
                _select_fields(page, "page_id", "symbol"),
                image_no=index + 1,
                image_type=image_type,
                payload=payload,
            )
            | dict(
                byte_count=_decoded_size(payload),
                caption=alt and alt.replace("\n", " "),
            )
            for index, (image_type, payload, alt) in enumerate(images)
        ]
    return rows


def shortlist_detail_enrichment(data_dir):
    rows, captures = [], _captures(data_dir)
    for pick in fetch_sql_rows(
        create_sql_connection(data_dir), grids_sql.ACCUMULATION_DAILY_LIST
    ):
        as_of_pages = [
            page
            for page in captures[pick["symbol"]]
            if _market_time(page).date() <= pick["run_date"]
        ]
        if as_of_pages and (page := _validate_detail_page(as_of_pages[-1]))["usable"]:
            prefix = f"screenshot/{pick['run_date']}_{pick['symbol']}"
            rows.append(
                _select_fields(pick, "run_date", "symbol", "list_pos")
                | _select_fields(page, "page_id", "has_balance_chart")
                | dict(
                    attachments=[
                        f"{prefix}_{chart_type}.png"
                        for chart_type in ("tc_overview", "tc_detail", "bp", "pc")
                    ]
                )
            )
    return rows


def _connect_with_page_rows(data_dir, table_name, page_rows):
    """Return a DuckDB connection with `page_rows` registered as `table_name` and `row_id` assigned in page order."""
    sorted_rows = sorted(page_rows, key=lambda row: (row["page_id"], row["row_no"]))
    schema = pq.read_schema(get_table_path(data_dir, table_name))
    connection = create_sql_connection(data_dir)
    connection.execute(f"DROP VIEW {table_name}")
    connection.register(
        table_name,
        pa.Table.from_pylist(
            [dict(row, row_id=n) for n, row in enumerate(sorted_rows)], schema
        ),
    )
    return connection


def _filter_usable_details(data_dir, shortlist_rows):
    """Keep rows whose symbol has a usable detail page, renumber `list_pos` and add the page link."""
    usable_symbols = {
        status["symbol"] for status in detail_page_status(data_dir) if status["usable"]
    }
    rows_by_report = defaultdict(list)
    for row in sorted(shortlist_rows, key=lambda row: row["list_pos"]):
        if row["symbol"] in usable_symbols:
            rows_by_report[row["run_date"], row.get("report")].append(row)
    return [
        dict(
            row,
            list_pos=index + 1,
            link=f"https://screen.example/stock_detail/{row['symbol']}",
        )
        for rows in rows_by_report.values()
        for index, row in enumerate(rows)
    ]


def accumulation_screener_job(data_dir):
    connection = _connect_with_page_rows(
        data_dir, "screener_rows", screener_grid_scan(data_dir)
    )
    sql = f"SELECT run_date, report, symbol, list_pos, flow_method, price FROM ({grids_sql.ACCUMULATION_LISTS})"
    return _filter_usable_details(data_dir, fetch_sql_rows(connection, sql))


def nonreg_screener_job(data_dir):
    connection = _connect_with_page_rows(
        data_dir, "exchange_rows", exchange_table_scan(data_dir)
    )
    columns = "run_date, report, symbol, list_pos, penutupan AS close_price, value_ratio, premium_pct"
    return _filter_usable_details(
        data_dir,
        fetch_sql_rows(
            connection, f"SELECT {columns} FROM ({exchange_sql.NONREG_LISTS})"
        ),
    )


def _get_counted_prints(data_dir, min_lot=5000, min_price=60):
    sql = f"""
    SELECT * FROM ({pages_sql.FEED_PRINTS}) WHERE min_lot = {min_lot} AND price_from = {min_price}
    QUALIFY page_id = min(page_id) OVER (PARTITION BY drain_id, cursor_sent)"""
    return fetch_sql_rows(create_sql_connection(data_dir), sql)


def large_trade_screener_job(data_dir, min_lot=5000, min_price=60):
    connection = _connect_with_page_rows(
        data_dir, "trade_prints", _get_counted_prints(data_dir, min_lot, min_price)
    )
    return _filter_usable_details(
        data_dir, fetch_sql_rows(connection, trades_sql.shortlist(min_lot, min_price))
    )


def lot_1000_screener_job(data_dir):
    return large_trade_screener_job(data_dir, min_lot=1000, min_price=1000)


def stored_editions(data_dir):
    symbols_by_edition = defaultdict(list)
    for job in (
        accumulation_screener_job,
        nonreg_screener_job,
        large_trade_screener_job,
    ):
        for row in job(data_dir):
            symbols_by_edition[row["run_date"], row.get("report", "lot_5000")].append(
                row["symbol"]
            )
    return [
        dict(
            run_date=run_date,
            report=report,
            symbols=len(symbols),
            messages=len(symbols) + 1,
        )
        | dict(first_symbol=symbols[0], last_symbol=symbols[-1])
        for (run_date, report), symbols in symbols_by_edition.items()
    ]


def _expected_names(message, date_texts):
    run_date = message["run_date"]
    report = message["report"]
    symbol = message["symbol"]
    if message["list_pos"]:
        prefix = (
            f"{date_texts.get((run_date, report, symbol), run_date) or ''}_{symbol}"
        )
        return [
            f"{prefix}_{chart_type}.png"
            for chart_type in ("tc_overview", "tc_detail", "bp", "pc")
        ]
    suffix = {"daily": "daily", "cumulative": "cummulative"}.get(report)
    return [
        f"{run_date}_{method_code}_{suffix}.png"
        for method_code in ("nr", "m")
        if suffix
    ]


def end_of_day_outbox(data_dir):
    connection = create_sql_connection(data_dir)
    for table, rows, sql in [
        ("screener_rows", screener_grid_scan(data_dir), grids_sql.ACCUMULATION_LISTS),
        ("exchange_rows", exchange_table_scan(data_dir), exchange_sql.NONREG_LISTS),
        ("trade_prints", _get_counted_prints(data_dir), trades_sql.TRADE_SHORTLIST),
    ]:
        history_connection = _connect_with_page_rows(data_dir, table, rows)
        shortlists = pa.table(history_connection.sql(sql))
        filtered_shortlists = pa.Table.from_pylist(
            _filter_usable_details(data_dir, shortlists.to_pylist()), shortlists.schema
        )
        connection.register(f"final_{table}", filtered_shortlists)
    sql = messages_sql.messages(
        "FROM final_screener_rows",
        "FROM final_exchange_rows",
        "FROM final_trade_prints",
    )
    date_expr = exchange_sql.date_text("tanggal_perdagangan_terakhir")
    date_rows = connection.sql(
        f"SELECT run_date, report, symbol, {date_expr} FROM final_exchange_rows"
    ).fetchall()
    screenshots = _read_table(data_dir, "page_shots")
    files = sorted(
        (-file["modified_at"].timestamp(), file["file_path"].replace("\\", "/"))
        for file in screenshots
    )
    latest_path_by_name = {path.rpartition("/")[2]: path for _, path in reversed(files)}
    return [
        dict(message, expected_paths=[f"screenshot/{name}" for name in names])
        | dict(
            attachments=[
                latest_path_by_name[name]
                for name in names
                if name in latest_path_by_name
            ]
        )
        | dict(has_caption=any(name in latest_path_by_name for name in names[:1]))
        for message in fetch_sql_rows(connection, sql)
        for names in [_expected_names(message, {row[:3]: row[3] for row in date_rows})]
    ]


def _is_invalid_number(cell, separator, max_digits):
    return not re.fullmatch(
        f"[0-9]{{1,{max_digits}}}", (cell or "").replace(separator, "")
    )


def end_of_day_quarantine(data_dir):
    quarantined = []
    usable_by_symbol = {
        status["symbol"]: status["usable"] for status in detail_page_status(data_dir)
    }

    def quarantine_if_invalid(screener, item_type, reason, record, *columns):
        identifiers = dict.fromkeys(
            ["page_id", "row_no", "report", "symbol"]
        ) | _select_fields(record, "run_date", *columns)
        if reason not in (None, "ok", "prints", "empty"):
            quarantined.append(
                dict(identifiers, screener=screener, item=item_type, reason=reason)
            )

    def validate_row(screener, row, symbol, **errors):
        reason = next((error for error, failed in errors.items() if failed), None)
        quarantine_if_invalid(
            screener,
            "row",
            reason,
            dict(row, symbol=symbol),
            "page_id",
            "row_no",
            "symbol",
        )

    for page in _read_table(data_dir, "screener_pages"):
        verdict, run_date, *_ = _parse_grid_layout(page)
        quarantine_if_invalid(
            "accumulation", "page", verdict, dict(page, run_date=run_date), "page_id"
        )
    for page in _read_table(data_dir, "exchange_pages"):
        quarantine_if_invalid(
            "nonreg", "page", _parse_exchange_layout(page)[0], page, "page_id"
        )
    feed_pages_sql = f"FROM ({pages_sql.FEED_PAGES}) SELECT page_id, run_date, verdict WHERE min_lot = 5000 AND price_from = 60"
    for page in fetch_sql_rows(create_sql_connection(data_dir), feed_pages_sql):
        quarantine_if_invalid("trades", "page", page["verdict"], page, "page_id")

    grid_rows = screener_grid_scan(data_dir)
    quotes = exchange_table_scan(data_dir)
    prints = _get_counted_prints(data_dir)
    modes = ["daily", "cumulative"]
    methods = ["non-retail", "market maker"]
    first_row_by_key = {}
    supported_rows = [
        row
        for row in grid_rows
        if row["flow_method"] in methods and row["summary_mode"] in modes
    ]
    supported_rows.sort(
        key=lambda row: (
            methods.index(row["flow_method"]),
            row["liquid_only"],
            row["page_id"],
            row["row_no"],
        )
    )
    for row in supported_rows:
        if (
            row["symbol"]
            and first_row_by_key.setdefault(
                (row["run_date"], row["summary_mode"], row["symbol"]), row
            )
            is row
        ):
            validate_row(
                "accumulation",
                row,
                row["symbol"],
                bad_price=_is_invalid_number(row["price"], "", 9),
            )
    for row in quotes:
        bad_measure = any(
            _is_invalid_number(row[column], ".", 18) for column in MEASURE_COLUMN_MAP
        )
        validate_row(
            "nonreg",
            row,
            row["kode_saham"],
            no_code=not row["kode_saham"],
            bad_measure=bad_measure,
        )
    for row in prints:
        numeric_errors = {
            f"bad_{column}": _is_invalid_number(row[column], ",", 9)
            for column in ("price", "lot")
        }
        validate_row(
            "trades", row, row["code"], no_code=row["code"] is None, **numeric_errors
        )

    for screener, table, rows, sql in [
        ("accumulation", "screener_rows", grid_rows, grids_sql.ACCUMULATION_LISTS),
        ("nonreg", "exchange_rows", quotes, exchange_sql.NONREG_LISTS),
        (
            "trades",
            "trade_prints",
            prints,
            f"SELECT *, 'lot_5000' AS report FROM ({trades_sql.TRADE_SHORTLIST})",
        ),
    ]:
        history_connection = _connect_with_page_rows(data_dir, table, rows)
        for pick in fetch_sql_rows(
            history_connection, f"SELECT run_date, report, symbol FROM ({sql})"
        ):
            reason = {None: "no_detail_page", False: "unusable_detail_page"}.get(
                usable_by_symbol.get(pick["symbol"])
            )
            quarantine_if_invalid(screener, "pick", reason, pick, "report", "symbol")
    return quarantined


def exchange_history_upsert(data_dir):
    sql = f"SELECT run_date, symbol, close_price, traded_value, nonreg_value FROM ({exchange_sql.EXCHANGE_CLEAN})"
    connections = (
        create_sql_connection(data_dir),
        _connect_with_page_rows(
            data_dir, "exchange_rows", exchange_table_scan(data_dir)
        ),
    )
    existing, incoming = (
        {
            (row["run_date"], row["symbol"]): row
            for row in fetch_sql_rows(connection, sql)
        }
        for connection in connections
    )
    return [
        dict(
            row,
            outcome=(
                "kept"
                if key not in incoming
                else "updated" if key in existing else "inserted"
            ),
        )
        for key, row in (existing | incoming).items()
    ]


def screener_history_replace(data_dir):
    key_columns = ("run_date", *VIEW_COLUMNS)
    existing = defaultdict(list)
    incoming = defaultdict(list)
    for symbols, rows in (
        (existing, _read_table(data_dir, "screener_rows")),
        (incoming, screener_grid_scan(data_dir)),
    ):
        for row in rows:
            symbols[tuple(row[name] for name in key_columns)].append(row["symbol"])
    return [
        dict(
            zip(key_columns, key),
            row_count=len(symbols),
            symbols=len(set(symbols) - {None}),
        )
        | dict(
            outcome=(
                "kept"
                if key not in incoming
                else "replaced" if key in existing else "added"
            )
        )
        for key, symbols in (existing | incoming).items()
    ]


PAGE_QUERIES = {
    query.__name__: query
    for query in (
        screener_page_date,
        screener_grid_scan,
        exchange_table_scan,
        exchange_page_check,
        exchange_calendar_check,
        detail_page_status,
        detail_inline_images,
        shortlist_detail_enrichment,
        accumulation_screener_job,
        nonreg_screener_job,
        large_trade_screener_job,
        lot_1000_screener_job,
        end_of_day_outbox,
        end_of_day_quarantine,
        exchange_history_upsert,
        screener_history_replace,
    )
}
