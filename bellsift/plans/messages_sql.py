"""DuckDB SQL equivalents of the message queries."""

from bellsift.plans.exchange_sql import DETAIL_LINK, NONREG_LISTS, date_text
from bellsift.plans.grids_sql import ACCUMULATION_LISTS
from bellsift.plans.studies_sql import ALL_SHORTLISTS
from bellsift.plans.trades_sql import TRADE_SHORTLIST, shortlist


def _join_lines(*lines: str) -> str:
    return f"concat({', chr(10), '.join(lines)})"


def _bold(*parts: str) -> str:
    return f"concat('<b>', {', '.join(parts)}, '</b>')"


def _format_field(label: str, value: str, before: str = "", after: str = "") -> str:
    return f"concat('<b>{label}</b>: {before}', {value}, '{after}')"


def _format_integer(expr: str) -> str:
    return f"format('{{:,}}', {expr})"


def _format_rounded(expr: str) -> str:
    return _format_integer(f"printf('%.0f', {expr})::HUGEINT")


_BLANK = "''"
_HEADING = f"concat('<a href = ''', {DETAIL_LINK}, '''>', symbol, '</a>')"
_FLAG_FIELDS = [
    _format_field(flag, flag) for flag in ("pinky", "crossing", "unusual", "likuid")
]
_SYMBOL_LIST = "string_agg(symbol, ', ' ORDER BY list_pos)"

_ACCUMULATION_SUMMARY = _join_lines(
    _bold(
        "run_date",
        "' - TOP '",
        "CASE report WHEN 'daily' THEN 'DAILY' ELSE 'CUMMULATIVE' END",
        "' ACUM'",
    ),
    _BLANK,
    _bold("'NON RETAIL'"),
    f"{_SYMBOL_LIST} FILTER (flow_method = 'non-retail')",
    _BLANK,
    _bold("'MARKET MAKER'"),
    f"{_SYMBOL_LIST} FILTER (flow_method = 'market maker')",
)
_DAILY_BODY = _join_lines(
    *(
        _HEADING,
        _BLANK,
        _format_field("Price", "price"),
        _format_field("1d Price Change", "pct_1d", after="%"),
        *_FLAG_FIELDS,
    ),
    *(
        _BLANK,
        _bold("upper(flow_method)"),
        *(_format_field(f"d-{n}", f"dn_{n}", after="%") for n in range(5)),
    ),
    *(_BLANK, *(_format_field(f"w-{n}", f"wn_{n}", after="%") for n in range(1, 5))),
)
_CUMULATIVE_BODY = _join_lines(
    *(_HEADING, _BLANK, _format_field("Price", "price")),
    *(
        _format_field(f"{n}d Price Change", f"pct_{n}d", after="%")
        for n in (3, 5, 10, 20)
    ),
    *(*_FLAG_FIELDS, _BLANK, _bold("upper(flow_method)")),
    *(_format_field(f"cn-{n}", f"cn_{n}", after="%") for n in (3, 5, 10, 20)),
    _BLANK,
)
_NONREG_SUMMARY = _join_lines(
    _bold(
        date_text("max(tanggal_perdagangan_terakhir) FILTER (list_pos = 1)"),
        "' - TOP NON REGULAR '",
        "CASE report WHEN 'non_regular' THEN 'TRANSACTION VALUE' ELSE 'HIGHER PRICE' END",
    ),
    _BLANK,
    _SYMBOL_LIST,
)
_RATIO = "printf('%.1f', value_ratio)"
_NONREG_BODY = _join_lines(
    *(
        _HEADING,
        _BLANK,
        _format_field("Last Price", "penutupan"),
        _format_field("Highest Price", "tertinggi"),
    ),
    _format_field(
        "Avg Non Reg Price",
        "printf('%.0f', avg_nonreg_price), ' (', CASE WHEN premium_pct > 0 THEN '+' END, printf('%.1f', premium_pct)",
        after="%)",
    ),
    _BLANK,
    _format_field("Volume", _format_rounded("volume::DOUBLE / 100"), after=" Lot"),
    _format_field("Value", _format_integer("nilai"), before="Rp"),
    _format_field("Frekuensi", "frekuensi"),
    _BLANK,
    _format_field(
        "Non Reg Volume",
        _format_rounded("non_regular_volume::DOUBLE / 100"),
        after=" Lot",
    ),
    _format_field("Non Reg Value", _format_integer("non_regular_value"), before="Rp"),
    _format_field("Non Reg Frekuensi", _format_integer("non_regular_frequency")),
    _format_field(
        "Non Reg Value Ratio",
        _format_integer(f"{_RATIO}[:-3]::HUGEINT") + f", {_RATIO}[-2:]",
        after="x",
    ),
)
_TRADE_SUMMARY = _join_lines(_bold("run_date", "' - '", "title"), _BLANK, _SYMBOL_LIST)
_TRADE_BODY = _join_lines(
    *(
        _HEADING,
        _BLANK,
        _format_field("Price", "price, ' (', price_change", after=")"),
        _format_field("Total Count", "total_count"),
    ),
    _format_field("Total Lot", _format_integer("total_lot"), after=" Lot"),
    _format_field("Total Value", _format_integer("total_value"), "Rp", " Ribu"),
    *(
        _BLANK,
        *(_format_field(f"{side} Count", f"{side}_count") for side in ("Buy", "Sell")),
    ),
    *(
        _BLANK,
        *(
            _format_field(f"{side} Lot", _format_integer(f"{side}_lot"), after=" Lot")
            for side in ("Buy", "Sell")
        ),
    ),
    *(
        _BLANK,
        *(
            _format_field(
                f"{side} Value", _format_integer(f"{side}_value"), "Rp", " Ribu"
            )
            for side in ("Buy", "Sell")
        ),
    ),
)

MSG_ACCUMULATION_SUMMARY = f"""
SELECT run_date, report, {_ACCUMULATION_SUMMARY} AS body FROM ({ACCUMULATION_LISTS}) GROUP BY run_date, report"""

MSG_ACCUMULATION_DAILY = f"""
SELECT run_date, symbol, {_DAILY_BODY} AS body FROM ({ACCUMULATION_LISTS}) WHERE report = 'daily'"""

MSG_ACCUMULATION_CUMULATIVE = f"""
SELECT run_date, symbol, {_CUMULATIVE_BODY} AS body FROM ({ACCUMULATION_LISTS}) WHERE report = 'cumulative'"""

MSG_NONREG_SUMMARY = f"""
SELECT run_date, report, {_NONREG_SUMMARY} AS body FROM ({NONREG_LISTS}) GROUP BY run_date, report"""

MSG_NONREG_SYMBOL = (
    f"SELECT run_date, report, symbol, {_NONREG_BODY} AS body FROM ({NONREG_LISTS})"
)

MSG_TRADE_SUMMARY = f"""
SELECT run_date, report, {_TRADE_SUMMARY} AS body
FROM (SELECT *, 'lot_5000' AS report, 'TOP MIN 5000 LOT FILTERED' AS title FROM ({TRADE_SHORTLIST})
      UNION ALL SELECT *, 'lot_1000', 'TOP MIN 1000 LOT PRICE > 1000 FILTERED' FROM ({shortlist(1000, 1000)}))
GROUP BY run_date, report, title"""

MSG_TRADE_SYMBOL = (
    f"SELECT run_date, symbol, {_TRADE_BODY} AS body FROM ({TRADE_SHORTLIST})"
)

MSG_SUMMARY_PARTS = f"""
SELECT run_date, report, (list_pos + 99) // 100 AS part_no, min(list_pos) AS first_pos, max(list_pos) AS last_pos,
       concat('<b>', run_date, ' - TOP ',
              CASE report WHEN 'daily' THEN 'DAILY ACUM' WHEN 'cumulative' THEN 'CUMMULATIVE ACUM'
                          WHEN 'higher_price' THEN 'NON REGULAR HIGHER PRICE'
                          WHEN 'non_regular' THEN 'NON REGULAR TRANSACTION VALUE' ELSE 'MIN 5000 LOT FILTERED' END,
              '</b> (', min(list_pos), '-', max(list_pos), ')', chr(10), chr(10), {_SYMBOL_LIST}) AS body
FROM ({ALL_SHORTLISTS}) GROUP BY run_date, report, part_no"""


def messages(accumulation_sql: str, nonreg_sql: str, trade_sql: str) -> str:
    """Build SQL that renders the summary and per-symbol messages for the three given shortlist queries."""
    return f"""
    SELECT run_date, report, 0 AS list_pos, NULL AS symbol, {_ACCUMULATION_SUMMARY} AS body
    FROM ({accumulation_sql}) GROUP BY run_date, report
    UNION ALL SELECT run_date, report, 0, NULL, {_NONREG_SUMMARY} FROM ({nonreg_sql}) GROUP BY run_date, report
    UNION ALL SELECT run_date, 'lot_5000', 0, NULL, {_TRADE_SUMMARY}
    FROM (SELECT *, 'TOP MIN 5000 LOT FILTERED' AS title FROM ({trade_sql})) GROUP BY run_date, title
    UNION ALL
    SELECT run_date, report, list_pos, symbol, CASE report WHEN 'daily' THEN {_DAILY_BODY} ELSE {_CUMULATIVE_BODY} END
    FROM ({accumulation_sql})
    UNION ALL SELECT run_date, report, list_pos, symbol, {_NONREG_BODY} FROM ({nonreg_sql})
    UNION ALL SELECT run_date, 'lot_5000', list_pos, symbol, {_TRADE_BODY} FROM ({trade_sql})"""


MESSAGE_OUTBOX = f"""
SELECT run_date, report, symbol, body, row_number() OVER (PARTITION BY run_date ORDER BY
    list_position(['daily', 'cumulative', 'higher_price', 'non_regular', 'lot_5000'], report), list_pos) AS message_no
FROM ({messages(ACCUMULATION_LISTS, NONREG_LISTS, TRADE_SHORTLIST)})"""

MESSAGE_ATTACHMENTS = rf"""
WITH lists AS ({ACCUMULATION_LISTS}),
expected AS (
    SELECT run_date, report, list_pos, unnest([0, 1, 2, 3]) AS slot, symbol,
           concat(run_date, '_', symbol, '_', unnest(['tc_overview', 'tc_detail', 'bp', 'pc']), '.png') AS file_name
    FROM lists
    UNION ALL
    SELECT run_date, report, 0, unnest([0, 1]), NULL,
           concat(run_date, '_', unnest(['nr', 'm']), '_', replace(report, 'cumulative', 'cummulative'), '.png')
    FROM (SELECT DISTINCT run_date, report FROM lists)),
files AS (
    SELECT file_path, modified_at, string_split(file_path, '/')[-1] AS file_name
    FROM (SELECT replace(file_path, '\', '/') AS file_path, modified_at FROM shot_files))
SELECT run_date, report, list_pos, slot, symbol, slot = 0 AS has_caption,
       first(file_path ORDER BY modified_at DESC, file_path) AS file_path
FROM expected JOIN files USING (file_name) GROUP BY run_date, report, list_pos, slot, symbol"""

MESSAGE_DELIVERY_RETRY = f"""
WITH tries AS (
    SELECT run_date, message_no, count(DISTINCT sent_at) AS attempts, max(sent_at) AS last_sent_at,
           first(outcome ORDER BY sent_at DESC, receipt_id DESC) AS last_outcome,
           bool_or(outcome = 'delivered') AS is_delivered
    FROM delivery_receipts GROUP BY run_date, message_no)
SELECT run_date, message_no, row_number() OVER (ORDER BY run_date, message_no) AS retry_pos, report, symbol, body,
       coalesce(attempts, 0) AS attempts, last_sent_at, last_outcome
FROM ({MESSAGE_OUTBOX}) LEFT JOIN tries USING (run_date, message_no) WHERE is_delivered IS NOT TRUE"""

_REPORT_SNAPSHOT = f"""
SELECT run_date, report, symbol, list_pos, {_NONREG_BODY} AS body FROM ({NONREG_LISTS})
UNION ALL SELECT run_date, 'lot_5000', symbol, list_pos, {_TRADE_BODY} FROM ({TRADE_SHORTLIST})"""


def _filter_on_time_rows(table: str, arrival_time_column: str) -> str:
    return f"(FROM {table} WHERE (make_timestamp(epoch_us({arrival_time_column})) + INTERVAL 7 HOUR)::DATE <= run_date)"


_EVENING_SNAPSHOT = _REPORT_SNAPSHOT.replace(
    "exchange_rows", _filter_on_time_rows("exchange_rows", "fetched_at")
).replace("trade_prints", _filter_on_time_rows("trade_prints", "received_at"))

REPORT_CORRECTIONS = f"""
SELECT run_date, report, symbol,
       CASE WHEN evening.body IS NULL THEN 'added' WHEN final.body IS NULL THEN 'withdrawn' ELSE 'revised' END
           AS correction,
       evening.list_pos AS evening_pos, final.list_pos AS final_pos,
       evening.body AS evening_body, final.body AS final_body
FROM ({_EVENING_SNAPSHOT}) evening FULL JOIN ({_REPORT_SNAPSHOT}) final USING (run_date, report, symbol)
WHERE evening.body IS DISTINCT FROM final.body"""
