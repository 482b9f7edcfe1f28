"""DuckDB SQL equivalents of the sheet queries."""

from bellsift.plans.exchange_sql import DETAIL_LINK, QUOTES
from bellsift.plans.grids_sql import ACCUMULATION_DAILY_LIST

DATA_ROWS = """
SELECT DISTINCT r.*, h.cells AS headers
FROM sheet_rows r JOIN sheet_rows h ON h.tab_id = r.tab_id AND h.row_no = 1 AND h.cells IS NOT NULL
WHERE r.row_no > 1 AND array_to_string(r.cells, '') <> '' AND r.cells IS DISTINCT FROM h.cells"""

SHEET_READ_BACK = f"""
SELECT tab_id, row_no, col_no::INTEGER AS col_no, tab_name, headers[col_no] AS header, cells[col_no] AS cell
FROM (SELECT *, unnest(range(1, len(headers) + 1)) AS col_no FROM ({DATA_ROWS}))"""

SHEET_HISTORY_IMPORT = f"""
WITH named AS (
    SELECT *, cells[list_position(headers, 'date')] AS day, cells[list_position(headers, 'symbol')] AS symbol,
           cells[coalesce(list_position(headers, 'price'), list_position(headers, 'Penutupan'))] AS price
    FROM ({DATA_ROWS})),
dated AS (
    SELECT *, CASE WHEN contains(day, '0000') THEN NULL
        WHEN regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(day, '%Y-%m-%d')
        WHEN regexp_full_match(day, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN try_strptime(day, '%d-%m-%Y')
        END::DATE AS report_date
    FROM named)
SELECT tab_name, report_date, symbol, tab_id, row_no, price::BIGINT AS price, count(*) OVER same AS copies
FROM dated d WHERE report_date IS NOT NULL AND symbol <> '' AND regexp_full_match(d.price, '[0-9]{{1,9}}')
WINDOW same AS (PARTITION BY tab_name, report_date, symbol)
QUALIFY row_number() OVER (same ORDER BY tab_id DESC, row_no DESC) = 1"""

REPORT_APPEND = f"""
WITH list AS (SELECT *, run_date = max(run_date) OVER () AS is_newest FROM ({ACCUMULATION_DAILY_LIST}))
SELECT 1 + row_number() OVER (ORDER BY batch_no, run_date, list_pos) AS sheet_row,
       batch_no, run_date, symbol, flow_method, price
FROM (SELECT *, unnest(CASE WHEN is_newest THEN [2, 3] ELSE [1] END) AS batch_no FROM list)"""

REPORT_OVERWRITE = f"""
SELECT symbol, run_date, penutupan AS close_price, volume::DOUBLE / 100 AS lots, nilai AS traded_value,
       nullif(frekuensi, '') AS frekuensi, nullif(selisih, '') AS selisih, {DETAIL_LINK} AS link
FROM ({QUOTES}) QUALIFY run_date = max(run_date) OVER ()"""
