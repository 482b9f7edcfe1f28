"""DuckDB SQL equivalents of the grid queries."""

from bellsift.plans.exchange_sql import DETAIL_LINK

_FLAG_COLUMNS = "likuid, pinky, crossing, unusual"
_DAILY_COLUMNS = "pct_1d, dn_0, dn_1, dn_2, dn_3, dn_4, wn_1, wn_2, wn_3, wn_4"
_CUMULATIVE_COLUMNS = "pct_3d, pct_5d, pct_10d, pct_20d, cn_3, cn_5, cn_10, cn_20"
_GRID_COLUMNS = (
    f"symbol, price, {_FLAG_COLUMNS}, {_DAILY_COLUMNS}, {_CUMULATIVE_COLUMNS}"
)


def parse_decimal(cell: str) -> str:
    """Build SQL that parses a price change or flow column as a double, yielding null for invalid values."""
    return rf"CASE WHEN regexp_full_match({cell}, '-?[0-9]{{1,9}}(\.[0-9]+)?') THEN TRY_CAST({cell} AS DOUBLE) END"


VIEW_ROWS = """
SELECT *, (2 * (flow_method = 'market maker')::INTEGER + liquid_only::INTEGER) AS branch FROM screener_rows
WHERE summary_mode IN ('daily', 'cumulative') AND flow_method IN ('non-retail', 'market maker')"""

SCREENER_VIEW_UNION = f"""
SELECT row_id, run_date, summary_mode, branch, symbol, price,
       row_number() OVER (PARTITION BY run_date, summary_mode ORDER BY branch, row_id) AS union_pos
FROM (SELECT * FROM ({VIEW_ROWS}) WHERE coalesce({_GRID_COLUMNS}) IS NOT NULL
      QUALIFY row_id = min(row_id) OVER (PARTITION BY run_date, summary_mode, branch, {_GRID_COLUMNS}))"""

SCREENER_VIEW_COVERAGE = f"""
WITH modes AS (SELECT run_date, unnest(['daily', 'cumulative']) AS summary_mode FROM screener_rows GROUP BY run_date),
expected AS (SELECT *, unnest([0, 1, 2, 3]) AS branch FROM modes),
listed AS (SELECT *, min(branch) OVER (PARTITION BY run_date, summary_mode, symbol) AS best FROM ({VIEW_ROWS}))
SELECT run_date, summary_mode, CASE WHEN branch < 2 THEN 'non-retail' ELSE 'market maker' END AS flow_method,
       branch IN (1, 3) AS liquid_only, count(row_id) AS row_count,
       count(DISTINCT nullif(symbol, '')) AS symbols,
       count(DISTINCT nullif(symbol, '')) FILTER (best = branch) AS new_symbols
FROM expected LEFT JOIN listed USING (run_date, summary_mode, branch) GROUP BY run_date, summary_mode, branch"""

SCREENER_LIQUID_TOP = """
SELECT run_date, summary_mode, flow_method, symbol, row_id, price,
       row_number() OVER (PARTITION BY run_date, summary_mode, flow_method ORDER BY row_id) AS list_pos
FROM (SELECT * FROM screener_rows WHERE NOT liquid_only AND symbol <> '' AND contains(likuid, 'v')
      QUALIFY row_id = min(row_id) OVER (PARTITION BY run_date, summary_mode, flow_method, symbol))
QUALIFY list_pos <= 5"""

SCREENER_METHOD_AGREEMENT = f"""
WITH firsts AS (
    SELECT *, CASE summary_mode WHEN 'daily' THEN {parse_decimal("dn_0")} ELSE {parse_decimal("cn_5")} END AS flow
    FROM ({VIEW_ROWS}) WHERE symbol <> ''
    QUALIFY row_number() OVER (PARTITION BY run_date, summary_mode, flow_method, symbol ORDER BY branch, row_id) = 1)
SELECT run_date, summary_mode, symbol, a.flow AS non_retail_flow, b.flow AS market_maker_flow,
       coalesce(a.flow > 0 AND b.flow > 0, false) AS both_positive
FROM firsts a JOIN firsts b USING (run_date, summary_mode, symbol)
WHERE a.flow_method = 'non-retail' AND b.flow_method = 'market maker'"""

ACCUMULATION_LISTS = f"""
WITH firsts AS (
    SELECT * FROM ({VIEW_ROWS}) WHERE symbol <> ''
    QUALIFY row_number() OVER (PARTITION BY run_date, summary_mode, symbol ORDER BY branch, row_id) = 1),
priced AS (SELECT * FROM firsts WHERE regexp_full_match(price, '[0-9]{{1,9}}') AND TRY_CAST(price AS BIGINT) > 50)
SELECT * REPLACE (price::BIGINT AS price), summary_mode AS report, {DETAIL_LINK} AS link,
       row_number() OVER (PARTITION BY run_date, summary_mode ORDER BY branch, row_id) AS list_pos
FROM priced p
WHERE summary_mode = 'daily' OR NOT EXISTS (
    SELECT 1 FROM priced d WHERE d.summary_mode = 'daily' AND d.run_date = p.run_date AND d.symbol = p.symbol)"""

ACCUMULATION_DAILY_LIST = f"""
SELECT run_date, symbol, list_pos, flow_method, price, {_FLAG_COLUMNS}, {_DAILY_COLUMNS}, link
FROM ({ACCUMULATION_LISTS}) WHERE report = 'daily'"""

ACCUMULATION_CUMULATIVE_LIST = f"""
SELECT run_date, symbol, list_pos, flow_method, price, {_FLAG_COLUMNS}, {_CUMULATIVE_COLUMNS}, link
FROM ({ACCUMULATION_LISTS}) WHERE report = 'cumulative'"""

ALERT_COOLDOWN = f"""
WITH RECURSIVE picks AS ({ACCUMULATION_DAILY_LIST}),
alerts(symbol, run_date, alert_no) AS (
    SELECT symbol, min(run_date), 1 FROM picks GROUP BY symbol
    UNION ALL
    SELECT a.symbol, min(p.run_date), alert_no + 1
    FROM alerts a JOIN picks p ON p.symbol = a.symbol AND p.run_date - a.run_date >= 7 GROUP BY a.symbol, alert_no)
SELECT a.symbol, a.run_date, alert_no, arg_min(price, p.run_date) AS price, (count(*) - 1)::INTEGER AS muted_after
FROM alerts a JOIN picks p ON p.symbol = a.symbol AND p.run_date - a.run_date BETWEEN 0 AND 6
GROUP BY a.symbol, a.run_date, alert_no"""
