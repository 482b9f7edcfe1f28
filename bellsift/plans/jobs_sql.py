"""DuckDB SQL equivalents of the batch job queries that do not require HTML parsing."""

from bellsift.plans.exchange_sql import QUOTES
from bellsift.plans.grids_sql import VIEW_ROWS, parse_decimal
from bellsift.plans.pages_sql import FEED_PRINTS
from bellsift.plans.studies_sql import ALL_SHORTLISTS
from bellsift.plans.trades_sql import LARGE_PRINTS, VALID_PRINTS, number

SHORTLIST_HISTORY_BACKFILL = ALL_SHORTLISTS

TRADE_AMENDMENT_UPSERT = f"""
SELECT run_date, trade_number, row_id, symbol, price, lot, is_buy, count(*) OVER trade AS copies
FROM ({VALID_PRINTS}) WHERE trade_number IS NOT NULL
WINDOW trade AS (PARTITION BY run_date, trade_number) QUALIFY row_id = max(row_id) OVER trade"""

FEED_DRAIN_MERGE = f"""
SELECT run_date, trade_number, page_id, min_lot, code, trade_action, price_change, price, lot
FROM ({FEED_PRINTS}) WHERE trade_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_date, trade_number ORDER BY page_id, row_no) = 1"""

FEED_KEYSET_EXPORT = f"""
WITH trades AS (
    SELECT run_date, trade_number, arg_min(lot, row_id) AS lot,
           (row_number() OVER (PARTITION BY run_date ORDER BY trade_number) + 99) // 100 AS page_no
    FROM ({LARGE_PRINTS}) WHERE trade_number IS NOT NULL GROUP BY run_date, trade_number)
SELECT run_date, page_no, lag(max(trade_number)) OVER (PARTITION BY run_date ORDER BY page_no) AS cursor_sent,
       min(trade_number) AS first_number, max(trade_number) AS last_number,
       count(*) AS prints, sum(lot)::BIGINT AS total_lot
FROM trades GROUP BY run_date, page_no"""

FEED_COMPLETENESS_CHECK = f"""
WITH requests AS (SELECT DISTINCT run_date, min_lot, price_from FROM feed_pages),
served AS ({FEED_PRINTS}),
sightings AS (
    SELECT run_date, trade_number, {number("price")} AS paid, {number("lot")} AS lots
    FROM (SELECT run_date, trade_number, price, lot FROM served
          UNION ALL SELECT run_date, trade_number, price, lot FROM trade_prints)),
due AS (
    SELECT run_date, min_lot, price_from, trade_number, max(lots) AS size FROM requests JOIN sightings USING (run_date)
    WHERE trade_number IS NOT NULL AND lots >= min_lot AND paid >= price_from GROUP BY ALL),
missing AS (
    SELECT *, trade_number AS lost FROM due ANTI JOIN served USING (run_date, min_lot, price_from, trade_number))
SELECT run_date, min_lot, price_from, count(trade_number) AS due, count(lost) AS missing,
       coalesce(sum(missing.size), 0)::BIGINT AS missing_lot, min(lost) AS first_missing, max(lost) AS last_missing
FROM requests LEFT JOIN due USING (run_date, min_lot, price_from)
LEFT JOIN missing USING (run_date, min_lot, price_from, trade_number) GROUP BY run_date, min_lot, price_from"""

PRINT_TABLE_COMPACTION = f"""
SELECT run_date, run_date < max(run_date) OVER () AS compacted, count(*) AS prints_at_stop, count(*) AS prints,
       sum(lot)::BIGINT AS total_lot,
       count(*) FILTER (is_5000) AS prints_5000, coalesce(sum(lot) FILTER (is_5000), 0)::BIGINT AS lot_5000,
       count(*) FILTER (is_1000) AS prints_1000, coalesce(sum(lot) FILTER (is_1000), 0)::BIGINT AS lot_1000
FROM (SELECT *, lot >= 5000 AND price >= 60 AS is_5000, lot >= 1000 AND price >= 1000 AS is_1000 FROM ({VALID_PRINTS}))
GROUP BY run_date"""

NAMED_REPORT_TRACKER = f"""
SELECT CASE report WHEN 'daily' THEN 'Daily' WHEN 'cumulative' THEN 'Cummulative' WHEN 'lot_5000' THEN '> 5000 Lot'
                   WHEN 'higher_price' THEN 'Higher Price' WHEN 'non_regular' THEN 'Non Regular' END AS tab_name,
       p.run_date, p.symbol, list_pos, price, count(q.run_date) AS sessions_since, max(q.run_date) AS last_date,
       arg_max(penutupan, q.run_date) AS last_close, max(penutupan) AS best_close, min(penutupan) AS worst_close,
       arg_max(penutupan, q.run_date) / price AS price_factor
FROM ({ALL_SHORTLISTS}) p
LEFT JOIN (SELECT * FROM ({QUOTES}) WHERE volume > 0) q ON q.symbol = p.symbol AND q.run_date > p.run_date
GROUP BY report, p.run_date, p.symbol, list_pos, price"""

SYMBOL_DAY_MART = f"""
WITH quotes AS (
    SELECT run_date, symbol, penutupan AS close_price, volume::DOUBLE / 100 AS lots, value_ratio FROM ({QUOTES})),
prints AS (
    SELECT run_date, symbol, count(*) AS prints, sum(if(is_buy, lot, -lot))::BIGINT AS net
    FROM ({LARGE_PRINTS}) GROUP BY ALL),
flows AS (
    SELECT run_date, symbol,
           first(flow ORDER BY branch, row_id) FILTER (summary_mode = 'daily' AND branch < 2) AS non_retail_flow,
           first(flow ORDER BY branch, row_id) FILTER (summary_mode = 'daily' AND branch >= 2) AS market_maker_flow
    FROM (SELECT *, {parse_decimal("dn_0")} AS flow FROM ({VIEW_ROWS}) WHERE symbol <> '') GROUP BY ALL),
picks AS (SELECT run_date, symbol, list(report ORDER BY report) AS names FROM ({ALL_SHORTLISTS}) GROUP BY ALL)
SELECT run_date, symbol, close_price, lots, value_ratio, coalesce(prints, 0) AS large_prints,
       coalesce(net, 0) AS net_lot, non_retail_flow, market_maker_flow, coalesce(names, []) AS reports
FROM quotes FULL JOIN prints USING (run_date, symbol) FULL JOIN flows USING (run_date, symbol)
LEFT JOIN picks USING (run_date, symbol)"""
