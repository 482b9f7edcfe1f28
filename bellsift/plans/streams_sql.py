"""DuckDB SQL for the expected output of each streaming job after all input has been processed."""

from bellsift.plans.exchange_sql import NONREG_LISTS
from bellsift.plans.grids_sql import ACCUMULATION_DAILY_LIST, ACCUMULATION_LISTS
from bellsift.plans.pages_sql import FEED_PRINTS
from bellsift.plans.trades_sql import (
    LARGE_PRINTS,
    TRADE_SHORTLIST,
    VALID_PRINTS,
    totals,
    typed_prints_sql,
)

STREAM_FEED_INGEST = f"""
SELECT page_id, row_no, run_date, trade_number, symbol, price, lot, is_buy
FROM ({typed_prints_sql(f"({FEED_PRINTS})")}) WHERE price IS NOT NULL AND lot IS NOT NULL"""

STREAM_FEED_RELAY = f"""
SELECT run_date, trade_number, code, trade_action, price_change, price, lot,
       make_timestamp(epoch_us(fetched_at)) AS received_at,
       CASE WHEN regexp_full_match(record ->> 'time', '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN run_date + TRY_CAST(record ->> 'time' AS TIME) - INTERVAL 7 HOUR END AS traded_at
FROM ({FEED_PRINTS}) JOIN (SELECT page_id, fetched_at FROM feed_pages) USING (page_id)
QUALIFY trade_number IS NULL OR row_number() OVER (PARTITION BY run_date, trade_number ORDER BY page_id, row_no) = 1"""

STREAM_PRINT_DEDUP = """
SELECT row_id, run_date, trade_number, code, trade_action, price, lot FROM trade_prints
QUALIFY trade_number IS NULL OR row_id = min(row_id) OVER (PARTITION BY run_date, trade_number)"""

STREAM_SYMBOL_TOTALS = totals(LARGE_PRINTS)

STREAM_TRADE_SHORTLIST = f"SELECT run_date, symbol, list_pos, screen, total_count, total_lot FROM ({TRADE_SHORTLIST})"

STREAM_NONREG_SCREEN = (
    f"SELECT run_date, report, symbol, row_id, value_ratio FROM ({NONREG_LISTS})"
)

STREAM_ACCUMULATION_LISTS = f"SELECT run_date, symbol, report, list_pos, flow_method, price FROM ({ACCUMULATION_LISTS})"

STREAM_INTRADAY_BARS = f"""
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(traded_at))) AS bar_start,
       first(price ORDER BY traded_at, row_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY traded_at, row_id) AS close_price, count(*) AS prints, sum(lot)::BIGINT AS total_lot,
       coalesce(sum(lot) FILTER (is_buy), 0)::BIGINT AS buy_lot
FROM ({VALID_PRINTS}) WHERE abs(epoch_us(received_at) - epoch_us(traded_at)) <= 600000000
GROUP BY symbol, bar_start"""

STREAM_BUY_BURSTS = f"""
WITH buys AS (
    SELECT *, epoch_us(traded_at) - lag(epoch_us(traded_at)) OVER (PARTITION BY symbol ORDER BY traded_at) AS pause
    FROM ({LARGE_PRINTS}) WHERE is_buy AND abs(epoch_us(received_at) - epoch_us(traded_at)) <= 3600000000)
SELECT symbol, make_timestamp(epoch_us(min(traded_at))) AS first_at,
       make_timestamp(epoch_us(max(traded_at))) AS last_at,
       count(*) AS prints, sum(lot)::BIGINT AS total_lot, sum(price * lot)::BIGINT AS total_value
FROM (SELECT *, count(*) FILTER (pause > 60000000) OVER (PARTITION BY symbol ORDER BY traded_at) AS burst FROM buys)
GROUP BY symbol, burst HAVING count(*) >= 3"""

STREAM_WATCHLIST_ALERTS = f"""
WITH lists AS (SELECT run_date AS list_date, symbol FROM ({ACCUMULATION_DAILY_LIST})),
buys AS (
    SELECT *, (SELECT max(list_date) FROM lists WHERE lists.list_date < p.run_date) AS list_date,
           count(*) OVER so_far AS prints_so_far, (sum(lot) OVER so_far)::BIGINT AS lot_so_far
    FROM ({LARGE_PRINTS}) p WHERE is_buy WINDOW so_far AS (PARTITION BY run_date, symbol ORDER BY row_id))
SELECT run_date, symbol, list_date, row_id, price, prints_so_far, lot_so_far
FROM buys JOIN lists USING (list_date, symbol) WHERE lot_so_far >= 50000 AND lot_so_far - lot < 50000"""
