"""DuckDB SQL equivalents of the trade queries."""


def number(column: str) -> str:
    """Return a SQL expression that parses a price or lot column as a bigint, or null if invalid."""
    digits = f"replace({column}, ',', '')"
    return f"CASE WHEN regexp_full_match({digits}, '[0-9]{{1,9}}') THEN TRY_CAST({digits} AS BIGINT) END"


def typed_prints_sql(prints_table: str = "trade_prints") -> str:
    """Return SQL for prints with a non-null code, parsing price and lot as numbers (null if invalid)."""
    return f"""
    SELECT * REPLACE ({number("price")} AS price, {number("lot")} AS lot),
           code AS symbol, trade_action IS NOT DISTINCT FROM 'buy' AS is_buy
    FROM {prints_table} WHERE code IS NOT NULL"""


def totals(typed_prints_query: str) -> str:
    """Return SQL that aggregates trade metrics by date and symbol."""
    return f"""
    SELECT run_date, symbol,
           arg_max(price, row_id) FILTER (price IS NOT NULL) AS price,
           arg_max(price_change, row_id) FILTER (price_change IS NOT NULL) AS price_change,
           count(*) AS total_count,
           coalesce(sum(lot), 0)::BIGINT AS total_lot,
           coalesce(sum(p.price * lot), 0)::BIGINT AS total_value,
           count(lot) FILTER (is_buy) AS buy_count,
           count(lot) FILTER (NOT is_buy) AS sell_count,
           coalesce(sum(lot) FILTER (is_buy), 0)::BIGINT AS buy_lot,
           coalesce(sum(lot) FILTER (NOT is_buy), 0)::BIGINT AS sell_lot,
           coalesce(sum(p.price * lot) FILTER (is_buy), 0)::BIGINT AS buy_value,
           coalesce(sum(p.price * lot) FILTER (NOT is_buy), 0)::BIGINT AS sell_value
    FROM ({typed_prints_query}) p GROUP BY run_date, symbol"""


def shortlist(min_lot: int, min_price: int, prints_table: str = "trade_prints") -> str:
    """Return SQL for the large-trade shortlist with the given lot and price thresholds."""
    large_prints_query = f"SELECT * FROM ({typed_prints_sql(prints_table)}) WHERE lot >= {min_lot} AND price >= {min_price}"
    return f"""
    WITH screened AS (
        SELECT *, CASE
            WHEN row_number() OVER (PARTITION BY run_date ORDER BY total_count DESC, symbol) <= 15 THEN 1
            WHEN row_number() OVER (PARTITION BY run_date ORDER BY total_lot DESC, symbol) <= 15 THEN 2
            WHEN buy_count > sell_count AND total_count > 10 AND contains(price_change, '-') THEN 3
            WHEN sell_count = 0 AND total_count >= 3 THEN 4 END AS screen_no
        FROM ({totals(large_prints_query)}))
    SELECT * EXCLUDE (screen_no),
           ['top_count', 'top_lot', 'buy_dominant', 'no_sells'][screen_no] AS screen,
           row_number() OVER (PARTITION BY run_date ORDER BY screen_no,
               CASE screen_no WHEN 1 THEN total_count WHEN 2 THEN total_lot ELSE 0 END DESC, symbol) AS list_pos
    FROM screened WHERE screen_no IS NOT NULL"""


VALID_PRINTS = (
    f"SELECT * FROM ({typed_prints_sql()}) WHERE price IS NOT NULL AND lot IS NOT NULL"
)
LARGE_PRINTS = f"SELECT * FROM ({typed_prints_sql()}) WHERE lot >= 5000 AND price >= 60"

TRADE_PRINTS_CLEAN = f"""
SELECT row_id, run_date, symbol, price, lot, price * lot AS trade_value, is_buy,
       CASE WHEN is_buy THEN lot END AS buy_lot, CASE WHEN is_buy THEN price * lot END AS buy_value,
       CASE WHEN NOT is_buy THEN lot END AS sell_lot, CASE WHEN NOT is_buy THEN price * lot END AS sell_value,
       lot >= 5000 AND price >= 60 AS passes_5000, lot >= 1000 AND price >= 1000 AS passes_1000
FROM ({VALID_PRINTS})"""

TRADE_QUARANTINE = f"""
SELECT row_id, run_date, trade_number, reason,
       CASE reason WHEN 'bad_price' THEN price WHEN 'bad_lot' THEN lot END AS raw_value
FROM (SELECT *, CASE WHEN code IS NULL THEN 'no_code'
                     WHEN {number("price")} IS NULL THEN 'bad_price'
                     WHEN {number("lot")} IS NULL THEN 'bad_lot' END AS reason
      FROM trade_prints)
WHERE reason IS NOT NULL"""

TRADE_SYMBOL_TOTALS = totals(typed_prints_sql())

TRADE_TOP_SYMBOLS = f"""
WITH totals AS ({totals(LARGE_PRINTS)})
SELECT run_date, ranked_by, symbol, total_count, total_lot,
       row_number() OVER (PARTITION BY run_date, ranked_by ORDER BY measure DESC, symbol) AS list_pos
FROM (SELECT *, 'count' AS ranked_by, total_count AS measure FROM totals
      UNION ALL SELECT *, 'lot', total_lot FROM totals)
QUALIFY list_pos <= 15"""

TRADE_BUY_DOMINANT = f"""
SELECT run_date, symbol, price, price_change, total_count, buy_count, sell_count
FROM ({totals(LARGE_PRINTS)})
WHERE buy_count > sell_count AND total_count > 10 AND contains(price_change, '-')"""

TRADE_NO_SELLS = f"""
SELECT run_date, symbol, price, total_count, total_lot, total_value
FROM ({totals(LARGE_PRINTS)}) WHERE sell_count = 0 AND total_count >= 3"""

TRADE_SHORTLIST = shortlist(5000, 60)

TRADE_SHORTLIST_METRIC_DEDUP = f"""
SELECT run_date, arg_min(symbol, s.list_pos) AS symbol, total_count, total_lot, count(*) - 1 AS dropped,
       row_number() OVER (PARTITION BY run_date ORDER BY min(s.list_pos)) AS list_pos
FROM ({TRADE_SHORTLIST}) s
GROUP BY run_date, price, price_change, total_count, total_lot, total_value,
         buy_count, sell_count, buy_lot, sell_lot, buy_value, sell_value"""

TRADE_FILTER_VARIANTS = f"""
SELECT run_date, symbol,
       a.list_pos AS pos_5000, a.screen AS screen_5000, a.total_lot AS lot_5000,
       b.list_pos AS pos_1000, b.screen AS screen_1000, b.total_lot AS lot_1000
FROM ({TRADE_SHORTLIST}) a FULL JOIN ({shortlist(1000, 1000)}) b USING (run_date, symbol)"""

TRADE_FEED_AUDIT = """
WITH timed AS (
    SELECT *, epoch_us(received_at) - epoch_us(traded_at) AS delay,
           count(DISTINCT lot) OVER (PARTITION BY run_date, trade_number) AS versions
    FROM trade_prints)
SELECT run_date, count(*) AS prints,
       count(*) - count(trade_number) AS no_number,
       count(*) - count(traded_at) AS no_time,
       count(trade_number) - count(DISTINCT trade_number) AS repeats,
       count(DISTINCT trade_number) FILTER (versions > 1) AS amended_trades,
       count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay > 60000000) AS over_minute,
       count(*) FILTER (delay > 3600000000) AS over_hour,
       max(delay) AS max_delay_us
FROM timed GROUP BY run_date"""

TRADE_NET_FLOW_WINDOWS = f"""
WITH sessions AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS n FROM trade_prints GROUP BY run_date),
flow AS (
    SELECT run_date, n, symbol, sum(CASE WHEN is_buy THEN price * lot ELSE -price * lot END)::BIGINT AS net_value
    FROM ({LARGE_PRINTS}) JOIN sessions USING (run_date) GROUP BY ALL)
SELECT a.run_date, a.symbol, a.net_value,
       sum(b.net_value) FILTER (a.n - b.n < 3)::BIGINT AS net_3,
       sum(b.net_value) FILTER (a.n - b.n < 5)::BIGINT AS net_5,
       sum(b.net_value) FILTER (a.n - b.n < 10)::BIGINT AS net_10,
       sum(b.net_value)::BIGINT AS net_20,
       count(*) FILTER (b.net_value > 0)::INTEGER AS buying_days_20
FROM flow a JOIN flow b ON a.symbol = b.symbol AND a.n - b.n BETWEEN 0 AND 19
GROUP BY a.run_date, a.symbol, a.net_value"""

BASKET_SYMBOL_GROUPS = """
WITH RECURSIVE ticks AS (SELECT DISTINCT run_date, traded_at, code FROM trade_prints),
linked AS (
    SELECT a.code AS symbol, b.code AS partner
    FROM ticks a JOIN ticks b ON a.run_date = b.run_date AND a.traded_at = b.traded_at AND a.code <> b.code
    GROUP BY a.code, b.code HAVING count(DISTINCT a.run_date) >= 3),
reach(symbol, other) AS (
    SELECT symbol, symbol FROM linked
    UNION SELECT reach.symbol, partner FROM reach JOIN linked ON reach.other = linked.symbol)
SELECT * FROM (SELECT symbol, min(other) AS group_symbol, count(*) AS group_size FROM reach GROUP BY symbol)
JOIN (SELECT symbol, count(*) AS links FROM linked GROUP BY symbol) USING (symbol)"""

ADAPTIVE_LOT_CUTOFF = f"""
WITH RECURSIVE lots AS (SELECT symbol, lot FROM ({VALID_PRINTS})),
passes(symbol, pass, prints, lot_sum, largest) AS (
    SELECT symbol, 0, count(*), sum(lot), max(lot) FROM lots GROUP BY symbol
    UNION ALL
    SELECT symbol, pass + 1, count(*), sum(lot), max(lot) FROM passes JOIN lots USING (symbol)
    WHERE largest * prints > 4 * lot_sum AND lot * prints <= 4 * lot_sum GROUP BY symbol, pass)
SELECT symbol, max(pass)::INTEGER AS rounds, min(prints) AS ordinary_prints,
       max(prints) - min(prints) AS outsized_prints, min(largest) AS cutoff_lot,
       min(lot_sum)::DOUBLE / min(prints) AS mean_lot
FROM passes GROUP BY symbol"""
