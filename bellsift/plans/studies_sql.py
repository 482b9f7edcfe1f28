"""DuckDB SQL equivalents of the cross-source queries."""

from bellsift.plans.exchange_sql import NONREG_HIGH_RATIO, NONREG_LISTS, QUOTES
from bellsift.plans.grids_sql import (
    ACCUMULATION_LISTS,
    SCREENER_VIEW_UNION,
    parse_decimal,
)
from bellsift.plans.sheets_sql import SHEET_HISTORY_IMPORT
from bellsift.plans.trades_sql import LARGE_PRINTS, TRADE_SHORTLIST, VALID_PRINTS

ALL_SHORTLISTS = f"""
SELECT run_date, report, symbol, list_pos, price FROM ({ACCUMULATION_LISTS})
UNION ALL SELECT run_date, report, symbol, list_pos, penutupan FROM ({NONREG_LISTS})
UNION ALL SELECT run_date, 'lot_5000', symbol, list_pos, price FROM ({TRADE_SHORTLIST})"""

SCREEN_CONFLUENCE = f"""
SELECT run_date, symbol, count(*)::INTEGER AS report_count, min(list_pos) AS best_pos, string_agg(report, ','
    ORDER BY list_position(['daily', 'cumulative', 'higher_price', 'non_regular', 'lot_5000'], report)) AS reports
FROM ({ALL_SHORTLISTS}) GROUP BY run_date, symbol HAVING count(*) >= 2"""

SHORTLIST_STREAKS = f"""
SELECT report, symbol, min(run_date) AS start_date, max(run_date) AS end_date, count(*)::INTEGER AS streak_days,
       min(list_pos) AS best_pos, max(run_date) = max(last_day) AS ongoing
FROM (SELECT *, max(run_date) OVER (PARTITION BY report) AS last_day,
             dense_rank() OVER (PARTITION BY report ORDER BY run_date)
             - row_number() OVER (PARTITION BY report, symbol ORDER BY run_date) AS island
      FROM ({ALL_SHORTLISTS}))
GROUP BY report, symbol, island HAVING count(*) >= 2"""

SHORTLIST_TURNOVER = f"""
WITH lists AS (SELECT *, min(run_date) OVER (PARTITION BY report, symbol) AS first_day FROM ({ALL_SHORTLISTS})),
editions AS (
    SELECT report, run_date, lag(run_date) OVER (PARTITION BY report ORDER BY run_date) AS previous_date
    FROM lists GROUP BY report, run_date QUALIFY previous_date IS NOT NULL)
SELECT e.report, e.run_date, symbol, previous_date, min(list_pos) AS list_pos,
       CASE WHEN min(l.run_date) = e.run_date THEN 'entered' ELSE 'left' END AS movement,
       min(first_day) = e.run_date AS first_time
FROM editions e JOIN lists l ON l.report = e.report AND l.run_date IN (e.run_date, previous_date)
GROUP BY e.report, e.run_date, symbol, previous_date HAVING count(*) = 1"""

SHORTLIST_WEEKLY_DIGEST = f"""
SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY picks DESC, report_count DESC, symbol) AS list_pos
FROM (SELECT date_trunc('week', run_date)::DATE AS week_start, symbol, count(*) AS picks,
             count(DISTINCT run_date) AS pick_days, count(DISTINCT report) AS report_count
      FROM ({ALL_SHORTLISTS}) GROUP BY ALL)
QUALIFY list_pos <= 15"""

SYMBOL_PICK_RECORD = f"""
SELECT report, symbol, min(run_date) AS first_date, max(run_date) AS last_date,
       count(DISTINCT run_date)::INTEGER AS pick_days, count(*) FILTER (from_tab)::INTEGER AS sheet_days
FROM (SELECT report, symbol, run_date, false AS from_tab FROM ({ALL_SHORTLISTS})
      UNION ALL
      SELECT CASE tab_name WHEN 'Daily' THEN 'daily' WHEN 'Cummulative' THEN 'cumulative'
                           WHEN 'Higher Price' THEN 'higher_price' WHEN 'Non Regular' THEN 'non_regular'
                           WHEN '> 5000 Lot' THEN 'lot_5000' END, symbol, report_date, true
      FROM ({SHEET_HISTORY_IMPORT}))
WHERE report IS NOT NULL GROUP BY report, symbol"""

SHORTLIST_FORWARD_RETURNS = f"""
WITH closes AS (
    SELECT run_date, symbol, penutupan, row_number() OVER (PARTITION BY symbol ORDER BY run_date) AS n FROM ({QUOTES})),
gains AS (
    SELECT a.run_date, a.symbol, (b.n - a.n)::INTEGER AS horizon, (b.penutupan::DOUBLE / a.penutupan - 1) * 100 AS gain
    FROM closes a JOIN closes b ON a.symbol = b.symbol AND b.n - a.n IN (1, 3, 5, 10, 20) WHERE a.penutupan > 0),
market AS (SELECT run_date, horizon, avg(gain) AS market_gain FROM gains GROUP BY ALL)
SELECT report, horizon, count(*) AS picks, count(gain) AS measured, count(*) FILTER (gain > 0) AS rises,
       avg(gain) AS mean_return_pct, avg(market_gain) FILTER (gain IS NOT NULL) AS market_return_pct
FROM (SELECT *, unnest([1, 3, 5, 10, 20]) AS horizon FROM ({ALL_SHORTLISTS}))
LEFT JOIN gains USING (run_date, symbol, horizon) LEFT JOIN market USING (run_date, horizon)
GROUP BY report, horizon"""

_STAGES = {
    ("accumulation", "screener_rows"): {
        "stacked": SCREENER_VIEW_UNION,
        "daily": f"FROM ({ACCUMULATION_LISTS}) WHERE report = 'daily'",
        "cumulative": f"FROM ({ACCUMULATION_LISTS}) WHERE report = 'cumulative'",
    },
    ("nonreg", "exchange_rows"): {
        "quotes": QUOTES,
        "non_regular": f"FROM ({NONREG_LISTS}) WHERE report = 'non_regular'",
        "higher_price": f"FROM ({NONREG_LISTS}) WHERE report = 'higher_price'",
    },
    ("trades", "trade_prints"): {
        "valid": VALID_PRINTS,
        "large": LARGE_PRINTS,
        "lot_5000": TRADE_SHORTLIST,
    },
}

SCREEN_STAGE_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{screener}' AS screener, run_date, '{stage}' AS stage, count(counted) AS row_count
    FROM (SELECT DISTINCT run_date FROM {table})
    LEFT JOIN (SELECT run_date, 1 AS counted FROM ({stage_sql})) USING (run_date)
    GROUP BY run_date"""
    for (screener, table), stages in _STAGES.items()
    for stage, stage_sql in {"raw": f"FROM {table}", **stages}.items()
)

SCREENER_CHANGE_AUDIT = f"""
WITH changes AS (
    SELECT run_date, symbol, lag(run_date) OVER timeline AS previous_date,
           (penutupan::DOUBLE / nullif(lag(penutupan) OVER timeline, 0) - 1) * 100 AS exchange_pct
    FROM ({QUOTES}) WINDOW timeline AS (PARTITION BY symbol ORDER BY run_date))
SELECT row_id, run_date, symbol, previous_date, {parse_decimal("pct_1d")} AS shown_pct, exchange_pct
FROM screener_rows JOIN changes USING (run_date, symbol)
WHERE summary_mode = 'daily' AND abs(shown_pct - exchange_pct) > 0.011"""

TRADE_EXCHANGE_RECONCILIATION = f"""
SELECT *, CASE WHEN exchange_lots IS NULL THEN 'no_quote' WHEN prints = 0 THEN 'no_prints'
               WHEN feed_lots > exchange_lots THEN 'excess_volume' WHEN outside_range > 0 THEN 'bad_prices'
               ELSE 'ok' END AS verdict
FROM (SELECT run_date, symbol, count(lot) AS prints, coalesce(sum(lot), 0)::BIGINT AS feed_lots,
             volume::DOUBLE / 100 AS exchange_lots,
             CASE WHEN volume IS NOT NULL
                  THEN count(*) FILTER (price < terendah OR price > tertinggi) END AS outside_range
      FROM ({VALID_PRINTS}) FULL JOIN ({QUOTES}) USING (run_date, symbol) GROUP BY run_date, symbol, volume)"""

NONREG_SURROUNDING_FLOW = f"""
SELECT run_date, symbol,
       count(*) FILTER (days BETWEEN -7 AND -1) AS prints_before,
       count(*) FILTER (days BETWEEN 1 AND 7) AS prints_after,
       coalesce(sum(net) FILTER (days BETWEEN -7 AND -1), 0)::BIGINT AS net_lot_before,
       coalesce(sum(net) FILTER (days BETWEEN 1 AND 7), 0)::BIGINT AS net_lot_after
FROM (SELECT pick.run_date, symbol, p.run_date - pick.run_date AS days, CASE WHEN is_buy THEN lot ELSE -lot END AS net
      FROM ({NONREG_HIGH_RATIO}) pick LEFT JOIN ({LARGE_PRINTS}) p USING (symbol))
GROUP BY run_date, symbol"""

PRICE_IMPACT_FIT = f"""
WITH observed AS (
    SELECT symbol, x, y
    FROM (SELECT run_date, symbol, sum(CASE WHEN is_buy THEN lot ELSE -lot END)::DOUBLE / sum(lot) AS x
          FROM ({LARGE_PRINTS}) GROUP BY ALL)
    JOIN (SELECT run_date, symbol,
                 (lead(penutupan::DOUBLE) OVER (PARTITION BY symbol ORDER BY run_date)
                  / nullif(penutupan, 0) - 1) * 100 AS y
          FROM ({QUOTES})) USING (run_date, symbol)
    WHERE y IS NOT NULL),
fits AS (
    SELECT symbol, count(*) AS observations, regr_slope(y, x) AS b, regr_intercept(y, x) AS a, regr_r2(y, x) AS r2
    FROM observed GROUP BY symbol HAVING count(*) >= 10 AND max(x) - min(x) > 0.01 AND max(y) - min(y) > 0.01)
SELECT symbol, observations, if(abs(b) < 1e-9, 0, b) AS slope, if(abs(a) < 1e-9, 0, a) AS intercept,
       if(r2 < 1e-9, 0, r2) AS r_squared
FROM fits"""

SHORTLIST_BACKTEST = f"""
WITH picks AS ({ALL_SHORTLISTS}),
prices AS (
    SELECT run_date AS session_date, symbol, penutupan, CASE WHEN regexp_full_match(digits, '[0-9]{{1,18}}')
           THEN nullif(TRY_CAST(digits AS BIGINT), 0) END AS buy_price
    FROM (SELECT *, replace(open_price, '.', '') AS digits FROM ({QUOTES}))),
sessions AS (SELECT DISTINCT session_date FROM prices),
due AS (
    SELECT report, symbol, (SELECT min(session_date) FROM sessions WHERE session_date > run_date) AS session_date
    FROM picks),
days AS (
    SELECT report, session_date, count(due.symbol) AS picks_due, count(buy_price) AS trades,
           coalesce(avg(penutupan / buy_price), 1) AS day_factor
    FROM (SELECT DISTINCT report FROM picks) CROSS JOIN sessions
    LEFT JOIN due USING (report, session_date) LEFT JOIN prices USING (session_date, symbol)
    GROUP BY report, session_date),
equities AS (SELECT *, product(day_factor) OVER (PARTITION BY report ORDER BY session_date) AS equity FROM days),
shares AS (
    SELECT *, equity / greatest(max(equity) OVER (PARTITION BY report ORDER BY session_date), 1) AS peak_share
    FROM equities)
SELECT *, min(peak_share) OVER (PARTITION BY report ORDER BY session_date) AS worst_share FROM shares"""
