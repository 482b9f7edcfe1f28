"""DuckDB SQL equivalents of the exchange queries."""

_MEASURES = (
    "penutupan terendah tertinggi volume nilai non_regular_volume non_regular_value "
    "non_regular_frequency offer_volume bid_volume"
).split()
_MONTHS = "Januari Februari Maret April Mei Juni Juli Agustus September Oktober November Desember".split()


def _is_parsable(cell: str) -> str:
    return f"regexp_full_match(replace({cell}, '.', ''), '[0-9]{{1,18}}')"


def date_text(cell: str) -> str:
    """Build SQL that replaces an Indonesian date's month name with its number and spaces with dashes."""
    for month_number, month in enumerate(_MONTHS, start=1):
        cell = f"replace({cell}, '{month}', '{month_number:0{1 if month == 'September' else 2}d}')"
    return f"replace({cell}, ' ', '-')"


DETAIL_LINK = "'https://screen.example/stock_detail/' || symbol"

CAPTURES = f"""
SELECT * REPLACE ({", ".join(f"TRY_CAST(replace({column}, '.', '') AS BIGINT) AS {column}" for column in _MEASURES)}),
       kode_saham AS symbol
FROM (SELECT * FROM exchange_rows WHERE kode_saham <> '' AND {" AND ".join(map(_is_parsable, _MEASURES))})"""

QUOTES = f"""
SELECT *, (avg_nonreg_price - tertinggi) / nullif(tertinggi, 0) * 100 AS premium_pct,
       penutupan >= 60 AND offer_volume > 0 AND bid_volume > 0 AS tradable
FROM (SELECT *, CASE WHEN nilai = 0 THEN 0 ELSE non_regular_value::DOUBLE / nilai END AS value_ratio,
             nilai / nullif(volume::DOUBLE / 100, 0) / 100 AS avg_price,
             non_regular_value / nullif(non_regular_volume::DOUBLE / 100, 0) / 100 AS avg_nonreg_price
      FROM ({CAPTURES}) QUALIFY row_id = max(row_id) OVER (PARTITION BY run_date, symbol))"""

EXCHANGE_CLEAN = f"""
SELECT run_date, symbol, row_id, penutupan AS close_price, terendah AS low_price, tertinggi AS high_price,
       nilai AS traded_value, non_regular_value AS nonreg_value, non_regular_frequency AS nonreg_trades,
       volume::DOUBLE / 100 AS lots, non_regular_volume::DOUBLE / 100 AS nonreg_lots,
       offer_volume::DOUBLE / 100 AS offer_lots, bid_volume::DOUBLE / 100 AS bid_lots, frekuensi, {DETAIL_LINK} AS link
FROM ({QUOTES})"""

EXCHANGE_QUARANTINE = " UNION ALL ".join(
    f"""
    SELECT row_id, '{column}' AS column_name, run_date, kode_saham, {column} AS raw_value,
           CASE WHEN {column} <> '' THEN 'unreadable' ELSE 'missing' END AS reason
    FROM exchange_rows WHERE ({is_valid}) IS NOT TRUE"""
    for column, is_valid in [
        ("kode_saham", "kode_saham <> ''"),
        *((column, _is_parsable(column)) for column in _MEASURES),
    ]
)

EXCHANGE_LOCALIZED_DATE = f"""
SELECT row_id, kode_saham, date_text, last_trade_date, (run_date - last_trade_date)::INTEGER AS idle_days
FROM (SELECT *, CASE WHEN regexp_full_match(date_text, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}')
                          AND date_text NOT LIKE '%-0000'
                     THEN try_strptime(date_text, '%d-%m-%Y')::DATE END AS last_trade_date
      FROM (SELECT *, {date_text("tanggal_perdagangan_terakhir")} AS date_text FROM exchange_rows))"""

EXCHANGE_REVISIONS = f"WITH captures AS ({CAPTURES})" + " UNION ALL ".join(
    f"""
    SELECT row_id, '{column}' AS column_name, run_date, symbol, lag(row_id) OVER day AS previous_row_id,
           lag({column}) OVER day AS old_value, {column} AS new_value
    FROM captures WINDOW day AS (PARTITION BY run_date, symbol ORDER BY row_id) QUALIFY old_value <> new_value"""
    for column in _MEASURES
)

NONREG_METRICS = f"SELECT run_date, symbol, value_ratio, avg_price, avg_nonreg_price, premium_pct FROM ({QUOTES})"

NONREG_LISTS = f"""
WITH quotes AS ({QUOTES})
SELECT *, 'non_regular' AS report,
       row_number() OVER (PARTITION BY run_date ORDER BY value_ratio DESC, symbol) AS list_pos
FROM quotes WHERE tradable AND value_ratio >= 3 AND non_regular_frequency <= 5
UNION ALL
SELECT *, 'higher_price', row_number() OVER (PARTITION BY run_date ORDER BY premium_pct DESC, symbol)
FROM quotes WHERE tradable AND value_ratio >= 1 AND premium_pct >= 1"""

NONREG_HIGH_RATIO = f"""
SELECT run_date, symbol, list_pos, penutupan AS close_price, nilai AS traded_value,
       non_regular_value AS nonreg_value, non_regular_frequency AS nonreg_trades, value_ratio
FROM ({NONREG_LISTS}) WHERE report = 'non_regular'"""

NONREG_HIGH_PRICE = f"""
SELECT run_date, symbol, list_pos, penutupan AS close_price, tertinggi AS high_price, value_ratio, premium_pct
FROM ({NONREG_LISTS}) WHERE report = 'higher_price'"""

NONREG_THRESHOLD_SWEEP = f"""
WITH settings AS (
    SELECT min_ratio, unnest([1, 3, 5, 10]) AS max_trades FROM (SELECT unnest([2, 3, 5, 10, 20]) AS min_ratio)),
followed AS (SELECT *, lead(penutupan) OVER (PARTITION BY symbol ORDER BY run_date) AS next_close FROM ({QUOTES}))
SELECT min_ratio, max_trades, count(symbol) AS picks, count(DISTINCT symbol) AS symbols,
       count(next_close) AS measured, count(*) FILTER (next_close > penutupan) AS rises
FROM settings LEFT JOIN followed ON tradable AND value_ratio >= min_ratio AND non_regular_frequency <= max_trades
GROUP BY min_ratio, max_trades"""

UNUSUAL_VOLUME_SCREEN = f"""
SELECT run_date, symbol, volume::DOUBLE / 100 AS lots, baseline_quotes::INTEGER AS baseline_quotes,
       middle / 100 AS median_lots, (volume::DOUBLE / 100) / (middle / 100) AS multiple
FROM (SELECT *, count(*) OVER recent AS baseline_quotes, median(volume::DOUBLE) OVER recent AS middle
      FROM ({QUOTES})
      WINDOW recent AS (PARTITION BY symbol ORDER BY run_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
WHERE baseline_quotes >= 10 AND middle > 0 AND volume >= 3 * middle"""
