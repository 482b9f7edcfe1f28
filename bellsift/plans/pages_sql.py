"""DuckDB SQL equivalents of the page queries that do not require an HTML parser."""

from bellsift.plans.trades_sql import number

FEED_PAGES = """
SELECT *, CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
               WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
               WHEN len(records) > 0 THEN 'prints' ELSE 'empty' END AS verdict
FROM (SELECT *, json_extract(document, '$.data.running_trade[*]') AS records
      FROM (SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS document FROM feed_pages))"""

FEED_RECORDS = f"""
SELECT page_id, drain_id, cursor_sent, run_date, min_lot, price_from,
       unnest(range(1, len(records) + 1))::INTEGER AS row_no, unnest(records) AS record
FROM ({FEED_PAGES}) WHERE verdict = 'prints'"""

FEED_PRINTS = f"""
SELECT *, TRY_CAST(record ->> 'trade_number' AS BIGINT) AS trade_number, record ->> 'code' AS code,
       record ->> 'action' AS trade_action, record ->> 'change' AS price_change,
       record ->> 'price' AS price, record ->> 'lot' AS lot
FROM ({FEED_RECORDS})"""

FEED_PAGE_SCAN = f"""
SELECT page_id, row_no, run_date, trade_number, code, trade_action, price_change, price, lot FROM ({FEED_PRINTS})"""

FEED_PAGE_CURSOR = f"""
SELECT page_id, drain_id, cursor_sent, verdict, coalesce(len(records), 0)::INTEGER AS prints,
       TRY_CAST(records[-1] ->> 'trade_number' AS BIGINT) AS next_cursor
FROM ({FEED_PAGES})"""

FEED_FIELD_CENSUS = f"""
WITH fields AS (
    SELECT page_id, row_no, field_name, json_extract_string(record, '$."' || field_name || '"') AS text
    FROM (SELECT *, unnest(json_keys(record)) AS field_name FROM ({FEED_RECORDS}))),
census AS (
    SELECT field_name, count(*) AS present, count(text) AS filled,
           first(text ORDER BY page_id, row_no) FILTER (text IS NOT NULL) AS first_text,
           contains(lower(field_name), 'lot') AS name_matches, min([page_id, row_no]) AS first_seen
    FROM fields GROUP BY field_name)
SELECT * EXCLUDE (first_seen),
       name_matches AND row_number() OVER (PARTITION BY name_matches ORDER BY first_seen, field_name) = 1 AS chosen
FROM census"""

FEED_FILTER_AUDIT = f"""
SELECT run_date, min_lot, price_from, count(*) AS prints, count(*) FILTER (NOT is_valid) AS unreadable,
       count(*) FILTER (is_valid AND lots < min_lot) AS below_lot,
       count(*) FILTER (is_valid AND paid < price_from) AS below_price,
       count(*) FILTER (is_valid AND lots >= min_lot AND paid >= price_from) AS as_asked
FROM (SELECT *, {number("lot")} AS lots, {number("price")} AS paid,
             code IS NOT NULL AND lots IS NOT NULL AND paid IS NOT NULL AS is_valid
      FROM ({FEED_PRINTS}))
GROUP BY run_date, min_lot, price_from"""

FEED_CURSOR_WALK = f"""
WITH RECURSIVE answers AS (
    SELECT * FROM ({FEED_PAGE_CURSOR}) WHERE verdict IN ('prints', 'empty')
    QUALIFY row_number() OVER (PARTITION BY drain_id, cursor_sent ORDER BY verdict = 'empty', page_id) = 1),
walk(drain_id, verdict, next_cursor, last_cursor, prints, path, is_repeat) AS (
    SELECT drain_id, verdict, next_cursor, next_cursor, prints::BIGINT, [page_id], false
    FROM answers WHERE cursor_sent IS NULL
    UNION ALL
    SELECT a.drain_id, a.verdict, a.next_cursor, coalesce(a.next_cursor, w.last_cursor), w.prints + a.prints,
           list_append(path, a.page_id), list_contains(path, a.page_id)
    FROM walk w JOIN answers a ON a.drain_id = w.drain_id AND a.cursor_sent = w.next_cursor::VARCHAR
    WHERE NOT is_repeat),
walks AS (
    SELECT drain_id,
           CASE WHEN bool_or(is_repeat) THEN 'loop' WHEN bool_or(verdict = 'empty') THEN 'complete' END AS outcome,
           count(*) FILTER (verdict = 'prints' AND NOT is_repeat) AS walked,
           max(prints) FILTER (NOT is_repeat) AS prints,
           arg_max(last_cursor, len(path)) FILTER (NOT is_repeat) AS last_cursor
    FROM walk GROUP BY drain_id)
SELECT drain_id, coalesce(outcome, 'broken') AS outcome, coalesce(walked, 0) AS pages_walked,
       coalesce(prints, 0) AS prints, last_cursor, coalesce(answering, 0) - coalesce(walked, 0) AS pages_unreached
FROM (SELECT DISTINCT drain_id FROM feed_pages) LEFT JOIN walks USING (drain_id)
LEFT JOIN (SELECT drain_id, count(*) AS answering FROM answers WHERE verdict = 'prints' GROUP BY drain_id)
USING (drain_id)"""

SCREENER_TICKED_ROWS = """
SELECT page_id, unnest(range(1, len(items) + 1))::INTEGER AS item_no, unnest(items)::INTEGER - 1 AS row_index
FROM (SELECT page_id, string_split(string_split(ticked, ':')[2], '/') AS items FROM screener_pages
      WHERE regexp_full_match(string_split(ticked, ':')[2], ' *[0-9]{1,9} *(/ *[0-9]{1,9} *)*'))"""
