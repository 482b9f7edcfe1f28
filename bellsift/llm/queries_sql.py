"""Brute-force DuckDB reference implementations of the exact corpus queries, which check every window."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_TERMS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def _explode_with_position_sql(table: str, key: str, list_expr: str) -> str:
    """Build a subquery that explodes `list_expr` into `item`, its 1-based position `place` and the list's `size`."""
    return f"""(
    SELECT {key}, unnest(items) AS item, generate_subscripts(items, 1) AS place, len(items) AS size
    FROM (SELECT {key}, {list_expr} AS items FROM {table}))"""


PASSAGE_DEDUP = f"""
WITH words AS {_explode_with_position_sql("documents", "doc_id", _WORDS)},
passages AS (
    SELECT doc_id, place, string_agg(item, ' ') OVER next_fifty AS passage
    FROM words WINDOW next_fifty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY place + 49 <= size),
repeats AS (FROM passages QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place, true AS is_removed FROM repeats)
SELECT doc_id, count(item) AS n_words, count(is_removed) AS n_removed,
    sha256(coalesce(string_agg(item, ' ' ORDER BY place) FILTER (is_removed IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_TERMS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_TERMS} AS words, least(len(words), 10) AS width FROM benchmark),
phrases AS (
    SELECT DISTINCT item_id, width, words[place:place + width - 1] AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM items WHERE width > 0)),
onward AS (
    SELECT doc_id, place, list(item) OVER next_ten AS words FROM {_explode_with_position_sql("texts", "doc_id", "words")}
    WINDOW next_ten AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)),
tried AS (SELECT *, unnest((SELECT list(DISTINCT width) FROM phrases)) AS tried_width FROM onward),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM tried JOIN phrases ON words[1:tried_width] = phrase),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""

LINE_DEDUP = rf"""
WITH lines AS {_explode_with_position_sql("documents", "doc_id", "string_split(text, chr(10))")},
filled AS (
    SELECT doc_id, place, regexp_replace(item, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS line
    FROM lines WHERE line <> ''),
runs AS (
    SELECT doc_id, place, max(place) OVER next_three AS last_place, list(line) OVER next_three AS run
    FROM filled WINDOW next_three AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)),
repeats AS (FROM runs WHERE len(run) = 3 QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1),
in_runs AS (SELECT DISTINCT doc_id, unnest(range(place, last_place + 1)) AS place, true AS is_in_run FROM repeats),
removed AS (
    SELECT doc_id, place, true AS is_removed FROM in_runs
    UNION
    SELECT doc_id, place, true FROM filled QUALIFY row_number() OVER (PARTITION BY line ORDER BY doc_id, place) > 1)
SELECT doc_id, count(item) AS n_lines, count(is_removed) AS n_removed,
    if(n_lines > 0, coalesce(string_agg(item, chr(10) ORDER BY place) FILTER (is_removed IS NULL), ''), NULL) AS text,
    count(is_in_run) AS n_in_runs
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, place)
LEFT JOIN in_runs USING (doc_id, place)
GROUP BY doc_id
"""
