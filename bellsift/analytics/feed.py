"""Diagnostics over saved feed pages: schema profiling, filter compliance and pagination completeness."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    array_remove,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    flatten,
    get,
    lit,
    map_contains_key,
    map_keys,
    max_by,
    min_by,
    struct,
    transform,
    try_element_at,
    when,
)

from bellsift.operators.chains import MAX_SHORT_CHAIN_LENGTH, traverse_chains
from bellsift.operators.frames import with_columns_once
from bellsift.operators.ranking import keep_first
from bellsift.runtime.workspace import materialize
from bellsift.sources import feed
from bellsift.sources.prints import typed_prints

_NO_CURSOR = "start"


def _aggregate_fields_by_page(pages: DataFrame) -> DataFrame:
    """Return one row per page and field, with a presence flag for each print and the non-null values.

    This leaves about 100x fewer rows to aggregate than one row per print and field would.
    """
    parsed_pages = feed.parse_pages(pages, "map<string,string>")
    page_prints = with_columns_once(parsed_pages, prints=array_compact("records"))
    field_names = array_distinct(
        flatten(transform("prints", lambda record: map_keys(record)))
    )
    return page_prints.withColumn("field_name", explode(field_names)).select(
        "page_id",
        "field_name",
        transform(
            "prints", lambda record: map_contains_key(record, col("field_name"))
        ).alias("has_field"),
        array_compact(
            transform("prints", lambda record: try_element_at(record, "field_name"))
        ).alias("texts"),
    )


def profile_fields(pages: DataFrame, search_term: str = "lot") -> DataFrame:
    """Profile every field found in the prints: presence count, non-null count and first value as a string.

    `name_matches` flags field names that contain `search_term` (case-insensitive), and `chosen` flags
    the match that appears first.
    """
    field_stats = materialize(
        _aggregate_fields_by_page(pages)
        .groupBy("field_name")
        .agg(
            F.sum(array_size(array_remove("has_field", False))).alias("present"),
            F.sum(array_size("texts")).alias("filled"),
            min_by(
                get("texts", 0), when(array_size("texts") > 0, col("page_id"))
            ).alias("first_text"),
            col("field_name")
            .rlike(f"(?iu){re.escape(search_term)}")
            .alias("name_matches"),
            F.min(struct("page_id", array_position("has_field", True))).alias(
                "first_seen"
            ),
        )
    )
    first_match = field_stats.where("name_matches").agg(
        min_by("field_name", struct("first_seen", "field_name"))
    )
    return field_stats.withColumn(
        "chosen", col("field_name").eqNullSafe(first_match.scalar())
    ).drop("first_seen")


def check_filter_compliance(pages: DataFrame) -> DataFrame:
    """Count returned prints that are invalid or below the requested size filter, per day and filter.

    The screens reapply the filter, so this measures how much bad data they would otherwise have accepted.
    """
    filter_cols = ("min_lot", "price_from")
    returned_prints = typed_prints(
        feed.explode_prints(feed.parse_pages(pages), *filter_cols)
    )
    is_valid = col("symbol").isNotNull() & col("trade_value").isNotNull()
    below_min_lot = col("lot") < col("min_lot")
    below_min_price = col("price") < col("price_from")
    return returned_prints.groupBy("run_date", *filter_cols).agg(
        count("*").alias("prints"),
        count_if(~is_valid).alias("unreadable"),
        count_if(is_valid & below_min_lot).alias("below_lot"),
        count_if(is_valid & below_min_price).alias("below_price"),
        count_if(is_valid & ~below_min_lot & ~below_min_price).alias("as_asked"),
    )


def _cursor_node_id(cursor: Column) -> Column:
    """Convert a cursor to a pagination chain node ID, prefixed to avoid colliding with `_NO_CURSOR`."""
    return concat(lit("after "), cursor.cast("string"))


def validate_pagination_chains(
    pages: DataFrame, short_chain: int = MAX_SHORT_CHAIN_LENGTH
) -> DataFrame:
    """Check that each drain's pages form an unbroken cursor chain from the first request to an empty page.

    The `outcome` is `complete`, `broken` (fetching should resume at `last_cursor`) or `loop`. Responses to the
    same cursor are deduplicated by preferring pages with prints, then empty pages, with ties going to the earliest.
    """
    has_prints = col("verdict") == "prints"
    is_empty = col("verdict") == "empty"
    cursors = feed.get_page_cursors(feed.parse_pages(pages))
    responses = materialize(
        keep_first(
            cursors, ["drain_id", "cursor_sent"], [~has_prints, ~is_empty, "page_id"]
        ).select(
            col("drain_id").alias("chain"),
            coalesce(_cursor_node_id(col("cursor_sent")), lit(_NO_CURSOR)).alias(
                "node"
            ),
            _cursor_node_id(col("next_cursor")).alias("target"),
            "verdict",
            "prints",
            "next_cursor",
        )
    )
    nodes = responses.join(
        traverse_chains(responses, _NO_CURSOR, short_chain), ["chain", "node"], "full"
    )
    is_visited = col("step").isNotNull()
    has_next_cursor = col("next_cursor").isNotNull()
    outcome = when(bool_or(is_visited & is_empty), "complete").when(
        bool_or(is_visited & ~has_next_cursor), "broken"
    )
    return nodes.groupBy(col("chain").alias("drain_id")).agg(
        outcome.otherwise("loop").alias("outcome"),
        count_if(is_visited & has_prints).alias("pages_walked"),
        coalesce(F.sum(when(is_visited, col("prints"))), lit(0)).alias("prints"),
        max_by("next_cursor", when(has_next_cursor, col("step"))).alias("last_cursor"),
        count_if(~is_visited & has_prints).alias("pages_unreached"),
    )
