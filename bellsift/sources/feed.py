"""Parse saved responses from the cursor-paginated running-trade feed: `{"data": {"running_trade": [...]}}`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode,
    timestamp_micros,
    try_element_at,
    unix_micros,
    when,
    xxhash64,
)

from bellsift.functions.dates import MARKET_UTC_OFFSET, to_micros
from bellsift.functions.text import render_template
from bellsift.operators.frames import with_columns_once
from bellsift.operators.joins import lookup_join
from bellsift.runtime.sizing import repartition_for_parsing
from bellsift.sources.quarantine import to_quarantine_rows

VALID_VERDICTS = ("prints", "empty")

# Maps the feed's JSON keys to output column names.
PRINT_FIELD_MAP = {
    "code": "code",
    "action": "trade_action",
    "change": "price_change",
    "price": "price",
    "lot": "lot",
}

# Read the trade number as a string so a malformed value doesn't invalidate the whole page.
PRINT_TYPE = f"struct<trade_number: string, {', '.join(f'{key}: string' for key in PRINT_FIELD_MAP)}>"
TIMED_PRINT_TYPE = f"{PRINT_TYPE.removesuffix('>')}, time: string>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_pages(pages: DataFrame, print_schema: str = PRINT_TYPE) -> DataFrame:
    """Parse each page, replacing its body with a `verdict` and a `records` array of prints.

    `verdict` is one of `http_error`, `bad_json`, `empty` or `prints`; only `prints` pages have records.
    """
    # from_json ignores anything after the first value. Wrap the body in two hash sentinels that it can't forge,
    # so trailing content shows up as a corrupt record, an extra array element or a missing sentinel.
    sentinel = xxhash64("body")
    envelope = render_template(
        '{{"bodies":[{{"seal":{seal}}},{body},{{"seal":{seal}}}]}}', seal=sentinel
    )
    schema = f"bodies array<struct<seal: string, data: struct<running_trade: array<{print_schema}>>>>, damage string"
    is_http_ok = col("http_status").eqNullSafe(200)
    parsed_df = with_columns_once(
        repartition_for_parsing(pages),
        json=when(is_http_ok, from_json(envelope, schema, _STRICT_JSON_OPTIONS)),
    )

    first, body, last = (get("json.bodies", index) for index in range(3))
    has_valid_sentinels = (first["seal"] == sentinel.cast("string")) & (
        last["seal"] == first["seal"]
    )
    is_well_formed = col("json.damage").isNull() & has_valid_sentinels
    is_object = coalesce(is_well_formed & body.isNotNull(), lit(False))
    records = body["data"]["running_trade"]
    parse_status = (
        when(~is_http_ok, "http_error")
        .when(~is_object, "bad_json")
        .when(array_size(records) > 0, "prints")
        .otherwise("empty")
    )
    return parsed_df.withColumns(
        {"verdict": parse_status, "records": when(is_object, records)}
    ).drop("body", "json")


def get_page_cursors(parsed_df: DataFrame) -> DataFrame:
    """Return each page's print count and the cursor for the next page."""
    last_record = try_element_at("records", lit(-1))
    return parsed_df.select(
        "page_id",
        "drain_id",
        "cursor_sent",
        "verdict",
        coalesce(array_size("records"), lit(0)).alias("prints"),
        last_record["trade_number"].try_cast("bigint").alias("next_cursor"),
    )


def find_refetched_pages(parsed_df: DataFrame) -> DataFrame:
    """Return duplicate `page_id`s: among pages with prints, all but the first per `drain_id` and `cursor_sent`."""
    request_key = ["drain_id", "cursor_sent"]
    responses_df = parsed_df.where(col("verdict") == "prints").select(
        *request_key, "page_id"
    )
    first_pages_df = responses_df.groupBy(*request_key).agg(
        F.min("page_id").alias("first_page_id")
    )
    return (
        lookup_join(responses_df, first_pages_df, request_key)
        .where("page_id > first_page_id")
        .select("page_id")
    )


def explode_prints(parsed_df: DataFrame, *page_columns: str) -> DataFrame:
    """Explode pages into one raw row per print. `page_id` and `row_no` record the fetch order."""
    return parsed_df.select("*", posexplode("records").alias("place", "record")).select(
        "page_id",
        (col("place") + 1).alias("row_no"),
        "run_date",
        *page_columns,
        col("record.trade_number").try_cast("bigint").alias("trade_number"),
        *(
            col(f"record.{key}").alias(column)
            for key, column in PRINT_FIELD_MAP.items()
        ),
    )


def explode_timed_prints(parsed_df: DataFrame) -> DataFrame:
    """Apply `explode_prints` to pages parsed with `TIMED_PRINT_TYPE`, adding `received_at` and `traded_at`.

    The feed gives a time of day in the market's time zone. `traded_at` is null unless it is a valid `HH:mm:ss`.
    """
    prints_df = explode_prints(
        parsed_df, "fetched_at", "record.time"
    ).withColumnRenamed("fetched_at", "received_at")
    is_valid_time = col("time").rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    local_time_as_utc = concat(
        col("run_date").cast("string"), lit("T"), "time", lit("Z")
    ).try_cast("timestamp")
    traded_at = timestamp_micros(
        unix_micros(local_time_as_utc) - to_micros(MARKET_UTC_OFFSET)
    )
    return prints_df.withColumn("traded_at", when(is_valid_time, traded_at)).drop(
        "time"
    )


def rejected_pages(parsed_df: DataFrame) -> DataFrame:
    """Return quarantine rows for pages with an HTTP error or invalid JSON, including the HTTP status."""
    invalid_df = parsed_df.where(~col("verdict").isin(*VALID_VERDICTS))
    return to_quarantine_rows(invalid_df, "page", "verdict", col("http_status"))
