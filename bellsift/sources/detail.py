"""Parse saved detail pages, which contain the per-symbol charts used for report screenshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    get,
    instr,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    replace,
    struct,
    substr,
    when,
)

from bellsift.functions.html import Element, get_attribute, tidy
from bellsift.functions.text import last_word
from bellsift.operators.frames import with_columns_once
from bellsift.operators.joins import transform_by_ids
from bellsift.runtime.sizing import repartition_for_parsing

# Elements required to take a page's screenshots. The balance chart is optional.
_REQUIRED = (
    Element().where("id", "card-transaction-chart"),
    Element().where("id", "price-chart"),
    Element("button").where_part("id", "maximize-transaction-chart"),
)
_BALANCE_CHART = Element().where("id", "balance-position-chart")

_DATA_URI_HEADER = r"\Adata:image/([A-Za-z]+);base64,"
_BASE64 = r"\A[A-Za-z0-9+/]*+={0,2}\z"


def judged_pages(pages: DataFrame) -> DataFrame:
    """Validate each page, replacing its HTML with `sidebar_state`, `usable` and `has_balance_chart`.

    Validation runs where the pages are read, so only the results are shuffled downstream.
    """
    cleaned_df = with_columns_once(
        repartition_for_parsing(pages), markup=coalesce(tidy("html"), lit(""))
    )
    body_class = get_attribute(get(Element("body").opening_tags("markup"), 0), "class")
    is_usable = col("sidebar_state").isNotNull()
    for element in _REQUIRED:
        is_usable &= element.occurs_in("markup")
    return (
        cleaned_df.withColumn("sidebar_state", last_word(body_class))
        .withColumns(
            {
                "usable": is_usable,
                "has_balance_chart": _BALANCE_CHART.occurs_in("markup"),
            }
        )
        .drop("html", "markup")
    )


def validate_selected_pages(pages: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Validate the pages whose `page_id` is in `selected_df`. Other pages are not parsed."""
    return transform_by_ids(
        pages.select("page_id", "symbol", "html"),
        selected_df.select("page_id"),
        judged_pages,
    )


def get_latest_captures(pages: DataFrame) -> DataFrame:
    """Return the `captures` count and latest `page_id` for each symbol, without reading the HTML."""
    latest_page_id = F.max(struct("fetched_at", "page_id"))["page_id"]
    return pages.groupBy("symbol").agg(
        count("*").alias("captures"), latest_page_id.alias("page_id")
    )


def get_latest_status(pages: DataFrame) -> DataFrame:
    """Return each symbol's `captures` count and the validation result for its latest page."""
    latest_df = get_latest_captures(pages)
    status_df = latest_df.join(
        validate_selected_pages(pages, latest_df).drop("page_id"), "symbol"
    )
    return status_df.select(
        "symbol", "captures", "page_id", "sidebar_state", "usable", "has_balance_chart"
    )


def extract_inline_images(pages: DataFrame) -> DataFrame:
    """Return one row per image embedded as a data URI, with its payload, decoded size and caption."""
    inline_image_tags = F.filter(
        Element("img").opening_tags(tidy("html")),
        lambda tag: get_attribute(tag, "src").rlike(_DATA_URI_HEADER),
    )
    images_df = (
        repartition_for_parsing(pages)
        .select(
            "page_id", "symbol", posexplode(inline_image_tags).alias("place", "tag")
        )
        .withColumn("source", get_attribute("tag", "src"))
        .withColumn("payload", substr("source", instr("source", ",") + 1))
    )
    payload = col("payload")
    length = octet_length(payload)
    padding = (
        when(payload.endswith("=="), 2).when(payload.endswith("="), 1).otherwise(0)
    )
    return images_df.select(
        "page_id",
        (col("place") + 1).alias("image_no"),
        "symbol",
        regexp_extract("source", _DATA_URI_HEADER, 1).alias("image_type"),
        payload,
        when(
            (length % 4 == 0) & payload.rlike(_BASE64), floor(length / 4) * 3 - padding
        ).alias("byte_count"),
        replace(get_attribute("tag", "alt"), lit("\n"), lit(" ")).alias("caption"),
    )
