"""Match the screenshots referenced by messages against a listing of saved files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from bellsift.functions.links import chart_paths, grid_paths
from bellsift.functions.text import file_name, normalize_path_separators
from bellsift.operators.ranking import keep_first
from bellsift.screens.lists import SHORTLIST_KEY

MISSING_FILES_SCHEMA = "run_date date, report string, list_pos bigint, slot int, symbol string, file_name string"
_MESSAGE_KEY = [*SHORTLIST_KEY, "list_pos"]


def build_expected_files(shortlists: DataFrame) -> DataFrame:
    """Return one row per shortlist message and attachment `slot`, with the expected `file_name`.

    The first row of each shortlist also generates the rows for its summary message.
    """
    symbol_files = struct("list_pos", "symbol", chart_paths(folder="").alias("names"))
    summary_files = struct(
        lit(0).alias("list_pos"),
        lit(None).alias("symbol"),
        grid_paths(folder="").alias("names"),
    )
    messages = shortlists.select(
        *SHORTLIST_KEY,
        inline(array(symbol_files, when(col("list_pos") == 1, summary_files)))
    )
    return messages.select(
        *SHORTLIST_KEY,
        "list_pos",
        "symbol",
        posexplode("names").alias("slot", "file_name")
    )


def _with_latest_file_path(
    expected_files: DataFrame, file_listing: DataFrame
) -> DataFrame:
    """Add the most recently modified `file_path` for each `file_name`, or null if it is not in the listing."""
    path = normalize_path_separators("file_path")
    normalized_listing = file_listing.select(
        file_name(path).alias("file_name"), path.alias("file_path"), "modified_at"
    )
    matching_files = normalized_listing.join(
        expected_files.select("file_name"), "file_name", "left_semi"
    )
    latest_files = keep_first(
        matching_files, ["file_name"], [desc("modified_at"), "file_path"]
    ).drop("modified_at")
    return expected_files.join(latest_files, "file_name", "left")


def match_files(shortlists: DataFrame, file_listing: DataFrame) -> DataFrame:
    """Return the output of `build_expected_files` with `file_path` (null if missing) and `has_caption`.

    The message text is sent as the caption of the file in slot 0, so it is lost if that file is missing.
    """
    return _with_latest_file_path(
        build_expected_files(shortlists), file_listing
    ).withColumn("has_caption", col("slot") == 0)


def match_attachments(messages: DataFrame, file_listing: DataFrame) -> DataFrame:
    """Explode `attachments` into one row per `slot`, with its `file_name` and `file_path` (null if missing)."""
    slots = posexplode(transform("attachments", lambda path: file_name(path))).alias(
        "slot", "file_name"
    )
    return _with_latest_file_path(
        messages.select(*_MESSAGE_KEY, "symbol", slots), file_listing
    )


def with_resolved_attachments(
    messages: DataFrame, matched_attachments: DataFrame | None
) -> DataFrame:
    """Add `expected_paths` and `has_caption`, and replace `attachments` with the paths that were found.

    If `matched_attachments` is None, all expected files are assumed to exist.
    """
    with_expected_paths = messages.withColumn("expected_paths", col("attachments"))
    if matched_attachments is None:
        return with_expected_paths.withColumn(
            "has_caption", array_size("attachments") > 0
        )
    files = sort_array(collect_list(struct("slot", "file_path"))).alias("files")
    files_by_message = (
        matched_attachments.where(col("file_path").isNotNull())
        .groupBy(*_MESSAGE_KEY)
        .agg(files)
    )
    resolved_columns = {
        "attachments": coalesce("files.file_path", array()),
        "has_caption": get("files.slot", 0).eqNullSafe(0),
    }
    return (
        with_expected_paths.join(files_by_message, _MESSAGE_KEY, "left")
        .withColumns(resolved_columns)
        .drop("files")
    )
