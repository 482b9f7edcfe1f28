"""Deduplicate lines and runs of consecutive lines, keeping the first occurrence. Uses only DataFrame functions.

Duplicate runs are detected by winnowing and removed in full, including any blank lines inside them. To catch
duplicates shorter than a run, each remaining line is then compared with the first occurrence of its hash.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum hash in each sliding window of lines as a
fingerprint, so two identical runs of that length are guaranteed to share one. Occurrences of a non-unique
fingerprint are extended in both directions to full windows. Each window is compared only with the first
window that has the same hashes, rather than pairwise, which finds every duplicate in linear work even if
a line appears in a third of the corpus. Overlapping matches merge into the full duplicate run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    explode,
    flatten,
    greatest,
    inline,
    length,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from bellsift.functions import let
from bellsift.llm.corpus import (
    WHITESPACE_CHARS,
    TEXT_KEY,
    join_on_text_key,
    temporary_table,
    select_texts,
    with_version,
)
from bellsift.operators.frames import union_by_name, unique_column_name
from bellsift.operators.joins import lookup_join
from bellsift.runtime.workspace import materialize


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, include_single_lines: bool = True
) -> DataFrame:
    """Remove lines that duplicate an earlier occurrence, individually or as part of a run.

    Returns `doc_id`, the remaining `text`, `n_lines`, `n_removed`, `removed_lines` (0-based line numbers) and
    `n_in_runs` (how many were removed as part of a run). If `include_single_lines` is false, only runs are removed.
    Occurrences are ordered by document id, then line number. Lines are trimmed and compared by a 64-bit hash.
    Blank lines neither count towards a run nor break it, and are removed only from inside a duplicate run of
    at least `min_lines` lines. Duplicates are detected on the original input.

    Returns one row per input row. A null text stays null and has no lines. Rows with a null id are excluded
    from comparison and left unchanged. Among rows sharing an id, a run is earlier only if it starts on a lower
    line number, so copies of a row are not deduplicated against each other. Long texts are not truncated, empty
    input returns an empty DataFrame, and other columns are ignored.
    """
    joined_df = join_on_text_key(
        select_texts(docs), repeated_lines(docs, min_lines, include_single_lines)
    ).withColumns(
        {
            "n_lines": coalesce(array_size(split("text", "\n")), lit(0)).cast("bigint"),
            "repeated": coalesce("repeated", array()),
        }
    )
    return joined_df.select(
        "doc_id",
        _remove_lines(col("text"), col("repeated")).alias("text"),
        "n_lines",
        array_size("repeated").cast("bigint").alias("n_removed"),
        col("repeated").alias("removed_lines"),
        zeroifnull("n_in_runs").alias("n_in_runs"),
    )


def drop_repeated_lines(docs: DataFrame, min_lines: int = 3) -> DataFrame:
    """Deduplicate lines as in `remove_repeated_lines`, preserving all input columns.

    Documents left blank by deduplication are dropped. For other modified documents, `n_chars` is recomputed
    if the column exists. Documents without duplicate lines are unchanged.
    """
    duplicates_col = unique_column_name(docs, "repeated")
    has_duplicates = col(duplicates_col).isNotNull()
    joined_df = join_on_text_key(
        docs,
        repeated_lines(docs, min_lines).select(
            *TEXT_KEY, col("repeated").alias(duplicates_col)
        ),
    )
    deduped_df = joined_df.withColumn(
        "text", _remove_lines(col("text"), col(duplicates_col))
    )
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars", when(has_duplicates, length("text")).otherwise(col("n_chars"))
        )
    return deduped_df.where(
        ~has_duplicates | (btrim("text", lit(WHITESPACE_CHARS)) != "")
    ).drop(duplicates_col)


def repeated_lines(
    docs: DataFrame, min_lines: int, include_single_lines: bool = True
) -> DataFrame:
    """Return the sorted `repeated` line numbers and `n_in_runs` for each `doc_id` and `version` with duplicates."""
    if min_lines < 1:
        raise ValueError("a run needs at least one line")
    texts_df = with_version(select_texts(docs)).where(col("doc_id").isNotNull())
    fingerprints = let(
        array_compact("lines"),
        lambda non_blank_lines: _winnow_fingerprints(non_blank_lines, min_lines),
    )
    with temporary_table(
        texts_df.select(*TEXT_KEY, _hash_lines(col("text")).alias("lines"))
    ) as hashed_df:
        with temporary_table(
            hashed_df.select(*TEXT_KEY, inline(fingerprints))
        ) as occurrences_df:
            shared_df = (
                occurrences_df.groupBy("fingerprint")
                .agg(count("*").alias("uses"))
                .where("uses > 1")
                .drop("uses")
            )
            run_matches_df = _find_duplicate_runs(
                _extend_fingerprints(
                    lookup_join(occurrences_df, shared_df, ["fingerprint"]), min_lines
                )
            )
        match_dfs = [run_matches_df.withColumn("n_in_runs", array_size("numbers"))]
        if include_single_lines:
            match_dfs.append(
                _find_duplicate_runs(_get_unmatched_lines(hashed_df, run_matches_df))
            )
    line_numbers = sort_array(flatten(collect_list("numbers"))).alias("repeated")
    return (
        union_by_name(match_dfs)
        .groupBy(*TEXT_KEY)
        .agg(line_numbers, F.sum("n_in_runs").alias("n_in_runs"))
    )


def _find_duplicate_runs(runs: DataFrame) -> DataFrame:
    """Return, for each text, the line `numbers` covered by runs whose `hashes` have an earlier occurrence."""
    position = struct("doc_id", "first_line")
    with temporary_table(runs) as materialized_df:
        earliest_df = materialized_df.groupBy("hashes").agg(
            F.min(position).alias("earliest"), count("*").alias("uses")
        )
        return materialize(
            lookup_join(materialized_df, earliest_df.where("uses > 1"), ["hashes"])
            .where(position > col("earliest"))
            .select(
                *TEXT_KEY, explode(sequence("first_line", "last_line")).alias("number")
            )
            .groupBy(*TEXT_KEY)
            .agg(collect_set("number").alias("numbers"))
        )


def _hash_lines(text: Column) -> Column:
    """Return an array with the `hash` and `number` of each line, or null for a blank line."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return when(
            line != "",
            struct(xxhash64(line).alias("hash"), line_number.alias("number")),
        )

    return transform(
        transform(split(text, "\n"), lambda line: btrim(line, lit(WHITESPACE_CHARS))),
        hash_line,
    )


def _get_unmatched_lines(hashed_docs: DataFrame, run_matches: DataFrame) -> DataFrame:
    """Return non-blank lines outside duplicate runs as single-line runs. A line's first occurrence is always included."""
    unmatched_numbers = array_except(
        array_compact("lines.number"), coalesce("numbers", array())
    )
    lines = inline(
        transform(unmatched_numbers, lambda line_number: col("lines")[line_number])
    )
    run_bounds = (col("number").alias(name) for name in ("first_line", "last_line"))
    unmatched_df = hashed_docs.join(run_matches, list(TEXT_KEY), "left").select(
        *TEXT_KEY, lines
    )
    return unmatched_df.select(*TEXT_KEY, col("hash").alias("hashes"), *run_bounds)


def _window_starts(lines: Column, window_size: int) -> Column:
    return when(
        array_size(lines) >= window_size,
        sequence(lit(1), array_size(lines) - window_size + 1),
    )


def _winnow_fingerprints(lines: Column, window_size: int) -> Column:
    """Select each window's leftmost minimum hash as a `fingerprint`, with the lines `around` it that a window can cover."""

    def find_min_position(start: Column) -> Column:
        hashes = F.slice(lines, start, window_size)["hash"]
        return start + array_position(hashes, array_min(hashes)).cast("int") - 1

    def build_fingerprint(position: Column) -> Column:
        start = greatest(position - window_size + 1, lit(1))
        context_lines = F.slice(lines, start, position + window_size - start)
        return struct(
            element_at(lines, position)["hash"].alias("fingerprint"),
            context_lines.alias("around"),
        )

    return transform(
        array_distinct(
            transform(_window_starts(lines, window_size), find_min_position)
        ),
        build_fingerprint,
    )


def _extend_fingerprints(occurrences: DataFrame, window_size: int) -> DataFrame:
    """Explode each fingerprint occurrence into every run of `window_size` lines that contains it."""
    run = F.slice("around", col("start"), window_size)
    return occurrences.withColumn(
        "start", explode(_window_starts(col("around"), window_size))
    ).select(
        *TEXT_KEY,
        run["hash"].alias("hashes"),
        run[0]["number"].alias("first_line"),
        run[window_size - 1]["number"].alias("last_line"),
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = array_except(
            sequence(lit(0), array_size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_numbers, lambda line_number: lines[line_number]), "\n"
        )

    return when(
        array_size(line_numbers) > 0, let(split(text, "\n"), join_remaining_lines)
    ).otherwise(text)
