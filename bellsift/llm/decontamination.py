"""Detect benchmark contamination in training documents using a positional index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
)

from bellsift.llm.corpus import TEXT_KEY, join_on_text_key
from bellsift.llm.phrase_index import PhraseIndex
from bellsift.operators.joins import lookup_join
from bellsift.runtime.folders import TemporaryFolder
from bellsift.runtime.workspace import materialize, shared_folder


def build_contamination_report(
    index: PhraseIndex, benchmark_df: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Measure each indexed document's overlap with the benchmark items (`item_id`, `text`).

    Returns `doc_id`, the text `version`, `n_words`, `n_hit` (the number of words covered by `PhraseIndex.search`
    matches), the matched `items` sorted lexicographically, and the `matches` (start, end, item_id).

    Each indexed row produces one output row with the matches for its own text, even if its id is null or duplicated.
    Duplicate items count once. Items with a null id count toward `n_hit` but are omitted from `items`.
    Other columns are ignored, and long texts are not truncated. An empty index produces no rows, and an
    empty benchmark produces no matches.
    """
    matches_df = (
        index.search(benchmark_df, window, slop)
        .groupBy(*TEXT_KEY)
        .agg(
            sort_array(collect_set(struct("start", "end", "item_id"))).alias("matches")
        )
    )
    matches = coalesce("matches", array())
    return lookup_join(index.documents(), matches_df, TEXT_KEY, "left").select(
        *TEXT_KEY,
        "n_words",
        _count_covered_words(matches).alias("n_hit"),
        sort_array(array_distinct(array_compact(matches["item_id"]))).alias("items"),
        matches.alias("matches"),
    )


def _count_covered_words(matches: Column) -> Column:
    def merge_match(acc: Column, match: Column) -> Column:
        max_end = greatest(acc["reach"], match["end"])
        word_count = acc["words"] + max_end - greatest(acc["reach"], match["start"])
        return struct(word_count.alias("words"), max_end.alias("reach"))

    zero = lit(0).cast("bigint")
    return aggregate(
        matches, struct(zero.alias("words"), zero.alias("reach")), merge_match
    )["words"]


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Run `build_contamination_report` on the documents, using a temporary index that is deleted afterwards."""
    temp_dir = TemporaryFolder(
        docs_df.sparkSession, shared_folder(docs_df.sparkSession)
    )
    try:
        index = PhraseIndex.build(docs_df, f"{temp_dir.path}/index")
        return materialize(
            build_contamination_report(index, benchmark_df, window, slop)
        )
    finally:
        temp_dir.remove()


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents with any benchmark match, preserving all columns. Each row is evaluated on its own text only."""
    contaminated_df = (
        find_contamination(docs_df, benchmark_df, window, slop)
        .where("n_hit > 0")
        .select(*TEXT_KEY)
    )
    return join_on_text_key(docs_df, materialize(contaminated_df), "left_anti")
