"""Quality filters calibrated to bound the false rejection rate, using only DataFrame functions.

Two fixed base rules reject very short and very repetitive texts. Each remaining rule divides a metric
by its nominal limit, and a text's `excess` is the largest of these ratios. The cutoff on `excess` is
calibrated per stratum, such as a language, on labelled documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from bellsift.functions import let
from bellsift.llm.corpus import WORD_PATTERN
from bellsift.llm.risk_control import RiskGuarantee, calibrate_cutoffs
from bellsift.operators.joins import lookup_join
from bellsift.runtime.workspace import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class RatioRule:
    """A ratio of two metrics that is high in low-quality text, and its nominal limit."""

    name: str
    part: str
    whole: str
    limit: float


DEFAULT_RULES = (
    RatioRule("symbols", "n_symbols", "n_words", 0.1),
    RatioRule("duplicate_lines", "n_dup_lines", "n_lines", 0.3),
    RatioRule("long_words", "word_chars", "n_words", 10.0),
    RatioRule("capitals", "n_capitals", "word_chars", 0.15),
    RatioRule("non_letters", "n_non_letters", "word_chars", 0.25),
)


def measure(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return each document's `doc_id`, the passthrough columns and the metrics used by the rules.

    The metrics are `n_words`, `word_chars`, `n_symbols`, `n_capitals`, `n_non_letters`, `n_lines` (lines
    containing a word), `n_dup_lines` (those that duplicate an earlier line) and `n_repeat_words` (words
    covered by a 5-gram that occurs more than once in the text). All are zero for null text.
    """
    text = coalesce(col("text").cast("string"), lit(""))

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": array_size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
            "n_lines": array_size(lines),
            "n_dup_lines": array_size(lines) - array_size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(metric.cast("bigint").alias(name) for name, metric in metrics.items())
        )

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return docs.select(
        "doc_id",
        *passthrough_cols,
        inline(zip_with(array(words), array(lines), build_metrics))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(ngrams, i - 1)["window"], get(ngrams, i + 1)["window"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda total, count: total + count)

    def count_repeats(ngrams: Column) -> Column:
        sorted_ngrams = sort_array(
            arrays_zip(ngrams.alias("window"), all_starts.alias("start"))
        )
        has_repeats = array_size(array_distinct(ngrams)) < array_size(ngrams)
        return when(
            has_repeats,
            let(let(sorted_ngrams, find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    all_starts = sequence(lit(1), array_size(words) - REPEAT_WINDOW + 1)
    ngrams = transform(
        all_starts, lambda start: concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )
    return when(
        array_size(words) > REPEAT_WINDOW, let(ngrams, count_repeats)
    ).otherwise(0)


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[RatioRule] = DEFAULT_RULES,
    guarantee: RiskGuarantee = RiskGuarantee(),
) -> DataFrame:
    """Return each document's metrics with `stratum`, `base_failed`, `excess`, `worst_rule`, `cutoff` and `kept`.

    `labels` holds the `quality` (1 or 0) of a random holdout set that the rules were not tuned on. The
    guarantee covers the good documents in each stratum that pass the base rules. A stratum with too few
    good labels to certify any cutoff gets a null cutoff and is filtered by the base rules only.

    Each input row produces one output row. Null and empty texts fail the base rules. Null is its own stratum.
    Null and conflicting labels are excluded, and duplicate labels or rows count once in the holdout.
    A document whose excess equals the cutoff is kept. Other columns are ignored.
    Long texts are not truncated, and empty input produces empty output.
    """
    n_words = col("n_words")
    ratios = (
        struct(
            coalesce(try_divide(rule.part, rule.whole) / rule.limit, lit(0.0)).alias(
                "excess"
            ),
            lit(rule.name).alias("rule"),
        )
        for rule in rules
    )
    max_ratio = array_max(array(*ratios))
    scored_df = materialize(
        measure(docs, col(stratum).cast("string").alias("stratum"))
    ).withColumns(
        {
            "base_failed": (n_words < MIN_WORDS)
            | (100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words),
            "excess": max_ratio["excess"],
            "worst_rule": max_ratio["rule"],
        }
    )
    consensus_label = when(F.min("quality") == F.max("quality"), F.min("quality") == 1)
    valid_labels_df = (
        labels.groupBy("doc_id")
        .agg(consensus_label.alias("is_good"))
        .where(col("is_good").isNotNull())
    )
    passed_df = scored_df.where(~col("base_failed")).select(
        "doc_id", "stratum", col("excess").alias("score")
    )
    cutoffs_df = materialize(
        calibrate_cutoffs(
            passed_df.join(valid_labels_df, "doc_id").distinct(), guarantee
        )
    )
    with_cutoffs_df = lookup_join(
        scored_df, cutoffs_df.select("stratum", "cutoff"), ["stratum"], "left"
    )
    is_within_cutoff = col("cutoff").isNull() | (col("excess") <= col("cutoff"))
    return with_cutoffs_df.withColumn("kept", ~col("base_failed") & is_within_cutoff)
