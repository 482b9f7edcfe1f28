from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate
from math import comb
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col, crc32

from bellsift.llm.corpus import read_corpus
from bellsift.llm.quality import DEFAULT_RULES, evaluate_quality
from bellsift.llm.queries import quality_verdicts
from bellsift.llm.risk_control import (
    CUTOFFS,
    RiskGuarantee,
    calibrate_cutoffs,
    with_tolerated_failures,
)
from tests.llm import made_up
from tests.llm.brute_force import (
    compute_quality_metrics,
    collect_row_counts,
    split_words,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABEL_SCHEMA = "doc_id bigint, quality int"


def max_signal_ratio(text):
    """Return the highest ratio of a quality signal to its limit, or None if a base rule fails."""
    metrics = dict(zip(METRIC_COLUMNS[1:], compute_quality_metrics(text)))
    char_counts = Counter("".join(split_words(text)))
    if metrics["base_failed"]:
        return None
    metrics["n_lines"] = sum(bool(split_words(line)) for line in text.split("\n"))
    metrics["n_capitals"] = sum(
        count for char, count in char_counts.items() if category(char) == "Lu"
    )
    metrics["n_non_letters"] = sum(
        count for char, count in char_counts.items() if category(char)[0] not in "LM"
    )
    return max(
        metrics[rule.part] / metrics[rule.whole] / rule.limit for rule in DEFAULT_RULES
    )


def expected_cutoff(good_scores, bad_scores, significance, rate=Fraction(1, 20)):
    """Test cutoffs from loosest to strictest until one fails, and return the first with the fewest errors."""
    errors = {}
    for cutoff in sorted(CUTOFFS, reverse=True):
        n_rejected = sum(score > cutoff for score in good_scores)
        probabilities = (
            comb(len(good_scores), k) * rate**k * (1 - rate) ** (len(good_scores) - k)
            for k in range(n_rejected + 1)
        )
        if any(cdf > significance for cdf in accumulate(probabilities)):
            break
        errors[cutoff] = n_rejected + sum(score <= cutoff for score in bad_scores)
    return min(errors, key=errors.get, default=None)


def test_base_metrics_on_edge_case_texts_and_rows(spark, documents):
    rows = made_up.make_repetitive_corpus() + [
        (1, "a # b\n\n \n\na # b\na # b \n<|>"),
        (2, "a a a a a"),
        (3, "a a a a a a"),
    ]
    rows += [
        (4, made_up.make_text(0, 40) + " a b c d e" * 2),
        (5, made_up.make_text(0, 39) + " a b c d e" * 2),
    ]
    rows += [
        (6, made_up.make_text(0, 300, vocabulary=4)),
        rows[-1],
        (None, "no id", None, None),
    ]
    quality_df = evaluate_quality(
        documents(rows), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert collect_row_counts(quality_df, *METRIC_COLUMNS) == Counter(
        (row[0], *compute_quality_metrics(row[1])) for row in rows
    )
    assert quality_df.where("kept = base_failed OR cutoff IS NOT NULL").isEmpty()


def test_tolerated_failures_match_exact_binomial(spark):
    def compute_exact_limit(trials, rate=Fraction(1, 20)):
        probabilities = (
            comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(trials // 10 + 1)
        )
        return sum(cdf <= Fraction(1, 80) for cdf in accumulate(probabilities)) - 1

    sizes = [1, 85, 86, 87, 125, 126, 500, 6000]
    limits_df = with_tolerated_failures(
        spark.createDataFrame([(size,) for size in sizes], "n bigint"),
        "n",
        0.05,
        0.0125,
    )
    assert dict(limits_df.collect()) == {
        size: limit for size in sizes if (limit := compute_exact_limit(size)) >= 0
    }


def test_risk_guarantee_holds_for_all_strata_simultaneously(spark):
    # Good scores are uniform, so cutoff c has a true rejection rate of 1 - c. Bad rows favor a strict cutoff.
    rng = np.random.default_rng(0)
    n_strata = 100
    stratum_size = 1200
    is_good = np.arange(n_strata * stratum_size) % 3 == 0
    columns = {
        "stratum": np.arange(n_strata).repeat(stratum_size),
        "is_good": is_good,
        "score": rng.random(len(is_good)),
    }
    holdout = spark.createDataFrame(pa.table(columns))
    cutoffs = calibrate_cutoffs(
        holdout, RiskGuarantee(0.1, 0.95), [step / 100 for step in range(101)]
    )
    rejection_rates = [1 - row.cutoff for row in cutoffs.collect()]
    assert (
        len(rejection_rates) == n_strata
        and max(rejection_rates) <= 0.1
        and np.median(rejection_rates) > 0.03
    )


def test_each_stratum_is_calibrated_on_its_own_labels(spark, documents):
    good_text = "the quick brown fox jumps over a lazy dog again and again"
    bad_text = "a | b | c | d | e | f | g"
    templates = [
        (good_text, "en"),
        (bad_text, "en"),
        (good_text, None),
        (bad_text, None),
        (bad_text, "table"),
    ]
    rows = [(doc_id, *templates[doc_id % 5]) for doc_id in range(500)] + [
        (500, good_text, "rare"),
        (501, bad_text, "rare"),
    ]
    labels = [
        (doc_id, int(text == good_text or lang == "table"))
        for doc_id, text, lang in rows
    ]
    labels += [(0, 0), (5, None), (None, 1), *[(500, 1)] * 200]
    quality_df = evaluate_quality(
        documents(rows + [rows[500]] * 200), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert set(
        collect_row_counts(quality_df.selectExpr("stratum", "n_symbols > 0", "kept"))
    ) == {
        *((stratum, False, True) for stratum in ("en", None, "rare")),
        *((stratum, True, False) for stratum in ("en", None)),
        *((stratum, True, True) for stratum in ("table", "rare")),
    }


def test_empty_input_returns_no_rows(spark, documents):
    assert (
        evaluate_quality(
            documents([]), spark.createDataFrame([(1, 1)], LABEL_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_brute_force(spark, sample_dir, sample):
    expected = Counter(
        (doc_id, *compute_quality_metrics(text)) for doc_id, text, *_ in sample
    )
    assert (
        collect_row_counts(quality_verdicts(spark, sample_dir), *METRIC_COLUMNS)
        == expected
    )


def test_query_keeps_high_quality_and_drops_low_quality_documents(
    spark, large_sample_dir
):
    is_kept = dict(
        quality_verdicts(spark, large_sample_dir).select("doc_id", "kept").collect()
    )
    labels = pq.read_table(f"{large_sample_dir}/labels.parquet").to_pylist()
    assert (
        np.mean([is_kept[label["doc_id"]] for label in labels if label["quality"] == 1])
        > 0.95
    )
    assert (
        np.mean([is_kept[label["doc_id"]] for label in labels if label["quality"] == 0])
        < 0.05
    )


def test_query_cutoffs_and_verdicts_match_brute_force(spark, large_sample_dir):
    docs = pq.read_table(f"{large_sample_dir}/documents.parquet").to_pylist()
    scored_docs = {
        doc["doc_id"]: (doc["lang"], max_signal_ratio(doc["text"])) for doc in docs
    }
    good_scores = defaultdict(list)
    bad_scores = defaultdict(list)
    for label in pq.read_table(f"{large_sample_dir}/labels.parquet").to_pylist():
        lang, score = scored_docs[label["doc_id"]]
        if score is not None:
            (good_scores if label["quality"] else bad_scores)[lang].append(score)
    cutoffs = {
        lang: expected_cutoff(
            good_scores[lang], bad_scores[lang], Fraction(1, 20 * len(good_scores))
        )
        for lang in good_scores
    }
    expected = Counter(
        (doc_id, cutoffs[lang], score is not None and score <= cutoffs[lang])
        for doc_id, (lang, score) in scored_docs.items()
    )
    assert (
        collect_row_counts(
            quality_verdicts(spark, large_sample_dir), "doc_id", "cutoff", "kept"
        )
        == expected
    )


def test_risk_guarantee_holds_on_held_out_labels(spark, large_sample_dir):
    docs, labels = (
        read_corpus(spark, large_sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = crc32(col("doc_id").cast("string")) % 2 == 0
    quality_df = evaluate_quality(docs, labels.where(~is_held_out)).where(
        "NOT base_failed"
    )
    held_out_rows = (
        quality_df.join(labels.where(is_held_out), "doc_id")
        .select("stratum", "quality", "kept")
        .collect()
    )
    for stratum in {row.stratum for row in held_out_rows}:
        assert (
            np.mean(
                [
                    row.kept
                    for row in held_out_rows
                    if row.quality and row.stratum == stratum
                ]
            )
            >= 0.95
        )
    assert np.mean([row.kept for row in held_out_rows if not row.quality]) < 0.1
