"""Span-level language identification.

A word is a run of letters in a single script. The script restricts the candidates to the languages that
use it, and each candidate is scored on the word's character trigrams. Viterbi decoding then finds the best
label sequence for the whole text, with a penalty for each language switch, so that a quoted paragraph
starts a new span but a loanword does not.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from bellsift.llm.arrays import (
    sizes_to_bounds,
    split_batches,
    differs_from_previous,
    find_item_indexes,
    build_struct_lists,
    slice_texts_by_bytes,
)
from bellsift.llm.corpus import select_texts
from bellsift.llm.viterbi import viterbi_decode

UNDETERMINED = "und"

# Unicode letter ranges for each script. All other letters fall into one catch-all script.
SCRIPTS = {
    "Latin": (
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
_OTHER_SCRIPT = len(SCRIPTS) + 1

MIN_SCRIPT_SHARE = 0.01
MAX_WORD_EVIDENCE = 6.0
SWITCH_PENALTY = 15.0
MODEL_BYTES = 64 << 20
_MAX_BUCKETS = 1 << 16
_NUM_SCRIPT_FEATURES = _OTHER_SCRIPT + 1
_UNSEEN_SHARE = 0.01
# Bytes of text a task processes at once, reduced if bytes * languages would exceed _SCORING_BATCH_BYTES.
_BLOCK_BYTES = 512 << 10
_SCORING_BATCH_BYTES = 32 << 20

_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, start: bigint, end: bigint>>"


class _WordFeatures(NamedTuple):
    """Text index, offsets and script of each word in a batch, plus the hashed trigram centered on each letter."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    script: np.ndarray
    trigrams: np.ndarray


def _get_script_id(character: str) -> int:
    """Return the 1-based script id of a letter, or 0 for a non-letter."""
    if not character.isalpha():
        return 0
    matches = (
        any(low <= ord(character) <= high for low, high in ranges)
        for ranges in SCRIPTS.values()
    )
    return next(
        (script_id for script_id, is_match in enumerate(matches, 1) if is_match),
        _OTHER_SCRIPT,
    )


def _words(texts: pa.Array, buckets: int) -> _WordFeatures:
    strings = [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    bounds = sizes_to_bounds(np.array([len(string) + 1 for string in strings])) + 1
    code_points = np.frombuffer(
        " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
    )
    script_lookup = np.zeros(code_points.max() + 1, np.uint8)
    lowercase_lookup = np.zeros(code_points.max() + 1, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        script_lookup[code_point] = _get_script_id(chr(code_point))
        lowercase_lookup[code_point] = (
            ord(chr(code_point).lower()[0]) if script_lookup[code_point] else 0
        )
    scripts = script_lookup[code_points]
    letters = lowercase_lookup[code_points]
    run_starts = np.flatnonzero(differs_from_previous(scripts))
    word_runs = np.flatnonzero(scripts[run_starts])
    start = run_starts[word_runs]
    stop = run_starts[word_runs + 1]
    hashes = ((letters[:-2] * 65599 + letters[1:-1]) * 65599 + letters[2:]) * 0x9E3779B1
    trigrams = (hashes >> 16) * buckets >> 16
    text_idx = find_item_indexes(bounds, start)
    return _WordFeatures(
        text_idx,
        start - bounds[text_idx],
        stop - bounds[text_idx],
        scripts[start],
        trigrams[scripts[1:-1] > 0],
    )


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities of trigram hash buckets, and a mask (`writes`) of the scripts each language uses."""

    languages: tuple[str, ...]
    log_probability: np.ndarray
    writes: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, model_bytes: int = MODEL_BYTES) -> "LanguageModel":
        """Train on all rows with a non-null `lang` and at least one letter in `text`. Other columns are ignored.

        There is no limit on the number of labels. The model is shipped to executors, so its size is capped by
        `model_bytes`: each language gets 256 KB of trigram buckets, or an equal share of the budget if that is less.
        """
        labelled_df = docs.select(
            col("lang").cast("string"), col("text").cast("string")
        ).dropna()
        bucket_bytes = np.float32().nbytes * max(
            labelled_df.select("lang").distinct().count(), 1
        )
        buckets = min(max(model_bytes // bucket_bytes, 1), _MAX_BUCKETS)
        partial_counts_df = labelled_df.mapInArrow(
            partial(_count_features, buckets),
            "lang string, feature bigint, count bigint",
        )
        feature_counts = (
            partial_counts_df.groupBy("lang", "feature")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        languages = pc.unique(feature_counts["lang"]).sort()
        counts = np.zeros((len(languages), buckets + _NUM_SCRIPT_FEATURES))
        lang_idx = pc.index_in(feature_counts["lang"], languages).to_numpy()
        counts[lang_idx, feature_counts["feature"].to_numpy()] = feature_counts[
            "count"
        ].to_numpy()
        trigram_probs, script_shares = (
            part / part.sum(axis=1, keepdims=True)
            for part in np.hsplit(counts, [buckets])
        )
        smoothed = (1 - _UNSEEN_SHARE) * trigram_probs + _UNSEEN_SHARE / buckets
        return cls(
            tuple(languages.to_pylist()),
            np.log(smoothed).astype(np.float32),
            script_shares >= MIN_SCRIPT_SHARE,
        )

    def verdict(self, text: Column, switch_penalty: float = SWITCH_PENALTY) -> Column:
        """Return the prediction as a struct of `lang_pred`, `score` and `spans`. See `identify_languages`."""
        max_bytes = min(
            _BLOCK_BYTES, _SCORING_BATCH_BYTES // max(len(self.languages), 1)
        )

        @arrow_udf(_PREDICTION_SCHEMA)
        def label_spans(texts: pa.Array) -> pa.Array:
            predictions = [
                self._verdicts(texts[block], switch_penalty)
                for block in slice_texts_by_bytes(texts, max_bytes)
            ]
            return pa.concat_arrays(predictions)

        return label_spans(text.cast("string"))

    def _word_scores(self, words: _WordFeatures) -> np.ndarray:
        """Return each language's clipped log odds against the word's best language, or -inf if the script excludes it."""
        word_offsets = sizes_to_bounds(words.stop - words.start)[:-1]
        scores = np.stack(
            [
                np.add.reduceat(row[words.trigrams], word_offsets)
                for row in self.log_probability
            ]
        )
        is_candidate = (self.writes | ~self.writes.any(axis=0)).take(
            words.script, axis=1
        )
        best_scores = np.where(is_candidate, scores, -np.inf).max(axis=0)
        return np.where(
            is_candidate, np.maximum(scores - best_scores, -MAX_WORD_EVIDENCE), -np.inf
        )

    def _verdicts(self, texts: pa.Array, switch_penalty: float) -> pa.Array:
        """Return the predictions for one block of texts."""
        n_rows = len(texts)
        lang_names = pa.array([*self.languages, UNDETERMINED])
        words = _words(
            texts if self.languages else pa.nulls(n_rows), self.log_probability.shape[1]
        )
        lang_pred = np.full(n_rows, len(self.languages))
        confidence = np.zeros(n_rows)
        labels = np.zeros(0, np.int64)
        if len(words.text):
            n_words = np.bincount(words.text, minlength=n_rows)
            word_lengths = words.stop - words.start
            scores = self._word_scores(words)
            labels = viterbi_decode(scores, n_words, switch_penalty)
            n_letters = np.bincount(
                labels * n_rows + words.text, word_lengths, len(self.languages) * n_rows
            ).reshape(-1, n_rows)
            top_lang = n_letters.argmax(axis=0)
            in_top_lang = (labels == top_lang[words.text]) & self.writes[
                labels, words.script
            ]
            log_odds = np.stack(
                [
                    np.bincount(words.text, np.where(in_top_lang, row, 0), n_rows)
                    for row in scores
                ]
            )
            odds = np.exp(log_odds - log_odds.max(axis=0))
            share = np.bincount(
                words.text, word_lengths * in_top_lang, n_rows
            ) / np.maximum(n_letters.sum(axis=0), 1)
            lang_pred = np.where(n_words > 0, top_lang, lang_pred)
            confidence = share * odds[top_lang, np.arange(n_rows)] / odds.sum(axis=0)
        is_span_start = differs_from_previous(words.text) | differs_from_previous(
            labels
        )
        spans = build_struct_lists(
            words.text[is_span_start],
            n_rows,
            lang=lang_names.take(labels[is_span_start]),
            start=words.start[is_span_start],
            end=words.stop[np.roll(is_span_start, -1)],
        )
        return pa.StructArray.from_arrays(
            [lang_names.take(lang_pred), confidence, spans],
            ["lang_pred", "score", "spans"],
        )


def _count_features(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count one partition's features per language: trigram buckets first, followed by words per script."""
    counts_by_lang: dict[str, np.ndarray] = {}
    for chunk in split_batches(batches):
        for lang in pc.unique(chunk["lang"]).to_pylist():
            words = _words(chunk["text"].filter(pc.equal(chunk["lang"], lang)), buckets)
            features = np.append(
                words.trigrams, words.script.astype(np.uint32) + buckets
            )
            counts_by_lang[lang] = counts_by_lang.get(lang, 0) + np.bincount(
                features, minlength=buckets + _NUM_SCRIPT_FEATURES
            )
    for lang, counts in counts_by_lang.items():
        feature_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(feature_ids)),
                "feature": feature_ids,
                "count": counts[feature_ids],
            }
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return each document's `doc_id`, dominant language `lang_pred`, `score` and `spans` (lang, start, end).

    The dominant language is the one with the most letters; ties are broken by sort order. The score, from 0 to 1,
    is its share of the letters times the probability that they are in that language. Letters in a script
    that no language uses add nothing to the share. Span offsets are in code points and end-exclusive.

    Returns one row per input row, predicted from its text alone. The result is `und`, with a score of 0 and
    no spans, if the text is null, the text has no letters or the model has no languages.
    Long texts are not truncated, and empty input returns an empty DataFrame.
    """
    prediction = model.verdict(col("text"), switch_penalty)
    return (
        select_texts(docs)
        .select("doc_id", prediction.alias("verdict"))
        .select("doc_id", "verdict.*")
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Filter to documents whose dominant language scores at least `min_score`, preserving all columns.

    Null texts and texts without letters are always dropped. If the model has no languages, all others are kept.
    """
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    prediction = model.verdict(col("text"))
    return docs.where(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
