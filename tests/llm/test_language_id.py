from random import Random
from string import ascii_lowercase
from zlib import crc32

import numpy as np
import pytest

from bellsift.llm.language_id import (
    LanguageModel,
    drop_unidentified,
    identify_languages,
)
from bellsift.llm.queries import language_labels
from tests.llm import made_up
from tests.llm.plain_languages import ReferenceLanguageClassifier

# Synthetic test sentences.
SENTENCES = {
    "en": "the weather is fine and the children are playing in the garden with their friends",
    "de": "das Wetter ist schön und die Kinder spielen mit ihren Freunden draußen im Garten",
    "ru": "погода хорошая и дети играют в саду со своими друзьями",
    "zh": "天气很好 孩子们 在花园里 和朋友 一起玩",
}
TRAINING_ROWS = [(0, text, lang) for lang, text in SENTENCES.items()] + [
    (1, None, "fr"),
    (2, "12", "es"),
    (3, "x", None),
]


@pytest.fixture
def model(documents):
    return LanguageModel.fit(documents(TRAINING_ROWS))


def test_multilingual_text_is_labelled_per_span(documents, model):
    text = "😀 {en} {en}. «{ru}» {de}!\n{zh}".format(**SENTENCES)
    prediction = identify_languages(documents([(1, text)]), model).first()
    spans = [(span.lang, text[span.start : span.end]) for span in prediction.spans]
    assert spans == [
        ("en", "{en} {en}".format(**SENTENCES)),
        *((lang, SENTENCES[lang]) for lang in ("ru", "de", "zh")),
    ]
    assert prediction.lang_pred == "en" and 0.4 < prediction.score < 0.6


def test_loanword_starts_new_span_only_without_switch_penalty(documents, model):
    docs = documents([(1, "the children are playing draußen with their friends")])
    assert [span.lang for span in identify_languages(docs, model).first().spans] == [
        "en"
    ]
    assert [
        span.lang for span in identify_languages(docs, model, 0.0).first().spans
    ] == ["en", "de", "en"]


def test_edge_case_texts_and_rows(documents, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (4, "ДЕТИ", "en"),
        (4, "ДЕТИ", "en"),
        (None, "Kinder", None, None),
    ]
    rows += [(5, "καλημέρα"), (6, f"{SENTENCES['de']} " * 4000)]
    predictions = identify_languages(documents(rows), model).collect()
    assert model.languages == ("de", "en", "ru", "zh") and len(predictions) == len(rows)
    actual = {
        row.doc_id: (row.lang_pred, round(row.score, 1), len(row.spans))
        for row in predictions
    }
    undetermined = dict.fromkeys((1, 2, 3), ("und", 0, 0))
    assert actual == {
        **undetermined,
        4: ("ru", 1, 1),
        None: ("de", 1, 1),
        5: ("de", 0, 1),
        6: ("de", 1, 1),
    }
    identified_df = drop_unidentified(documents(rows), model)
    assert identified_df.columns == documents(rows).columns
    assert sorted(row.doc_id or 0 for row in identified_df.collect()) == [0, 4, 4, 6]


def test_empty_tables(documents, model):
    empty_model = LanguageModel.fit(documents([]))
    docs = documents([(1, "some words"), (2, None)])
    assert {
        row.lang_pred for row in identify_languages(docs, empty_model).collect()
    } == {"und"}
    assert [row.doc_id for row in drop_unidentified(docs, empty_model).collect()] == [1]
    assert identify_languages(documents([]), model).collect() == []


def test_learns_hundreds_of_labels_within_model_size_limit(documents):
    def make_text(language_id, seed):
        """Generate random text in a synthetic language."""
        vocabulary = [
            "".join(Random(100 * language_id + n).choices(ascii_lowercase, k=6))
            for n in range(12)
        ]
        return " ".join(Random(seed).choices(vocabulary, k=60))

    model = LanguageModel.fit(
        documents([(n, make_text(n, 0), f"l{n}") for n in range(300)]),
        model_bytes=4 << 20,
    )
    predictions = identify_languages(
        documents([(n, make_text(n, 1)) for n in range(300)]), model
    ).collect()
    assert model.log_probability.nbytes <= 4 << 20 and all(
        row.lang_pred == f"l{row.doc_id}" for row in predictions
    )


def test_accuracy_on_held_out_documents(spark, sample_dir, sample):
    predictions = {
        row.doc_id: row for row in language_labels(spark, sample_dir).collect()
    }
    assert all(
        predictions[doc_id].held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, *_ in sample
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())
    assert (
        np.mean(
            [
                predictions[doc_id].lang_pred == lang
                for doc_id, _, lang, _ in sample
                if predictions[doc_id].held_out
            ]
        )
        > 0.97
    )


def test_query_predictions_and_scores_match_brute_force(spark, sample_dir, sample):
    reference = ReferenceLanguageClassifier(
        row[1:3] for row in sample if crc32(str(row[0]).encode()) % 5
    )
    predictions = {
        row.doc_id: row for row in language_labels(spark, sample_dir).collect()
    }
    assert len(predictions) == len(sample)
    for doc_id, text, *_ in sample:
        row, (lang, score, spans) = predictions[doc_id], reference.verdict(text)
        assert (row.lang_pred, row.score, row.n_spans) == (
            lang,
            pytest.approx(score, abs=1e-4),
            len(spans),
        )


def test_spans_of_concatenated_and_edge_case_texts_match_brute_force(documents, sample):
    rng = Random(4)
    training_rows = [*sample[:200], *TRAINING_ROWS]
    concatenated = (
        " ".join((row[1] or "")[:300] for row in rng.sample(training_rows, 3))
        for _ in range(60)
    )
    texts = [*concatenated, *made_up.EDGE_CASE_TEXTS, "".join(SENTENCES.values())]
    reference = ReferenceLanguageClassifier(row[1:3] for row in training_rows)
    model = LanguageModel.fit(documents(training_rows))
    predictions = identify_languages(documents(list(enumerate(texts))), model).collect()
    assert sum(len(row.spans) > 1 for row in predictions) > 20
    for row in predictions:
        lang, score, spans = reference.verdict(texts[row.doc_id])
        assert (row.lang_pred, row.score, row.spans) == (
            lang,
            pytest.approx(score, abs=1e-4),
            spans,
        )
