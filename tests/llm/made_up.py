"""Synthetic text data for the tests."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
CONFLICTING_COLUMN_NAMES = (
    "_key _place anchor blob_id component_id count doc_id_ document fingerprint first kept lang_pred n_hit n_words "
    "repeated score size spans stratum stretches target verdict version weight"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One  two",
    "a\x00b \x1c \xa0 c",
    "żółć 😀 漢字 ΑΒΓ É é",
    "\n\nx\n",
]


def words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def make_text(seed: int, count: int, vocabulary: int = 5000) -> str:
    return " ".join(words(seed, count, vocabulary))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text after `n_edits` random word substitutions."""
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"e{rng.randrange(10**6)}"
    return " ".join(tokens)


def make_repetitive_corpus() -> list[tuple[int, str | None]]:
    """Build a repetitive corpus with unordered IDs.

    Includes edge cases, exact and near duplicates, a shared passage, repeated words and phrases, and a very long text.
    """
    shared_passage = make_text(1, 70)
    long_text = make_text(2, 120_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[make_text(3, 200)] * 4,
        *(replace_random_words(make_text(3, 200), seed, 2) for seed in range(6)),
        *(
            f"{make_text(100 + seed, seed)} {shared_passage}\n{make_text(200 + seed, 40 - seed)}"
            for seed in range(40)
        ),
        *(f"{make_text(300 + size, 5)} {make_text(4, size)}" for size in (49, 50, 51)),
        *("ha " * count for count in (49, 50, 51, 400)),
        *(f"x{count} " + "tic tac toe " * count for count in (16, 17, 60)),
        f"{make_text(5, 60)} between {make_text(5, 60)}",
        "é" * 99 + "😀" * 60,
        long_text,
        f"before {long_text[300_000:302_000]} after",
    ]
    ids = random.Random(6).sample(range(-50, 10**12), len(texts) - 1)
    return list(zip([*ids, -7], texts))


def make_tokenizer_edge_cases(count: int) -> list[str]:
    """Generate random mixes of whitespace variants, punctuation, combining marks, contractions and special tokens."""
    fragments = [*" " * 8, *"\n\n\r\t\x0b\x1c\x85\xa0    　\x00\x7f..,,;'", "́", "﻿"]
    fragments += (
        "a Z the The ing 's 'll 7 42 é ΟΣ İ ﬁ 漢 😀 ); <|endoftext|> <s> <0x41>".split()
    )
    rng = random.Random(count)
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(count)
    ]
    return [*random_texts, "a▁ b", "▁", " ", "a ", "a  "]
