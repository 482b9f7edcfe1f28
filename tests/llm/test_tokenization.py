import base64
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from bellsift.llm import tokenization
from bellsift.llm.tokenization import (
    CachingEncoder,
    JsonTokenizer,
    LowerCaseTokenizer,
    PieceTokenizer,
)
from tests.llm import made_up, plain_tokenizers

TOKENIZER_SPECS = {
    "word_ids": (JsonTokenizer, "word_bpe_49k.json", {}),
    "byte_ids": (
        JsonTokenizer,
        "byte_bpe_50k.json",
        {"leading_space": True, "plain_specials": True},
    ),
    "piece_ids": (PieceTokenizer, "piece_bpe_32k.model", {}),
}


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("by_word", [True, False])
@pytest.mark.parametrize("name", TOKENIZER_SPECS)
def test_token_ids_match_full_text_encoding(
    tokenizer_dir, sample, monkeypatch, name, by_word
):
    monkeypatch.setattr(tokenization, "REMEMBERED_BYTES", 100_000)
    tokenizer_cls, filename, options = TOKENIZER_SPECS[name]
    encoder = CachingEncoder(
        tokenizer_cls.read(filename, tokenizer_dir, by_word=by_word, **options)
    )
    reference_encode = getattr(plain_tokenizers, name)(tokenizer_dir)
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        *made_up.make_tokenizer_edge_cases(6000),
        *(row[1] for row in sample[:100]),
        "x" * 20_000,
    ]
    assert encoder.by_word == by_word
    for batch in (
        [],
        [None, ""],
        *(texts[start : start + 500] for start in range(0, len(texts), 500)),
    ):
        assert encode_to_lists(encoder, batch) == list(map(reference_encode, batch))


def test_bypassing_library_normalizer_matches_full_text_encoding(tokenizer_dir, sample):
    encoder = CachingEncoder(
        LowerCaseTokenizer.read("word_bpe_49k.json", tokenizer_dir)
    )
    reference_encode = plain_tokenizers.word_ids(tokenizer_dir)
    chars = list(map(chr, range(258)))
    char_pair_texts = [" ".join(first + second for second in chars) for first in chars]
    embedded_char_texts = [
        f"Ab{char}Cd'S 1{char}2 {char}<|endoftext|> <|ENDOFTEXT|>{char}"
        for char in chars
    ]
    edge_cases = [
        *made_up.EDGE_CASE_TEXTS,
        *made_up.make_tokenizer_edge_cases(6000),
        "x" * 20_000,
    ]
    assert encoder.by_word
    for batch in (
        [],
        ["漢字"],
        char_pair_texts,
        embedded_char_texts,
        edge_cases,
        [row[1] for row in sample[:100]],
    ):
        assert encode_to_lists(encoder, batch) == list(map(reference_encode, batch))


def test_cross_word_merges_fall_back_to_full_text_encoding():
    # The vocabulary is synthetic test data.
    cross_word_tokenizer = Tokenizer(
        models.BPE({"s": 0, " ": 1, "s ": 2}, [("s", " ")])
    )
    encoder = CachingEncoder(JsonTokenizer(cross_word_tokenizer.to_str().encode()))
    assert not encoder.by_word and encode_to_lists(encoder, ["s s"]) == [[2, 0]]


def test_token_bytes_match_rank_file(tokenizer_dir):
    tokens_by_rank = [
        base64.b64decode(line.split()[0])
        for line in Path(tokenizer_dir, "byte_bpe_50k.tiktoken").open("rb")
    ]
    assert JsonTokenizer.read("byte_bpe_50k.json").token_bytes() == [
        *tokens_by_rank,
        b"<|endoftext|>",
    ]
