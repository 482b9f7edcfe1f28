"""Reference encoders for the three tokenizers. Each calls its library directly on one full text at a time."""

import sentencepiece
from tokenizers import Tokenizer


def word_ids(folder):
    tokenizer = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def byte_ids(folder):
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    return lambda text: (
        tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
    )


def load_sentencepiece_model(folder):
    return sentencepiece.SentencePieceProcessor(
        model_file=f"{folder}/piece_bpe_32k.model"
    )


def piece_ids(folder):
    model = load_sentencepiece_model(folder)
    return lambda text: model.encode(text or "")
