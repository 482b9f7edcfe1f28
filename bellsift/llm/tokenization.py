"""Tokenize texts with a given vocabulary inside Spark tasks.

Common BPE tokenizers never merge across the space before a word or the comma or period after one. Each task
therefore splits its texts at those boundaries, sends only unseen words to the tokenizer, and reads the
remaining ids from a cache. This produces the same ids as encoding full texts, several times faster. If
splitting changes how a tokenizer encodes a probe text, the encoder falls back to full texts.
"""

import codecs
import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from bellsift.llm.arrays import build_binary_array, sizes_to_bounds, text_bytes

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
REMEMBERED_BYTES = 64 << 20

_ID_LISTS = pa.list_(pa.int32())
_TEXTS_AT_ONCE = 192
_PROBE = "So, it's e.g. x.y,z 3.14 (a).\nb\n\nThen  two \n \tnaïve Ünï 漢字 😀 self.value,\r\nend. "
# Delimits words encoded in a single call. It cannot occur within a word, since texts are split before such a space.
_DIVIDER = "\x7f "
# Appended to a SentencePiece model, this protocol buffer sets `normalizer_spec.add_dummy_prefix` to false.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
# Byte-level vocabularies map visible bytes to themselves, and these bytes to consecutive code points from U+0100.
_HIDDEN_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]

EncodeFn = Callable[[list[str]], pa.ListArray]


@dataclass(frozen=True)
class Tokenizer(ABC):
    """A serialized tokenizer definition that is sent to tasks. Special tokens are never added to a text.

    Set `by_word` to False to always encode full texts instead of individual words.
    """

    definition: bytes = field(repr=False)
    by_word: bool = True

    @classmethod
    def read(cls, name: str, folder: str | None = None, **options: bool) -> "Tokenizer":
        """Read a tokenizer file on the driver. `folder` defaults to the `TOKENIZER_DIR` environment variable."""
        return cls(
            Path(folder or os.environ[TOKENIZER_FOLDER_VARIABLE], name).read_bytes(),
            **options,
        )

    @property
    @abstractmethod
    def prefix(self) -> str:
        """The string prepended to every non-empty text."""

    @abstractmethod
    def load(self) -> tuple[EncodeFn, EncodeFn]:
        """Return a full-text encoder, which adds the prefix, and a word encoder, which does not."""

    @abstractmethod
    def token_bytes(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""


@dataclass(frozen=True)
class JsonTokenizer(Tokenizer):
    """A tokenizer defined by a `.json` file from the `tokenizers` library.

    With `plain_specials`, special token strings in the input are encoded as ordinary text.
    """

    leading_space: bool = False
    plain_specials: bool = False

    @property
    def prefix(self) -> str:
        return " " if self.leading_space else ""

    def _parsed(self) -> tokenizers.Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.plain_specials
        return tokenizer

    def load(self) -> tuple[EncodeFn, EncodeFn]:
        text_tokenizer = self._parsed()
        word_tokenizer = self._parsed()
        word_tokenizer.add_tokens([tokenizers.AddedToken(_DIVIDER, normalized=False)])

        def encode_texts(texts: list[str]) -> pa.ListArray:
            encodings = text_tokenizer.encode_batch_fast(
                [text and self.prefix + text for text in texts],
                add_special_tokens=False,
            )
            return pa.array([encoding.ids for encoding in encodings], _ID_LISTS)

        def encode_words(words: list[str]) -> pa.ListArray:
            (encoding,) = word_tokenizer.encode_batch_fast(
                [_DIVIDER.join(["", *words, ""])], add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.int32)
            divider_indices = np.flatnonzero(
                ids == word_tokenizer.token_to_id(_DIVIDER)
            )
            return pa.ListArray.from_arrays(
                divider_indices - np.arange(len(divider_indices)),
                np.delete(ids, divider_indices),
            )

        return encode_texts, encode_words

    def token_bytes(self) -> list[bytes]:
        char_to_byte = {chr(byte): bytes([byte]) for byte in range(256)}
        char_to_byte |= {
            chr(256 + i): bytes([byte]) for i, byte in enumerate(_HIDDEN_BYTES)
        }
        id_to_token = {
            token_id: token for token, token_id in self._parsed().get_vocab().items()
        }
        tokens = (
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        )
        return [
            b"".join(char_to_byte.get(char) or char.encode() for char in token)
            for token in tokens
        ]


@dataclass(frozen=True)
class LowerCaseTokenizer(JsonTokenizer):
    """A `.json` tokenizer that lowercases a text, extracts the matches of one regex and encodes their bytes.

    The library spends most of its time on the first two steps, where it tracks every character's offset.
    For Latin-1 words, which NFC normalization never changes, this class runs those steps and calls the model directly.
    """

    def load(self) -> tuple[EncodeFn, EncodeFn]:
        encode_texts, encode_fallback = super().load()
        config = json.loads(self.definition)
        split_config, _ = config["pre_tokenizer"]["pretokenizers"]
        find_matches = regex.compile(split_config["pattern"]["Regex"]).findall
        tokenize = self._parsed().model.tokenize
        # A word containing an added token's first character may contain that token, which only the library detects.
        latin_chars = {
            char
            for char in map(chr, range(256))
            if char.isprintable() or char in "\t\n\r"
        }
        latin_chars -= {token["content"][0] for token in config["added_tokens"]}
        is_latin = re.compile(f"[{re.escape(''.join(latin_chars))}]*").fullmatch
        hidden_byte_to_char = {
            byte: chr(256 + i) for i, byte in enumerate(_HIDDEN_BYTES)
        }
        charmap = "".join(
            hidden_byte_to_char.get(byte, chr(byte)) for byte in range(256)
        )

        def encode_latin(word: str) -> list[int]:
            return [
                token.id
                for match in find_matches(word.lower(), concurrent=False)
                for token in tokenize(
                    codecs.charmap_decode(match.encode(), "strict", charmap)[0]
                )
            ]

        def encode_words(words: list[str]) -> pa.ListArray:
            id_lists = [
                encode_latin(word) if is_latin(word) else None for word in words
            ]
            if fallback_words := [
                word for word, ids in zip(words, id_lists) if ids is None
            ]:
                fallback_ids = iter(encode_fallback(fallback_words).to_pylist())
                id_lists = [
                    next(fallback_ids) if ids is None else ids for ids in id_lists
                ]
            return pa.array(id_lists, _ID_LISTS)

        return encode_texts, encode_words


@dataclass(frozen=True)
class PieceTokenizer(Tokenizer):
    """A tokenizer defined by a SentencePiece `.model` file. The model itself prepends a space to each text."""

    @property
    def prefix(self) -> str:
        return " "

    def load(self) -> tuple[EncodeFn, EncodeFn]:
        def make_encoder(model: bytes) -> EncodeFn:
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=model, num_threads=1
            )
            return lambda texts: pa.array(processor.encode(texts), _ID_LISTS)

        return make_encoder(self.definition), make_encoder(
            self.definition + _NO_DUMMY_PREFIX
        )

    def token_bytes(self) -> list[bytes]:
        model = sentencepiece.SentencePieceProcessor(model_proto=self.definition)
        pieces = enumerate(map(model.id_to_piece, range(model.get_piece_size())))
        return [
            (
                bytes.fromhex(piece[3:-1])
                if model.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in pieces
        ]


class CachingEncoder:
    """A loaded tokenizer with a per-word cache of token ids, cleared once it exceeds `REMEMBERED_BYTES`."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._prefix = tokenizer.prefix
        encode_texts, self._encode = tokenizer.load()
        self._forget()
        probe_ids, _ = self._from_words(pa.array([_PROBE]))
        self.by_word = (
            tokenizer.by_word
            and [probe_ids.tolist()] == encode_texts([_PROBE]).to_pylist()
        )
        if not self.by_word:
            self._encode = encode_texts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's bounds within them. Nulls are treated as empty."""
        return (
            self._from_words(texts)
            if self.by_word
            else _flat(_encode_texts(self._encode, texts))
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array([], _ID_LISTS)

    def _from_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = get_prefixed_bytes(texts, self._prefix)
        split_offsets = _find_word_boundaries(data, bounds)
        words = build_binary_array(data, split_offsets).dictionary_encode()
        ids, word_bounds = _flat(self._recall(words.dictionary).take(words.indices))
        return ids, word_bounds[np.searchsorted(split_offsets, bounds)]

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        # Hashing the small set of input words and probing with the large cache is cheaper than the reverse.
        input_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays(
            [self._ids, _encode_texts(self._encode, uncached_words)]
        )
        return self._ids.take(cache_indices)


def make_encoder_getter(
    spark: SparkSession, tokenizer: Tokenizer
) -> Callable[[], CachingEncoder]:
    """Return a function that tasks call to get their Python worker's encoder, reusing its cache across tasks."""
    # A worker retains a broadcast value between tasks and releases it when it moves on to other work.
    encoder_broadcast = spark.sparkContext.broadcast([])

    def get_encoder() -> CachingEncoder:
        if not encoder_broadcast.value:
            encoder_broadcast.value.append(CachingEncoder(tokenizer))
        return encoder_broadcast.value[0]

    return get_encoder


def get_prefixed_bytes(texts: pa.Array, prefix: str) -> tuple[np.ndarray, np.ndarray]:
    """Return `text_bytes` with `prefix` prepended to each non-empty text."""
    raw = texts.cast(pa.binary())
    return text_bytes(
        pc.if_else(pc.equal(raw, b""), raw, pc.binary_replace_slice(raw, 0, 0, prefix))
    )


def _find_word_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return split offsets: text bounds, spaces or newlines after non-whitespace, and `.` or `,` after ASCII letters."""
    is_non_whitespace = data > 0x20
    # These UTF-8 lead bytes cover all non-ASCII whitespace and SentencePiece's space marker.
    is_non_whitespace[1:] &= data[:-1] != 0xC2
    is_non_whitespace[2:] &= data[:-2] - np.uint8(0xE1) > 2
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_space_or_newline, is_punctuation = (
        (data == first) | (data == second) for first, second in (b" \n", b".,")
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_non_whitespace[:-1] & is_space_or_newline[1:]) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


def _encode_texts(encode: EncodeFn, texts: pa.Array) -> pa.Array:
    encoded_batches = [pa.array([], _ID_LISTS)]
    for start in range(0, len(texts), _TEXTS_AT_ONCE):
        raw = (
            texts[start : start + _TEXTS_AT_ONCE]
            .cast(pa.binary())
            .fill_null(b"")
            .to_numpy(zero_copy_only=False)
        )
        encoded_batches.append(encode([text.decode(errors="replace") for text in raw]))
    return pa.concat_arrays(encoded_batches)


def _flat(id_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return id_lists.flatten().to_numpy(), sizes_to_bounds(
        id_lists.value_lengths().to_numpy()
    )
