"""Test that encoding text in parts matches the tokenizer libraries' output for the whole text."""

from __future__ import annotations

import random
from functools import cache
from pathlib import Path
from string import punctuation
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from martkit.llm import encoding
from martkit.llm.encoding import SplitBoundary, Encoder, vocabulary_path
from martkit.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_unchanged,
    documents,
    generate_text,
    add_colliding_columns,
)
from tests.support import to_multiset

BOUNDARIES = {
    "piece_bpe_32k.model": SplitBoundary.SINGLE_SPACE_DROPPED,
    "word_bpe_49k.json": SplitBoundary.ANY_WHITE_SPACE_DROPPED,
    "byte_bpe_50k.json": SplitBoundary.SINGLE_SPACE_KEPT,
}

# Synthetic fragments that tokenizers treat specially.
FRAGMENTS = (
    *" " * 14,
    *"\n\t\r\x0b\x0c\x1c\x85\xa0\x00▁",
    *map(
        chr,
        (
            0x301,
            0x327,
            0x344,
            0x1161,
            0x1680,
            0x2003,
            0x2028,
            0x200B,
            0x3000,
            0xFEFF,
            0xFFFD,
        ),
    ),
    "the",
    "The",
    "ing",
    "'s",
    "'",
    "ΟΔΟΣ",
    "İ",
    "e",
    "é",
    "ß",
    "ﬁ",
    "日本",
    "한",
    "🙂",
    "12",
    ".",
    "!!",
    "{",
    "<s>",
    "</s>",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|>",
    "</w>",
)


@cache
def library(name: str):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=vocabulary_path(name)).encode
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture
def word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))


def assert_same_ids(encoder: Encoder, tokenizer: Tokenizer, texts: list[str]) -> None:
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("name", BOUNDARIES)
def test_splitting_and_caching_preserve_token_ids(name, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_BYTES", 150_000)
    rng = random.Random(0)
    encoder = Encoder(Path(name).suffix, Path(vocabulary_path(name)).read_bytes())
    assert encoder.boundary is BOUNDARIES[name]
    batches = [
        ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(500)]
        for _ in range(12)
    ]
    for texts in ([None], [" "], EDGE_CASE_TEXTS, *batches):
        expected = [library(name)(text or "") for text in texts]
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected
        assert encoder.count(pa.array(texts, pa.string())).tolist() == list(
            map(len, expected)
        )


def test_multiword_token_disables_splitting():
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.add_tokens(["New York"])
    encoder = Encoder(".json", tokenizer.to_str().encode())
    assert encoder.boundary is SplitBoundary.NOWHERE
    assert (
        encoder.encode(pa.array(["in New York"]))[0].tolist()
        == tokenizer.encode("in New York").ids
    )


def test_word_is_encoded_once_regardless_of_trailing_punctuation(word_tokenizer):
    encoder = Encoder(".json", word_tokenizer.to_str().encode())
    words = generate_text("once", 200).split()
    encoder._library.encode_words = encode_spy = Mock(
        wraps=encoder._library.encode_words
    )
    suffixes = (",", ".", "?!", "'s")
    for suffix in ("", *suffixes):
        assert_same_ids(
            encoder, word_tokenizer, [" ".join(word + suffix for word in words)]
        )
    assert sorted(
        part for call in encode_spy.call_args_list for part in call.args[0]
    ) == sorted({*words, *suffixes})


def test_only_non_alphabetic_parts_use_full_tokenizer_pipeline(word_tokenizer):
    encoder = Encoder(".json", word_tokenizer.to_str().encode())
    encoder._library._model = model_spy = Mock(wraps=encoder._library._model)
    assert_same_ids(
        encoder,
        word_tokenizer,
        [f"{generate_text('plain', 200)} 42 Straße ΟΔΟΣ Улица."],
    )
    assert [call.args[0] for call in model_spy.encode.call_args_list] == ["42 ."]


def test_letters_and_punctuation_match_tokenizer_in_any_context(word_tokenizer):
    encoder = Encoder(".json", word_tokenizer.to_str().encode())
    # Synthetic texts that put each character next to letters, combining marks, contractions and special tokens.
    template = "{0} a{0} {0}B {0}{0}. {0}'S x'{0} '{0}e, é{0}\u0338 {0}\u0301! {0}<|endoftext|>{0} <|endoftext{0}>"
    assert_same_ids(
        encoder,
        word_tokenizer,
        [template.format(chr(code_point)) for code_point in range(0x900)],
    )
    assert_same_ids(
        encoder,
        word_tokenizer,
        [f"we{first}{second}ll" for first in punctuation for second in punctuation],
    )


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: tokenizer.add_tokens(["ell", "e.g"]),
        lambda tokenizer: tokenizer.add_tokens(["<br/>"]),
        lambda tokenizer: setattr(
            tokenizer, "normalizer", normalizers.Replace("ll", "y")
        ),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
        ),
    ],
)
def test_does_not_split_letters_from_punctuation_when_tokenizer_combines_them(
    word_tokenizer, change
):
    change(word_tokenizer)
    encoder = Encoder(".json", word_tokenizer.to_str().encode())
    assert_same_ids(encoder, word_tokenizer, ["Hello, e.g. yellow<br/> bells."])


def test_hash_collisions_do_not_affect_token_ids(word_tokenizer, monkeypatch):
    monkeypatch.setattr(
        encoding, "span_hashes", lambda data, starts, ends: ends - starts
    )
    encoder = Encoder(".json", word_tokenizer.to_str().encode())
    for seed in (1, 2, 1):
        assert_same_ids(encoder, word_tokenizer, [generate_text(seed, 200)])


def test_counts_tokens_in_every_row_without_truncation(spark):
    name = "piece_bpe_32k.model"
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text("long", 60_000, per_line=40)]),
        (None, "a b c"),
        (3, "one"),
    ]
    result_df = count_tokens(
        add_colliding_columns(documents(spark, rows)), vocabulary_path(name), limit=3
    )
    expected_counts = [
        (doc_id, len((text or "").encode()), len(library(name)(text or "")))
        for doc_id, text in rows
    ]
    assert to_multiset(
        result_df, "doc_id", "n_bytes", "n_tokens", "over_limit"
    ) == to_multiset([(*row, row[2] > 3) for row in expected_counts])
    assert_colliding_columns_unchanged(result_df)
    assert count_tokens(documents(spark, []), vocabulary_path(name)).collect() == []
