"""Test that processing long texts in sections preserves results and bounds worker memory."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from martkit.llm import arrays, decontamination, packing, substrings, words
from martkit.llm.decontamination import MatchSettings, PieceIndex
from martkit.llm.encoding import Encoder, vocabulary_path
from martkit.llm.quality_classifier import text_statistics
from martkit.llm.repetition import RepetitionRules, _compute_repetition_metrics
from martkit.llm.simhash import _compute_fingerprints
from martkit.llm.substrings import ANCHOR_HASH_BASES, AnchorPlan
from martkit.llm.words import split_into_sections
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, reference_split_words
from tests.llm.test_simhash import ALL_BITS, simhash
from tests.llm.test_tokens import BOUNDARIES, FRAGMENTS, library

RANDOM_TEXTS = [
    "".join(random.Random(seed).choices(FRAGMENTS, k=seed)) for seed in range(80)
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *RANDOM_TEXTS,
    generate_text("long", 200, per_line=7),
    f"{' ' * 99}a{' ' * 99}b{' ' * 99}",
]

LINES = ["a b c", "a b c\r", " a  b\tc d é", "# <é> | 7", "", " \t", "la la la la la"]
REPETITIVE_TEXTS = [
    "\n".join(random.Random(seed).choices(LINES, k=seed)) for seed in range(30)
]
RANGES = pa.list_(pa.struct({"first": pa.int64(), "last": pa.int64()}))


@pytest.fixture(params=[5, 32])
def short_sections(request, monkeypatch) -> None:
    monkeypatch.setattr(words, "SECTION_BYTES", request.param)
    monkeypatch.setattr(decontamination, "PROBED_AT_ONCE", request.param)
    monkeypatch.setattr(arrays, "ROLLED_AT_ONCE", request.param)


def alone(text: str | None) -> pa.Array:
    return pa.array(["cut off", text], pa.string())[1:]


def make_encoder(name: str) -> Encoder:
    return Encoder(Path(name).suffix, Path(vocabulary_path(name)).read_bytes())


def make_piece_index(item_text: str) -> PieceIndex:
    return PieceIndex(
        pa.record_batch({"text": [item_text], "item": ["only"]}), MatchSettings()
    )


def word_ngrams(text: str | None, length: int) -> list[list[str]]:
    text_words = reference_split_words(text)
    return [
        text_words[start : start + length]
        for start in range(len(text_words) - length + 1)
    ]


def measure_peak_bytes(func: Callable[[pa.Array], object], texts: pa.Array) -> int:
    func(alone(generate_text("page", 1000) + "\n"))
    tracemalloc.start()
    func(texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    return peak


@pytest.mark.parametrize("length", [1, 3])
def test_each_ngram_appears_in_exactly_one_section(short_sections, length):
    for text in TEXTS:
        section_texts = [
            section.cast(pa.string())[0].as_py()
            for section in split_into_sections(alone(text), length - 1)
        ]
        assert [
            ngram
            for section_text in section_texts
            for ngram in word_ngrams(section_text, length)
        ] == word_ngrams(text, length)


def test_sectioning_preserves_fingerprints(short_sections):
    assert [
        _compute_fingerprints(3, alone(text))[0].as_py() & ALL_BITS for text in TEXTS
    ] == list(map(simhash, TEXTS))


@pytest.mark.parametrize("name", BOUNDARIES)
def test_sectioning_preserves_token_ids(short_sections, name):
    encoder = make_encoder(name)
    for text in TEXTS:
        expected, (token_ids, offsets) = library(name)(text or ""), encoder.encode(
            alone(text)
        )
        assert (token_ids.tolist(), offsets.tolist()) == (expected, [0, len(expected)])
        assert encoder.count(alone(text)).tolist() == [len(expected)]


def test_curve_keys_are_independent_of_batch_size(monkeypatch):
    token_ids = np.random.default_rng(0).integers(0, 5000, 300)
    offsets = np.array([0, 1, 14, 250, 300])
    single_batch_keys = packing.curve_keys(token_ids, offsets).tolist()
    monkeypatch.setattr(packing, "COUNTED_AT_ONCE", 7)
    assert packing.curve_keys(token_ids, offsets).tolist() == single_batch_keys


def test_finds_item_with_one_intact_piece_regardless_of_section_boundaries(
    short_sections,
):
    item_words = reference_split_words(generate_text("item", 20))
    edited_text = " ".join(
        "other" if position in (1, 5, 13, 17) else word
        for position, word in enumerate(item_words)
    )
    index = make_piece_index(" ".join(item_words))
    for prefix_length in range(40):
        assert list(
            index.search(
                alone(
                    f"{generate_text(1, prefix_length)} {edited_text} {generate_text(2, 9)}"
                )
            )
        ) == [(0, 0, 4)]
        assert list(
            index.search(
                pa.array(
                    [
                        generate_text(1, prefix_length),
                        None,
                        edited_text,
                        generate_text(2, 9),
                    ]
                )
            )
        ) == [(2, 0, 4)]


def test_sectioned_metrics_match_whole_text_metrics_in_batch_with_duplicates(
    short_sections,
):
    texts = [*TEXTS, *REPETITIVE_TEXTS, *REPETITIVE_TEXTS]
    rules = RepetitionRules(min_words=5)
    assert [
        _compute_repetition_metrics(rules, alone(text))[0].as_py() for text in texts
    ] == _compute_repetition_metrics(rules, pa.array(texts)).to_pylist()
    assert [
        text_statistics(alone(text))[0].tolist() for text in texts
    ] == text_statistics(pa.array(texts)).tolist()


@pytest.mark.parametrize("window", [1, 6, 13])
def test_sectioning_preserves_anchor_and_boundary_window_hashes(
    short_sections, monkeypatch, window
):
    monkeypatch.setattr(substrings, "_salt_repeats", lambda ngrams: [ngrams])
    plan = AnchorPlan.for_window(window)
    start_ranges = pa.array([[(-3, 4), (17, 40)]] * len(TEXTS), RANGES)
    batch = pa.record_batch(
        {"doc": range(len(TEXTS)), "text": TEXTS, "starts": start_ranges}
    )
    single_row_batches = [batch.slice(row_index, 1) for row_index in range(len(batch))]
    for select_starts, length in (
        (substrings._anchor_starts, plan.anchor),
        (substrings._boundary_window_starts, window),
    ):
        hash_batches = partial(
            substrings._hash_ngrams,
            partial(select_starts, plan),
            length,
            ANCHOR_HASH_BASES,
        )
        expected = pa.concat_batches(hash_batches([batch]))
        assert len(expected) > 0
        assert pa.concat_batches(hash_batches(single_row_batches)).equals(expected)


def test_removes_window_and_its_duplicates_regardless_of_section_boundaries(
    short_sections,
):
    for text in (
        text
        for text in [*TEXTS, *REPETITIVE_TEXTS]
        if len(reference_split_words(text)) > 4
    ):
        ngrams = word_ngrams(text, 3)
        removed_positions = {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram in ngrams[1:3]
            for n in range(3)
        }
        leading_whitespace, *words_with_whitespace = re.split(
            r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D])", text
        )
        expected_text = leading_whitespace + "".join(
            word
            for position, word in enumerate(words_with_whitespace)
            if position not in removed_positions
        )
        (result,) = substrings._cut(
            3, alone(text), pa.array([[(1, 2)]], RANGES)
        ).to_pylist()
        assert result == {
            "text": expected_text,
            "n_words": len(words_with_whitespace),
            "n_removed": len(removed_positions),
        }


def test_peak_memory_stays_under_three_times_text_size(monkeypatch):
    monkeypatch.setattr(words, "SECTION_BYTES", 1 << 14)
    monkeypatch.setattr(decontamination, "PROBED_AT_ONCE", 1 << 12)
    index = make_piece_index(generate_text("item", 20))
    encoder = make_encoder("piece_bpe_32k.model")
    page = generate_text("page", 1000) + "\n"
    text = alone(page * 300)
    for func in (
        lambda texts: _compute_fingerprints(3, texts),
        encoder.count,
        lambda texts: list(index.search(texts)),
    ):
        assert measure_peak_bytes(func, text) < 3 * text.nbytes


def test_intra_document_comparison_uses_under_64_bytes_per_word(monkeypatch):
    monkeypatch.setattr(words, "SECTION_BYTES", 1 << 14)
    monkeypatch.setattr(arrays, "ROLLED_AT_ONCE", 1 << 12)
    remove_repeats = partial(
        substrings._cut, 13, repeats=pa.array([[(0, 900)]], RANGES)
    )
    for text in (
        generate_text("varied", 100_000, per_line=12),
        f"{generate_text('page', 1000)}\n" * 100,
    ):
        for func in (
            partial(_compute_repetition_metrics, RepetitionRules()),
            text_statistics,
            remove_repeats,
        ):
            assert measure_peak_bytes(func, alone(text)) < 64 * 100_000
