"""Tests for the array helpers shared by the operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from martkit.llm.arrays import RollingHash
from martkit.llm.batches import slice_by_bytes
from martkit.llm.calibration import Calibration
from martkit.llm.words import Words
from tests.llm.support import reference_split_words

TEXTS = st.lists(
    st.none() | st.text("ab\x00é🙂 \t\n\x0b\r\x1c\x85\xa0", max_size=40),
    min_size=1,
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None)
def test_word_counts_lengths_and_hashes_match_regex_reference(texts):
    words = Words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [reference_split_words(text) for text in texts]
    flat_words = [word for text in expected for word in text]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.chars.tolist() == list(map(len, flat_words))
    assert (
        len(set(zip(flat_words, words.hashes.tolist(), strict=True)))
        == len(set(flat_words))
        == len(set(words.hashes.tolist()))
    )


def test_word_hashes_resist_polynomial_hash_collisions():
    thue_morse = "".join("ab"[number.bit_count() % 2] for number in range(1 << 14))
    original_hash, complement_hash = Words(
        pa.array([thue_morse, thue_morse.translate(str.maketrans("ab", "ba"))])
    ).hashes
    assert original_hash != complement_hash


def test_rolling_hash_depends_only_on_content_and_order():
    hashes = RollingHash(Words(pa.array(["a b c x a b c b a c"])).hashes).at(
        np.arange(8), 3
    )
    assert hashes[0] == hashes[4]
    assert len(set(hashes.tolist())) == 7


def test_slice_by_bytes_fills_slices_and_isolates_oversized_text():
    texts = pa.array(["éé", "aaaa", None, "b" * 50, "c", "d" * 9])
    assert [(part.start, part.stop) for part in slice_by_bytes(texts, 10)] == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]


def test_calibration_pools_adjacent_violators_and_finds_thresholds():
    curve = Calibration.fit([(4.0, 10, 10), (1.0, 10, 0), (2.0, 10, 6), (3.0, 30, 10)])
    assert (curve.scores, curve.probabilities) == ((1.0, 2.75, 4.0), (0.0, 0.4, 1.0))
    assert curve(np.array([-9, curve.threshold(0.7), 9])).round(9).tolist() == [
        0.0,
        0.7,
        1.0,
    ]
    assert Calibration.fit([]).threshold(0.7) == float("inf")
