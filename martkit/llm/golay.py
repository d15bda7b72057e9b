"""Fuzzy join keys for 64-bit fingerprints, based on the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword, so decoding maps it to a 12-bit index. A
word's *nearby* indices are those of the word and its one-bit neighbours; there are either one or six. Two words at
distance 1 each have the other's index nearby, so they share the smaller one, and indices larger than a word's own
can be dropped.

Each fingerprint is split into three segments. If two fingerprints differ in at most three bits, then by the
pigeonhole principle either one segment is equal and another differs in at most one bit, or each differs in one bit.
Keys made of one exact segment and one index cover the first case, and keys made of three indices cover the second.
This gives about 50 keys per fingerprint, each with at least 33 bits.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, permutations

import numpy as np

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR = 0b110001110101
CODE_BITS, CHECK_BITS, INDEX_BITS = 23, 11, 12
MAX_NEARBY_INDICES = 6

MAX_DISTANCE = 3
# The bit offset and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index (upper 12 bits) of the nearest codeword for each 23-bit word."""
    return (words ^ _error_patterns()[_syndromes(words)]) >> CHECK_BITS


def nearby_indices(words: np.ndarray, width: int) -> np.ndarray:
    """Return one row per word with its distinct nearby indices no larger than its own, padded with -1."""
    indices = decode(
        words[:, None] ^ np.array([0, *(1 << bit for bit in range(width))])
    )
    indices = np.sort(np.where(indices <= indices[:, :1], indices, -1))
    indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = -1
    return np.sort(indices)[:, -MAX_NEARBY_INDICES:]


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return join keys and their fingerprints. Any two fingerprints within `MAX_DISTANCE` bits share a key."""
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in SEGMENTS
    ]
    nearby = [
        nearby_indices(segment, width)
        for segment, (_, width) in zip(segments, SEGMENTS, strict=True)
    ]
    layouts = [
        (segments[exact], [nearby[fuzzy]])
        for exact, fuzzy in permutations(range(len(SEGMENTS)), 2)
    ]
    layouts.append((np.zeros_like(fingerprints), nearby))

    all_keys, all_rows = [], []
    for layout_id, (keys, index_tables) in enumerate(layouts):
        rows = np.arange(len(fingerprints))
        for indices in index_tables:
            key_idx, column_idx = np.nonzero(indices[rows] >= 0)
            rows = rows[key_idx]
            keys = keys[key_idx] << INDEX_BITS | indices[rows, column_idx]
        all_keys.append(keys * len(layouts) + layout_id)
        all_rows.append(rows)
    return np.concatenate(all_keys), fingerprints[np.concatenate(all_rows)]


def _syndromes(words: np.ndarray) -> np.ndarray:
    return _check_bits()[words >> CHECK_BITS] ^ (words & ((1 << CHECK_BITS) - 1))


@cache
def _check_bits() -> np.ndarray:
    """Build a lookup table from codeword index to check bits (the remainder modulo the generator polynomial)."""
    remainders = np.arange(1 << INDEX_BITS) << CHECK_BITS
    for bit in reversed(range(CHECK_BITS, CODE_BITS)):
        remainders ^= (remainders >> bit & 1) * (GENERATOR << (bit - CHECK_BITS))
    return remainders


@cache
def _error_patterns() -> np.ndarray:
    """Build a lookup table from each syndrome to its unique error pattern of at most three bits."""
    patterns = np.array(
        [
            sum(1 << bit for bit in bits)
            for n in range(4)
            for bits in combinations(range(CODE_BITS), n)
        ]
    )
    return patterns[np.argsort(_syndromes(patterns))]
