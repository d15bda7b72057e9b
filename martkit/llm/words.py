"""Whitespace tokenization for batches of texts. A word is a run of characters other than ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martkit.llm.arrays import mix64, offsets_to_segment_ids, segment_sums, span_hashes

TAB, NEWLINE, RETURN, SPACE = b"\t\n\r "

SECTION_BYTES = 1 << 20


class Words:
    """Word positions in a single buffer of newline-terminated texts. Null texts are treated as empty.

    Attributes:
        data: The UTF-8 bytes.
        text_bounds: The byte offsets of each text in `data`, including its appended newline.
        starts, ends: The byte offsets of each word.
        bounds: The word offsets of each text.
        skipped: For a section of a text, the number of words before it.
    """

    def __init__(self, texts: pa.Array, skipped: int = 0) -> None:
        self.skipped = skipped
        empty, newline = pa.array([b"", b"\n"], pa.large_binary())
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(b""), empty, newline
        )
        self.data, self.text_bounds = buffers(terminated)
        self.is_space = (self.data == SPACE) | (
            (self.data >= TAB) & (self.data <= RETURN)
        )
        boundaries = np.flatnonzero(np.diff(self.is_space, prepend=True))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text containing each word."""
        return offsets_to_segment_ids(self.bounds)

    @cached_property
    def rank(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self)) - np.repeat(
            self.bounds[:-1] - self.skipped, self.counts
        )

    @cached_property
    def room(self) -> np.ndarray:
        """The maximum length of a window starting at each word."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    @cached_property
    def chars(self) -> np.ndarray:
        """The length of each word in code points."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        continuation_counts = np.bincount(
            np.searchsorted(self.ends, continuations, "right"), minlength=len(self)
        )
        return self.ends - self.starts - continuation_counts

    def count_bytes(self, byte_class: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to `byte_class`."""
        flags = self.data.tobytes().translate(
            bytes(value in byte_class for value in range(256))
        )
        return np.diff(
            np.searchsorted(
                np.flatnonzero(np.frombuffer(flags, bool)), self.text_bounds
            )
        )


class HashedTexts:
    """Full texts stored at 12 bytes per word, for finding repetition within a text. Long texts are read in sections.

    Attributes:
        hashes: The hash of each word, salted with its text index so that n-grams only match within a text.
        chars: The length of each word in code points.
        bounds, counts: The word offsets and word count of each text.
        byte_counts: Per-text byte counts for each of the `byte_classes`, which must not contain whitespace.
    """

    def __init__(self, texts: pa.Array, byte_classes: Sequence[bytes] = ()) -> None:
        salts = mix64(np.arange(len(texts)))
        hashes = []
        chars = []
        self.bounds = np.zeros(len(texts) + 1, np.int64)
        self.byte_counts = {
            byte_class: np.zeros(len(texts), np.int64) for byte_class in byte_classes
        }
        for words in word_sections(texts):
            hashes.append(words.hashes ^ np.repeat(salts, words.counts))
            chars.append(words.chars.astype(np.int32))
            self.bounds += words.bounds
            for byte_class in self.byte_counts:
                self.byte_counts[byte_class] += words.count_bytes(byte_class)
        self.hashes, self.chars, self.counts = (
            np.concatenate(hashes),
            np.concatenate(chars),
            np.diff(self.bounds),
        )

    def __len__(self) -> int:
        return len(self.hashes)

    def windows(self, length: int) -> int:
        """Count the windows of `length` words, including those that cross text boundaries and so never match."""
        return max(len(self) - length + 1, 0)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values or flags for each text."""
        return segment_sums(values, self.bounds)


SpanExtractor = Callable[[Words], tuple[np.ndarray, np.ndarray]]


def bare_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    return words.starts, words.ends


def spaced_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte span of each word, including trailing whitespace."""
    next_starts = np.append(words.starts, len(words.data))[1:]
    return words.starts, np.minimum(
        next_starts, np.repeat(words.text_bounds[1:] - 1, words.counts)
    )


def word_sections(
    texts: pa.Array, overlap: int = 0, spans: SpanExtractor = bare_words
) -> Iterator[Words]:
    """Yield `Words` for each section, with word positions relative to the full text. `spans` returns one per word."""
    word_offset = 0
    for section in split_into_sections(texts, overlap, spans):
        words = Words(section, word_offset)
        word_offset += len(words) - overlap
        yield words


def split_into_sections(
    texts: pa.Array, overlap: int = 0, spans: SpanExtractor = bare_words
) -> Iterator[pa.Array]:
    """Split a single text into sections of about `SECTION_BYTES`, or yield a batch of several texts unchanged.

    Splits occur only between words, or between `spans` if given. Adjacent sections share `overlap` spans, so
    each run of `overlap` + 1 spans is in exactly one section, and per-text counts can be summed across sections.
    """
    if len(texts) != 1 or texts.null_count:
        yield texts
        return
    data, _ = buffers(texts)
    max_bytes = SECTION_BYTES
    while max_bytes < len(data):
        starts, ends = spans(Words(_single_text_array(data[:max_bytes])))
        # The last span may be truncated at `max_bytes`.
        n_complete = len(starts) - 1
        if n_complete > overlap:
            yield _single_text_array(data[: ends[n_complete - 1]])
            data = data[starts[n_complete - overlap] :]
            max_bytes = SECTION_BYTES
        else:
            max_bytes *= 2
    yield _single_text_array(data)


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_buffers(data: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Build a string or binary array of type `kind` from data and offsets. The inverse of `buffers`."""
    _, offsets = pa.array(bounds, pa.int32()).buffers()
    return pa.Array.from_buffers(
        kind, len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def _single_text_array(data: np.ndarray) -> pa.Array:
    return from_buffers(data, np.array([0, len(data)]), pa.binary())
