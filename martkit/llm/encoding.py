"""Tokenize texts with a `tokenizers` or `sentencepiece` vocabulary, producing the same ids as the library.

Texts are split at *safe boundaries*, which no token spans and across which the tokenizer uses no context. The parts,
mostly single words, are passed to the library in size-bounded batches, so it never processes a huge text at once.
Each worker caches the token ids of the parts it has seen, which avoids about 90% of calls on typical prose.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from enum import Enum, auto
from functools import cached_property, partial
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from martkit.llm.arrays import (
    sizes_to_offsets,
    concat_segments,
    segment_sums,
    span_hashes,
)
from martkit.llm.batches import slice_by_bytes
from martkit.llm.letters import LetterRunEncoder, supports_letter_run_encoding
from martkit.llm.words import (
    SPACE,
    SpanExtractor,
    Words,
    buffers,
    from_buffers,
    split_into_sections,
)

MAX_VOCABULARY_BYTES = 128 << 20
TEXT_BATCH_BYTES = 4 << 20
UNCACHED_BATCH_BYTES = 1 << 14
REMEMBERED_BYTES = 48 << 20
WORDS_PER_LINE = 64

# Matches a token that crosses a word boundary. Vocabularies represent a space as one of these three characters.
CROSS_WORD_PATTERN = re.compile("[!-~][ ▁Ġ]")
PROBE_TEXT = "  One word's  end.\nÜber 12 3, (a) .b \n\n c\td\r\ne 日本 語\x0b\x0cf \xa0 g ▁ h ▁i <s> \u0301j k "


class SplitBoundary(Enum):
    """Where texts can safely be split for a vocabulary, and whether the whitespace there is kept or dropped."""

    ANY_WHITE_SPACE_DROPPED = auto()
    SINGLE_SPACE_DROPPED = auto()
    SINGLE_SPACE_KEPT = auto()
    NOWHERE = auto()


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of the file `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast[Encoder]:
    """Broadcast an encoder for a `.json` or `.model` vocabulary, so workers don't need access to the file."""
    file = Path(path)
    if (
        file.suffix not in BACKENDS_BY_SUFFIX
        or file.stat().st_size > MAX_VOCABULARY_BYTES
    ):
        raise ValueError(
            f"{path} is not a .json or .model vocabulary of at most {MAX_VOCABULARY_BYTES} bytes"
        )
    return spark.sparkContext.broadcast(Encoder(file.suffix, file.read_bytes()))


class Encoder:
    """Encodes texts without BOS/EOS tokens, truncation or padding. Null texts are treated as empty."""

    def __init__(self, suffix: str, vocabulary: bytes) -> None:
        self._suffix = suffix
        self._vocabulary = vocabulary
        self._forget()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        return sum(map(self._count_section, self._sections(texts)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them."""
        return concat_segments(map(self._encode_section, self._sections(texts)))

    @cached_property
    def largest_id(self) -> int:
        return max(self._library.tokens().values())

    @cached_property
    def boundary(self) -> SplitBoundary:
        """The finest split that preserves the token ids of `PROBE_TEXT`, or `NOWHERE` if any token spans words."""
        if any(map(CROSS_WORD_PATTERN.search, self._library.tokens())):
            return SplitBoundary.NOWHERE
        expected, _ = self._library.encode([PROBE_TEXT])
        splits = (
            (mode, split(pa.array([PROBE_TEXT]), partial(_part_spans, mode))[0])
            for mode in SplitBoundary
        )
        return next(
            mode
            for mode, parts in splits
            if self._library.encode(_decode_parts(parts))[0] == expected
        )

    @cached_property
    def _library(self) -> _SentencePieceBackend | _TokenizersBackend:
        return BACKENDS_BY_SUFFIX[self._suffix](self._vocabulary)

    @cached_property
    def _spans(self) -> SpanExtractor:
        if (
            self.boundary is SplitBoundary.ANY_WHITE_SPACE_DROPPED
            and self._library.letter_runs
        ):
            return self._library.letter_runs.spans
        return partial(_part_spans, self.boundary)

    def _sections(self, texts: pa.Array) -> Iterator[pa.Array]:
        return split_into_sections(texts, spans=self._spans)

    def _count_section(self, texts: pa.Array) -> np.ndarray:
        ids, part_indices, offsets = self._look_up(texts)
        return segment_sums(
            ids.value_lengths().to_numpy()[part_indices.to_numpy()], offsets
        )

    def _encode_section(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, part_indices, offsets = self._look_up(texts)
        ordered_ids = ids.take(part_indices)
        return ordered_ids.flatten().to_numpy(), ordered_ids.offsets.to_numpy()[
            offsets
        ].astype(np.int64)

    def _forget(self) -> None:
        self._known, self._known_ids = _PartCache(), pa.array([], pa.list_(pa.uint32()))

    def _look_up(self, texts: pa.Array) -> tuple[pa.ListArray, pa.Array, np.ndarray]:
        """Return the token ids per distinct part, each part's index into those, and each text's part offsets."""
        if self._known.nbytes + self._known_ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        parts, offsets = split(texts, self._spans)
        dict_encoded = parts.dictionary_encode()
        cache_indices, new_parts = self._known.add(dict_encoded.dictionary)
        self._known_ids = pa.concat_arrays(
            [self._known_ids, *self._encode_new(new_parts)]
        )
        # Otherwise the allocator retains the previous, slightly smaller copies of both cache arrays.
        pa.default_memory_pool().release_unused()
        return self._known_ids.take(cache_indices), dict_encoded.indices, offsets

    def _encode_new(self, parts: pa.Array) -> Iterator[pa.ListArray]:
        parts_are_words = self.boundary is SplitBoundary.ANY_WHITE_SPACE_DROPPED
        encode = self._library.encode_words if parts_are_words else self._library.encode
        for batch in slice_by_bytes(parts, UNCACHED_BATCH_BYTES):
            ids, sizes = encode(_decode_parts(parts[batch]))
            yield pa.ListArray.from_arrays(
                sizes_to_offsets(np.array(sizes)).astype(np.int32),
                np.array(ids, np.uint32),
            )


class _PartCache:
    """Cache of text parts in insertion order, with a sorted hash index to avoid rehashing cached parts."""

    def __init__(self) -> None:
        self._parts = pa.array([], pa.binary())
        self._hashes = np.empty(0, np.uint32)
        self._places = np.empty(0, np.uint32)

    @property
    def nbytes(self) -> int:
        return self._parts.nbytes + self._hashes.nbytes + self._places.nbytes

    def add(self, parts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Add distinct `parts` to the cache, returning each part's cache index and the newly appended parts.

        Hash lookups are verified by comparing bytes, so a collision at worst appends a duplicate entry.
        """
        data, offsets = buffers(parts)
        hashes = span_hashes(data, offsets[:-1], offsets[1:]).astype(np.uint32)
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        cache_indices = np.empty(len(parts), np.uint32)
        is_new = np.ones(len(parts), bool)
        if len(self._parts):
            cache_indices[order] = self._places.take(slots, mode="clip")
            is_new = pc.not_equal(self._parts.take(cache_indices), parts).to_numpy(
                zero_copy_only=False
            )

        new_parts = parts.filter(is_new)
        is_inserted = is_new[order]
        cache_indices[is_new] = len(self._parts) + np.arange(len(new_parts))
        self._hashes = np.insert(
            self._hashes, slots[is_inserted], hashes[order[is_inserted]]
        )
        self._places = np.insert(
            self._places, slots[is_inserted], cache_indices[order[is_inserted]]
        )
        self._parts = pa.concat_arrays([self._parts, new_parts])
        return cache_indices, new_parts


def split(texts: pa.Array, spans: SpanExtractor) -> tuple[pa.Array, np.ndarray]:
    """Split texts into parts, returning all parts and each text's offsets into them."""
    words = Words(texts)
    starts, ends = spans(words)
    with_gaps = from_buffers(
        words.data,
        np.append(np.column_stack([starts, ends]), len(words.data)),
        pa.binary(),
    )
    return with_gaps.take(np.arange(0, len(with_gaps), 2)), np.searchsorted(
        starts, words.text_bounds
    )


def _part_spans(boundary: SplitBoundary, words: Words) -> tuple[np.ndarray, np.ndarray]:
    if boundary is SplitBoundary.ANY_WHITE_SPACE_DROPPED:
        return words.starts, words.ends
    spaces = (
        words.ends[:0]
        if boundary is SplitBoundary.NOWHERE
        else _find_single_spaces(words)
    )
    offsets = np.searchsorted(spaces, words.text_bounds)
    starts = np.insert(
        spaces + (boundary is SplitBoundary.SINGLE_SPACE_DROPPED),
        offsets[:-1],
        words.text_bounds[:-1],
    )
    return starts, np.insert(spaces, offsets[1:], words.text_bounds[1:] - 1)


def _find_single_spaces(words: Words) -> np.ndarray:
    """Find single spaces between words, except after characters in the Unicode blocks with other spaces or U+2581."""
    gaps = words.ends[:-1][words.starts[1:] == words.ends[:-1] + 1]
    lead_2byte, lead_3byte = (
        words.data.take(gaps - width, mode="clip") for width in (2, 3)
    )
    return gaps[
        (words.data[gaps] == SPACE)
        & (lead_2byte != 0xC2)
        & ((lead_3byte < 0xE1) | (lead_3byte > 0xE3))
    ]


def _decode_parts(parts: pa.Array) -> list[str]:
    return [
        part.decode(errors="replace") for part in parts.to_numpy(zero_copy_only=False)
    ]


class _SentencePieceBackend:
    letter_runs = None

    def __init__(self, vocabulary: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=vocabulary)

    def tokens(self) -> dict[str, int]:
        return {
            self._model.id_to_piece(token_id): token_id
            for token_id in range(self._model.get_piece_size())
        }

    def encode(self, parts: list[str]) -> tuple[list[int], list[int]]:
        """Return the concatenated token ids and the token count of each part."""
        encoded = self._model.encode(parts, num_threads=1)
        return list(chain.from_iterable(encoded)), list(map(len, encoded))

    encode_words = encode


class _TokenizersBackend:
    def __init__(self, vocabulary: bytes) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = Tokenizer.from_buffer(vocabulary)
        self._model.no_truncation()
        self._model.no_padding()
        self.letter_runs = (
            LetterRunEncoder(self._model)
            if supports_letter_run_encoding(vocabulary)
            else None
        )

    def tokens(self) -> dict[str, int]:
        return self._model.get_vocab()

    def encode(self, parts: list[str]) -> tuple[list[int], list[int]]:
        """Return the concatenated token ids and the token count of each part."""
        encoded = [
            encoding.ids
            for encoding in self._model.encode_batch_fast(
                parts, add_special_tokens=False
            )
        ]
        return list(chain.from_iterable(encoded)), list(map(len, encoded))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like `encode`, but optimized for single words when the vocabulary drops whitespace."""
        if not self.letter_runs:
            return self._encode_joined(words)
        is_run = self.letter_runs.among(words)
        sizes = np.empty(len(words), np.int64)
        run_ids, sizes[is_run] = self.letter_runs.encode(list(compress(words, is_run)))
        other_ids, sizes[~is_run] = self._encode_joined(list(compress(words, ~is_run)))
        is_run_token = np.repeat(is_run, sizes)
        ids = np.empty(sizes.sum(), np.uint32)
        ids[is_run_token], ids[~is_run_token] = run_ids, other_ids
        return ids, sizes

    def _encode_joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words joined into lines to amortize the tokenizer's high per-input overhead."""
        word_offsets = sizes_to_offsets(
            np.array([len(word) + 1 for word in words], np.int64)
        )
        ids, starts = [], [word_offsets[:0]]
        for first in range(0, len(words), WORDS_PER_LINE):
            encoding = self._model.encode(
                " ".join(words[first : first + WORDS_PER_LINE]),
                add_special_tokens=False,
            )
            ids += encoding.ids
            starts.append(
                np.array([start for start, _ in encoding.offsets], np.int64)
                + word_offsets[first]
            )
        return np.array(ids, np.uint32), np.diff(
            np.searchsorted(np.concatenate(starts), word_offsets)
        )


BACKENDS_BY_SUFFIX = {".model": _SentencePieceBackend, ".json": _TokenizersBackend}
