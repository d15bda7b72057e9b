"""Benchmark decontamination: find benchmark items in documents, allowing word substitutions, insertions and deletions.

An item with up to k allowed edits is split into k + 1 pieces, at least one of which must match exactly. Rolling
hashes find the exact hits of all pieces in one pass, and Myers' bit-parallel algorithm computes the edit distance
around each hit ("A fast bit-vector algorithm for approximate string matching", 1999). The same hits also detect
partial matches, where a document contains only a long passage of an item. The search does not shuffle text.

Texts are compared as sequences of words (alphanumeric runs or single ideographs) after NFKC normalization and
case folding. Punctuation and whitespace are ignored.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from martkit.llm.arrays import (
    RollingHash,
    sizes_to_offsets,
    concat_segments,
    offsets_to_segment_ids,
    span_hashes,
)
from martkit.llm.batches import Batches, slice_by_bytes, map_batches
from martkit.llm.corpus import Corpus
from martkit.llm.words import split_into_sections
from martkit.operators.frames import union_all
from martkit.operators.joins import lookup
from martkit.session import checkpoint

SEPARATOR, LETTER, IDEOGRAPH = range(3)
# Kana and the Han blocks, which are written without spaces.
UNSPACED_SCRIPT_RANGES = (
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
)

MATCH_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "item": pa.string(),
        "item_words": pa.int64(),
        "distance": pa.int64(),
    }
)
BYTES_PER_ITEM = 200
PARTIAL_MATCH = -1
PROBED_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class MatchSettings:
    """Settings for matching benchmark items against documents.

    Attributes:
        error_percent: Edits allowed per 100 words of the item, rounded down.
        min_words: Items shorter than this can occur in prose by chance, so they only match documents whose word
            count is at most the item's length plus its allowed edits.
        passage_words: Number of consecutive item words that counts as a partial match, e.g. when a question appears
            without its answer or an earlier step removed lines. If None, only the edit distance is used.
        block_bytes: Approximate size of each broadcast block of items. Each block requires a pass over the corpus.
    """

    error_percent: int = 20
    min_words: int = 8
    passage_words: int | None = 13
    block_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if not 0 <= self.error_percent < 100:
            raise ValueError("error_percent must be from 0 to 99")


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    matching: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return one row per match between a row of `docs` and one of the benchmark `items` (`item_id`, `text`).

    The output columns are the document id, `item_id`, `item_words` and the minimum edit `distance`, which is null
    for partial matches. See `flag_contaminated` for how nulls, empty texts and duplicates are handled.
    """
    corpus = Corpus(docs.select(id_column, text_column), id_column, text_column)
    item_ids = items.select(
        "item_id", sha2(col("text").cast("string"), 256).alias("item")
    ).distinct()
    matches = lookup(
        _find_matches(corpus.texts, items, matching), item_ids, "item", "inner"
    )
    per_doc = matches.groupBy("doc").agg(
        collect_list(struct("item_id", "item_words", "distance")).alias("found")
    )
    return corpus.attach(per_doc).select(id_column, inline("found"))


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    matching: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Add `contaminated`, `n_items` (match count) and `min_distance` to `docs`, replacing columns with those names.

    Every row is returned and evaluated on its own full text, even if its id is null or duplicated. Null and empty
    texts are never flagged. Items are deduplicated by `text`, and items with no words never match.
    """
    corpus = Corpus(docs, id_column, text_column)
    stats = (
        _find_matches(corpus.texts, items, matching)
        .groupBy("doc")
        .agg(
            lit(True).alias("contaminated"),
            count("*").alias("n_items"),
            F.min("distance").alias("min_distance"),
        )
    )
    defaults = {"contaminated": False, "n_items": 0}
    return corpus.attach(stats).withColumns(
        {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    matching: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, leaving the columns unchanged."""
    corpus = Corpus(docs, id_column, text_column)
    return corpus.without(_find_matches(corpus.texts, items, matching))


def min_substring_edit_distance(pattern: Sequence[int], text: Iterable[int]) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`.

    The bit vectors hold one bit per pattern symbol. `vp`/`vn` and `hp`/`hn` mark the positive/negative vertical
    and horizontal deltas in the current column of the distance matrix, and `d0` marks the zero diagonal deltas.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    mask = (1 << len(pattern)) - 1
    high_bit = len(pattern) - 1
    vp, vn = mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        xv = symbol_masks.get(symbol, 0) | vn
        d0 = (((xv & vp) + vp) ^ vp) | xv
        hp, hn = vn | (mask & ~(d0 | vp)), d0 & vp
        distance += (hp >> high_bit) - (hn >> high_bit)
        min_distance = min(min_distance, distance)
        vn = mask & d0 & (hp << 1)
        vp = mask & ((hn << 1) | ~(d0 | (hp << 1)))
    return min_distance


class PieceIndex:
    """Index of the pieces of one block of benchmark items, sorted by hash."""

    def __init__(self, items: pa.RecordBatch, matching: MatchSettings) -> None:
        parts = [
            _word_hashes(items["text"][part]) for part in slice_by_bytes(items["text"])
        ]
        self.names = items["item"]
        self.sizes = np.concatenate([np.diff(offsets) for _, offsets in parts])
        self._words, self._bounds = np.concatenate(
            [words for words, _ in parts]
        ), sizes_to_offsets(self.sizes)
        self._budgets = self.sizes * matching.error_percent // 100
        self._matching = matching

        piece_counts = np.where(self.sizes > 0, self._budgets + 1, 0)
        if matching.passage_words:
            # A small edit budget needs extra pieces so that every passage contains at least one complete piece.
            piece_counts = np.maximum(
                piece_counts, -(-self.sizes // ((matching.passage_words + 1) // 2))
            )
        item_idx = offsets_to_segment_ids(sizes_to_offsets(piece_counts))
        piece_idx = np.arange(len(item_idx)) - sizes_to_offsets(piece_counts)[item_idx]
        start, end = (
            i * self.sizes[item_idx] // piece_counts[item_idx]
            for i in (piece_idx, piece_idx + 1)
        )
        hashes = RollingHash(self._words).at(
            self._bounds[item_idx] + start, end - start
        )
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._places = np.column_stack([item_idx, start])[order]
        self._lengths = np.unique(end - start).tolist()

        # A prefilter on the high bits of the hash rejects most positions without a binary search.
        bits = min(max(len(hashes).bit_length() + 6, 16), 25)
        self._shift = np.uint64(64 - bits)
        self._may_hit = np.zeros(1 << bits, bool)
        self._may_hit[hashes >> self._shift] = True

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, distance) per match. Passage-only matches have distance `PARTIAL_MATCH`."""
        words, offsets = _word_hashes(texts)
        for text_idx, hits in groupby(
            sorted(self._hits(words, offsets)), key=lambda hit: hit[0]
        ):
            text, alignments = words[
                offsets[text_idx] : offsets[text_idx + 1]
            ], defaultdict(set)
            for _, position, lo, hi in hits:
                for item, piece_offset in self._places[lo:hi].tolist():
                    alignments[item].add(position - piece_offset)
            for item, starts in alignments.items():
                distance = self._verify(item, text, sorted(starts))
                if distance <= self._budgets[item]:
                    yield text_idx, item, distance
                elif self._matching.passage_words and any(
                    self._has_passage(item, text, start) for start in starts
                ):
                    yield text_idx, item, PARTIAL_MATCH

    def _hits(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the text index and word position of each exact hit, plus the index range of the matching pieces."""
        for batch_start in range(0, len(words), PROBED_AT_ONCE):
            rolling = RollingHash(
                words[
                    batch_start : batch_start
                    + PROBED_AT_ONCE
                    + max(self._lengths, default=0)
                ]
            )
            local_offsets = offsets - batch_start
            segment_ids = offsets_to_segment_ids(local_offsets.clip(0, PROBED_AT_ONCE))
            remaining_words = local_offsets[segment_ids + 1] - np.arange(
                len(segment_ids)
            )
            for length in self._lengths:
                starts = np.flatnonzero(remaining_words >= length)
                hashes = rolling.at(starts, length)
                is_candidate = self._may_hit[hashes >> self._shift]
                lo, hi = (
                    np.searchsorted(self._hashes, hashes[is_candidate], side)
                    for side in ("left", "right")
                )
                text_idx = segment_ids[starts[is_candidate]]
                candidates = np.column_stack(
                    [text_idx, starts[is_candidate] - local_offsets[text_idx], lo, hi]
                )
                yield from map(tuple, candidates[lo < hi].tolist())

    def _verify(self, item: int, text: np.ndarray, starts: list[int]) -> int:
        """Return the item's minimum edit distance around the candidate `starts`. Exact only within its edit budget."""
        pattern = self._words[self._bounds[item] : self._bounds[item + 1]].tolist()
        budget = int(self._budgets[item])
        min_distance, symbols = len(pattern), set(pattern)
        if (
            len(pattern) < self._matching.min_words
            and len(text) > len(pattern) + budget
        ):
            return min_distance
        for lo, hi in _merge_regions(
            (max(start - budget, 0), start + len(pattern) + budget) for start in starts
        ):
            region = text[lo:hi].tolist()
            if (
                min_distance
                and sum(map(symbols.__contains__, region)) >= len(pattern) - budget
            ):
                min_distance = min(
                    min_distance, min_substring_edit_distance(pattern, region)
                )
        return min_distance

    def _has_passage(self, item: int, text: np.ndarray, start: int) -> bool:
        """Return whether `passage_words` consecutive words match when the item is aligned with the text at `start`."""
        lo = max(start, 0)
        hi = min(start + self.sizes[item], len(text))
        shift = self._bounds[item] - start
        is_match = text[lo:hi] == self._words[lo + shift : hi + shift]
        return bytes([True] * self._matching.passage_words) in is_match.tobytes()


def _find_matches(
    texts: DataFrame, items: DataFrame, matching: MatchSettings
) -> DataFrame:
    """Return the matches as `MATCH_SCHEMA` rows, with each item keyed by the SHA-256 digest of its text."""
    deduped = (
        items.select(col("text").cast("string"))
        .dropna()
        .distinct()
        .withColumn("item", sha2("text", 256))
    )
    size = deduped.agg(F.sum(octet_length("text") + BYTES_PER_ITEM)).first()[0] or 0
    n_blocks = size // matching.block_bytes + 1
    schema = "doc bigint, item string, item_words bigint, distance bigint"
    match_dfs = []
    for block in range(n_blocks):
        block_items = (
            deduped.where(pmod(xxhash64("text"), n_blocks) == block)
            .toArrow()
            .combine_chunks()
        )
        for batch in filter(len, block_items.to_batches()):
            index = texts.sparkSession.sparkContext.broadcast(
                PieceIndex(batch, matching)
            )
            match_dfs.append(
                checkpoint(map_batches(texts, partial(_search_batches, index), schema))
            )
            index.destroy()
    return (
        union_all(match_dfs)
        if match_dfs
        else texts.sparkSession.createDataFrame(MATCH_SCHEMA.empty_table())
    )


def _search_batches(index: Broadcast[PieceIndex], batches: Batches) -> Batches:
    for rows in (
        batch[part] for batch in batches for part in slice_by_bytes(batch["text"])
    ):
        text_idx, item_idx, distance = (
            np.array(list(index.value.search(rows["text"])), np.int64).reshape(-1, 3).T
        )
        columns = [
            rows["doc"].take(text_idx),
            index.value.names.take(item_idx),
            index.value.sizes[item_idx],
        ]
        yield pa.record_batch(
            [*columns, pa.array(distance, mask=distance == PARTIAL_MATCH)],
            schema=MATCH_SCHEMA,
        )


def _merge_regions(regions: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    merged_start, merged_end = next(regions)
    for start, end in regions:
        if start > merged_end:
            yield merged_start, merged_end
            merged_start = start
        merged_end = end
    yield merged_start, merged_end


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all normalized words and each text's offsets into them."""
    return concat_segments(map(_section_hashes, split_into_sections(texts)))


def _section_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    decoded = (
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    )
    normalized = [
        unicodedata.normalize("NFKC", text).casefold() + " " for text in decoded
    ]
    code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4")
    kinds = _character_kinds().take(code_points)
    boundaries = np.flatnonzero(
        (np.diff(kinds, prepend=np.uint8(SEPARATOR)) != 0) | (kinds == IDEOGRAPH)
    )
    word_start_idx = np.flatnonzero(kinds[boundaries] != SEPARATOR)
    starts = boundaries[word_start_idx]
    ends = boundaries[word_start_idx + 1]
    offsets = np.searchsorted(
        starts, sizes_to_offsets(np.array([len(text) for text in normalized]))
    )
    return span_hashes(code_points.view(np.uint8), 4 * starts, 4 * ends), offsets


@cache
def _character_kinds() -> np.ndarray:
    kinds = np.strings.isalnum(np.arange(0x110000, dtype="<u4").view("<U1")) * np.uint8(
        LETTER
    )
    for first, last in UNSPACED_SCRIPT_RANGES:
        kinds[first : last + 1] *= IDEOGRAPH
    return kinds
