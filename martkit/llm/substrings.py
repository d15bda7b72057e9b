"""Exact substring deduplication using difference-cover anchors.

A difference cover is a set of residues whose differences include every value modulo a period. Any two positions
therefore land in the cover at a common offset within one period, so two copies of a window, regardless of
alignment, contain the same shorter n-gram, an *anchor*, at cover positions. Only anchors are hashed and shuffled
for the whole corpus: three in seven positions for 13-word windows.

1. Link every duplicate anchor to one earlier occurrence.
2. Merge consecutive links with the same earlier document and shift into one match. The windows inside a
   match are duplicates.
3. Hash the full windows that cross a match boundary, in both documents, and link them like the anchors.

For each link, the windows around the anchor are thus either known to be equal or both compared, so no duplicate
is missed and no all-pairs comparison is needed. Equality is hash-based, with at least 128 bits per window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from martkit.llm.arrays import (
    GOLDEN_RATIO_64,
    MIX_MULTIPLIERS,
    RollingHash,
    sizes_to_offsets,
    concat_segments,
    range_mask,
    matches_marked_key,
    window_mask,
    mix64,
    repeated_keys,
    segment_sums,
    window_hashes,
)
from martkit.llm.batches import (
    Batches,
    slice_by_bytes,
    map_batches,
    struct_array,
    apply_text_udf,
)
from martkit.llm.corpus import Corpus
from martkit.llm.words import (
    HashedTexts,
    Words,
    from_buffers,
    spaced_words,
    word_sections,
)
from martkit.session import checkpoint, dropping_shuffles

# Perfect difference sets, the smallest possible covers, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

ANCHOR_HASH_BASES = {"key": GOLDEN_RATIO_64}
WINDOW_HASH_BASES = {"key": GOLDEN_RATIO_64, "check": MIX_MULTIPLIERS[1]}

# Number of hashed positions a task buffers and groups before the shuffle.
GROUPING_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class AnchorPlan:
    """The sparsest difference cover whose anchors fit in a `window` with no gaps between them."""

    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> AnchorPlan:
        if window < 1:
            raise ValueError("a window has at least one word")
        return cls(
            window,
            max(period for period in DIFFERENCE_COVERS if 2 * period - 1 <= window),
        )

    @property
    def slack(self) -> int:
        """The window length minus the anchor length, in words."""
        return self.period - 1

    @property
    def anchor(self) -> int:
        return self.window - self.slack


def remove_repeated_substrings(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 13,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in an earlier document.

    Windows are matched on the original input, so the first document with a passage keeps every copy of it. Words
    are removed with their trailing whitespace. Adds `n_words` and `n_removed`, overwriting them if present.

    Every row is returned. A null text stays null and has no words; a text shorter than a window is unchanged.
    Duplicate rows count as one document and are not deduplicated against each other. See `Corpus` for the
    ordering of null and duplicate ids.
    """
    plan = AnchorPlan.for_window(window)
    corpus = Corpus(docs, id_column, text_column)
    anchor_links = _link_duplicate_ngrams(
        corpus.texts, partial(_anchor_starts, plan), plan.anchor, ANCHOR_HASH_BASES
    )
    with dropping_shuffles(docs.sparkSession):
        matches = checkpoint(_merge_consecutive_links(anchor_links, plan))

    boundary_docs = corpus.texts.join(_boundary_window_ranges(matches, plan), "doc")
    boundary_links = _link_duplicate_ngrams(
        boundary_docs,
        partial(_boundary_window_starts, plan),
        plan.window,
        WINDOW_HASH_BASES,
    )
    duplicate_ranges = (
        matches.select(
            "doc", "earlier", "first", (col("last") - plan.slack).alias("last")
        )
        .union(boundary_links.select("doc", "earlier", "at", "at"))
        .where("earlier < doc AND first <= last")
        .groupBy("doc")
        .agg(collect_list(struct("first", "last")).alias("starts"))
    )

    def deduplicate_text(fields: Column) -> Column:
        schema = "text string, n_words bigint, n_removed bigint"
        result = apply_text_udf(
            partial(_cut, plan.window), schema, fields["text"], fields["starts"]
        )
        return struct(
            result["text"].alias(text_column),
            *[result[name].alias(name) for name in ("n_words", "n_removed")],
        )

    return corpus.attach(
        corpus.texts.join(duplicate_ranges, "doc", "left"), deduplicate_text
    )


def _link_duplicate_ngrams(
    texts: DataFrame, choose: Callable, length: int, bases: dict[str, np.uint64]
) -> DataFrame:
    """Link each selected n-gram at position `at` in `doc` to a prior occurrence at `at` + `shift` in `earlier`."""
    schema = ", ".join(f"{name} bigint" for name in (*bases, "doc", "at"))
    # Sort so that batch contents are deterministic across task retries.
    hashed = map_batches(
        texts.sortWithinPartitions("doc"),
        partial(_hash_ngrams, choose, length, bases),
        schema,
    )
    preceding = (
        Window.partitionBy(*bases)
        .orderBy("doc", "at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier = F.first("doc").over(preceding)
    shift = F.first("at").over(preceding) - col("at")
    return hashed.select(
        "doc", "at", earlier.alias("earlier"), shift.alias("shift")
    ).where("earlier IS NOT NULL")


def _merge_consecutive_links(links: DataFrame, plan: AnchorPlan) -> DataFrame:
    """Merge each contiguous run of links into a match with its `first` and `last` anchor positions."""
    window_spec = Window.partitionBy("doc", "earlier", "shift").orderBy("at")
    is_start = coalesce(
        col("at") - lag("at").over(window_spec) > plan.period, lit(True)
    )
    is_end = coalesce(lead("at").over(window_spec) - col("at") > plan.period, lit(True))
    return (
        links.withColumns({"opens": is_start, "closes": is_end})
        .where("opens OR closes")
        .withColumn(
            "first",
            when(col("opens"), col("at")).otherwise(lag("at").over(window_spec)),
        )
        .where("closes")
        .select("doc", "earlier", "shift", "first", col("at").alias("last"))
    )


def _boundary_window_ranges(matches: DataFrame, plan: AnchorPlan) -> DataFrame:
    """Collect, per document, the `starts` ranges of windows that contain a match's anchor and cross its boundary."""
    sides = ((col("doc"), 0), (col("earlier"), col("shift")))
    range_starts = (col("first") - plan.slack, col("last") - plan.slack + 1)
    ranges = [
        struct(doc.alias("doc"), (pos + shift).alias("first"))
        for doc, shift in sides
        for pos in range_starts
    ]
    starts = struct("first", (col("first") + plan.slack - 1).alias("last"))
    distinct_ranges = matches.select(inline(array(*ranges))).distinct()
    return distinct_ranges.groupBy("doc").agg(collect_list(starts).alias("starts"))


def _anchor_starts(plan: AnchorPlan, words: Words, _: pa.RecordBatch) -> np.ndarray:
    in_cover = np.isin(np.arange(plan.period), DIFFERENCE_COVERS[plan.period])
    return np.flatnonzero(
        in_cover[words.rank % plan.period] & (words.room >= plan.anchor)
    )


def _boundary_window_starts(
    plan: AnchorPlan, words: Words, rows: pa.RecordBatch
) -> np.ndarray:
    return np.flatnonzero(
        _word_range_mask(rows["starts"], words.bounds, words.skipped)
        & (words.room >= plan.window)
    )


def _word_range_mask(
    ranges: pa.ListArray, bounds: np.ndarray, word_offset: int = 0
) -> np.ndarray:
    """Return a mask of the words within their text's `ranges`, omitting the text's first `word_offset` words."""
    text_ids = np.repeat(
        np.arange(len(ranges)), ranges.value_lengths().fill_null(0).to_numpy()
    )
    first, last = (
        field.to_numpy() - word_offset for field in ranges.flatten().flatten()
    )
    start, end = (
        bounds[text_ids] + np.clip(pos, 0, np.diff(bounds)[text_ids])
        for pos in (first, last + 1)
    )
    return range_mask(bounds[-1], start, end)


def _hash_ngrams(
    choose: Callable, length: int, bases: dict[str, np.uint64], batches: Batches
) -> Batches:
    buffer: list[pa.RecordBatch] = []
    for rows, words in _iter_row_sections(batches, overlap=length - 1):
        starts = choose(words, rows)
        hashes = [
            RollingHash(words.hashes, base).at(starts, length).view(np.int64)
            for base in bases.values()
        ]
        locations = [rows["doc"].to_numpy()[words.owner[starts]], words.rank[starts]]
        buffer.append(pa.record_batch(hashes + locations, names=[*bases, "doc", "at"]))
        if sum(map(len, buffer)) >= GROUPING_BATCH_SIZE:
            yield from _salt_repeats(pa.concat_batches(buffer))
            buffer.clear()
    if buffer:
        yield from _salt_repeats(pa.concat_batches(buffer))


def _iter_row_sections(
    batches: Batches, overlap: int
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        for words in word_sections(rows["text"], overlap):
            yield rows, words


def _salt_repeats(ngrams: pa.RecordBatch) -> Batches:
    """Apply a per-batch salt to duplicate keys in `ngrams`, and also emit the first occurrence of each unsalted.

    This limits skew: a passage in a third of all documents reaches its key's task once per batch, not once per copy.
    """
    keys = ngrams["key"].to_numpy()
    is_repeated, seen_before = repeated_keys(keys)
    doc, pos = (ngrams[name].to_numpy()[:1].view(np.uint64) for name in ("doc", "at"))
    salt = mix64(mix64(doc) + pos).view(np.int64) | 1
    yield ngrams.set_column(
        0, "key", pa.array(np.where(is_repeated, keys ^ salt, keys))
    )
    yield ngrams.filter(is_repeated & ~seen_before)


def _cut(window: int, texts: pa.Array, repeats: pa.ListArray) -> pa.StructArray:
    removed, bounds = _removed_word_mask(window, texts, repeats)
    remaining = concat_segments(
        _remove_words(removed, words)
        for words in word_sections(texts, spans=spaced_words)
    )
    deduplicated = pc.if_else(
        texts.is_valid(), from_buffers(*remaining, pa.string()), None
    )
    return struct_array(
        text=deduplicated,
        n_words=np.diff(bounds),
        n_removed=segment_sums(removed, bounds),
    )


def _removed_word_mask(
    window: int, texts: pa.Array, repeats: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the words to remove, and the word offsets of each text.

    Copies of the listed windows within the same text are also removed, as they may be linked only to each other.
    """
    words = HashedTexts(texts)
    n_windows = words.windows(window)
    is_candidate = np.repeat(
        repeats.is_valid().to_numpy(zero_copy_only=False), words.counts
    )[:n_windows]
    is_dup = _word_range_mask(repeats, words.bounds)[:n_windows]
    is_dup[is_candidate] = matches_marked_key(
        window_hashes(words.hashes, is_candidate, window), is_dup[is_candidate]
    )
    return window_mask(len(words), is_dup, window), words.bounds


def _remove_words(removed: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Drop the `removed` words from a section and return the remaining bytes with each text's offsets."""
    removed = removed[words.skipped : words.skipped + len(words)]
    starts, ends = spaced_words(words)
    edges = np.column_stack([starts[removed], ends[removed]]).ravel()
    keep_mask = np.repeat(
        np.arange(len(edges) + 1) % 2 == 0,
        np.diff(edges, prepend=0, append=len(words.data)),
    )
    added_newlines = words.text_bounds[1:] - 1
    keep_mask[added_newlines] = False
    sizes = (
        np.diff(words.text_bounds)
        - 1
        - segment_sums((ends - starts) * removed, words.bounds)
    )
    return words.data[keep_mask], sizes_to_offsets(sizes)
