"""Line deduplication by content-defined chunking, using only built-in DataFrame functions.

A rolling hash is computed over each text's line hashes, and a chunk starts at each local minimum. Chunk boundaries
depend only on a few surrounding lines, so a block shared by many documents is split the same way regardless of its
position. Only hashes are aggregated across the whole corpus; chunks with a duplicate hash are then grouped by
their bytes, and the first occurrence in each group is kept.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from martkit.llm.corpus import Corpus
from martkit.llm.expressions import let
from martkit.operators.joins import salted_lookup
from martkit.session import checkpoint

# Matches a newline followed by a non-blank line, so blank lines stay attached to the preceding line.
LINE_BREAK = r"\n(?=[\x20\t\x0B\f\r]*+[^\x20\x09-\x0D])"


def remove_repeated_chunks(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_lines: int = 2,
    rolling_lines: int = 2,
) -> DataFrame:
    """Remove line chunks that are byte-for-byte duplicates of a previous chunk in the same or an earlier document.

    A chunk has at least `min_lines` lines, and about twice as many on average. `rolling_lines` is the rolling hash
    window size. Isolated duplicate lines are kept, as are lines at the edge of a shared block that fall in the same
    chunk as a document's unique lines. A full duplicate of a text with enough lines becomes empty.
    Adds `n_lines`, `n_removed_lines` and `n_removed_chunks`, replacing columns with those names.

    Every row is returned. Null and empty texts have no lines and are unchanged. Duplicate rows count as one
    document and are not deduplicated against each other. See `Corpus` for the ordering of null and duplicate ids.
    """
    if min_lines < 2 or not 1 <= rolling_lines <= 64:
        raise ValueError(
            "a chunk has two lines or more, and the rolling hash covers 1 to 64"
        )
    corpus = Corpus(docs, id_column, text_column)
    lines = when(col("text") != "", split("text", LINE_BREAK, -1)).otherwise(array())

    line_hashes = transform(lines, lambda line: xxhash64(line))
    chunk_array = let(
        line_hashes, lambda hashes: _split_into_chunks(hashes, min_lines, rolling_lines)
    )
    chunks = checkpoint(
        corpus.texts.select("doc", inline(chunk_array)).where(col("size") >= min_lines)
    )
    duplicate_hashes = chunks.groupBy("hash").count().where("count > 1").select("hash")
    candidates = checkpoint(
        salted_lookup(chunks, duplicate_hashes, "hash", "left_semi")
    )

    removed = (
        candidates.join(
            _first_chunk_occurrences(candidates, corpus.texts, lines),
            ["doc", "first"],
            "left_anti",
        )
        .groupBy("doc")
        .agg(
            collect_list(sequence("first", col("first") + col("size") - 1)).alias(
                "removed"
            )
        )
    )
    deduped = let(
        lines, lambda all_lines: _remove_lines(all_lines, coalesce("removed", array()))
    )
    results = corpus.texts.join(removed, "doc", "left").select(
        "doc", inline(array(deduped))
    )
    return corpus.attach(results.withColumnRenamed("text", text_column))


def _split_into_chunks(hashes: Column, min_lines: int, rolling_lines: int) -> Column:
    """Split a text's line hashes into chunks, each with its zero-based `first` line, `size` and `hash`."""

    def hash_window(_: Column, idx: Column) -> Column:
        window = [
            coalesce(get(hashes, idx - lag), lit(0)) for lag in range(rolling_lines)
        ]
        return reduce(
            Column.bitwiseXOR,
            [_rotate_left(value, lag) for lag, value in enumerate(window)],
        )

    def find_chunk_starts(rolling: Column) -> Column:
        def is_chunk_start(idx: Column) -> Column:
            current = rolling[idx]
            offsets = range(1, min_lines)
            meets_min_size = (idx >= min_lines) & (idx + min_lines <= F.size(rolling))
            min_checks = [
                (current < get(rolling, idx - k)) & (current <= get(rolling, idx + k))
                for k in offsets
            ]
            return (idx == 0) | reduce(and_, min_checks, meets_min_size)

        return F.filter(_positions(rolling), is_chunk_start)

    def build_chunks(starts: Column) -> Column:
        def build_chunk(start: Column, chunk_idx: Column) -> Column:
            size = coalesce(get(starts, chunk_idx + 1), F.size(hashes)) - start
            content_hash = _chunk_hash(F.slice(hashes, start + 1, size))
            return struct(
                start.alias("first"), size.alias("size"), content_hash.alias("hash")
            )

        return transform(starts, build_chunk)

    return let(let(transform(hashes, hash_window), find_chunk_starts), build_chunks)


def _first_chunk_occurrences(
    candidates: DataFrame, texts: DataFrame, lines: Column
) -> DataFrame:
    """Return the `doc` and `first` line of the earliest occurrence of each distinct chunk, compared by bytes.

    Partial aggregation merges duplicates before the shuffle.
    """

    def extract_chunk_bytes(all_lines: Column) -> Column:
        def with_bytes(chunk: Column) -> Column:
            return chunk.withField(
                "bytes",
                array_join(F.slice(all_lines, chunk["first"] + 1, chunk["size"]), "\n"),
            )

        return transform("chunks", with_bytes)

    chunks_per_doc = candidates.groupBy("doc").agg(
        collect_list(struct("first", "size", "hash")).alias("chunks")
    )
    return (
        texts.join(chunks_per_doc, "doc")
        .select("doc", inline(let(lines, extract_chunk_bytes)))
        .groupBy("hash", "bytes")
        .agg(F.min(struct("doc", "first")).alias("earliest"))
        .select("earliest.*")
    )


def _remove_lines(lines: Column, removed: Column) -> Column:
    remaining_lines = transform(
        array_except(_positions(lines), flatten(removed)), lambda idx: lines[idx]
    )
    return struct(
        when(F.size(removed) > 0, array_join(remaining_lines, "\n"))
        .otherwise(col("text"))
        .alias("text"),
        F.size(lines).cast("bigint").alias("n_lines"),
        F.size(flatten(removed)).cast("bigint").alias("n_removed_lines"),
        F.size(removed).cast("bigint").alias("n_removed_chunks"),
    )


def _chunk_hash(line_hashes: Column) -> Column:
    return xxhash64(line_hashes)


def _positions(values: Column) -> Column:
    return transform(values, lambda _, position: position)


def _rotate_left(value: Column, bits: int) -> Column:
    return (
        shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
        if bits
        else value
    )
