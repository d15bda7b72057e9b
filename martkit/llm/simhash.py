"""Near-duplicate detection with SimHash, using Golay-code bucket keys to find candidate pairs.

Fingerprints are deduplicated first, then bucketed by their fuzzy keys. Within each bucket, Hamming distances
are verified and the edges are pruned to a spanning forest; connected components then merge the forests.
The result is identical to an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, xxhash64
from xxhash import xxh64_intdigest

from martkit.llm import golay
from martkit.llm.arrays import sizes_to_offsets, mix64
from martkit.llm.batches import Batches, map_batches, apply_text_udf
from martkit.llm.corpus import Corpus
from martkit.llm.words import SPACE, Words, split_into_sections
from martkit.operators.components import find_component_roots
from martkit.operators.joins import salted_lookup
from martkit.session import checkpoint, get_shuffle_partitions

SEED = 42

# Three differing bits span at most three of the 16 nibbles, so masking those makes the two fingerprints equal.
NIBBLE_MASKS = np.array(
    [
        sum(15 << 4 * nibble for nibble in triple)
        for triple in combinations(range(16), 3)
    ],
    np.uint64,
)
SAMPLED_PER_BUCKET = 32

KEYING_BATCH_SIZE = 2048
EDGE_PRUNING_BATCH_SIZE = 1 << 19


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a bigint: each bit is set if it is set in over half of the XXH64 shingle hashes.

    ASCII letters are lowercased. A text shorter than a shingle is a single shingle; one with no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return apply_text_udf(partial(_compute_fingerprints, shingle_words), "bigint", text)


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null and empty texts have
    fingerprint 0 and are matched like any other. Duplicate rows and rows sharing an id are each returned and
    grouped by their own text. Null ids are skipped, so `component_id` is null only if all ids in the group are.
    Other columns are ignored.
    """
    fingerprint_col = fingerprint(col(text_column), shingle_words)
    fingerprints = checkpoint(
        docs.select(col(id_column).alias("id"), fingerprint_col.alias("fingerprint"))
    )
    edges = find_near_duplicate_edges(fingerprints, max_distance)
    roots = find_component_roots(edges, "one", "other").withColumnRenamed(
        "node", "fingerprint"
    )
    root = coalesce("root", "fingerprint")
    with_roots = checkpoint(
        salted_lookup(fingerprints, roots, "fingerprint").withColumn("root", root)
    )
    labels = with_roots.groupBy("root").agg(F.min("id").alias("component_id"))
    return salted_lookup(with_roots, labels, "root").select(
        col("id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the first in `Corpus` order, with its columns unchanged."""
    corpus = Corpus(docs, id_column, text_column)
    groups = near_duplicate_groups(
        corpus.texts, "doc", "text", shingle_words, max_distance
    )
    return corpus.without(groups.where("doc != component_id"), once=True)


def find_near_duplicate_edges(
    prints: DataFrame, max_distance: int = 3, max_bucket: int = 4096
) -> DataFrame:
    """Return edges (`one`, `other`) giving the same `fingerprint` components as all pairs within `max_distance`.

    A large cluster of near-duplicates skews a few keys. Sampling detects hot keys with more than about
    `max_bucket` fingerprints, and their members are rebucketed under 560 keys that each mask three nibbles.
    A masked key has at most 4,096 fingerprints, and no edge is lost.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"the keys cover distances from 0 to {golay.MAX_DISTANCE} bits"
        )
    distinct = prints.select("fingerprint").distinct()
    keyed = _assign_bucket_keys(distinct, golay.fuzzy_keys)

    modulus = max(max_bucket // SAMPLED_PER_BUCKET, 1)
    sample = _assign_bucket_keys(
        distinct.where(xxhash64("fingerprint") % modulus == 0), golay.fuzzy_keys
    )
    hot_keys = checkpoint(
        sample.groupBy("key")
        .count()
        .where(col("count") * modulus > max_bucket)
        .select("key")
    )
    if not hot_keys.isEmpty():
        hot_fingerprints = (
            keyed.join(hot_keys, "key", "left_semi").select("fingerprint").distinct()
        )
        keyed = keyed.join(hot_keys, "key", "left_anti").union(
            _assign_bucket_keys(hot_fingerprints, _masked_keys)
        )

    buckets = keyed.repartition("key").sortWithinPartitions("key")
    return map_batches(
        buckets,
        partial(_compare_within_buckets, max_distance),
        "one bigint, other bigint",
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    votes = sum(
        _bit_votes(shingle_words, Words(section))
        for section in split_into_sections(texts, shingle_words - 1)
    )
    return pa.array(np.packbits(votes > 0, bitorder="little").view("<i8"))


def _bit_votes(shingle_words: int, words: Words) -> np.ndarray:
    """Return, per text and bit, the number of shingle hashes with the bit set minus the number with it unset."""
    keep_mask = ~words.is_space
    keep_mask[words.ends] = True
    normalized = (
        np.where(words.is_space, np.uint8(SPACE), words.data)[keep_mask]
        .tobytes()
        .lower()
    )
    offsets = sizes_to_offsets(words.ends - words.starts + 1)

    first_words = np.flatnonzero((words.room >= shingle_words) | (words.rank == 0))
    ends = offsets[first_words + np.minimum(words.room[first_words], shingle_words)] - 1
    spans = zip(memoryview(offsets[first_words]), memoryview(ends), strict=True)
    hashes = np.fromiter(
        (xxh64_intdigest(normalized[start:end], SEED) for start, end in spans),
        "<u8",
        len(first_words),
    )

    # A histogram per hash byte takes eight passes, whereas counting each bit would take 64.
    bin_offsets = words.owner[first_words] * 256
    n_texts = len(words.counts)
    bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(np.int64)
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * n_texts)
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    set_bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ bits for histogram in histograms]
    )
    return (
        2 * set_bit_counts
        - np.bincount(words.owner[first_words], minlength=n_texts)[:, None]
    )


def _assign_bucket_keys(
    df: DataFrame, key_fn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    def add_keys(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), KEYING_BATCH_SIZE):
                keys, fingerprints = key_fn(
                    batch["fingerprint"][start : start + KEYING_BATCH_SIZE].to_numpy()
                )
                yield pa.record_batch({"key": keys, "fingerprint": fingerprints})

    # Rows fan out here, so small input partitions must not be coalesced. A shuffle on the raw
    # fingerprint would be optimized away as redundant.
    repartitioned = df.repartition(
        get_shuffle_partitions(df.sparkSession), xxhash64("fingerprint")
    )
    return map_batches(repartitioned, add_keys, "key bigint, fingerprint bigint")


def _masked_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = mix64(prints.view(np.uint64)[:, None] & ~NIBBLE_MASKS) ^ NIBBLE_MASKS
    return keys.ravel().view(np.int64), np.repeat(prints, len(NIBBLE_MASKS))


def _compare_within_buckets(max_distance: int, batches: Batches) -> Batches:
    """Compare all fingerprint pairs in each bucket, one row offset at a time, and yield spanning forest edges."""
    buffer, buffer_size = [], 0
    for keys, fingerprints in _iter_complete_buckets(batches):
        rows = np.flatnonzero(keys[:-1] == keys[1:])
        offset = 1
        while len(rows):
            matched = rows[
                np.bitwise_count(
                    (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
                )
                <= max_distance
            ]
            buffer.append(
                np.stack([fingerprints[matched], fingerprints[matched + offset]])
            )
            buffer_size = buffer_size + len(matched) + 1
            offset = offset + 1
            rows = rows[rows + offset < len(keys)]
            rows = rows[keys[rows] == keys[rows + offset]]
        if buffer_size >= EDGE_PRUNING_BATCH_SIZE:
            yield _spanning_forest(np.hstack(buffer))
            buffer, buffer_size = [], 0
    if buffer:
        yield _spanning_forest(np.hstack(buffer))


def _iter_complete_buckets(batches: Batches) -> Iterator[np.ndarray]:
    """Yield sorted keys and their fingerprints in chunks that never split a bucket."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, [batch["key"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, pending = np.split(
            rows, [np.searchsorted(rows[0], rows[0, -1])], axis=1
        )
        yield complete
    yield pending


def _spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce `edges` to one edge from each non-root fingerprint to the minimum fingerprint in its component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes != nodes[roots]
    return pa.record_batch({"one": nodes[is_leaf], "other": nodes[roots[is_leaf]]})
