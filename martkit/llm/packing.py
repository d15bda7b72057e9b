"""Pack documents into training sequences so that similar documents share a context window.

Each document's tokens are feature-hashed into a vector, which is projected to a few dimensions and mapped to a
Hilbert curve key. Documents are range-partitioned and sorted by that key, concatenated, and split at every multiple
of the sequence length. Each partition's start offset is the token total of the preceding ones, so only the last
sequence can be partial, and the result doesn't depend on the input partitioning. Texts are tokenized only once.
"""

from __future__ import annotations

from functools import cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
    when,
    xxhash64,
)

from martkit.llm.arrays import mix64, offsets_to_segment_ids
from martkit.llm.batches import (
    Batches,
    slice_by_bytes,
    map_batches,
    struct_array,
    apply_text_udf,
)
from martkit.llm.encoding import TEXT_BATCH_BYTES, Encoder, broadcast_encoder
from martkit.llm.hilbert import hilbert_keys
from martkit.llm.ranges import RangePartitioner
from martkit.llm.words import buffers, from_buffers
from martkit.session import checkpoint

HASHED_DIMENSIONS = 512
CURVE_DIMENSIONS = 4
CURVE_BITS = 15
ID_TYPE = np.dtype("<u4")
COUNTED_AT_ONCE = 1 << 20

PIECE_NUMERIC_COLUMNS = (
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "curve_key",
)


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    sequence_length: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id`, and return one row per document piece in a packed sequence.

    The output contains the document id and:
        start, length, doc_tokens: Token counts before the piece, in the piece, and in the whole document.
        sequence_id, offset: The piece's sequence and position within it. Both are zero-based and contiguous.
        curve_key: The document's Hilbert curve key.
        ids: The piece's token ids as little-endian unsigned 32-bit integers.

    A null or empty text yields only `end_id`, and a long text spans consecutive sequences. Every row is packed as
    a separate document, including duplicates and rows with a null id. Curve key ties are broken by a hash of id
    and text. Other columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError("a sequence holds at least one token")
    encoder = broadcast_encoder(docs.sparkSession, vocabulary)
    doc_id = col(id_column)
    text = col(text_column)
    return_type = "curve_key bigint, doc_tokens bigint, ids binary"
    encoded = apply_text_udf(
        partial(_encode, encoder, end_id), return_type, text, max_bytes=TEXT_BATCH_BYTES
    )
    tiebreakers = xxhash64(doc_id, text).alias(
        "tie"
    ), monotonically_increasing_id().alias("copy")
    encoded_df = docs.select(doc_id.alias("id"), *tiebreakers, encoded.alias("doc"))
    tokens_df = checkpoint(encoded_df.select("id", "tie", "copy", "doc.*"))

    sort_columns = ("curve_key", "tie", "copy")
    partitioner = RangePartitioner(tokens_df.select(*sort_columns))
    assigned_df = tokens_df.withColumn("range", partitioner.of(*map(col, sort_columns)))
    token_counts = dict(assigned_df.groupBy("range").sum("doc_tokens").collect())
    range_offsets = list(
        accumulate(
            (token_counts.get(range_id, 0) for range_id in range(partitioner.count)),
            initial=0,
        )
    )

    columns = [
        f"id {dict(tokens_df.dtypes)['id']}",
        *(f"{name} bigint" for name in PIECE_NUMERIC_COLUMNS),
        "ids binary",
    ]
    split_fn = partial(_cut, range_offsets, sequence_length)
    return map_batches(
        partitioner.sort(assigned_df, "range", *sort_columns),
        split_fn,
        ", ".join(columns),
    ).withColumnRenamed("id", id_column)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Concatenate pieces into `n_tokens` and `ids` per `sequence_id`, padding unless `n_tokens` is a power of two."""
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))["ids"]
    concatenated = aggregate(sorted_pieces, lit(b""), lambda acc, ids: concat(acc, ids))
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), concatenated.alias("ids")
    )
    padded = rpad(
        "ids",
        ID_TYPE.itemsize * sequence_length,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences_df.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded)
    )


def curve_keys(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each document's Hilbert curve key from the square roots of its hashed token frequencies."""
    buckets = (mix64(np.arange(int(ids.max()) + 1)) % HASHED_DIMENSIONS).astype(
        np.int16
    )
    counts = np.zeros((len(offsets) - 1, HASHED_DIMENSIONS), np.int64)
    for chunk_start in range(0, len(ids), COUNTED_AT_ONCE):
        doc_indices = offsets_to_segment_ids(
            (offsets - chunk_start).clip(0, COUNTED_AT_ONCE)
        )
        flat_indices = doc_indices * HASHED_DIMENSIONS + buckets.take(
            ids[chunk_start : chunk_start + COUNTED_AT_ONCE]
        )
        counts += np.bincount(flat_indices, minlength=counts.size).reshape(counts.shape)
    points = np.sqrt(counts / np.diff(offsets)[:, None]) @ _random_projection()
    return hilbert_keys(
        ((np.tanh(points) + 1) / 2 * ((1 << CURVE_BITS) - 1)).astype(np.int64),
        CURVE_BITS,
    )


@cache
def _random_projection() -> np.ndarray:
    """Return a fixed random sign matrix, mean-centred to cancel any component shared by all hash buckets."""
    bits = mix64(np.arange(HASHED_DIMENSIONS * CURVE_DIMENSIONS)) >> np.uint64(63)
    signs = 2.0 * bits.reshape(HASHED_DIMENSIONS, CURVE_DIMENSIONS)
    return signs - signs.mean(axis=0)


def _encode(
    encoder: Broadcast[Encoder], end_id: int, texts: pa.Array
) -> pa.StructArray:
    """Tokenize texts and compute their curve keys. Ids are stored and shuffled as uint16 if the vocabulary fits."""
    ids, offsets = encoder.value.encode(texts)
    ids = np.insert(ids, offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    compact_ids = ids.astype(
        "<u2" if max(encoder.value.largest_id, end_id) < 1 << 16 else ID_TYPE
    )
    binary_ids = from_buffers(compact_ids, offsets * compact_ids.itemsize, pa.binary())
    return struct_array(
        curve_key=curve_keys(ids, offsets), doc_tokens=np.diff(offsets), ids=binary_ids
    )


def _cut(beginnings: list[int], sequence_length: int, batches: Batches) -> Batches:
    tokens_packed = 0
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["ids"])
    ):
        data, doc_offsets = buffers(rows["ids"])
        bytes_per_id = len(data) // int(rows["doc_tokens"].to_numpy().sum())
        ids = data.view(f"<u{bytes_per_id}").astype(ID_TYPE)
        doc_offsets = doc_offsets // bytes_per_id
        global_offset = beginnings[rows["range"][0].as_py()] + tokens_packed
        tokens_packed += len(ids)

        split_points = np.union1d(
            doc_offsets,
            np.arange(-global_offset % sequence_length, len(ids), sequence_length),
        )
        doc_indices = np.searchsorted(doc_offsets, split_points[:-1], "right") - 1
        sequence_ids, sequence_offsets = np.divmod(
            global_offset + split_points[:-1], sequence_length
        )
        yield pa.record_batch(
            {
                "id": rows["id"].take(doc_indices),
                "start": split_points[:-1] - doc_offsets[doc_indices],
                "length": np.diff(split_points),
                "doc_tokens": rows["doc_tokens"].take(doc_indices),
                "sequence_id": sequence_ids,
                "offset": sequence_offsets,
                "curve_key": rows["curve_key"].take(doc_indices),
                "ids": from_buffers(ids, split_points * ID_TYPE.itemsize, pa.binary()),
            }
        )
