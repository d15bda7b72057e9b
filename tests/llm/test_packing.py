from __future__ import annotations

import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from martkit.llm.encoding import vocabulary_path
from martkit.llm.hilbert import hilbert_keys
from martkit.llm.packing import assemble_sequences, pack_documents
from martkit.llm.ranges import RangePartitioner
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_colliding_columns,
)
from tests.llm.test_tokens import library
from tests.support import to_multiset

VOCABULARY, END = "word_bpe_49k.json", 2


def run_packing(docs, sequence_length: int, eos_id: int = END):
    return pack_documents(docs, vocabulary_path(VOCABULARY), eos_id, sequence_length)


def unpack_token_ids(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys.tolist()) == list(range(len(cells)))
    assert set(
        np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1).tolist()
    ) == {1}


@pytest.mark.parametrize("end", [END, 70_000])
def test_segments_fill_sequences_and_round_trip_every_document(spark, end):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 30_000),
        *(generate_text(seed, seed % 40) for seed in range(300)),
    ]
    segments = run_packing(
        add_colliding_columns(documents(spark, enumerate(texts))), 64, end
    )
    reconstructed = defaultdict(list)
    global_offset = 0
    for segment in segments.collect():
        assert (segment.sequence_id, segment.offset) == divmod(global_offset, 64)
        assert (
            0 < segment.length == len(unpack_token_ids(segment)) <= 64 - segment.offset
        )
        assert segment.start == len(reconstructed[segment.doc_id, segment.doc_tokens])
        reconstructed[segment.doc_id, segment.doc_tokens] += unpack_token_ids(segment)
        global_offset += segment.length
    expected = [[*library(VOCABULARY)(text or ""), end] for text in texts]
    assert reconstructed == {
        (doc_id, len(token_ids)): token_ids for doc_id, token_ids in enumerate(expected)
    }


def test_similar_documents_are_adjacent_regardless_of_partitioning(spark, configure):
    rng = random.Random(0)
    topics = [generate_text(topic, 12).split() for topic in range(6)]
    rows = [
        (doc_id, " ".join(rng.choices(topics[doc_id % 6], k=150)))
        for doc_id in range(240)
    ]
    segments = run_packing(documents(spark, rows, 1), 512).collect()
    topic_order = [segment.doc_id % 6 for segment in segments if segment.start == 0]
    assert np.mean(np.diff(topic_order) == 0) > 0.9

    configure({"spark.sql.shuffle.partitions": 3})
    assert run_packing(documents(spark, rows[::-1], 7), 512).collect() == segments


def test_packs_duplicate_rows_and_null_ids(spark):
    segments = run_packing(
        documents(spark, [(1, "a b"), (1, "a b"), (None, "a"), (None, None)]), 100
    )
    assert to_multiset(segments, "doc_id", "length") == to_multiset(
        [(1, 3), (1, 3), (None, 2), (None, 1)]
    )
    assert run_packing(documents(spark, []), 100).collect() == []


@pytest.mark.parametrize(("words", "last"), [(10, [END, 9, 9, 9, 9, 9]), (11, [END])])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, words, last):
    sequences = assemble_sequences(
        run_packing(documents(spark, [(1, "a " * words)]), 8), 9, 8
    ).orderBy("sequence_id")
    assert [
        token for row in sequences.collect() for token in unpack_token_ids(row)
    ] == library(VOCABULARY)("a " * words) + last


def test_hot_key_is_split_across_range_partitions(spark):
    keys = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 15000, id) AS key", "xxhash64(id) AS tie"
    )
    partition_sizes = keys.groupBy(
        RangePartitioner(keys).of(col("key"), col("tie"))
    ).count()
    assert max(row["count"] for row in partition_sizes.collect()) < 7000
