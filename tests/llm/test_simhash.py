from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from martkit.llm import golay
from martkit.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_unchanged,
    documents,
    generate_text,
    add_colliding_columns,
    reference_split_words,
)
from tests.support import to_multiset, make_df

ALL_BITS = (1 << 64) - 1


def simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in reference_split_words(text)]
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[start : start + 3]), 42) for start in starts],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_component_roots(nodes: list, edges: list[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def distance(left: int, right: int) -> int:
    return ((left ^ right) & ALL_BITS).bit_count()


def test_golay_code_is_perfect():
    assert set(np.bincount(golay.decode(np.arange(1 << 23))).tolist()) == {
        1 + 23 + 253 + 1771
    }


@pytest.mark.parametrize("seed", range(4))
def test_fingerprints_within_hamming_distance_three_share_a_key(seed):
    base_fingerprint = np.array(
        [random.Random(seed).getrandbits(64) if seed else 0], np.uint64
    )
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(4)
        for bits in combinations(range(64), count)
    ]
    keys, fingerprints = golay.fuzzy_keys(
        (base_fingerprint ^ np.array(flip_masks, np.uint64)).view(np.int64)
    )
    assert len(
        set(
            fingerprints[
                np.isin(keys, golay.fuzzy_keys(base_fingerprint.view(np.int64))[0])
            ].tolist()
        )
    ) == len(flip_masks)


def test_unrelated_fingerprints_rarely_share_a_key():
    keys, _ = golay.fuzzy_keys(
        np.random.default_rng(0).integers(-(1 << 63), 1 << 63, 20_000)
    )
    assert len(keys) < 55 * 20_000
    assert len(keys) - len(np.unique(keys)) < 100


@pytest.mark.parametrize(("max_distance", "max_bucket"), [(3, 4096), (3, 4), (1, 4096)])
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, configure, max_distance, max_bucket
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 500})
    rng, fingerprints = random.Random(1), set()
    for _ in range(12):
        base_fingerprint, flippable_bits = rng.getrandbits(64), rng.sample(
            range(64), 16
        )
        fingerprints |= {
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 6)))
            for _ in range(40)
        }
    signed_fingerprints = [value - (value >> 63 << 64) for value in fingerprints]
    edges_df = find_near_duplicate_edges(
        make_df(spark, "fingerprint bigint", [(v,) for v in signed_fingerprints]),
        max_distance,
        max_bucket,
    )
    reference_edges = [
        pair
        for pair in combinations(signed_fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert reference_component_roots(
        signed_fingerprints, edges_df.collect()
    ) == reference_component_roots(signed_fingerprints, reference_edges)


def test_groups_match_all_pairs_comparison(spark):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, "ONE", "É", "é", generate_text("long", 100_000)]
    for seed in range(8):
        words = generate_text(seed, 400).split()
        for _ in range(15):
            words[rng.randrange(400)] = "Changed"
            texts.append(" ".join(words))
    rows = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    fingerprints = {doc_id: simhash(text) for doc_id, text in rows}
    edges = [
        (src, dst)
        for src, dst in combinations(fingerprints, 2)
        if distance(fingerprints[src], fingerprints[dst]) <= 3
    ]

    result_rows = near_duplicate_groups(documents(spark, rows)).collect()
    assert {
        row.doc_id: row.fingerprint & ALL_BITS for row in result_rows
    } == fingerprints
    assert {
        row.doc_id: row.component_id for row in result_rows
    } == reference_component_roots(list(fingerprints), edges)
    assert any(
        distance(row.fingerprint, fingerprints[row.component_id]) > 3
        for row in result_rows
    )


def test_handles_edge_case_rows(spark):
    duplicate_text = generate_text("copy", 30)
    unique_text = generate_text("alone", 30)
    rows = [
        (5, duplicate_text),
        (5, duplicate_text),
        (None, duplicate_text),
        (9, duplicate_text),
        (None, unique_text),
        (9, None),
        (7, ""),
    ]
    docs_df = add_colliding_columns(documents(spark, rows))
    assert to_multiset(
        near_duplicate_groups(docs_df), "doc_id", "component_id"
    ) == to_multiset([(5, 5), (5, 5), (None, 5), (9, 5), (None, None), (9, 7), (7, 7)])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(
        [(5, duplicate_text), (None, unique_text), (7, "")]
    )
    assert deduplicated_df.columns == docs_df.columns
    assert_colliding_columns_unchanged(deduplicated_df)
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="0 to 3"):
        find_near_duplicate_edges(make_df(spark, "fingerprint bigint", []), 4)
