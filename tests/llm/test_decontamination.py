from __future__ import annotations

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martkit.llm.decontamination import (
    MatchSettings,
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
    min_substring_edit_distance,
)
from tests.llm.support import (
    assert_colliding_columns_unchanged,
    documents,
    generate_text,
    add_colliding_columns,
)
from tests.support import to_multiset, make_df


def items(spark, texts: list):
    return make_df(spark, "item_id bigint, text string", list(enumerate(texts)))


def reference_edit_distance(pattern: list, text: list) -> int:
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for symbol in text:
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (pattern_symbol != symbol),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 4), max_size=120),
)
@settings(deadline=None)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert min_substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


def word_ngrams(words: list, length: int | None) -> set[tuple]:
    return (
        {
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        }
        if length
        else set()
    )


@pytest.mark.parametrize(
    "matching",
    [
        MatchSettings(),
        MatchSettings(error_percent=35, passage_words=None, block_bytes=1500),
        MatchSettings(0, passage_words=6),
    ],
)
def test_benchmark_matches_agree_with_brute_force(spark, matching):
    rng = random.Random(0)
    vocabulary = generate_text("vocabulary", 9).split()
    benchmark = [
        rng.choices(vocabulary, k=length) for length in (8, 9, 10, 14, 15, 21, 33, 70)
    ]
    texts = []
    for _ in range(150):
        words = list(rng.choice(benchmark))
        for _ in range(rng.randint(0, len(words) // 2)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = rng.choices(
                vocabulary, k=rng.randint(0, 1)
            )
        texts.append(
            rng.choices(vocabulary, k=rng.choice([0, 20]))
            + words
            + vocabulary[: rng.choice([0, 9])]
        )
    expected = []
    for (doc_id, text), (item_id, item) in product(
        enumerate(texts), enumerate(benchmark)
    ):
        distance = reference_edit_distance(item, text)
        if distance <= len(item) * matching.error_percent // 100:
            expected.append((doc_id, item_id, len(item), distance))
        elif word_ngrams(item, matching.passage_words) & word_ngrams(
            text, matching.passage_words
        ):
            expected.append((doc_id, item_id, len(item), None))
    docs = documents(spark, enumerate(map(" ".join, texts)))
    assert to_multiset(
        find_benchmark_matches(
            docs, items(spark, list(map(" ".join, benchmark))), matching=matching
        )
    ) == to_multiset(expected)
    assert len(expected) > 75


def test_matching_handles_case_punctuation_and_unspaced_text(spark):
    question = "Wie groß ist die Fläche des kleinen Sees im Norden?"
    unspaced = "東京は日本の首都であり最大の都市です"
    rows = [
        (1, "Vorwort. " + "!! |\n".join(question.upper().split())),
        (2, f"前文{unspaced.replace('最', '一')}。"),
        (3, "Wie groß ist die Zahl der Tiere im Wald?"),
        (4, "Capital of France?"),
        (5, "They went to the capital of France last spring."),
    ]
    result = flag_contaminated(
        documents(spark, rows), items(spark, [question, unspaced, "capital of France"])
    )
    assert to_multiset(result, "doc_id", "contaminated", "min_distance") == to_multiset(
        [(1, True, 0), (2, True, 1), (3, False, None), (4, True, 0), (5, False, None)]
    )


def test_handles_edge_case_rows(spark):
    item = generate_text("item", 20)
    rows = [
        (1, item),
        (1, item),
        (1, "clean"),
        (None, item),
        (2, None),
        (3, ""),
        (4, f"{generate_text(0, 200_000)} {item}"),
    ]
    docs = add_colliding_columns(documents(spark, rows))
    benchmark = items(spark, [None, "", "?!", item, item])
    result = flag_contaminated(docs, benchmark)
    assert to_multiset(result, "doc_id", "n_items") == to_multiset(
        [(1, 1), (1, 1), (1, 0), (None, 1), (2, 0), (3, 0), (4, 1)]
    )
    assert_colliding_columns_unchanged(result)
    assert to_multiset(
        drop_contaminated(docs, benchmark), "doc_id", "text"
    ) == to_multiset([(1, "clean"), (2, None), (3, "")])


@pytest.mark.parametrize("texts", [[], ["", "..."]])
def test_empty_benchmark_or_corpus_has_no_matches(spark, texts):
    assert (
        drop_contaminated(
            documents(spark, [(1, "some text"), (2, "")]), items(spark, texts)
        ).count()
        == 2
    )
    assert flag_contaminated(documents(spark, []), items(spark, texts)).collect() == []
