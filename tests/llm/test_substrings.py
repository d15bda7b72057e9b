from __future__ import annotations

import random
import re
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from martkit.llm import substrings
from martkit.llm.substrings import (
    DIFFERENCE_COVERS,
    AnchorPlan,
    remove_repeated_substrings,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_unchanged,
    documents,
    generate_text,
    add_colliding_columns,
    reference_split_words,
)
from tests.support import to_multiset


def reference_deduplicate(rows: list[tuple], window: int) -> dict[int, list[str]]:
    seen, retained_words = set(), {}
    for doc_id, text in sorted(rows):
        words = reference_split_words(text)
        windows = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_positions = {
            start + n
            for start, passage in enumerate(windows)
            if passage in seen
            for n in range(window)
        }
        retained_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        seen.update(windows)
    return retained_words


def generate_overlapping_texts(window: int) -> list[tuple]:
    """Generate small-vocabulary texts that share passages of roughly `window` words, producing many near matches."""
    rng, texts = random.Random(window), [[]]
    for _ in range(400):
        words = []
        for _ in range(rng.randint(1, 5)):
            source_words = rng.choice([*texts[-60:], words])
            start = rng.randint(0, len(source_words))
            words += source_words[start : start + rng.randint(window // 2, window + 4)]
            words += rng.choices(
                rng.choice(["ab", "abc", "abcdefghé"]), k=rng.randint(0, window)
            )
        texts.append(words)
    joined_texts = [
        *(
            "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in text)
            for text in texts
        ),
        *EDGE_CASE_TEXTS,
    ]
    return list(
        zip(rng.sample(range(-500, 500), len(joined_texts)), joined_texts, strict=True)
    )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    assert {
        (left - right) % period
        for left in DIFFERENCE_COVERS[period]
        for right in DIFFERENCE_COVERS[period]
    } == set(range(period))


@pytest.mark.parametrize(
    ("window", "partitions"), [(13, 1), (13, 16), (3, 4), (6, 4), (50, 8)]
)
def test_removes_exactly_the_windows_seen_in_earlier_documents(
    spark, window, partitions
):
    rows = generate_overlapping_texts(window)
    result_rows = remove_repeated_substrings(
        documents(spark, rows, partitions), window=window
    ).collect()
    assert {
        row.doc_id: reference_split_words(row.text) for row in result_rows
    } == reference_deduplicate(rows, window)
    assert all(
        row.n_words - row.n_removed == len(reference_split_words(row.text))
        for row in result_rows
    )
    assert (
        0
        < sum(row.n_removed for row in result_rows)
        < sum(row.n_words for row in result_rows)
    )


def test_detects_full_window_at_every_alignment_and_ignores_shorter_matches(spark):
    rows, expected = [], []
    for case, (length, first_offset, second_offset) in enumerate(
        (n, a, b) for n in (12, 13) for a in range(7) for b in range(7)
    ):
        for doc_id, offset in ((2 * case, first_offset), (2 * case + 1, second_offset)):
            rows.append(
                (
                    doc_id,
                    f"{generate_text(('lead', doc_id), offset)} {generate_text(case, length)} {generate_text(-doc_id - 1, 3)}",
                )
            )
        expected += [(2 * case, 0), (2 * case + 1, 13 * (length == 13))]
    assert to_multiset(
        remove_repeated_substrings(documents(spark, rows, 8)), "doc_id", "n_removed"
    ) == to_multiset(expected)


def test_handles_edge_case_rows(spark):
    passage = generate_text("passage", 20)
    other_passage = generate_text("other", 20)
    rows = [(1, f"{passage}\n{passage}")] * 2 + [
        (2, f" a\t{passage} \nb\n"),
        (None, passage),
        (3, None),
        (3, ""),
    ]
    rows += [(4, f"{other_passage} x"), (4, f"{other_passage} y")]
    result_df = remove_repeated_substrings(
        add_colliding_columns(documents(spark, rows))
    )
    assert to_multiset(
        result_df.where("doc_id IS DISTINCT FROM 4"), "doc_id", "text", "n_removed"
    ) == to_multiset(
        [(*rows[0], 0)] * 2
        + [(2, " a\tb\n", 20), (None, "", 20), (3, None, 0), (3, "", 0)]
    )
    assert to_multiset(result_df.where("doc_id = 4"), "n_removed") == to_multiset(
        [(0,), (20,)]
    )
    assert_colliding_columns_unchanged(result_df)
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_deduplicates_long_and_repetitive_texts_without_truncation(spark):
    long_text = generate_text("long", 150_000)
    rows = [
        (1, long_text),
        (2, "la " * 100_000),
        (3, f"new {long_text[-400:]} {'la ' * 100_000}"),
    ]
    result_rows = remove_repeated_substrings(documents(spark, rows)).collect()
    assert {
        row.doc_id: reference_split_words(row.text) for row in result_rows
    } == reference_deduplicate(rows, 13)


def test_only_one_duplicate_per_batch_shares_a_key_across_batches():
    plan = AnchorPlan.for_window(13)

    def compute_anchor_keys(first_doc_id: int) -> pa.Array:
        duplicates = pa.record_batch(
            {
                "doc": range(first_doc_id, first_doc_id + 500),
                "text": [generate_text("copy", 7)] * 500,
            }
        )
        select_starts = partial(substrings._anchor_starts, plan)
        return pa.concat_batches(
            substrings._hash_ngrams(
                select_starts, plan.anchor, substrings.ANCHOR_HASH_BASES, [duplicates]
            )
        )["key"]

    assert pc.is_in(compute_anchor_keys(0), compute_anchor_keys(500)).true_count == 1


def test_text_column_is_shuffled_once(spark, tmp_path, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    documents(
        spark,
        [(n, f"{generate_text(n, 9)} {generate_text('shared', 30)}") for n in range(3)],
    ).write.parquet(f"{tmp_path}/docs")
    cleaned_df = remove_repeated_substrings(spark.read.parquet(f"{tmp_path}/docs"))
    cleaned_df.collect()
    cleaned_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert len(re.findall(r"FileScan parquet \[[^\]]*text#", final_plan)) == 1
    assert "Exchange" not in final_plan.partition("ArrowEvalPython")[0]
