from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from martkit.llm import line_chunks
from martkit.llm.line_chunks import remove_repeated_chunks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_unchanged,
    documents,
    generate_text,
    add_colliding_columns,
    reference_split_words,
)
from tests.support import to_multiset


def reference_chunks(text: str) -> list[list[str]]:
    lines = []
    for line in text.split("\n"):
        lines.append(
            line
            if reference_split_words(line) or not lines
            else f"{lines.pop()}\n{line}"
        )
    hashes = [0, *(xxh64_intdigest(line.encode(), 42) for line in lines)]
    rolling_hashes = [
        (previous << 1 | previous >> 63) ^ current
        for previous, current in zip(hashes, hashes[1:])
    ]
    signed_order = [(value + (1 << 63)) % (1 << 64) for value in rolling_hashes]
    boundaries = [
        i
        for i in range(2, len(lines) - 1)
        if signed_order[i - 1] > signed_order[i] <= signed_order[i + 1]
    ]
    return [
        lines[start:stop]
        for start, stop in zip([0, *boundaries], [*boundaries, len(lines)])
    ]


def reference_deduplicate(rows: list[tuple]) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        retained_lines, num_removed = [], 0
        for chunk in map(tuple, reference_chunks(text or "")):
            if len(chunk) > 1 and chunk in seen:
                num_removed += len(chunk)
            else:
                retained_lines += chunk
            seen.add(chunk)
        results.append((doc_id, text and "\n".join(retained_lines), num_removed))
    return results


@pytest.mark.parametrize("hashes", ["real", "all colliding"])
def test_removes_only_later_occurrences_of_duplicate_chunks(spark, monkeypatch, hashes):
    if hashes != "real":
        monkeypatch.setattr(line_chunks, "_chunk_hash", lambda _: lit(0).cast("bigint"))
    rng = random.Random(0)
    blocks = [
        *(
            generate_text(seed, 3 * rng.randint(1, 12), per_line=3)
            for seed in range(40)
        ),
        "",
        " \r",
        "la\n" * 9,
    ]
    texts = ["\n".join(rng.choices(blocks, k=rng.randint(1, 4))) for _ in range(150)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]))
    result = remove_repeated_chunks(documents(spark, rows))
    assert to_multiset(result, "doc_id", "text", "n_removed_lines") == to_multiset(
        reference_deduplicate(rows)
    )


@pytest.mark.parametrize("min_lines", [2, 4])
def test_removes_duplicate_blocks_at_any_offset_but_keeps_single_lines(
    spark, min_lines
):
    block = generate_text("block", 200, per_line=2)
    prefixes = {
        shift: generate_text(shift, 2 * shift, per_line=2)
        + "\nshared line\n"
        + generate_text(-shift, 2)
        for shift in range(1, 9)
    }
    rows = [
        (0, block),
        *((shift, f"{text}\n{block}\nend {shift}") for shift, text in prefixes.items()),
        (9, block),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_chunks(
            documents(spark, rows), min_lines=min_lines
        ).collect()
    }
    assert (result[0].text, result[9].text, result[9].n_lines) == (block, "", 100)
    assert all(
        result[shift].text.startswith(text) and result[shift].n_removed_lines > 70
        for shift, text in prefixes.items()
    )


def test_handles_edge_case_rows(spark):
    duplicate = "first line\nsecond line"
    long_text = generate_text("long", 60_000, per_line=1)
    rows = [
        (1, duplicate),
        (1, duplicate),
        (None, duplicate),
        (2, None),
        (2, ""),
        (3, long_text),
        (4, long_text),
    ]
    result = remove_repeated_chunks(add_colliding_columns(documents(spark, rows)))
    assert to_multiset(result, "doc_id", "text", "n_lines") == to_multiset(
        [
            (1, duplicate, 2),
            (1, duplicate, 2),
            (None, "", 2),
            (2, None, 0),
            (2, "", 0),
            (3, long_text, 60_000),
            (4, "", 60_000),
        ]
    )
    assert_colliding_columns_unchanged(result)
    assert remove_repeated_chunks(documents(spark, [])).collect() == []


def test_plan_has_no_python_udfs_and_scans_text_once(
    spark, tmp_path, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    add_colliding_columns(documents(spark, [(1, "a\nb"), (2, "a\nb")])).write.parquet(
        f"{tmp_path}/docs"
    )
    deduplicated = remove_repeated_chunks(spark.read.parquet(f"{tmp_path}/docs"))
    deduplicated.collect()
    deduplicated.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert not re.search("Python|Arrow|Pandas", final_plan)
    assert len(re.findall(r"FileScan parquet \[[^\]]*text#", final_plan)) == 1
