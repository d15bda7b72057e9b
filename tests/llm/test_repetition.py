from __future__ import annotations

import random

import pyarrow.parquet as pq

from martkit.llm.jobs import quality_rules
from martkit.llm.repetition import RepetitionRules, drop_repetitive, flag_repetitive
from martkit.llm.statements import REPETITION_FILTER_SQL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_unchanged,
    documents,
    generate_text,
    add_colliding_columns,
)
from tests.support import make_arrow_table, assert_tables_equal, to_multiset, run_sql


def test_metrics_match_reference_sql_on_repetitive_texts(spark, tmp_path):
    rng, lines = random.Random(0), [
        *(generate_text(n, n % 9) for n in range(60)),
        "a a a a",
        "# <é> |",
        " ",
        "x\r",
        "x",
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 30))) for _ in range(300)]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *texts, "a b", "a b", "a b"]))
    pq.write_table(
        make_arrow_table({"doc_id": "bigint", "text": "string"}, rows),
        tmp_path / "documents.parquet",
    )
    assert_tables_equal(
        quality_rules(spark, str(tmp_path)).toArrow(),
        run_sql(REPETITION_FILTER_SQL, tmp_path),
    )


def test_each_rule_rejects_violating_documents(spark):
    repeated_phrase = generate_text("refrain", 10)
    heading = "Unsubscribe-from-this-newsletter"
    texts = {
        "clean": generate_text(1, 50),
        "short": generate_text(2, 49),
        "looping": f"{repeated_phrase} " * 9,
        "refrain": " ".join(
            f"{generate_text(seed, 15)} {repeated_phrase}" for seed in range(10, 16)
        ),
        "lines": "\n".join(
            f"{generate_text(seed, 10)}\n{heading}" for seed in range(20, 26)
        ),
    }
    docs_df = documents(spark, enumerate(texts.values()))
    assert to_multiset(
        flag_repetitive(docs_df), "doc_id", "base_failed", "kept"
    ) == to_multiset(
        [
            (0, False, True),
            (1, True, False),
            (2, True, False),
            (3, False, False),
            (4, False, False),
        ]
    )
    lenient_rules = RepetitionRules(
        min_words=1, max_line_share=1, max_ngram_shares={2: 1}
    )
    assert to_multiset(
        drop_repetitive(docs_df, rules=lenient_rules), "doc_id"
    ) == to_multiset([(0,), (1,), (3,), (4,)])


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 150_000)
    docs_df = add_colliding_columns(
        documents(
            spark,
            [(1, None), (1, None), (None, ""), (2, f"{long_text} {long_text[:500]}")],
        )
    )
    result_df = flag_repetitive(docs_df.withColumnRenamed("text", "kept"), "kept")
    assert to_multiset(
        result_df.selectExpr("doc_id", "n_repeat_words > 100", "kept")
    ) == to_multiset(
        [(1, False, False), (1, False, False), (None, False, False), (2, True, True)]
    )
    assert_colliding_columns_unchanged(result_df)
    assert drop_repetitive(documents(spark, [])).collect() == []
