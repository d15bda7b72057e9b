from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from martkit.session import CHECKPOINT_DIR, checkpoint
from tests.llm.support import (
    assert_colliding_columns_unchanged,
    generate_text,
    add_colliding_columns,
)
from tests.support import make_arrow_table, to_multiset, make_df

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = generate_text("item", 25)


def table(spark, rows):
    return make_df(
        spark,
        COLUMNS,
        [(doc_id, text, None, "web", len(text or "")) for doc_id, text in rows],
    )


@pytest.fixture
def source(tmp_path) -> str:
    pq.write_table(
        make_arrow_table(
            {"item_id": "bigint", "text": "string"}, [(0, BENCHMARK_ITEM)]
        ),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_pipeline_applies_each_stage_and_packs_clean_documents(spark, source):
    footer = generate_text("footer", 120, per_line=4)
    essay = generate_text("essay", 3000)
    texts = {
        1: f"{generate_text(1, 90, per_line=9)}\n{footer}",
        2: f"{generate_text(2, 90, per_line=9)}\n{footer}",
        3: essay,
        4: "buy now " * 60,
        5: f"{generate_text(1, 90, per_line=9)}\n{footer}",
        6: f"{essay} postscript",
        7: f"{generate_text(7, 80)} {BENCHMARK_ITEM.upper()}",
    }
    table(spark, texts.items()).write.parquet(f"{source}/documents.parquet")
    docs_df, dropped_ids = spark.read.parquet(f"{source}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, checkpoint(stage(spark, docs_df, source))
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids.append(
            [
                doc_id
                for (doc_id,) in to_multiset(input_df, "doc_id")
                - to_multiset(docs_df, "doc_id")
            ]
        )
    assert dropped_ids == [[4], [5], [6], [7]]
    assert to_multiset(
        docs_df.selectExpr(
            "doc_id", "n_chars = length(text)", f"n_chars < {len(texts[2]) - 500}"
        )
    ) == to_multiset([(1, True, False), (2, True, True), (3, True, False)])

    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    packed_rows = to_multiset(corpus_pipeline.run(spark, source))
    assert len(set(checkpoint_dir.iterdir()) - existing_checkpoints) == 1
    assert packed_rows == to_multiset(corpus_pipeline.packing(spark, docs_df, source))


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [1, 1, None]),
        ("line_dedup", [1, 1, None, 2, 3]),
        ("near_dedup", [1, None, 2]),
        ("decontamination", [1, 1, None, 2, 3]),
        ("packing", [1, 1, None, 2, 3]),
    ],
)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, source, name, ids
):
    stage = dict(corpus_pipeline.STAGES)[name]
    duplicate_rows = [(1, generate_text(1, 60, per_line=6))] * 2
    docs_df = add_colliding_columns(
        table(
            spark,
            [*duplicate_rows, (None, generate_text(2, 50_000)), (2, None), (3, "")],
        )
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(("kept", "n_lines", "n_removed_lines", "a.b"), lit("mine"))
    )
    result_df = checkpoint(stage(spark, docs_df, source))
    if name == "packing":
        result_df = result_df.where("start = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert_colliding_columns_unchanged(result_df)
    assert to_multiset(result_df, "doc_id") == to_multiset(
        [(doc_id,) for doc_id in ids]
    )
    assert stage(spark, table(spark, []), source).collect() == []
