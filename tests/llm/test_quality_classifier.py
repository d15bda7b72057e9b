from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martkit.llm import quality_classifier
from martkit.llm.jobs import quality_classifier as score_corpus
from martkit.llm.quality_classifier import (
    FourierFeatures,
    KernelRidgeSettings,
    fit_quality_model,
    text_statistics,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_unchanged,
    documents,
    generate_text,
    add_colliding_columns,
)
from tests.support import make_df


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, quality int", list(rows))


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 3))
    features = FourierFeatures.draw(np.zeros(3), np.full(3, 2.0), 20_000, seed=1)(
        points
    )
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_distributed_fit_solves_ridge_equations_and_learns_nonlinear_rule(
    spark, monkeypatch
):
    monkeypatch.setattr(quality_classifier, "ROWS_PER_PARTITION", 100)
    sizes = random.Random(0).choices([5, 8, 60, 80, 700, 900], k=600)
    texts = [generate_text(*seed_and_size) for seed_and_size in enumerate(sizes)]
    true_labels = np.array([50 < size < 100 for size in sizes])
    docs_df = documents(spark, enumerate(texts))
    model = fit_quality_model(
        docs_df, labels(spark, enumerate(map(int, true_labels[:400])))
    )

    design_matrix = model.features(text_statistics(pa.array(texts[:400])))
    residuals = (
        true_labels[:400] - true_labels[:400].mean() - design_matrix @ model.weights
    )
    assert design_matrix.T @ residuals == pytest.approx(
        KernelRidgeSettings().ridge * model.weights, abs=1e-8
    )
    held_out_rows = model.score(docs_df.where("doc_id >= 400")).collect()
    assert (
        np.mean(
            [(row.score >= 0.5) == true_labels[row.doc_id] for row in held_out_rows]
        )
        > 0.9
    )


def test_scores_held_out_documents_accurately_without_label_leakage(
    spark, data_dir, tmp_path
):
    quality_labels = (
        pq.read_table(data_dir / "sf0.01" / "labels.parquet")
        .to_pandas()
        .set_index("doc_id")["quality"]
    )
    scored_pdf = (
        score_corpus(spark, str(data_dir / "sf0.01"))
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert scored_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored_pdf.index
    ]
    held_out_pdf = scored_pdf[scored_pdf.held_out].join(quality_labels, how="inner")
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() > 0.95
    assert ((held_out_pdf.score - held_out_pdf.quality) ** 2).mean() < 0.03

    quality_labels.loc[held_out_pdf.index] = 1 - held_out_pdf.quality
    pq.write_table(pa.table(quality_labels.reset_index()), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        data_dir / "sf0.01" / "documents.parquet"
    )
    rescored_pdf = (
        score_corpus(spark, str(tmp_path)).toPandas().set_index("doc_id").sort_index()
    )
    assert rescored_pdf.score.tolist() == pytest.approx(
        scored_pdf.score.tolist(), abs=1e-6
    )


@pytest.mark.parametrize(
    ("known", "score"),
    [
        ([], 0.5),
        ([(0, None), (None, 1), (99, 0)], 0.5),
        ([(3, 1), (4, 1)], 1),
        ([(3, 0)] * 3 + [(3, 1)], 0.25),
    ],
)
def test_handles_edge_case_rows(spark, known, score):
    docs_df = add_colliding_columns(
        documents(
            spark,
            [
                *enumerate(EDGE_CASE_TEXTS),
                (3, "one"),
                (None, generate_text("long", 100_000)),
            ],
        )
    )
    model = fit_quality_model(docs_df, labels(spark, known))
    assert [row.score for row in model.score(docs_df).select("score").collect()] == [
        score
    ] * 9
    assert_colliding_columns_unchanged(model.score(docs_df))
    assert model.score(documents(spark, [])).collect() == []
