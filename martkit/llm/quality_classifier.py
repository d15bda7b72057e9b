"""Score document quality with kernel ridge regression on text statistics.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, "Random Features for Large-Scale Kernel
Machines", 2007), so fitting needs only fixed-size normal equations, which are accumulated per partition.
Isotonic regression on leave-one-out scores then calibrates scores into probabilities. Both steps use all labelled
rows, and the amount of data collected to the driver depends only on the number of features.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    stddev_pop,
    tanh,
    zip_with,
)

from martkit.llm.batches import Batches, map_batches, apply_text_udf
from martkit.llm.calibration import Calibration
from martkit.llm.repetition import SYMBOLS, repeated_lines, repeated_ngrams
from martkit.llm.words import HashedTexts
from martkit.operators.joins import lookup
from martkit.session import checkpoint

BYTE_CLASSES = (
    ascii_uppercase.encode(),
    digits.encode(),
    SYMBOLS,
    b"!?",
    b".,;:",
    b"()[]{}=/\\_",
)
NUM_STATISTICS = len(BYTE_CLASSES) + 9

ROWS_PER_PARTITION, MAX_PARTITIONS = 20_000, 4096
SCORE_BINS = 200


@dataclass(frozen=True)
class KernelRidgeSettings:
    """Hyperparameters for kernel ridge regression.

    Attributes:
        features: The number of random Fourier features.
        bandwidth: The kernel bandwidth, as a multiple of the typical distance between two documents.
        ridge: The L2 penalty on the weights.
    """

    features: int = 256
    bandwidth: float = 0.7
    ridge: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map from text statistics to vectors whose dot products approximate a Gaussian kernel."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, bandwidths: np.ndarray, count: int, seed: int
    ) -> FourierFeatures:
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(centre), count)) / bandwidths[:, None]
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, count))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            (statistics - self.centre) @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    calibration: Calibration

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace a `score` column holding the probability of label 1.

        Reads only the text column, in full, and needs no shuffle. A null text is scored as an empty one, whose
        statistics are all 0. Duplicate rows are scored independently.
        """
        return docs.withColumn(
            "score", apply_text_udf(self._probabilities, "double", col(text_column))
        )

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.calibration(self.features(text_statistics(texts)) @ self.weights)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    settings: KernelRidgeSettings = KernelRidgeSettings(),
) -> QualityModel:
    """Fit a model on every row of `docs` whose id has a label between 0 and 1 in `labels`.

    Null ids, null labels and unmatched labels are ignored. Multiple labels for one id are averaged, and documents
    are not deduplicated. With no training data, every score is 0.5; with a single class, every score equals that
    class's label.
    """
    doc_id = col(id_column).alias("id")
    label = col(label_column).cast("double")
    targets_df = (
        labels.where(label.between(0, 1)).groupBy(doc_id).agg(avg(label).alias("label"))
    )
    # Computing statistics for every text is cheaper than shuffling the texts to join them to the labels.
    stats_df = docs.select(
        doc_id,
        apply_text_udf(_statistics_lists, "array<double>", col(text_column)).alias("x"),
    )
    train_df = checkpoint(
        lookup(stats_df, targets_df, "id", "inner").select("x", "label")
    )

    moments = [
        array(*[agg_fn(col("x")[i]) for i in range(NUM_STATISTICS)])
        for agg_fn in (avg, stddev_pop)
    ]
    num_rows, prior, means, stddevs = train_df.agg(
        F.count("*"), avg("label"), *moments
    ).first()
    if num_rows == 0:
        dummy_features = FourierFeatures.draw(
            np.zeros(NUM_STATISTICS), np.ones(NUM_STATISTICS), 1, settings.seed
        )
        return QualityModel(dummy_features, np.zeros(1), Calibration())
    bandwidths = (
        np.maximum(stddevs, 0.01) * settings.bandwidth * np.sqrt(2 * NUM_STATISTICS)
    )
    features = FourierFeatures.draw(
        np.array(means), bandwidths, settings.features, settings.seed
    )

    train_df = train_df.repartition(
        min(num_rows // ROWS_PER_PARTITION + 1, MAX_PARTITIONS)
    )
    equations = _sum_partial_matrices(
        map_batches(
            train_df,
            partial(_normal_equations, features, prior),
            "n int, row array<double>",
        )
    )
    # OpenBLAS's threaded LU solver can deadlock after a fork, and launching the JVM forks this process.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    inverse = (eigenvectors / (eigenvalues + settings.ridge)) @ eigenvectors.T
    weights = inverse @ equations[:, -1]

    loo_score_fn = partial(_leave_one_out_scores, features, prior, inverse, weights)
    loo_scores_df = map_batches(train_df, loo_score_fn, "score double, label double")
    bins_df = loo_scores_df.groupBy(floor(tanh("score") * SCORE_BINS)).agg(
        avg("score"), F.count("*"), F.sum("label")
    )
    return QualityModel(
        features, weights, Calibration.fit(row[1:] for row in bins_df.collect())
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute `NUM_STATISTICS` statistics per text. None relies on a word list, so they are language-agnostic."""
    _, dup_line_chars = repeated_lines(texts)
    line_counts = pc.count_substring(texts, "\n").fill_null(0).to_numpy() + 1
    words = HashedTexts(texts, BYTE_CLASSES)
    word_counts = np.maximum(words.counts, 1)
    char_counts = words.per_text(words.chars)
    (_, _, seen_before), (_, in_repeated_trigram, _) = repeated_ngrams(words, (1, 3))
    word_flags = (
        words.chars == 1,
        words.chars <= 3,
        words.chars > 12,
        seen_before,
        in_repeated_trigram,
    )
    length_stats = [words.counts, char_counts / word_counts, words.counts / line_counts]
    word_ratios = [words.per_text(flags) / word_counts for flags in word_flags]
    char_ratios = [
        counts / np.maximum(char_counts, 1)
        for counts in (dup_line_chars, *words.byte_counts.values())
    ]
    return np.column_stack([*np.log1p(length_stats), *word_ratios, *char_ratios])


def _statistics_lists(texts: pa.Array) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        text_statistics(texts).ravel(), NUM_STATISTICS
    ).cast(pa.list_(pa.float64()))


def _design_matrix_and_labels(
    features: FourierFeatures, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    return (
        features(batch["x"].flatten().to_numpy().reshape(-1, NUM_STATISTICS)),
        batch["label"].to_numpy(),
    )


def _normal_equations(
    features: FourierFeatures, prior: float, batches: Batches
) -> Batches:
    """Yield a partition's partial normal equations as matrix rows, with the right-hand side as the last column."""
    num_features = len(features.phases)
    partial_sum = np.zeros((num_features, num_features + 1))
    for batch in batches:
        design, labels = _design_matrix_and_labels(features, batch)
        partial_sum += design.T @ np.column_stack([design, labels - prior])
    yield pa.record_batch(
        {"n": np.arange(num_features, dtype=np.int32), "row": list(partial_sum)}
    )


def _sum_partial_matrices(partials_df: DataFrame) -> np.ndarray:
    """Sum the partial matrices, grouped by row. Groups are bounded: one entry per partition, and partitions are capped."""

    def add_elementwise(acc: Column, row: Column) -> Column:
        return zip_with(
            acc, row, lambda subtotal, value: coalesce(subtotal, lit(0)) + value
        )

    total = aggregate(
        collect_list("row"), array().cast("array<double>"), add_elementwise
    )
    return np.array(
        [row for _, row in sorted(partials_df.groupBy("n").agg(total).collect())]
    )


def _leave_one_out_scores(
    features: FourierFeatures,
    prior: float,
    inverse: np.ndarray,
    weights: np.ndarray,
    batches: Batches,
) -> Batches:
    """Yield each example's leave-one-out score, using the closed form for ridge regression."""
    for batch in batches:
        design, labels = _design_matrix_and_labels(features, batch)
        leverage = ((design @ inverse) * design).sum(axis=1)
        scores = (design @ weights - leverage * (labels - prior)) / (1 - leverage)
        yield pa.record_batch({"score": scores, "label": labels})
