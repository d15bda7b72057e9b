"""Score candidate PII spans with boosted trees and redact the accepted ones.

The fitted trees and thresholds are inlined into a single expression on the text, so detection needs no shuffle and
runs no Python on the executors.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    count,
    create_map,
    decode,
    encode,
    exists,
    expr,
    get,
    greatest,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from martkit.llm.calibration import Calibration
from martkit.llm.corpus import unique_column_name
from martkit.llm.expressions import let, prefix_scan
from martkit.llm.pii.boosting import BoostingSettings, Split, fit_trees, margin_sql
from martkit.llm.pii.candidates import KINDS, find_validated_spans, proposals
from martkit.session import checkpoint

CALIBRATION_SAMPLE_DIVISOR = 4


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees that score candidate spans, with the minimum score for redaction per PII kind."""

    trees: list[Split | float]
    thresholds: dict[str, float]


def fit_span_model(
    annotated: DataFrame,
    min_probability: float = 0.7,
    max_proposals: int = 100_000,
    settings: BoostingSettings = BoostingSettings(),
) -> SpanModel:
    """Fit a model on rows with `text` and ground-truth `spans` (kind, start, end). Nulls are treated as empty.

    The trees are trained on at most `max_proposals` candidates sampled from 75% of the texts. All candidates in the
    held-out 25% calibrate each kind's threshold to `min_probability`. A kind that never reaches it adds no spans.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    matches_annotation = exists(
        "spans",
        lambda span: struct(*_span_fields(span)) == struct("kind", "start", "end"),
    )
    labelled_df = checkpoint(
        annotated.select(
            xxhash64(text).alias("draw"), "spans", inline(proposals(text))
        ).select(
            "draw",
            "kind",
            "features",
            coalesce(matches_annotation, lit(False)).cast("int").alias("label"),
        )
    )
    is_holdout = col("draw") % CALIBRATION_SAMPLE_DIVISOR == 0
    train_rows = (
        labelled_df.where(~is_holdout)
        .orderBy(*labelled_df.columns)
        .select("features", "label")
        .take(max_proposals)
    )
    if not train_rows:
        return SpanModel([0.0], dict.fromkeys(KINDS, float("inf")))
    trees = fit_trees(*map(np.array, zip(*train_rows, strict=True)), settings)

    score = F.round(expr(margin_sql(trees, "features")), 1).alias("score")
    bins = (
        labelled_df.where(is_holdout)
        .groupBy("kind", score)
        .agg(count("*"), F.sum("label"))
        .collect()
    )
    calibration_curves = {
        kind: Calibration.fit(row[1:] for row in bins if row["kind"] == kind)
        for kind in KINDS
    }
    return SpanModel(
        trees,
        {
            kind: curve.threshold(min_probability)
            for kind, curve in calibration_curves.items()
        },
    )


def find_personal_data(
    docs: DataFrame, model: SpanModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace a `spans` column listing the PII found in each full text, ordered by position.

    Each span has a `kind`, a `start` and an exclusive `end` in code points, and a `certain` flag for validated
    matches, which are always kept. A candidate is added if its score meets its kind's threshold, unless it is nested
    in another span; for identical offsets, the higher score is kept. Null and empty texts have no spans. Only the
    text column is read: nulls in other columns have no effect, and duplicate rows are processed independently.
    """
    text = coalesce(col(text_column).cast("string"), lit(""))
    temp_column = unique_column_name(docs, "proposals")
    score_sql = margin_sql(model.trees, "span.features")
    scored = expr(
        f"transform({temp_column}, span -> struct(span.kind, span.start, span.end, {score_sql} AS score))"
    )
    thresholds = create_map(
        *[lit(item) for pair in model.thresholds.items() for item in pair]
    )
    accepted = F.filter(scored, lambda span: span["score"] >= thresholds[span["kind"]])
    validated = transform(
        find_validated_spans(text),
        lambda span: span.withField("score", lit(float("inf"))),
    )
    return (
        docs.withColumn(temp_column, proposals(text))
        .withColumn("spans", _drop_nested_spans(concat(validated, accepted)))
        .drop(temp_column)
    )


def redact_personal_data(
    docs: DataFrame, model: SpanModel, text_column: str = "text"
) -> DataFrame:
    """Run `find_personal_data` and replace each span in the text with a placeholder for its kind, such as `<EMAIL>`.

    Overlapping spans merge into the first one's placeholder. `spans` indexes the original text. Null texts stay null.
    """
    text = col(text_column).cast("string")
    spans = col("spans")

    # UTF-32 is fixed-width, so an offset can be located without scanning the preceding text.
    def replace_spans(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(BOM_UTF32_BE), chunk), "UTF-32")

        def redact_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            placeholder = concat(lit("<"), upper(span["kind"]), lit(">"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        return concat(
            array_join(transform(spans, redact_segment), ""),
            slice_text(array_max(max_ends), length(text)),
        )

    redacted = let(
        encode(text, "UTF-32"),
        lambda utf32: let(
            _reach(spans), lambda max_ends: replace_spans(utf32, max_ends)
        ),
    )
    spans_df = find_personal_data(docs, model, text_column)
    return spans_df.withColumn(
        text_column, when(size(spans) > 0, redacted).otherwise(text)
    )


def _drop_nested_spans(spans: Column) -> Column:
    def add_sort_key(span: Column) -> Column:
        tiebreakers = (-span["end"]).alias("longest"), (-span["score"]).alias("best")
        return struct(span["start"], *tiebreakers, span.alias("span"))

    def filter_nested(ordered: Column, max_ends: Column) -> Column:
        def keep_or_nullify(span: Column, index: Column) -> Column:
            is_certain = span["score"] == float("inf")
            is_nested = coalesce(get(max_ends, index - 1) >= span["end"], lit(False))
            return when(
                is_certain | ~is_nested,
                struct(*_span_fields(span), is_certain.alias("certain")),
            )

        return F.filter(
            transform(ordered, keep_or_nullify), lambda span: span.isNotNull()
        )

    sorted_spans = sort_array(transform(spans, add_sort_key))["span"]
    return let(
        sorted_spans,
        lambda ordered: let(
            _reach(ordered), lambda max_ends: filter_nested(ordered, max_ends)
        ),
    )


def _reach(spans: Column) -> Column:
    """Return the running maximum of the span end offsets."""
    return prefix_scan(spans["end"], greatest)


def _span_fields(span: Column) -> list[Column]:
    return [span[name].alias(name) for name in ("kind", "start", "end")]
