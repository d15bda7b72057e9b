"""Corpus-level report jobs, one per operator. Each job reads `<source>/<table>.parquet`.

The operators return texts, spans and token ids. Most reports return counts and digests of those instead, so that
two runs can be compared without storing another copy of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from martkit.llm.decontamination import MatchSettings, flag_contaminated
from martkit.llm.encoding import vocabulary_path
from martkit.llm.line_chunks import remove_repeated_chunks
from martkit.llm.packing import pack_documents
from martkit.llm.pii.candidates import KINDS
from martkit.llm.pii.examples import generate_annotated_examples
from martkit.llm.pii.redaction import find_personal_data, fit_span_model
from martkit.llm.quality_classifier import KernelRidgeSettings, fit_quality_model
from martkit.llm.repetition import RepetitionRules, flag_repetitive
from martkit.llm.simhash import near_duplicate_groups
from martkit.llm.substrings import remove_repeated_substrings
from martkit.llm.token_counts import count_tokens
from martkit.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from martkit.operators.frames import create_literal_df

COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_VOCABULARY = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_LENGTH = 4096

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

# Matches any whitespace run other than a single space.
IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def substring_dedup(spark: SparkSession, source: str, window: int = 13) -> DataFrame:
    """Count each document's words in passages duplicated from earlier documents, and hash the remaining text."""
    deduped = remove_repeated_substrings(_read_documents(spark, source), window=window)
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def simhash_near_dedup(
    spark: SparkSession, source: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_documents(spark, source),
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def token_counts(
    spark: SparkSession, source: str, vocabulary: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that don't fit in one sequence."""
    path = vocabulary or vocabulary_path(COUNTING_VOCABULARY)
    return count_tokens(
        _read_documents(spark, source), path, limit=SEQUENCE_LENGTH
    ).drop("text")


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """List each document's PII spans, with per-kind counts and a digest of the spans marked `certain`."""
    detections = find_personal_data(
        _read_documents(spark, source),
        fit_span_model(generate_annotated_examples(spark)),
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    digest = sha2(_format_spans(certain_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, KINDS),
        digest,
        _format_spans(col("spans")).alias("spans"),
    )


def benchmark_decontamination(
    spark: SparkSession, source: str, matching: MatchSettings = MatchSettings()
) -> DataFrame:
    """Flag documents that contain an exact or approximate match for an item in the `benchmark` table."""
    items = _table(spark, source, "benchmark")
    return flag_contaminated(
        _read_documents(spark, source), items, matching=matching
    ).drop("text")


def quality_classifier(
    spark: SparkSession,
    source: str,
    threshold: float = 0.3,
    settings: KernelRidgeSettings = KernelRidgeSettings(),
) -> DataFrame:
    """Train a quality model on the `labels` table, holding out 20% of the ids, and score every document."""
    docs = _read_documents(spark, source)
    labels = _table(spark, source, "labels")
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    model = fit_quality_model(
        docs.where(~held_out), labels.where(~held_out), settings=settings
    )
    predicted = (col("score") >= threshold).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def line_dedup(spark: SparkSession, source: str, min_lines: int = 2) -> DataFrame:
    """Return each document's text with duplicate line chunks removed, plus counts of the removed lines and chunks."""
    return remove_repeated_chunks(_read_documents(spark, source), min_lines=min_lines)


def sequence_packing(
    spark: SparkSession,
    source: str,
    vocabulary: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Pack all documents into training sequences, grouping similar ones, and compute a checksum for each piece."""
    path = vocabulary or vocabulary_path(PACKING_VOCABULARY)
    pieces = pack_documents(
        _read_documents(spark, source), path, end_id, SEQUENCE_LENGTH
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def quality_rules(
    spark: SparkSession, source: str, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics for each document and flag whether it passes the rules."""
    return flag_repetitive(_read_documents(spark, source), rules=rules).drop("text")


def url_filters(
    spark: SparkSession, source: str, rules: str | None = None
) -> DataFrame:
    """Allow or block each URL in the `pages` table, using the Parquet table at `rules` or `URL_RULES` by default."""
    schema = dict.fromkeys(("host", "path", "verdict"), "string")
    rules_df = (
        spark.read.parquet(rules)
        if rules
        else create_literal_df(spark, schema, URL_RULES)
    )
    return apply_url_rules(
        _table(spark, source, "pages").select("page_id", "url"), rules_df
    ).drop("url")


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return _table(spark, source, "documents").select("doc_id", "text")


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries, sorted by kind and then by position."""

    def to_sortable_struct(span: Column) -> Column:
        formatted = concat_ws(
            ":", span["kind"], span["start"].cast("string"), span["end"].cast("string")
        )
        rank = array_position(lit(list(KINDS)), span["kind"])
        return struct(
            rank.alias("rank"), span["start"], span["end"], formatted.alias("spelling")
        )

    return array_join(sort_array(transform(spans, to_sortable_struct))["spelling"], ",")
