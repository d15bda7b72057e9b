"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the input tables. All stages but
the last preserve their input columns, regardless of column names, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from martkit.functions.logic import is_true
from martkit.llm.corpus import quoted_col
from martkit.llm.decontamination import drop_contaminated
from martkit.llm.encoding import vocabulary_path
from martkit.llm.jobs import END_ID, PACKING_VOCABULARY, SEQUENCE_LENGTH
from martkit.llm.line_chunks import remove_repeated_chunks
from martkit.llm.packing import pack_documents
from martkit.llm.repetition import drop_repetitive
from martkit.llm.simhash import drop_near_duplicates
from martkit.session import (
    checkpoint,
    dropping_shuffles,
    release_checkpoint,
    scratch_scope,
)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short (including null or empty) and repetitive documents. Duplicate rows are kept or dropped together."""
    return drop_repetitive(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks, update `n_chars`, and drop documents that become empty.

    Documents that were already null or empty are kept. Duplicate rows are kept or dropped together.
    """
    passthrough_struct = struct(
        *[quoted_col(name) for name in docs.columns if name != "text"]
    )
    cleaned_df = remove_repeated_chunks(
        docs.select("doc_id", "text", passthrough_struct.alias("others"))
    )
    is_changed = col("n_removed_lines") > 0
    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(is_changed, length("text")).otherwise(
            columns["n_chars"]
        )
    filtered_df = cleaned_df.where(~is_true(is_changed & (col("text") == "")))
    return filtered_df.select(*[column.alias(name) for name, column in columns.items()])


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a `benchmark` item. Null and empty texts are kept."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into segments of packed sequences. Null or empty text yields only `END_ID`."""
    segments_df = pack_documents(
        docs, vocabulary_path(PACKING_VOCABULARY), END_ID, SEQUENCE_LENGTH
    )
    return segments_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result as Parquet in the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        with scratch_scope() as scratch, dropping_shuffles(spark):
            result_df = scratch.keep(checkpoint(stage(spark, docs, sf_dir)))
        release_checkpoint(docs)
        docs = result_df
    return docs
