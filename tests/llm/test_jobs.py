"""Tests for the LLM report jobs, run against the sample tables."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from martkit.llm import jobs, statements
from tests.llm import test_line_chunks
from tests.llm.test_pii import REFERENCE_PATTERNS, reference_spans
from tests.llm.test_simhash import simhash
from tests.llm.test_tokens import library
from tests.support import assert_tables_equal, to_multiset, run_sql, to_tuples


@pytest.fixture(scope="module")
def source(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def texts(source) -> dict[int, str]:
    return dict(
        to_tuples(
            pq.read_table(f"{source}/documents.parquet", columns=["doc_id", "text"])
        )
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.substring_dedup, statements.SUBSTRING_DEDUP_SQL),
        (jobs.quality_rules, statements.REPETITION_FILTER_SQL),
        (jobs.url_filters, statements.URL_FILTER_SQL),
    ],
    ids=["substring_dedup", "quality_rules", "url_filters"],
)
def test_job_matches_reference_sql(spark, source, job, statement):
    assert_tables_equal(job(spark, source).toArrow(), run_sql(statement, source))


def test_fingerprints_are_hex_encoded_and_duplicates_share_a_component(
    spark, source, texts
):
    result = jobs.simhash_near_dedup(spark, source).collect()
    assert {row.doc_id: row.fingerprint for row in result} == {
        doc_id: f"{simhash(text):016x}" for doc_id, text in texts.items()
    }
    assert (
        len({(texts[row.doc_id], row.component_id) for row in result})
        == len(set(texts.values()))
        < len(texts)
    )


def test_token_counts_match_reference_tokenizer(spark, source, texts):
    counts = {
        doc_id: len(library(jobs.COUNTING_VOCABULARY)(text))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 4096)
        for doc_id, count in counts.items()
    ]
    assert to_multiset(jobs.token_counts(spark, source)) == to_multiset(expected)


def test_pii_is_counted_by_type_and_clean_documents_have_no_spans(spark, source, texts):
    result = jobs.personal_data(spark, source).collect()
    assert len(result) == len(texts)
    for row in result:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert bool(row.spans) == bool(spans)


def test_flags_documents_containing_benchmark_items(spark, source, texts):
    def normalize(text: str) -> str:
        return "".join(filter(str.isalnum, text.casefold()))

    items = list(
        map(normalize, pq.read_table(f"{source}/benchmark.parquet")["text"].to_pylist())
    )
    expected = [
        (doc_id, any(map(normalize(text).__contains__, items)))
        for doc_id, text in texts.items()
    ]
    assert to_multiset(
        jobs.benchmark_decontamination(spark, source), "doc_id", "contaminated"
    ) == to_multiset(expected)


def test_line_dedup_matches_reference(spark, source, texts):
    actual = to_multiset(
        jobs.line_dedup(spark, source), "doc_id", "text", "n_removed_lines"
    )
    assert actual == to_multiset(
        test_line_chunks.reference_deduplicate(list(texts.items()))
    )


def test_packed_segment_checksums_match_reference_token_ids(spark, source, texts):
    token_ids = {
        doc_id: [*library(jobs.PACKING_VOCABULARY)(text), jobs.END_ID]
        for doc_id, text in texts.items()
    }
    segments = jobs.sequence_packing(spark, source).collect()
    for segment in segments:
        assert segment.ids_crc32 == zlib.crc32(
            np.array(
                token_ids[segment.doc_id][segment.start :][: segment.length], "<u4"
            )
        )
    total = sum(map(len, token_ids.values()))
    assert (sum(segment.length for segment in segments), segments[-1].sequence_id) == (
        total,
        (total - 1) // 4096,
    )
