"""Tests for PII detection and redaction. All names, addresses and numbers are fictional."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from martkit.llm.pii.boosting import BoostingSettings, fit_trees, margin_sql
from martkit.llm.pii.examples import generate_annotated_examples
from martkit.llm.pii.redaction import (
    find_personal_data,
    fit_span_model,
    redact_personal_data,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_unchanged,
    documents,
    generate_text,
    add_colliding_columns,
)
from tests.support import to_multiset

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def reference_spans(text: str | None) -> list[tuple]:
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_annotated_examples(spark))


def test_rule_based_spans_match_reference_patterns(spark, model):
    rng = random.Random(0)
    fragments = [
        *"@@..++- ()_%\n🙂é٣",
        "a",
        "b.c",
        "0",
        "7",
        "255",
        "256",
        "0001",
        "1.2",
        "3.4.5",
        "4111",
        "5550100",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111111",
        "+1 555",
        "x@y.z",
        "9" * 30,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=14)) for _ in range(3000)),
    ]
    result = find_personal_data(documents(spark, enumerate(texts)), model).collect()
    rule_based_spans = {
        row.doc_id: sorted(span[:3] for span in row.spans if span.certain)
        for row in result
    }
    assert rule_based_spans == {
        doc_id: sorted(reference_spans(text)) for doc_id, text in enumerate(texts)
    }
    assert {kind for spans in rule_based_spans.values() for kind, _, _ in spans} == set(
        REFERENCE_PATTERNS
    )


def test_model_redacts_obfuscated_pii_without_false_positives(spark, model):
    expected_redactions = {
        "🙂 mail jane [at] example [dot] org today": "🙂 mail <EMAIL> today",
        "\ufeffask j.doe@example.com or (212) 555-0147.": "\ufeffask <EMAIL> or <PHONE>.",
        "Call me on 555-0147 tonight": "Call me on <PHONE> tonight",
        "it was 3782 822463 10005, I think": "it was <CARD>, I think",
        "card 4111 1111 1111 1111 12 27": "card <CARD> 12 27",
        "from 2001:db8::8a2e:370:7334 and 203[.]0[.]113[.]9": "from <IP> and <IP>",
    }
    non_pii_texts = [
        "Order 5550147 ships on 2024-03-15 at 10:30:45",
        "4111111111111112 and 999.1.2.3 are no such thing",
        "ISBN 978-3-16-148410-0, printed 1990-2004, costs 1 250 000 euros",
        "we met at noon.Then pi was 3.14159265",
        generate_text("clean", 500),
    ]
    cases = expected_redactions | dict(zip(non_pii_texts, non_pii_texts))
    result = redact_personal_data(documents(spark, enumerate(cases)), model)
    assert [row.text for row in sorted(result.collect())] == list(cases.values())


def test_precision_and_recall_on_unseen_examples(spark, model):
    holdout = (
        generate_annotated_examples(spark, 11_000)
        .subtract(generate_annotated_examples(spark))
        .withColumnRenamed("spans", "truth")
    )
    rows = find_personal_data(holdout, model).collect()
    predicted = {(row.text, *span[:3]) for row in rows for span in row.spans}
    ground_truth = {(row.text, *span) for row in rows for span in row.truth}
    assert len(predicted & ground_truth) > 0.97 * len(predicted)
    assert len(predicted & ground_truth) > 0.95 * len(ground_truth)
    assert sum(len(reference_spans(row.text)) for row in rows) < 0.4 * len(ground_truth)


def test_boosted_trees_learn_feature_interaction_and_score_in_sql(spark):
    features = np.random.default_rng(0).integers(0, 10, (600, 3))
    labels = (features[:, 0] > 2) != (features[:, 1] > 6)
    trees = fit_trees(features[:400], labels[:400], BoostingSettings(trees=20, depth=3))
    holdout = spark.createDataFrame(
        pa.table({"features": list(features[400:]), "label": labels[400:]})
    )
    assert holdout.where(f"({margin_sql(trees, 'features')} > 0) != label").count() == 0


def test_handles_edge_case_rows(spark, model):
    rows = [(1, "a@b.cd"), (1, "a@b.cd"), (None, "+10.20.30.40"), (2, None), (3, "")]
    result = redact_personal_data(add_colliding_columns(documents(spark, rows)), model)
    assert to_multiset(
        result.selectExpr("doc_id", "text", "size(spans)")
    ) == to_multiset(
        [
            (1, "<EMAIL>", 1),
            (1, "<EMAIL>", 1),
            (None, "<PHONE>", 2),
            (2, None, 0),
            (3, "", 0),
        ]
    )
    assert_colliding_columns_unchanged(result)
    assert find_personal_data(documents(spark, []), model).collect() == []


def test_untrained_model_redacts_only_rule_based_spans(spark):
    untrained_model = fit_span_model(generate_annotated_examples(spark, 0))
    result = redact_personal_data(
        documents(spark, [(1, "a@b.cd (212) 555-0147")]), untrained_model
    )
    assert result.first().text == "<EMAIL> (212) 555-0147"


def test_handles_long_runs_and_many_spans_without_python_udfs(spark, model, capsys):
    texts = [
        "1" * 300_000,
        "1 " * 100_000,
        "a" * 300_000,
        "a@b" + ".c" * 100_000,
        "é a@b.cd " * 20_000,
    ]
    result = redact_personal_data(documents(spark, enumerate(texts), 5), model)
    assert [row.text for row in sorted(result.collect())] == [
        *texts[:3],
        "<EMAIL>",
        "é <EMAIL> " * 20_000,
    ]
    result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
