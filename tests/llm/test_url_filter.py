"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from martkit.llm import url_filter
from martkit.llm.jobs import URL_RULES
from martkit.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from tests.llm.support import assert_colliding_columns_unchanged, add_colliding_columns
from tests.support import to_multiset, make_df


def pages(spark, rows):
    return make_df(spark, "page_id bigint, url string", list(rows))


def rules(spark, rows):
    return make_df(spark, "host string, path string, verdict string", list(rows))


@pytest.mark.parametrize("rules_per_host", [1000, 4])
def test_rule_lookup_matches_brute_force(spark, configure, monkeypatch, rules_per_host):
    monkeypatch.setattr(url_filter, "RULES_PER_HOST", rules_per_host)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    rng = random.Random(0)

    def generate_host_and_path(max_labels: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(
                ["a", "b", "ab", "a-b", "a0", "é", "🙂", ""],
                k=rng.randint(1, max_labels),
            )
        )
        return host, "".join(rng.choices(["/", "/x", "/xy"], k=rng.randint(0, 3)))

    rule_rows = [
        (*generate_host_and_path(3), rng.choice([ALLOW, BLOCK])) for _ in range(150)
    ]
    url_parts = [generate_host_and_path(4) for _ in range(2000)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            rule
            for rule in rule_rows
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        expected.append(
            (
                page_id,
                host,
                path,
                best_rule and best_rule[0] + best_rule[1],
                best_rule[2] if best_rule else "review",
            )
        )

    urls_df = pages(
        spark, enumerate(f"https://{host}{path}?q=/x#top" for host, path in url_parts)
    )
    assert to_multiset(
        apply_url_rules(urls_df, rules(spark, rule_rows), default="review").drop("url")
    ) == to_multiset(expected)


def test_handles_edge_case_rows(spark):
    cases = {
        None: ("", "", None, ALLOW),
        "example.net/en/": ("", "", None, ALLOW),
        "HTTP://WWW.Example.NET/en/A?u=ftp://b.org/": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://É.net#/": ("É.net", "", None, ALLOW),
        "http://example.net:80/": ("example.net:80", "/", None, ALLOW),
        "://net/\n" + "x" * 100_000: ("net", "/\n" + "x" * 100_000, "net/", BLOCK),
    }
    urls_df = add_colliding_columns(
        pages(spark, [(None, url) for url in cases] * 2)
    ).withColumn("verdict", lit(7))
    result_df = apply_url_rules(
        urls_df, rules(spark, [*URL_RULES, (None, "/", BLOCK), ("net", "", None)])
    )
    assert to_multiset(
        result_df, "url", "host", "path", "rule", "verdict"
    ) == to_multiset([(url, *row) for url, row in cases.items()] * 2)
    assert_colliding_columns_unchanged(result_df)
    assert to_multiset(
        apply_url_rules(urls_df, rules(spark, [])), "verdict"
    ) == to_multiset([(ALLOW,)] * 16)
    assert apply_url_rules(pages(spark, []), rules(spark, URL_RULES)).collect() == []


def test_skewed_host_is_spread_across_partitions_and_still_matches_its_rule(spark):
    urls_df = spark.range(8000).selectExpr(
        "concat('http://hot.example.net/de/', id) AS url"
    )
    partition_counts = (
        apply_url_rules(urls_df, rules(spark, URL_RULES))
        .groupBy(spark_partition_id(), "verdict")
        .count()
        .collect()
    )
    assert {row.verdict for row in partition_counts} == {BLOCK}
    assert max(row["count"] for row in partition_counts) < 2000
