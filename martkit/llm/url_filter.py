"""Match URLs against allow and block rules using a sort-merge range join.

With its labels reversed, `www.example.net` is `net.example.www.`, so a host and all its subdomains form one key
interval, and any two intervals are nested or disjoint. URLs and rules are range-partitioned and sorted together,
with each rule replicated to every range its interval overlaps. The scan of each range holds only a stack of the
rule hosts whose intervals contain the current key. Nothing is broadcast, and a hot host spans many ranges.
If a host has too many rules to hold in memory, paths are partitioned into bands that are scanned independently.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    spark_partition_id,
    split,
    struct,
    translate,
    xxhash64,
)

from martkit.llm.batches import Batches, map_batches
from martkit.llm.ranges import RangePartitioner
from martkit.operators.frames import union_all
from martkit.operators.joins import filter_matched_rows
from martkit.session import checkpoint

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
RULES_PER_HOST = 200_000
MIN_TIEBREAKER = -(1 << 63)
ADDED_COLUMNS = ("host", "path", "rule", "verdict")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's `host` and `path`, the best-matching `rule` and its `verdict` to `pages`.

    `rules` has `host`, `path` and `verdict` columns. A rule matches its host and all subdomains, ignoring ASCII
    case, if its path is a prefix of the URL's path. A rule's name is its host plus its path, and the longest name
    takes precedence. Ties go to the longer host, and duplicate rules resolve in favor of block. If no rule
    matches, `rule` is null and the verdict is `default`. Any port or user info is treated as part of the host.

    A null URL, or one without `://`, has an empty host and path. All rows are returned, including duplicates, and the
    four columns are overwritten if present. Rules with a null host or verdict are ignored; a null path counts as empty.
    """
    clean_rules = checkpoint(
        rules.dropna(subset=["host", "verdict"])
        .select(
            _ascii_lower(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
            "verdict",
        )
        .distinct()
    )
    oversized_hosts = (
        clean_rules.groupBy("host").count().where(col("count") > RULES_PER_HOST)
    )
    bands = RangePartitioner(
        filter_matched_rows(clean_rules, "host", oversized_hosts).select("path"),
        RULES_PER_HOST,
    )

    url = make_valid_utf8(coalesce(col(url_column).cast("string"), lit("")))
    host = _ascii_lower(regexp_extract(url, HOST_AND_PATH_PATTERN, 1))
    path = regexp_extract(url, HOST_AND_PATH_PATTERN, 2)
    # The input partition id distinguishes duplicate URLs and is stable across task retries.
    tiebreaker = xxhash64(url, spark_partition_id())
    keyed_pages = pages.select(
        struct("*").alias("page"),
        host.alias("host"),
        path.alias("path"),
        tiebreaker.alias("tie"),
    )
    keyed_pages = keyed_pages.withColumns(
        {"key": _host_sort_key(bands.of(col("path"))), "is_page": lit(True)}
    )
    ranges = RangePartitioner(keyed_pages.select("key", "tie"))

    pages_with_range = keyed_pages.withColumn(
        "range", ranges.of(col("key"), col("tie"))
    ).drop("tie")
    merged = union_all(
        [pages_with_range, _replicate_rules_to_ranges(clean_rules, bands, ranges)]
    )
    schema = (
        merged.select("page", "host", "path")
        .schema.toNullable()
        .add("rule", "string")
        .add("verdict", "string")
    )
    result = map_batches(
        ranges.sort(merged, "range", "key", "is_page"),
        partial(_match_sorted_batches, default),
        schema,
    )
    page_columns = [
        col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() not in ADDED_COLUMNS
    ]
    return result.select(*page_columns, *ADDED_COLUMNS)


def _replicate_rules_to_ranges(
    rules: DataFrame, bands: RangePartitioner, ranges: RangePartitioner
) -> DataFrame:
    """Replicate each rule to every band its path prefix overlaps, then to every range its host interval overlaps."""
    # Upper bounds: byte 0xFF never occurs in UTF-8, and keys prefixed with "net." sort before "net/".
    path_bounds = col("path"), concat("path", lit(b"\xff").cast("string"))
    key_bounds = col("key"), regexp_replace("key", r"\.\z", "/")
    return (
        rules.withColumn("band", explode(sequence(*map(bands.of, path_bounds))))
        .withColumns({"key": _host_sort_key(col("band")), "is_page": lit(False)})
        .withColumn(
            "range",
            explode(
                sequence(*[ranges.of(key, lit(MIN_TIEBREAKER)) for key in key_bounds])
            ),
        )
        .drop("band")
    )


@dataclass
class _HostRules:
    """The verdicts for one rule host, keyed by path prefix."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    lengths: list[int] = field(default_factory=list)

    def add(self, path: str, verdict: str) -> None:
        self.verdicts[path] = max(
            verdict, self.verdicts.get(path, verdict), key=lambda v: (v == BLOCK, v)
        )
        if len(path) not in self.lengths:
            self.lengths = sorted([*self.lengths, len(path)], reverse=True)

    def longest(self, path: str) -> tuple[str, str] | None:
        """Return the rule name and verdict of the longest prefix match for `path`, or None."""
        for length in self.lengths:
            if (prefix := path[:length]) in self.verdicts:
                return self.host + prefix, self.verdicts[prefix]
        return None


def _match_sorted_batches(default: str, batches: Batches) -> Batches:
    stack: list[_HostRules] = []
    for batch in batches:
        decisions = []
        columns = [
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("is_page", "key", "host", "path", "verdict")
        ]
        for is_page, key, host, path, verdict in zip(*columns, strict=True):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if is_page:
                matches = filter(
                    None, (rules.longest(path) for rules in reversed(stack))
                )
                decisions.append(
                    max(matches, key=lambda rule: len(rule[0]), default=(None, default))
                )
                continue
            if not stack or stack[-1].key != key:
                stack.append(_HostRules(key, host))
            stack[-1].add(path, verdict)

        pages = batch.filter(batch["is_page"]).select(["page", "host", "path"])
        rule_names, verdicts = (
            pa.array([decision[i] for decision in decisions], pa.string())
            for i in (0, 1)
        )
        yield pages.append_column("rule", rule_names).append_column("verdict", verdicts)


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _host_sort_key(band: Column) -> Column:
    return format_string(
        "%d %s.", band, array_join(reverse(split("host", r"\.", -1)), ".")
    )
