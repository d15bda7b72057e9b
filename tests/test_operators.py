"""Test the general-purpose operators against brute-force reference implementations."""

from __future__ import annotations

import math
import random
import statistics
from datetime import date, timedelta
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, spark_partition_id

from martkit.functions.times import END_OF_TIME
from martkit.operators import frames, joins, percentiles, spans, versions
from martkit.operators.components import find_component_roots
from martkit.session import ROWS_PER_SLICE, checkpoint, fits_broadcast
from tests.support import at, to_multiset, make_df

WINDOW_SCHEMA = "key int, version_number int, valid_from timestamp, valid_to timestamp"


def hour_to_timestamp(hour: int | None):
    return None if hour is None else at("2024-01-01") + timedelta(hours=hour)


def day(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


def generate_random_windows(seed: int) -> list[tuple]:
    """Generate short, long, empty, reversed and unbounded validity windows, numbered by start time."""
    rng, rows = random.Random(seed), []
    for key, count in {1: 150, 2: 12, 3: 1}.items():
        starts = [None] * (count // 40) + sorted(
            rng.randrange(200) for _ in range(count)
        )
        for version_number, start in enumerate(starts, start=1):
            end = (
                None
                if rng.random() < 0.02
                else (start or 0) + rng.choice([-2, 0, 1, 1, 2, 5, rng.randrange(150)])
            )
            rows.append(
                (key, version_number, hour_to_timestamp(start), hour_to_timestamp(end))
            )
    return rows


@pytest.mark.parametrize("strictly_before", [False, True])
def test_as_of_join(spark, either_way, strictly_before):
    rng = random.Random(5)
    rows, states = (
        [
            (rng.choice([1, 1, 2, None]), rng.choice([None, *range(25)]), i)
            for i in range(count)
        ]
        for count in (200, 60)
    )

    def get_latest_state(key, time):
        candidates = [
            state[1:]
            for state in states
            if state[0] == key and None not in (key, time, state[1])
        ]
        return max(
            (state for state in candidates if state[0] <= time - strictly_before),
            default=(None, None),
        )

    left_df = make_df(spark, "key int, time int, id int", rows)
    right_df = make_df(spark, "key int, since int, state int", states)
    result_df = joins.as_of_join(
        left_df, right_df, "key", "time", "since", strictly_before
    )
    assert to_multiset(result_df) == to_multiset(
        [(*row, *get_latest_state(*row[:2])) for row in rows]
    )


def test_parent_filters_ignore_null_keys_and_duplicate_parents(spark):
    children_df = make_df(spark, "id int", [(1,), (1,), (2,), (None,)])
    parents_df = make_df(spark, "parent int", [(1,), (1,), (None,)])
    assert to_multiset(
        joins.filter_matched_rows(children_df, "id", parents_df, "parent")
    ) == to_multiset([(1,), (1,)])
    assert to_multiset(
        joins.filter_orphan_rows(children_df, "id", parents_df, "parent")
    ) == to_multiset([(2,)])


def test_lookup_on_aggregated_table_uses_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    fact_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(1000).groupBy((col("id") % 500).alias("key")).count()
    joined_df = joins.lookup(fact_df, lookup_df, "key").agg(
        F.sum("id"), F.count("count")
    )
    assert joined_df.collect() == [(sum(range(90_000)), 30_333)]
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(("hot_key", "matches"), [("0", 30_333), ("NULL", 333)])
def test_salted_lookup_distributes_hot_key_without_aqe(
    spark, configure, hot_key, matches
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
            ROWS_PER_SLICE: 1000,
        }
    )
    fact_df = spark.range(0, 90_000, 1, 40).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    joined_df = joins.salted_lookup(
        fact_df, spark.range(500).selectExpr("id AS key", "id AS value"), "key"
    )
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(F.count("*"), count_if(expr("key = value")))
        .collect()
    )
    _, row_counts, match_counts = zip(*partition_stats)
    assert (sum(row_counts), sum(match_counts)) == (90_000, matches)
    assert max(row_counts) < 20_000


def test_checkpoint_exposes_actual_size_to_planner(spark):
    ids_df = spark.range(100_000)
    small_df = ids_df.join(ids_df, "id").where("id < 10")
    assert not fits_broadcast(small_df)
    assert fits_broadcast(checkpoint(small_df))


def test_close_validity_windows_leaves_no_gaps(spark, either_way):
    starts = [None, None, *sorted(hour_to_timestamp(i // 3) for i in range(60))]
    changes_df = make_df(
        spark,
        "key int, valid_from timestamp",
        [(1, start) for start in reversed(starts)],
    )
    expected = [
        (1, start, version, end)
        for version, (start, end) in enumerate(
            zip(starts, [*starts[1:], END_OF_TIME]), 1
        )
    ]
    assert to_multiset(
        versions.close_validity_windows(changes_df, "key", [])
    ) == to_multiset(expected)


def test_overlapping_pairs(spark, either_way):
    rows = generate_random_windows(seed=1)
    bounded = [row for row in rows if None not in row]
    expected = [
        (a[0], *a[2:], *b[2:])
        for a, b in permutations(bounded, 2)
        if a[0] == b[0] and a[2] < b[3] and b[2] < a[3]
    ]
    assert to_multiset(
        versions.find_overlapping_pairs(make_df(spark, WINDOW_SCHEMA, rows), "key")
    ) == to_multiset(expected)


def test_flag_overlaps(spark, either_way):
    rows = generate_random_windows(seed=2)
    valid_windows = [row for row in rows if None not in row and row[2] < row[3]]
    overlapping = {
        a
        for a, b in permutations(valid_windows, 2)
        if a[0] == b[0] and max(a[2], b[2]) < min(a[3], b[3])
    }
    result_df = versions.flag_overlaps(
        make_df(spark, WINDOW_SCHEMA, rows), "key", "overlaps"
    )
    assert to_multiset(result_df) == to_multiset(
        [(*row, row in overlapping) for row in rows]
    )


@pytest.mark.parametrize("seed", [3, 4])
def test_join_valid_version(spark, either_way, seed):
    rows = generate_random_windows(seed)
    events = [
        (key, hour_to_timestamp(hour))
        for key in (1, 2, 3, 4, None)
        for hour in (None, *range(-2, 360))
    ]

    def get_expected_match(key, time):
        valid_versions = [
            row[1]
            for row in rows
            if time
            and row[0] == key
            and (row[2] or time) <= time < (row[3] or END_OF_TIME)
        ]
        return len(valid_versions), max(valid_versions, default=None)

    events_df = make_df(spark, "key int, time timestamp", events)
    result_df = versions.join_valid_version(
        events_df, make_df(spark, WINDOW_SCHEMA, rows), "key", "time", [], "valid"
    )
    assert to_multiset(result_df) == to_multiset(
        [(*event, *get_expected_match(*event)) for event in events]
    )


def test_exact_percentiles(spark, either_way):
    rng = random.Random(7)
    groups = {
        "large": [rng.choice([None, 0, rng.randint(-50, 200)]) for _ in range(500)],
        None: [1, 2, 4, 9],
        "none": [None],
    }
    groups["ten"] = list(range(10))

    def get_expected_summary(values):
        non_null = sorted(value for value in values if value is not None)
        if not non_null:
            return len(values), None, None, None
        ranks = [math.ceil(len(non_null) * percent / 100) for percent in (50, 90)]
        return (
            len(values),
            *(non_null[rank - 1] for rank in ranks),
            statistics.median(non_null),
        )

    df = make_df(
        spark,
        "name string, value int",
        [(name, value) for name, values in groups.items() for value in values],
    )
    percentile_specs = {
        "p50": percentiles.percentile(50),
        "p90": percentiles.percentile(90),
        "median": percentiles.median(),
    }
    result_df = percentiles.summarise(
        df, ["name"], "value", {"rows": F.count("*")}, percentile_specs
    )
    assert to_multiset(result_df) == to_multiset(
        [(name, *get_expected_summary(values)) for name, values in groups.items()]
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(9).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(300, 400)),
        (601, 602),
        (602, 603),
        (603, 601),
        (700, 700),
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 300) for node in (*range(301, 400), 500)
    ]
    result_df = find_component_roots(
        make_df(spark, "a bigint, b bigint", edges * 2), "a", "b"
    )
    assert to_multiset(result_df) == to_multiset([*expected, (602, 601), (603, 601)])


def test_ranges_longer_than_block_size_are_fully_expanded(spark):
    ranges = [(1, 3 * frames.RANGE_BLOCK_SIZE + 1), (5, 5), (5, 4), (5, None)]
    result_df = frames.expand_range(
        make_df(spark, "a bigint, b bigint", ranges), col("a"), col("b"), "n"
    )
    assert to_multiset(result_df) == to_multiset(
        [(a, b, n) for a, b in ranges if b for n in range(a, b + 1)]
    )


def test_explode_to_days_drops_reversed_spans(spark):
    df = make_df(
        spark, "first_day date, last_day date", [(day(3), day(4)), (day(9), day(7))]
    )
    assert to_multiset(spans.explode_to_days(df, "day")) == to_multiset(
        [(day(3),), (day(4),)]
    )


def test_split_spans_uses_only_interior_boundaries(spark):
    df = make_df(spark, "first_day date, last_day date", [(day(5), day(10))])
    boundaries = [
        lit(boundary).cast("date")
        for boundary in (day(10), day(1), day(5), day(7), day(7), day(11), None)
    ]
    assert to_multiset(spans.split_spans(df, boundaries)) == to_multiset(
        [(day(5), day(6)), (day(7), day(9)), (day(10), day(10))]
    )


def test_flatten_overlapping_spans_preserves_gaps(spark):
    rows = [
        (1, day(1), day(5), "a"),
        (1, day(3), day(4), "b"),
        (1, day(8), day(8), "a"),
        (1, day(9), day(2), "b"),
    ]
    flags = {"has_a": col("kind") == "a", "has_b": col("kind") == "b"}
    result_df = spans.flatten_overlapping_spans(
        make_df(spark, "key int, first_day date, last_day date, kind string", rows),
        "key",
        flags,
    )
    expected = [
        (1, 2, True, False),
        (3, 4, True, True),
        (5, 5, True, False),
        (6, 7, False, False),
        (8, 8, True, False),
    ]
    assert to_multiset(result_df) == to_multiset(
        [(1, day(first), day(last), *flags) for first, last, *flags in expected]
    )
