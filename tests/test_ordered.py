from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when

from martkit.operators import ordered, skew
from martkit.operators.ordered import SkewAwareWindow, scan
from martkit.session import ROWS_PER_SLICE
from tests.support import to_multiset, make_df


def nulls_first(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def test_window_functions_match_reference_implementation(spark, either_way):
    rng = random.Random(3)
    rows = [
        (
            rng.choice([1, 1, None, rng.randrange(30)]),
            rng.choice([None, *range(15)]),
            rng.choice([None, None, -3, 4]),
        )
        for _ in range(400)
    ] + [(1, 5, 4)] * 100

    expected = []
    for key in {row[0] for row in rows}:
        partition_rows = sorted((row for row in rows if row[0] == key), key=nulls_first)
        values = [None, *(row[2] for row in partition_rows), None]
        for row_number, row in enumerate(partition_rows, start=1):
            preceding, running = (
                [value for value in values[:end] if value is not None]
                for end in (row_number, row_number + 1)
            )
            aggregates = (
                sum(running) if running else None,
                max(running, default=None),
                max(preceding, default=None),
            )
            expected.append(
                (
                    *row,
                    row_number,
                    *aggregates,
                    values[row_number - 1],
                    values[row_number + 1],
                )
            )

    result_df = scan(
        make_df(spark, "key int, time int, value int", rows),
        ["key"],
        ["time", "value"],
        number=ordered.row_number(),
        total=ordered.running_sum("value"),
        highest=ordered.running_max("value"),
        highest_before=ordered.preceding_max("value"),
        previous=ordered.lag("value"),
        following=ordered.lead("value"),
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_subgroups_are_scanned_independently_across_slices(spark, either_way):
    df = make_df(
        spark,
        "key int, part int, time int",
        [(1, time % 20, time) for time in range(200)],
    )
    result_df = SkewAwareWindow(df, ["key"], ["time"]).scan(
        df, within=["part"], until=ordered.lead("time")
    )
    assert to_multiset(result_df, "time", "until") == to_multiset(
        [(time, time + 20 if time < 180 else None) for time in range(200)]
    )


@pytest.mark.parametrize(
    "hot_time", ["id", "0"], ids=["spread over time", "all copies"]
)
def test_hot_key_is_split_into_balanced_slices(spark, configure, hot_time):
    configure({ROWS_PER_SLICE: 1000, "spark.sql.shuffle.partitions": 16})
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id div 10) AS key",
        f"if(id % 3 = 0, {hot_time}, id) AS time",
    )
    slice_sizes_df = (
        SkewAwareWindow(df, ["key"], ["time"])
        .sliced(df)
        .groupBy("key", "_slice")
        .count()
    )
    max_slice_size, sliced_keys = slice_sizes_df.agg(
        F.max("count"), collect_set(when(col("_slice").isNotNull(), col("key")))
    ).first()
    assert max_slice_size < 2500
    assert sliced_keys == [-1]


def test_slice_size_grows_to_limit_slice_count(spark, configure, monkeypatch):
    configure({ROWS_PER_SLICE: 10})
    monkeypatch.setattr(skew, "MAX_SLICES", 20)
    df = spark.range(50_000).selectExpr("1 AS key", "id")
    assert (
        10
        < SkewAwareWindow(df, ["key"], ["id"])
        .sliced(df)
        .select("_slice")
        .distinct()
        .count()
        < 30
    )


def test_only_hot_key_rows_are_sliced(spark, configure):
    configure({ROWS_PER_SLICE: 1000})
    df = spark.range(60_000).selectExpr("if(id % 10 = 0, -1, id div 10) AS key", "id")
    assert SkewAwareWindow(df, ["key"], ["id"]).sliced(df).count() == 6000
