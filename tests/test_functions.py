from __future__ import annotations

import hashlib
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from martkit.functions import keys, places, times
from martkit.functions.logic import all_matching_labels, first_matching_label
from martkit.functions.numbers import share_in_cents
from tests.support import at, make_df, to_tuples


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates column expressions on the given rows, preserving row order."""
    return lambda schema, rows, *columns: to_tuples(
        make_df(spark, schema, rows).select(*columns).toArrow()
    )


def test_share_in_cents_is_exact_and_truncates_toward_zero(evaluate):
    price, rate = col("price"), col("rate")
    rows = [
        (101, Decimal("0.1550")),
        (-101, Decimal("0.1550")),
        (100, Decimal("0.2900")),
        (2**62 + 1, Decimal(1)),
        (5, None),
    ]
    actual = evaluate(
        "price bigint, rate decimal(5,4)",
        rows,
        share_in_cents(price, rate),
        share_in_cents(price, 1 - rate),
    )
    assert actual == [(15, 85), (-15, -85), (29, 71), (2**62 + 1, 0), (None, None)]


def test_date_and_month_use_utc_including_before_epoch(evaluate):
    rows = [
        (at("2024-03-01T00:00:00"),),
        (at("2024-02-29T23:59:59.999999"),),
        (at("1969-12-31T23:59:59.5"),),
        (None,),
    ]
    assert evaluate(
        "time timestamp", rows, times.utc_date("time"), times.utc_month("time")
    ) == [
        (date(2024, 3, 1), date(2024, 3, 1)),
        (date(2024, 2, 29), date(2024, 2, 1)),
        (date(1969, 12, 31), date(1969, 12, 1)),
        (None, None),
    ]


def test_seconds_between_truncates_fractional_seconds_before_subtracting(evaluate):
    start = at("2024-01-01T00:00:00.9")
    end = at("2024-01-01T00:00:01.1")
    rows = [(start, end), (end, start), (start, None)]
    assert evaluate(
        "a timestamp, b timestamp", rows, times.seconds_between("a", "b")
    ) == [(1,), (-1,), (None,)]


def test_shift_timestamp_ignores_dst_transition(evaluate):
    actual = evaluate(
        "time timestamp",
        [(at("2024-11-02T12:00"),)],
        times.shift_timestamp("time", timedelta(hours=24)),
    )
    assert actual == [(at("2024-11-03T12:00"),)]


def test_parse_iso_timestamp_requires_exact_format(evaluate):
    # The invalid timestamps are synthetic test data.
    valid = [
        "2024-05-04T09:27:43.120+02:00",
        "2024-05-04T07:27:43.120Z",
        "2024-05-04T02:27:43.120-05:00",
    ]
    invalid = [
        "2024-05-04T07:27:43Z",
        "2024-05-04 07:27:43.120Z",
        "2024-05-04T07:27:43.120",
        " 2024-05-04T07:27:43.120Z",
        "2023-02-29T07:27:43.120Z",
        "2024-05-04T07:27:60.000Z",
        "2024-05-04T07:27:43.120+25:00",
        "0000-01-01T00:00:00.000Z",
    ]
    actual = evaluate(
        "text string",
        [(text,) for text in valid + invalid],
        times.parse_iso_timestamp("text"),
    )
    assert actual == [(at("2024-05-04T07:27:43.120"),)] * len(valid) + [(None,)] * len(
        invalid
    )


def test_pseudonyms_are_deterministic_and_depend_on_salt(evaluate):
    id_hashes, null_hashes = evaluate(
        "id bigint",
        [(12345,), (None,)],
        keys.pseudonymise_id("id"),
        keys.pseudonymise_id("id", "pepper"),
    )
    assert id_hashes[0] == 2129714519 != id_hashes[1]
    assert null_hashes == (42, 42)


def test_hash_sample_excludes_null_ids(evaluate):
    assert evaluate("id bigint", [(None,), (5,)], keys.in_hash_sample("id", 1)) == [
        (False,),
        (True,),
    ]
    with pytest.raises(ValueError, match="divisor"):
        keys.in_hash_sample("id", 0)


def test_surrogate_key_distinguishes_null_positions(evaluate):
    non_null_key, null_a_key, null_b_key = evaluate(
        "a int, b int", [(7, 1), (None, 7), (7, None)], keys.surrogate_key("a", "b")
    )
    assert non_null_key == (hashlib.md5(b"7-1").hexdigest(),)
    assert null_a_key != null_b_key


def test_parses_place_labels(evaluate):
    expected = {
        "Paris, France": ("Paris", "France", "Europe"),
        "Springfield, Illinois, United States": (
            "Springfield",
            "Illinois, United States",
            "North America",
        ),
        "France": ("France", "Unknown", "Other"),
        "Oslo,  Norway": ("Oslo", " Norway", "Other"),
        "Bern, ": ("Bern", "", "Other"),
        None: (None, "Unknown", "Other"),
    }
    columns = [
        extract(col("label"))
        for extract in (places.city, places.country, places.continent)
    ]
    assert evaluate("label string", [(label,) for label in expected], *columns) == list(
        expected.values()
    )


def test_label_matching_treats_null_conditions_as_false(evaluate):
    conditions = {"big": col("n") > 10, "positive": col("n") > 0}
    actual = evaluate(
        "n int",
        [(20,), (5,), (None,)],
        first_matching_label(conditions, "other"),
        all_matching_labels(conditions),
    )
    assert actual == [
        ("big", "big,positive"),
        ("positive", "positive"),
        ("other", None),
    ]
