"""Test source validation, table publishing and CSV import and export."""

from __future__ import annotations

import csv
from contextlib import suppress
from datetime import date
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from martkit.extracts.jobs import load_seeds
from martkit.functions.times import END_OF_TIME
from martkit.session import (
    CHECKPOINT_DIR,
    ROWS_PER_SLICE,
    checkpoint,
    resolve_output_folder,
    scratch_scope,
    get_shared_folder,
)
from martkit.sources.catalog import SchemaMismatchError, Sources
from martkit.sources.csv import CsvExport
from martkit.sources.files import Folder
from martkit.sources.swaps import SUPERSEDED
from martkit.sources.tables import FILE_COLUMN, LoadOutOfOrder, Partitioning, Table
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import (
    Stopped,
    make_arrow_table,
    at,
    to_multiset,
    list_data_files,
    make_df,
    read_rows_directly,
    fail_before_publish,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
REVIEW_HEADER = "review_id,activity_id,status,created_at,review_date"


@pytest.fixture
def days(spark):
    return lambda *rows: make_df(spark, "day date, value int", list(rows))


@pytest.fixture
def monthly(spark, target) -> Table:
    return Table(spark, target, Partitioning.by_month("day"))


def test_verify_rejects_schema_mismatch_and_missing_source(spark, tmp_path):
    pq.write_table(
        make_arrow_table({"tour_id": "string", "user_id": "bigint"}, []),
        tmp_path / "tour_history.parquet",
    )
    with pytest.raises(
        SchemaMismatchError,
        match="tour_id should be bigint but is string.*is_online .* missing",
    ):
        Sources(spark, str(tmp_path)).verify(["tour_history"])
    with pytest.raises(FileNotFoundError, match="reviews"):
        Sources(spark, str(tmp_path)).verify(["reviews"])


def test_output_defaults_to_unique_path_under_shared_folder(spark):
    assert resolve_output_folder(spark, None).startswith(spark.conf.get(CHECKPOINT_DIR))
    assert resolve_output_folder(spark, None) != resolve_output_folder(spark, None)


def test_cluster_never_falls_back_to_local_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_interrupted_write_leaves_table_unchanged(monthly, days, monkeypatch):
    monthly.overwrite(days((JANUARY, 1)))
    fail_before_publish(monkeypatch, monthly.path)
    with pytest.raises(Stopped):
        monthly.overwrite(days((JANUARY, 2), (FEBRUARY, 3)))
    assert to_multiset(monthly.read()) == to_multiset([(JANUARY, 1)])
    assert read_rows_directly(monthly.path, "day, value") == to_multiset([(JANUARY, 1)])


def test_overwrite_exposes_only_current_rows_and_archives_superseded_rows(
    spark, monthly, days, tmp_path
):
    monthly.overwrite(days((JANUARY, 1)))
    monthly.overwrite(days((FEBRUARY, 2)))
    assert to_multiset(spark.read.parquet(monthly.path)) == to_multiset(
        [(FEBRUARY, 2, FEBRUARY)]
    )
    assert read_rows_directly(tmp_path / SUPERSEDED, "day, value") == to_multiset(
        [(JANUARY, 1)]
    )


def test_rewrite_preserves_unaffected_files(monthly, days):
    monthly.overwrite(days((JANUARY, 1), (FEBRUARY, 2), (FEBRUARY, 5), (None, 3)))
    january_files = list_data_files(f"{monthly.path}/day_month={JANUARY}")
    affected_files = [
        name
        for (name,) in to_multiset(monthly.located().where("value > 1"), FILE_COLUMN)
    ]
    monthly.rewrite(
        affected_files, monthly.read(affected_files).where("value = 5"), days((None, 4))
    )
    assert to_multiset(monthly.read()) == to_multiset(
        [(JANUARY, 1), (FEBRUARY, 5), (None, 4)]
    )
    assert set() < january_files < list_data_files(monthly.path)


@pytest.mark.parametrize("change", ["overwrite", "rewrite"])
def test_interrupted_swap_never_mixes_versions_and_completes_on_retry(
    spark, tmp_path, days, monkeypatch, change
):
    old_rows = [(JANUARY, 1), (FEBRUARY, 2)]
    new_rows = [(JANUARY, 3), (FEBRUARY, 4)]
    original_move = Folder.move

    def apply_change(table: Table) -> None:
        if table.has_load(1):
            return
        if change == "overwrite":
            table.overwrite(days(*new_rows), 1)
        else:
            table.rewrite(
                [name for (name,) in to_multiset(table.located(), FILE_COLUMN)],
                None,
                days(*new_rows),
                1,
            )

    for allowed_renames in count():
        table, rename_counter = (
            Table(
                spark,
                f"{tmp_path}/{allowed_renames}/table",
                Partitioning.by_month("day"),
            ),
            count(),
        )
        table.overwrite(days(*old_rows))

        def move_or_fail(*args) -> None:
            if next(rename_counter) == allowed_renames:
                raise Stopped
            original_move(*args)

        with monkeypatch.context() as patch, suppress(Stopped):
            patch.setattr(Folder, "move", move_or_fail)
            apply_change(table)
            break
        assert not table.exists() or read_rows_directly(table.path, "day, value") in (
            to_multiset(old_rows),
            to_multiset(new_rows),
        )
        apply_change(table)
        assert read_rows_directly(table.path, "day, value") == to_multiset(new_rows)
    assert allowed_renames > 3


def test_append_is_idempotent_and_rejects_out_of_order_loads(monthly, days):
    for load_id in (0, 0, 2, 0, 2):
        monthly.append(days((JANUARY, load_id)), load_id)
    with pytest.raises(LoadOutOfOrder, match="can't take load 1"):
        monthly.append(days((JANUARY, 1)), 1)
    assert to_multiset(monthly.read()) == to_multiset([(JANUARY, 0), (JANUARY, 2)])


def test_empty_table_preserves_and_enforces_schema(spark, monthly, days):
    stored_df = monthly.overwrite(days())
    assert (stored_df.dtypes, stored_df.count()) == (
        [("day", "date"), ("value", "int")],
        0,
    )
    assert spark.read.parquet(monthly.path).columns[:2] == ["day", "value"]
    with pytest.raises(ValueError, match="holds"):
        monthly.append(days((JANUARY, 1)).withColumnRenamed("value", "amount"))


def test_scratch_scope_deletes_its_own_checkpoints_unless_retained(spark):
    outer_df = checkpoint(spark.range(1))
    with scratch_scope() as scratch:
        temp_df = checkpoint(outer_df.union(outer_df))
        retained_df = scratch.keep(checkpoint(temp_df))
    assert (outer_df.count(), retained_df.count()) == (1, 2)
    assert not any(Path(urlparse(file).path).exists() for file in temp_df.inputFiles())


def test_csv_round_trips_edge_case_strings_and_timestamps(spark, target):
    # These edge-case strings are synthetic test data.
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        '"',
        '""',
        '\\"',
        ",",
        "\r",
        "\n",
        "a\rb",
        "end\r",
        "\t",
        "null",
        "\\N",
        "\ufeffmark",
        "\x00nul\x00",
        "x" * 50_000,
    ]
    timestamps = [at("2024-11-03T04:00:00.000001"), END_OF_TIME, at("1500-01-01"), None]
    rows = [
        (text, timestamps[i % len(timestamps)], text) for i, text in enumerate(texts)
    ]
    stored_df = CsvExport(spark, target).overwrite(
        make_df(spark, "first string, time timestamp, last string", rows).coalesce(1)
    )
    assert to_multiset(stored_df) == to_multiset(
        [(text or None, time, text or None) for text, time, _ in rows]
    )


def test_sorted_export_is_globally_ordered_and_splits_duplicates_across_files(
    spark, target, configure
):
    configure({ROWS_PER_SLICE: 400})
    df = spark.range(0, 3000, 1, 8).selectExpr(
        "if(id % 2 = 0, 7, id * 37 % 1000) AS id", "if(id % 2 = 0, '', 'a,b') AS note"
    )
    export = CsvExport(spark, target)
    export.overwrite_sorted(df.limit(5), ["id", "note"])
    export.overwrite_sorted(df, ["id", "note"])

    files = [
        path.read_text().splitlines() for path in sorted(Path(target).glob("**/*.csv"))
    ]
    lines = [line for file in files for line in file[1:]]
    records = [(int(record_id), note or None) for record_id, note in csv.reader(lines)]
    assert {file[0] for file in files} == {"id,note"}
    assert {"7,", '7,"a,b"'} <= set(lines)
    assert len(records) == 3000
    assert records == sorted(records, key=lambda record: (record[0], record[1] or ""))
    assert max(map(len, files)) < 1000
    assert to_multiset(export.read_numbered("number")) == to_multiset(
        [(row_number, *record) for row_number, record in enumerate(records, 1)]
    )


def test_loaded_seeds_are_readable_as_sources(spark, tmp_path, target):
    (tmp_path / "reviews.csv").write_bytes(
        f"{REVIEW_HEADER}\r\n1,,NA,2024-02-01T00:30:00.000+01:00,2024-02-01\r\n".encode()
    )
    load_seeds(spark, str(tmp_path), target)
    assert to_multiset(Sources(spark, target)["reviews"]) == to_multiset(
        [(1, None, "NA", at("2024-01-31T23:30"), FEBRUARY)]
    )


# These CSV inputs are intentionally malformed.
@pytest.mark.parametrize(
    "delivery",
    [
        "activity_id,review_id,status,created_at,review_date\n1,2,active,,\n",
        "review_id,activity_id,status\n1,2,active\n",
        f"{REVIEW_HEADER}\none,2,active,,\n",
        f"{REVIEW_HEADER}\n1,2,active,yesterday,\n",
        f"{REVIEW_HEADER}\n1,2,active,2024,\n",
        f"{REVIEW_HEADER}\n1,2,active,,2024-02-30\n",
        f"{REVIEW_HEADER}\n1,2,active,,,surplus\n",
    ],
    ids=[
        "swapped header",
        "short header",
        "number",
        "time",
        "bare year",
        "date",
        "long row",
    ],
)
def test_malformed_csv_fails_and_leaves_existing_table_unchanged(
    spark, tmp_path, target, delivery
):
    existing_table = Table(spark, f"{target}/reviews")
    existing_table.overwrite(spark.range(3))
    (tmp_path / "reviews.csv").write_text(delivery)
    with pytest.raises(Exception, match="reviews.csv"):
        load_seeds(spark, str(tmp_path), target)
    assert existing_table.read().count() == 3
