"""Test helpers for writing small source datasets and comparing results."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from martkit.sources import swaps
from martkit.sources.files import Folder
from martkit.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(5,4)": pa.decimal128(5, 4),
}


class Stopped(RuntimeError):
    """Raised to simulate a job being killed."""


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: dict[str, str], rows: list) -> pa.Table:
    """Build an Arrow table from tuples containing every column, or from dicts where missing columns become null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema({name: ARROW_TYPES[dtype] for name, dtype in schema.items()})
    )


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(dict(field.split() for field in schema.split(", ")), rows)
    )


def write_sources(source_dir: Path, **tables: list) -> str:
    """Write only the given tables to a source directory, so a job that reads any other table fails."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def append_source_files(source_dir: Path, **tables: list) -> str:
    """Append one Parquet file to the directory of each given source table."""
    for name, rows in tables.items():
        table_dir = source_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(source_dir)


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def to_multiset(rows: DataFrame | list, *columns: str) -> Counter:
    """Return rows as a multiset for order-insensitive comparison, optionally selecting DataFrame columns."""
    if isinstance(rows, list):
        return Counter(rows)
    return Counter(to_tuples((rows.select(*columns) if columns else rows).toArrow()))


def run_sql(statement: str, source_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(source_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(statement))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a small tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    exact_columns = [name for name in actual.column_names if name not in double_columns]
    sort_keys = [(name, "ascending") for name in (*exact_columns, *double_columns)]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if not all(actual[name].equals(expected[name]) for name in exact_columns):
        actual_rows = Counter(to_tuples(actual.select(exact_columns)))
        expected_rows = Counter(to_tuples(expected.select(exact_columns)))
        pytest.fail(
            f"surplus rows {list(actual_rows - expected_rows)[:5]}, missing rows {list(expected_rows - actual_rows)[:5]}"
        )
    for name in double_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        actual_values, expected_values = (
            table[name].drop_null().to_pylist() for table in (actual, expected)
        )
        assert actual_values == pytest.approx(expected_values, rel=1e-9), name


def fail_before_publish(
    monkeypatch: pytest.MonkeyPatch, table: str, attempt: int = 1
) -> None:
    """Inject a single failure on the given attempt to publish `table`, after its files are written."""
    original_swap, attempts = swaps.swap, []

    def swap_or_fail(base_dir: Folder, changes: list[swaps.Swap]) -> None:
        if any(f"{base_dir.path}/{change.table}".endswith(table) for change in changes):
            attempts.append(table)
            if len(attempts) == attempt:
                raise Stopped(table)
        original_swap(base_dir, changes)

    monkeypatch.setattr(swaps, "swap", swap_or_fail)


def list_data_files(directory: str | Path) -> set[Path]:
    return set(Path(directory).glob("**/*.parquet"))


def read_rows_directly(table_dir: str | Path, columns: str = "*") -> Counter:
    """Read a table's Parquet files with DuckDB to get the rows an external reader would see."""
    return Counter(
        duckdb.sql(f"SELECT {columns} FROM '{table_dir}/**/*.parquet'").fetchall()
    )
