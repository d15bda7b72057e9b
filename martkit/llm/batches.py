"""Helpers for running vectorised code in Spark's Python workers on slices of texts balanced by byte size.

Worker memory scales with the slice size or the longest text, not with the partition size.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import martkit

Batches = Iterator[pa.RecordBatch]

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 2048


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of `texts` of at most `max_bytes`. A text over the limit gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        byte_limit_stop = int(
            np.searchsorted(
                end_offsets,
                max_bytes + (end_offsets[start - 1] if start else 0),
                "right",
            )
        )
        stop = min(max(byte_limit_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_cols: Column,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to slices of `text` and `extra_cols`, producing one value per row."""

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        slices = slice_by_bytes(columns[0], max_bytes)
        return pa.concat_arrays(
            [func(*[column[row_slice] for column in columns]) for row_slice in slices]
        )

    _add_library_to_worker_path(SparkSession.active())
    return arrow_udf(apply_to_slices, return_type)(text.cast("string"), *extra_cols)


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Apply `func` with `mapInArrow` after making this library importable on local workers."""
    _add_library_to_worker_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def _add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the library's location to the PYTHONPATH of local workers. On a cluster, ship it with `--py-files`."""
    environment = spark.sparkContext.environment
    root = str(Path(martkit.__file__).resolve().parents[1])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
