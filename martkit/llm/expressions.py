"""Array expressions that keep per-document work close to linear in document length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Used directly in a lambda, it is re-evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a cumulative sum, doubling the stride at each step."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_at(value: Column, index: Column) -> Column:
            return when(
                index >= stride, combine(get(acc, index - stride), value)
            ).otherwise(value)

        return transform(acc, combine_at)

    def run_scan(initial: Column) -> Column:
        powers = sequence(lit(0), log2(greatest(size(initial), lit(1))).cast("int"))
        return aggregate(
            transform(powers, lambda power: F.pow(lit(2), power).cast("int")),
            initial,
            scan_step,
        )

    return let(values, run_scan)
