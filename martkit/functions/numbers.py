"""Column expressions for monetary amounts, totals and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide


def share_in_cents(cents: Column, rate: Column) -> Column:
    """Multiply `cents` by a decimal `rate` exactly, then truncate toward zero to whole cents."""
    return (cents * rate).cast("bigint")


def total(column: Column | str) -> Column:
    """Sum `column`, returning 0 if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is 0."""
    return try_divide(numerator, denominator)
