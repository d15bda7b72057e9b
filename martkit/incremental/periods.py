"""Watermark-based incremental loading, with one load per time period.

Each load records a high watermark, along with the count and checksum of the source rows up to it. Later runs
load only rows after the watermark. If backdated inserts, updates or deletes have changed the rows up to the
watermark, the table is fully refreshed from the source in a single load.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from martkit.functions.logic import is_true
from martkit.functions.times import timestamp_literal
from martkit.session import scratch_scope
from martkit.sources.tables import Table

log = logging.getLogger(__name__)

PERIOD = "period"
ALREADY_LOADED = -1


def catch_up(
    table: Table,
    source_df: DataFrame,
    timestamp_column: str,
    cutoffs: Sequence[date],
    apply_load: Callable[[Table, DataFrame, int], None],
) -> None:
    """Split the source at `cutoffs` and call `apply_load(table, df, load)` for each period with new rows.

    Each batch includes a zero-based `PERIOD` column. Rows with a null timestamp belong to the first period.
    """
    metadata = table.resume().notes()
    watermark, loaded_totals = metadata.get("loaded_until"), metadata.get(
        "loaded_rows", [0, 0]
    )
    timestamp = col(timestamp_column)
    cutoff_flags = [
        is_true(timestamp >= timestamp_literal(cutoff)).cast("int")
        for cutoff in cutoffs
    ]
    with_period_df = source_df.withColumn(PERIOD, sum(cutoff_flags, lit(0)))

    load_period = when(
        _is_null_or_at_or_before(timestamp, watermark) & lit(loaded_totals[0] > 0),
        ALREADY_LOADED,
    ).otherwise(col(PERIOD))
    checksum = F.sum(xxhash64(*source_df.columns).cast("decimal(38, 0)"))
    stats_rows = (
        with_period_df.groupBy(load_period)
        .agg(F.max(unix_micros(timestamp)), F.count("*"), checksum)
        .collect()
    )
    period_stats = {
        period: (max_micros, [count, int(hash_sum)])
        for period, max_micros, count, hash_sum in sorted(stats_rows)
    }

    load = max(metadata.get("loads", []), default=-1)
    if period_stats.get(ALREADY_LOADED, (None, [0, 0]))[1] != loaded_totals:
        log.warning(
            "%s is restated, as the source no longer has the rows that were loaded",
            table.path,
        )
        max_micros = max(
            (
                max_micros
                for max_micros, _ in period_stats.values()
                if max_micros is not None
            ),
            default=None,
        )
        totals = [
            sum(period_totals[index] for _, period_totals in period_stats.values())
            for index in (0, 1)
        ]
        table, watermark, loaded_totals, period_stats = (
            table.afresh(),
            None,
            [0, 0],
            {0: (max_micros, totals)},
        )
    elif not period_stats and not table.exists():
        period_stats = {0: (None, [0, 0])}

    for max_micros, totals in (
        stats for period, stats in period_stats.items() if period != ALREADY_LOADED
    ):
        is_new = _is_null_or_at_or_before(timestamp, max_micros) & ~(
            _is_null_or_at_or_before(timestamp, watermark) & lit(loaded_totals[0] > 0)
        )
        load, watermark, loaded_totals = (
            load + 1,
            max_micros,
            [sum(pair) for pair in zip(loaded_totals, totals, strict=True)],
        )
        with scratch_scope():
            apply_load(
                table.with_notes(loaded_until=watermark, loaded_rows=loaded_totals),
                with_period_df.where(is_new),
                load,
            )


def _is_null_or_at_or_before(timestamp: Column, micros: int | None) -> Column:
    return (
        timestamp.isNull()
        if micros is None
        else timestamp.isNull() | (timestamp <= timestamp_micros(lit(micros)))
    )
