"""Semantic layer for querying declared metrics, so that all reports share the same metric definitions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    date_add,
    explode,
    expr,
    lit,
    sequence,
    transform,
    trunc,
)

from martkit.functions.logic import all_of
from martkit.functions.numbers import total
from martkit.functions.times import start_of_utc_day, utc_date
from martkit.operators.frames import alias_columns, stack_rows, union_all
from martkit.operators.star import StarSchema
from martkit.settings import Calendar

# Alias for each model's default time dimension, used to align metrics from different models.
METRIC_TIME = "metric_time"
GRAINS = ("day", "week", "month", "quarter", "year")

COMPARISONS: dict[str, Callable[..., Column]] = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "between": lambda column, low, high: column.between(low, high),
    "in": lambda column, *values: column.isin(*values),
    "not_in": lambda column, *values: ~column.isin(*values),
    "is_null": lambda column: column.isNull(),
    "is_not_null": lambda column: column.isNotNull(),
}


class UndeclaredNameError(ValueError):
    """Raised when a request references an undeclared metric, dimension, grain or comparison."""


@dataclass(frozen=True)
class SemanticModel:
    """The dimensions, entities and measures that can be queried on a mart.

    Attributes:
        time_dimensions: Maps each time dimension to its date or timestamp column. The first is the default.
        dimensions: Categorical columns.
        entities: ID columns. Like dimensions, they can be used for grouping and filtering.
        counts: SQL aggregates that are 0 when there are no rows.
        sums: SQL aggregates that are null when there are no values.
        pruned_by: Maps a time column to its stored timestamp and month columns. Date filters also add
            range predicates on these, enabling row group skipping and partition pruning.
    """

    mart: str
    time_dimensions: Mapping[str, str]
    dimensions: tuple[str, ...] = ()
    entities: tuple[str, ...] = ()
    counts: Mapping[str, str] = field(default_factory=dict)
    sums: Mapping[str, str] = field(default_factory=dict)
    pruned_by: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def measures(self) -> dict[str, str]:
        return {**self.counts, **self.sums}

    @property
    def times(self) -> dict[str, str]:
        return {
            METRIC_TIME: next(iter(self.time_dimensions.values())),
            **self.time_dimensions,
        }


@dataclass(frozen=True)
class Metric:
    """A SQL `expression` over `measures`, evaluated after they have been aggregated."""

    expression: str
    measures: tuple[str, ...]

    @classmethod
    def of(cls, measure: str) -> Metric:
        return cls(measure, (measure,))


@dataclass(frozen=True)
class Filter:
    """A condition such as `Filter("currency_code", "in", ("EUR", "CHF"))`. Timestamps are compared by UTC date."""

    dimension: str
    comparison: str
    values: tuple = ()

    def condition(self, column: Column | None = None) -> Column:
        return COMPARISONS[self.comparison](
            F.col(self.dimension) if column is None else column, *self.values
        )

    def bounds(self, column: str, dtype: str) -> Column:
        """Return the range predicate this date filter implies for a timestamp column or date-typed month column."""
        dates = array(*[lit(value).cast("date") for value in self.values]).cast(
            "array<date>"
        )
        start = array_min(dates)
        end_exclusive = date_add(array_max(dates), 1)
        if dtype == "timestamp":
            start = start_of_utc_day(start)
            end_exclusive = start_of_utc_day(end_exclusive)
        else:
            start = trunc(start, "month")
        is_bounded = self.comparison in ("=", "in", "between")
        lower = (
            [F.col(column) >= start]
            if is_bounded or self.comparison in (">", ">=")
            else []
        )
        upper = (
            [F.col(column) < end_exclusive]
            if is_bounded or self.comparison in ("<", "<=")
            else []
        )
        return all_of(lower + upper)


@dataclass(frozen=True)
class MetricRequest:
    """A query for metrics or measures, grouped by dimensions common to all of their models.

    Attributes:
        grain: The granularity that time dimensions in `group_by` are truncated to. Weeks start on Monday.
        on_time_spine: Return a row for every time spine period that passes the filters, and exclude
            facts outside the spine.
    """

    metrics: tuple[str, ...] = ()
    group_by: tuple[str, ...] = ()
    grain: str = "day"
    filters: tuple[Filter, ...] = ()
    on_time_spine: bool = False


class SemanticLayer:
    """Runs queries against `models` and `metrics`, using `star` to look up each mart by name."""

    def __init__(
        self,
        models: Sequence[SemanticModel],
        metrics: Mapping[str, Metric],
        star: Callable[[str], StarSchema],
        time_spine: Calendar,
    ) -> None:
        self._models = models
        self._metrics = {
            name: Metric.of(name) for model in models for name in model.measures
        } | dict(metrics)
        self._star = star
        self._time_spine = time_spine

    def answer(self, request: MetricRequest) -> DataFrame:
        """Run the request and return its dimension columns followed by its metric columns.

        Each model is aggregated separately before the totals are merged, which avoids join fan-out between facts.
        """
        measures = self._measures(request.metrics)
        return self._evaluate(
            self._totals(measures, request), request.group_by, request.metrics
        )

    def break_down(
        self, metrics: Sequence[str], dimensions: Sequence[str]
    ) -> DataFrame:
        """Compute the metrics for each (`dimension`, `value`) pair in a single pass over the facts."""
        measures = self._measures(metrics)
        totals = self._totals(
            measures, MetricRequest(tuple(metrics), tuple(dimensions))
        )
        pairs = [
            {"dimension": lit(name), "value": F.col(name).cast("string")}
            for name in dimensions
        ]
        return self._evaluate(
            totals.select(stack_rows(*pairs), *measures),
            ["dimension", "value"],
            metrics,
        )

    def _measures(self, metrics: Sequence[str]) -> list[str]:
        if not metrics:
            raise ValueError("a request needs at least one metric")
        _require_declared("metric", metrics, list(self._metrics))
        return list(
            dict.fromkeys(
                measure for name in metrics for measure in self._metrics[name].measures
            )
        )

    def _totals(self, measures: list[str], request: MetricRequest) -> DataFrame:
        _require_declared("grain", [request.grain], GRAINS)
        _require_declared(
            "comparison", [flt.comparison for flt in request.filters], list(COMPARISONS)
        )
        models = [
            model for model in self._models if model.measures.keys() & set(measures)
        ]
        filters = list(request.filters)
        if not request.on_time_spine:
            return union_all(
                self._model_totals(model, measures, request, filters)
                for model in models
            )

        time_dims = [name for name in request.group_by if name in models[0].times]
        if len(time_dims) != 1:
            raise ValueError(
                "the time spine needs exactly one time dimension in group_by"
            )
        filters.append(
            Filter(
                time_dims[0], "between", (self._time_spine.first, self._time_spine.last)
            )
        )
        totals = union_all(
            self._model_totals(model, measures, request, filters) for model in models
        )
        aliases = [
            {
                name
                for name, col in model.times.items()
                if col == model.times[time_dims[0]]
            }
            for model in models
        ]
        date_filters = [
            flt for flt in filters if flt.dimension in set.intersection(*aliases)
        ]
        return union_all(
            [totals, self._every_period(totals, time_dims[0], request, date_filters)]
        )

    def _model_totals(
        self,
        model: SemanticModel,
        measures: list[str],
        request: MetricRequest,
        filters: list[Filter],
    ) -> DataFrame:
        requested = [*request.group_by, *[flt.dimension for flt in filters]]
        _require_declared(
            f"dimension of {model.mart}",
            requested,
            [*model.times, *model.dimensions, *model.entities],
        )
        star = self._star(model.mart)
        dtypes = dict(star.facts.dtypes)
        dates = {
            name: utc_date(column) if dtypes[column] == "timestamp" else F.col(column)
            for name, column in model.times.items()
            if name in requested
        }
        fact_filters = [
            flt for flt in filters if flt.dimension in dates or flt.dimension in dtypes
        ]
        attribute_filters = [flt for flt in filters if flt not in fact_filters]
        bounds = [
            flt.bounds(column, dtypes[column])
            for flt in fact_filters
            for column in model.pruned_by.get(model.times.get(flt.dimension), ())
            if column in dtypes
        ]
        star = (
            star.where(all_of(bounds))
            .with_columns(**dates)
            .where(all_of(flt.condition() for flt in fact_filters))
        )
        star = star.with_columns(
            **{name: _truncate_to_grain(F.col(name), request.grain) for name in dates}
        )

        aggs = {
            name: expr(model.measures[name])
            for name in measures
            if name in model.measures
        }
        keys = dict.fromkeys(
            [*request.group_by, *[flt.dimension for flt in attribute_filters]]
        )
        totals = star.aggregate(list(keys), aggs).where(
            all_of(flt.condition() for flt in attribute_filters)
        )
        return totals.select(*request.group_by, *aggs)

    def _every_period(
        self,
        totals: DataFrame,
        time_dim: str,
        request: MetricRequest,
        date_filters: list[Filter],
    ) -> DataFrame:
        """Generate gap-filling rows, without measures, for each time spine period and each series in `totals`.

        A period is included if at least one of its days in the spine passes `date_filters`.
        """
        spine = sequence(lit(self._time_spine.first), lit(self._time_spine.last))
        days = F.filter(
            spine, lambda day: all_of(flt.condition(day) for flt in date_filters)
        )
        periods = explode(
            array_distinct(
                transform(days, lambda day: _truncate_to_grain(day, request.grain))
            )
        )
        series_keys = [name for name in request.group_by if name != time_dim]
        series = (
            totals.select(*series_keys).distinct()
            if series_keys
            else totals.sparkSession.range(0, 1, 1, 1)
        )
        return series.select(*series_keys, periods.alias(time_dim))

    def _evaluate(
        self, totals: DataFrame, keys: Sequence[str], metrics: Sequence[str]
    ) -> DataFrame:
        count_measures = {name for model in self._models for name in model.counts}
        aggs = {
            name: total(name) if name in count_measures else F.sum(name)
            for name in self._measures(metrics)
        }
        metric_exprs = {name: expr(self._metrics[name].expression) for name in metrics}
        return (
            totals.groupBy(*keys)
            .agg(*alias_columns(aggs))
            .select(*keys, *alias_columns(metric_exprs))
        )


def _truncate_to_grain(day: Column, grain: str) -> Column:
    return day if grain == "day" else trunc(day, grain)


def _require_declared(
    kind: str, requested: Sequence[str], declared: Sequence[str]
) -> None:
    for name in requested:
        if name not in declared:
            raise UndeclaredNameError(
                f"{name!r} is not a declared {kind}; choose from {', '.join(declared)}"
            )
