"""Build models from a source folder and write their tables and test results to a target folder."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import chain

from pyspark.sql import DataFrame, Row, SparkSession

from martkit.operators.star import StarSchema
from martkit.plans.expectations import checks_of
from martkit.plans.models import MODELS, TABLE, ancestors, get_model
from martkit.quality.checks import RESULT_SCHEMA, WARN, Check, Relationship, run_checks
from martkit.session import Result, checkpoint, in_parallel, resolve_output_folder
from martkit.settings import DEFAULTS, Settings
from martkit.sources.catalog import Sources
from martkit.sources.tables import StagedWrite, Partitioning, Table, publish

log = logging.getLogger(__name__)

TEST_RESULTS = "test_results"


class BuildValidationError(RuntimeError):
    """Raised when newly built marts fail a blocking test. The published tables are left unchanged."""


class Warehouse:
    """Provides access to models: `warehouse["fct_bookings"]` reads the table if materialized, or else computes it.

    Without a `target`, tables are written to a new folder under `spark.checkpoint.dir`. `deliveries` are raw
    tables that override those in `source`.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str | None = None,
        settings: Settings = DEFAULTS,
        deliveries: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.sources = Sources(spark, source, deliveries)
        self.target = resolve_output_folder(spark, target)
        self.settings = settings
        self._stored: dict[str, Table] = {}
        self._bases: dict[str, DataFrame] = {}
        self._uses_earlier_runs = self._accepts_any_settings = False

    def __getitem__(self, name: str) -> DataFrame:
        return self._stored[name].read() if self.is_stored(name) else self.compute(name)

    def compute(self, name: str) -> DataFrame:
        """Compute a model from its current inputs, even if it is already materialized."""
        return get_model(name).query(self)

    def star(self, name: str) -> StarSchema:
        """Return a model as a `StarSchema`, so queries can skip unneeded dimension joins or prune partitions."""
        if self.is_stored(name):
            return StarSchema(self._stored[name].read(with_partition=True))
        build_star = get_model(name).star
        return build_star(self) if build_star else StarSchema(self[name])

    def read(self, name: str, columns: Sequence[str]) -> DataFrame:
        return self.star(name).select(*columns)

    def basis(self, name: str) -> DataFrame:
        """Return a view's compact intermediate result, using its checkpoint if there is one."""
        return (
            self._bases[name] if self.keeps_basis(name) else get_model(name).basis(self)
        )

    def keep_basis(self, name: str) -> Warehouse:
        """Checkpoint a view's intermediate result, if any, so dependents, tests and counts don't recompute it."""
        if basis_query := get_model(name).basis:
            self._bases[name] = checkpoint(basis_query(self))
        return self

    def keeps_basis(self, name: str) -> bool:
        return name in self._bases

    def table(self, name: str, partitioning: Partitioning | None = None) -> Table:
        """Return the named table in the target folder. Model tables include their build settings as metadata."""
        if name not in MODELS:
            return Table(self.spark, f"{self.target}/{name}", partitioning, self.target)
        table = Table(
            self.spark, f"{self.target}/{name}", MODELS[name].partitioning, self.target
        )
        return table.with_notes(settings=self._settings_of(name))

    def use_stored(self, any_settings: bool = False) -> Warehouse:
        """Reuse tables that previous runs wrote to the target instead of recomputing them.

        Tables built with different settings, such as another calendar, are ignored unless `any_settings` is set.
        """
        self._uses_earlier_runs, self._accepts_any_settings = True, any_settings
        return self

    def require_stored(self, names: Iterable[str]) -> Warehouse:
        """Reuse existing tables for these models and their upstream dependencies, and raise if any is missing."""
        self.use_stored(any_settings=True)
        required_tables = {
            model
            for name in names
            for model in (name, *ancestors(name))
            if MODELS[model].materialized == TABLE
        }
        if missing_tables := sorted(
            name for name in required_tables if not self.is_stored(name)
        ):
            raise FileNotFoundError(
                f"{self.target} lacks the marts {', '.join(missing_tables)}"
            )
        return self

    def is_stored(self, name: str) -> bool:
        """Return whether the model is read from a materialized table."""
        can_reuse = self._uses_earlier_runs and get_model(name).materialized == TABLE
        if (
            name not in self._stored
            and can_reuse
            and (table := self.table(name)).exists()
        ):
            stored_settings = table.notes().get("settings", {})
            if self._accepts_any_settings or stored_settings == self._settings_of(name):
                self._stored[name] = table
            else:
                log.warning(
                    "%s was stored with the settings %s, so it is worked out afresh",
                    name,
                    stored_settings,
                )
        return name in self._stored

    def materialize(self, name: str) -> DataFrame:
        """Register a model as a temp view. Table models are written first, replacing any existing table."""
        if get_model(name).materialized == TABLE:
            publish(self._stage(name))
            self._stored[name] = self.table(name)
        df = self[name]
        df.createOrReplaceTempView(name)
        return df

    def publish(self, *names: str) -> DataFrame:
        """Build table models in the given order, test them, publish them together, and return the last one.

        Non-blocking test failures are only reported. A blocking failure raises `BuildValidationError`.
        """
        blocking_checks = {
            (name, check.label, check.test)
            for name in names
            for check in checks_of(name)
            if check.blocking
        }
        with self.candidates(names):
            for result in self.test(names):
                if (
                    result.failures
                    and (result.model, result.column_name, result.test)
                    in blocking_checks
                ):
                    raise BuildValidationError(_format_test_result(result))
        return self[names[-1]]

    @contextmanager
    def candidates(self, names: Sequence[str]) -> Iterator[None]:
        """Stage table models in the given order, and read from the staged tables inside the `with` block.

        All staged tables are published if the block succeeds, and discarded if it raises.
        """
        staged_writes = []
        previous_tables = dict(self._stored)
        try:
            for name in names:
                staged_writes.append(self._stage(name))
                self._stored[name] = staged_writes[-1].as_table()
            yield
        except Exception:
            for staged_write in staged_writes:
                staged_write.discard()
            raise
        finally:
            self._stored = previous_tables
        publish(*staged_writes)
        for name in names:
            self._stored[name] = self.table(name)
            self[name].createOrReplaceTempView(name)

    def test(self, names: Iterable[str]) -> list[Row]:
        """Run the models' build-time checks, log failures, and write the results to `test_results/<model>`.

        Each model has its own results table, so that jobs for different models can share a target.
        """

        def run_model_checks(name: str) -> list[Row]:
            checks = [check for check in checks_of(name) if self._can_run(check)]
            return (
                self.table(f"{TEST_RESULTS}/{name}")
                .overwrite(run_checks({name: checks}, self.read))
                .collect()
            )

        results = list(
            chain.from_iterable(
                self.in_parallel(run_model_checks, filter(checks_of, names))
            )
        )
        for result in results:
            if result.failures:
                log.warning("%s", _format_test_result(result))
        return results

    def test_results(self) -> DataFrame:
        """Return the latest stored results for every tested model in the target."""
        tables = [self.table(f"{TEST_RESULTS}/{name}") for name in MODELS]
        return self.spark.read.schema(RESULT_SCHEMA).parquet(
            *[table.path for table in tables if table.exists()]
        )

    def in_parallel(
        self, func: Callable[[str], Result], names: Iterable[str]
    ) -> list[Result]:
        return in_parallel(self.spark, func, names, self.settings.threads)

    def _stage(self, name: str) -> StagedWrite:
        if partitioned_query := get_model(name).gathered:
            return self.table(name).stage(partitioned_query(self), gathered=True)
        return self.table(name).stage(self.compute(name))

    def _settings_of(self, name: str) -> dict[str, str]:
        fields = [
            field
            for model in (name, *ancestors(name))
            for field in MODELS[model].settings
        ]
        return {field: str(getattr(self.settings, field)) for field in sorted(fields)}

    def _can_run(self, check: Check) -> bool:
        """Return False for warn-level foreign key checks with a missing source, so jobs need only their own inputs."""
        if isinstance(check, Relationship) and check.severity == WARN:
            source = get_model(check.parent).source
            if source and not self.sources.is_delivered(source):
                log.warning(
                    "%s is not checked against %s, which %s lacks",
                    check.column,
                    source,
                    self.sources.folder,
                )
                return False
        return True


def _format_test_result(result: Row) -> str:
    qualified_name = ".".join(filter(None, (result.model, result.column_name)))
    return f"{result.status}: {result.test} on {qualified_name} has {result.failures} failures"
