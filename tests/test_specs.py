"""Test that every job with a SQL spec returns exactly the same result as its spec."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from martkit.cli import discover_jobs
from martkit.session import ROWS_PER_SLICE
from martkit.specs import load_spec, find_spec_files
from tests.support import assert_tables_equal, run_sql

JOBS = discover_jobs()
JOBS_WITH_SPECS = [name for name in JOBS if name in find_spec_files()]


@pytest.fixture(scope="module")
def results(request, spark, data_dir, awkward):
    """Submit the selected cases up front to four threads, because a job on small data uses few cores.

    The edge-case tables exercise the large-input code paths: keys are sliced and no dimension is broadcast.
    """
    large_input_session = spark.newSession()
    large_input_session.conf.set(ROWS_PER_SLICE, 20)
    large_input_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    setups = {
        "delivered": (spark, str(data_dir / "sf0.01")),
        "awkward": (large_input_session, awkward),
    }

    def run_job(name: str, tables: str):
        session, source = setups[tables]
        return JOBS[name](session, source).toArrow(), source

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward", "delivered"])
@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
def test_job_output_matches_sql_spec(results, name, tables):
    actual, source = results[name, tables].result()
    assert_tables_equal(actual, run_sql(load_spec(name), source))
    assert actual.num_rows > 0
