from __future__ import annotations

import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from martkit import cli
from martkit.extracts.sampling import SamplingStep
from martkit.metrics.semantic import Filter
from martkit.settings import DEFAULTS, Calendar
from martkit.sources.tables import Table
from tests.support import at, to_multiset, write_sources

JOBS = cli.discover_jobs()


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda master: spark)
    return lambda *arguments: cli.main(arguments)


def test_no_arguments_lists_all_jobs_with_descriptions(run, capsys):
    assert run() == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_docs_list_all_jobs():
    documented_jobs = re.findall(
        r"^\| `(\w+)` \|",
        (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(),
        re.MULTILINE,
    )
    assert documented_jobs == list(JOBS)


def test_later_settings_override_earlier_settings_per_field():
    toml_configs = [
        "[settings]\nown_request_reasons = [1, 2]\ncalendar.last = 2025-01-31",
        "settings.calendar.first=2023-01-01",
    ]
    calendar = Calendar(date(2023, 1, 1), date(2025, 1, 31))
    assert cli.parse_job_arguments(JOBS["build_warehouse"], toml_configs) == {
        "settings": replace(DEFAULTS, own_request_reasons=(1, 2), calendar=calendar)
    }


def test_sampling_chains_and_metric_requests_can_be_configured():
    sampling_config = 'profiles.tiny = [{table = "tours", divisor = 9}, {table = "bookings", parent = "tours"}]'
    assert cli.parse_job_arguments(JOBS["sample_seed_extract"], [sampling_config]) == {
        "profiles": {
            "tiny": (
                SamplingStep("tours", divisor=9),
                SamplingStep("bookings", "tours"),
            )
        }
    }
    request_configs = [
        'request.metrics = "net_bookings"',
        'request.filters = [{dimension = "tour_id", comparison = "=", values = 2}]',
    ]
    request = cli.parse_job_arguments(JOBS["answer_metric_request"], request_configs)[
        "request"
    ]
    assert (request.metrics, request.filters) == (
        ("net_bookings",),
        (Filter("tour_id", "=", (2,)),),
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["dim_nothing"],
        ["dim_customers", "--set", "colour=1"],
        ["dim_customers", "--set", "settings.colour=1"],
        ["dim_customers", "--set", "settings.as_of=2025-01-01"],
        ["dim_customers", "--set", "settings.as_of=2025-01-01T00:00:00"],
        ["stage_suppliers", "--target", "unused"],
        ["test_warehouse"],
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(run, arguments):
    with pytest.raises(SystemExit, match="2"):
        run(*arguments, "--source", "unused")


def test_job_applies_settings_and_strict_mode_sets_exit_code(
    spark, run, tmp_path, target
):
    customers = [
        {"customer_id": 1, "signup_source": "poster", "created_at": at("2025-01-01")}
    ]
    job_args = [
        "dim_customers",
        "--source",
        write_sources(tmp_path, customers=customers),
        "--target",
        target,
    ]
    assert run(*job_args, "--strict") == 1
    assert (
        run(
            "stage_suppliers",
            "--source",
            write_sources(tmp_path, suppliers=[]),
            "--strict",
        )
        == 0
    )
    assert (
        run(
            *job_args,
            "--set",
            "settings.as_of=2025-01-11T00:00:00Z",
            "--save",
            f"{target}/copy",
        )
        == 0
    )
    assert to_multiset(
        Table(spark, f"{target}/copy").read(), "days_since_signup"
    ) == to_multiset([(10,)])
