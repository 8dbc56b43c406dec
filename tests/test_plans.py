"""Plan checks on the report jobs: no Python evaluation, no cartesian product, no window over a whole table."""

import inspect
import os

import pytest

from boxoffice.plans import reports as jobs
from tests.conftest import data_root

REPORT_JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction) if fn.__module__ == jobs.__name__ and not name.startswith("_")
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_plan_stays_in_the_jvm(spark, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan
    # Global aggregates end in one task after a map-side partial aggregate; a
    # window is only allowed over the at most k rows of the top-k report.
    assert "Window [" not in plan or name == "top_events_by_tickets"


def test_lookup_filters_reach_the_scan(spark):
    df = jobs.find_event(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(ecode), EqualTo(ecode,Z100)]" in plan


def test_flagship_reads_only_needed_columns(spark):
    plan = _plan(jobs.attendance_by_location_date(spark, os.path.join(data_root(), "sf0.001")))
    assert "ReadSchema: struct<ecode:string,sno:bigint>" in plan
    assert "ReadSchema: struct<ecode:string,elocation:string,edate:date>" in plan
