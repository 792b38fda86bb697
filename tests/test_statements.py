"""Tests that every job with an exact result matches its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from hemline.jobs import find_jobs
from hemline.statements import find_statement_files
from tests.support import (
    assert_native,
    assert_same_rows,
    executed_operators,
    collect_rows,
    run_statement,
)

JOBS = find_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in find_statement_files()]

# These jobs sum or interpolate doubles in an engine-dependent order, so they need a tolerance.
# All other jobs must match exactly.
AGGREGATING_JOBS = {
    "markdown_budget_caps",
    "markdown_cap_scenarios",
    "markdown_impact_rollup",
    "markdown_uplift",
    "price_elasticity",
    "pricebook_outliers",
    "reseller_fx_scenarios",
    "return_rates",
    "stock_value_abc",
    "stream_daily_trading",
    "time_to_sell_curves",
    "weekly_margin_bridge",
}


@pytest.fixture(scope="module")
def runs(spark, request):
    """Run the jobs for all selected tests concurrently, since jobs this small are mostly idle."""

    def run_job(name, data_dir):
        return collect_rows(JOBS[name](spark, data_dir))

    def run_cases(cases):
        with ThreadPoolExecutor(6) as pool:
            return {
                x: pool.submit(run_job, x[0], request.getfixturevalue(x[1]))
                for x in cases
            }

    tests = [
        x
        for x in request.session.items
        if x.path == request.path and hasattr(x, "callspec")
    ]
    cases = {
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    }
    typical_cases = {case for case in cases if case[1] == "typical_dir"}
    with executed_operators(spark) as operators:
        futures = run_cases(typical_cases)
    return SimpleNamespace(
        rows=futures | run_cases(cases - typical_cases), operators=operators
    )


@pytest.mark.parametrize("tables", ["typical_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_statement(runs, request, name, tables):
    actual = runs.rows[name, tables].result()
    assert actual or tables == "empty_dir"
    expected = run_statement(request.getfixturevalue(tables), name)
    assert_same_rows(
        actual, expected, tolerance=1e-9 if name in AGGREGATING_JOBS else 0.0
    )


@pytest.mark.parametrize("tables", ["typical_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_estimates_are_empty_only_for_empty_tables(runs, name, tables):
    assert bool(runs.rows[name, tables].result()) == (tables == "typical_dir")


def test_jobs_writers_and_streams_use_only_native_operators(runs):
    assert_native(runs.operators)
