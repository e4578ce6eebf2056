"""Test that jobs with reference SQL match DuckDB and that every job handles empty tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import definitions
from tests.compare import assert_matches_sql, assert_same_rows, to_sorted_rows
from tests.settings import salted_joins
from wedgework.cli import available_jobs

JOBS = available_jobs()
REFERENCE_SQL = {
    name: getattr(importlib.import_module(f"{job.__module__}_sql"), name.upper(), None)
    for name, job in JOBS.items()
}
JOBS_WITH_SQL = [name for name in JOBS if REFERENCE_SQL[name]]
JOBS_WITH_DEFINITIONS = [name for name in JOBS if hasattr(definitions, name)]

EMPTY_INPUT_RESULTS = {
    "approx_graph_sizes": [("all", 0, 0, 0)],
    "run_summary": [(4, 5, 0, 0, 0.0, 0)],
    "random_partition_estimate": [(partition, 0, 0, 0) for partition in range(4)],
    "round_robin_estimate": [(partition, 0, 0, 0) for partition in range(4)],
    "repeated_partition_estimates": [(trial, 0, 0, 0) for trial in range(5)],
    "edge_sampling_estimate": [(trial, 0, 0, 0) for trial in range(5)],
    "random_graph_baseline": [(trial, 0, 0, 0, None) for trial in range(5)],
    "stream_reservoir_estimate": [(0, 0, 0, 0.0)],
    "estimator_accuracy_sweep": [
        (method, c, r, 0, 0, 0, 0.0, 0, None)
        for method in ("NodeColors", "SparkPartitions")
        for c, r in ((1, 1), (2, 5), (4, 5), (8, 5))
    ],
}


def run_selected_jobs(request, spark, data_dir):
    """Run the jobs whose tests use this fixture concurrently, since a single job leaves most cores idle."""
    job_names = {
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in sorted(job_names)
        }


@pytest.fixture(scope="module")
def small_runs(request, spark, small_dir):
    return run_selected_jobs(request, spark, small_dir)


@pytest.fixture(scope="module")
def odd_runs(request, spark, odd_dir):
    with salted_joins(spark):
        return run_selected_jobs(request, spark, odd_dir)


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_dir):
    return run_selected_jobs(request, spark, empty_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_small_tables(small_runs, small_dir, name):
    assert_matches_sql(small_runs[name].result(), REFERENCE_SQL[name], small_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_salted_joins(odd_runs, odd_dir, name):
    assert_matches_sql(odd_runs[name].result(), REFERENCE_SQL[name], odd_dir)


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_matches_python_reference(odd_runs, name):
    expected = sorted(getattr(definitions, name)())
    assert expected
    assert_same_rows(to_sorted_rows(odd_runs[name].result()), expected)


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(empty_runs, empty_dir, name):
    result = empty_runs[name].result()
    if REFERENCE_SQL[name]:
        assert_matches_sql(result, REFERENCE_SQL[name], empty_dir)
    else:
        assert to_sorted_rows(result) == EMPTY_INPUT_RESULTS.get(name, [])
