"""Tests that every job with a SQL definition matches the output of that definition.

Query planning dominates the runtime on tables this small, so each test's jobs run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

import recenso
from recenso.definitions import find_definition_files
from tests.support import CLUSTER_PLAN_SETTINGS, assert_same_rows, run_sql_definition

DEFINED_JOBS = [name for name in recenso.__all__ if name in find_definition_files()]
FILE_JOBS = ["full_refresh", "guarded_reload", "named_report_files", "staging_load"]
OTHER_JOBS = [name for name in recenso.__all__ if name not in DEFINED_JOBS + FILE_JOBS]


def run_selected_jobs(request, spark, input_dir):
    """Run the jobs for the selected tests that use the requesting fixture and return their futures by job name."""
    items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]

    def run_job(name):
        return getattr(recenso, name)(spark, input_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_job, name)
            for name in (item.callspec.params["name"] for item in items)
        }


@pytest.fixture(scope="module")
def on_sample(request, spark, sample):
    return run_selected_jobs(request, spark, sample)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward):
    session = spark.newSession()
    for key, value in CLUSTER_PLAN_SETTINGS.items():
        session.conf.set(key, value)
    return run_selected_jobs(request, session, awkward)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty):
    return run_selected_jobs(request, spark, empty)


def assert_matches_definition(result, name, input_dir):
    expected = run_sql_definition(name, input_dir)
    assert [field.type.id for field in result.schema] == [
        field.type.id for field in expected.schema
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_on_sample(on_sample, sample, name):
    assert_matches_definition(on_sample[name].result(), name, sample)
    assert on_sample[name].result().num_rows > 0


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_on_edge_cases_with_cluster_plans(on_awkward, awkward, name):
    assert_matches_definition(on_awkward[name].result(), name, awkward)
    assert on_awkward[name].result().num_rows > 0


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_on_empty_tables(on_empty, empty, name):
    assert_matches_definition(on_empty[name].result(), name, empty)


@pytest.mark.parametrize("name", OTHER_JOBS)
def test_job_without_sql_definition_handles_empty_tables(on_empty, name):
    expected = (
        [("pais", None, 0, 0, 0)] if name == "approx_distinct_territories" else []
    )
    assert_same_rows(on_empty[name].result(), expected)
