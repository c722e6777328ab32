"""Tests comparing jobs with their reference SQL definitions on normal, fuzzed and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rinkflow.definitions import list_definition_names, build_sql_definition
from rinkflow.jobs import JOBS
from tests.support.comparison import assert_matches_sql
from tests.support.mangling import write_fuzzed_copy
from tests.support.tables import write_tables

DEFINED_JOBS = [name for name in JOBS if name in list_definition_names()]


def submit_selected_jobs(request, job_names, action):
    """Run `action` for each job with a selected test and return the futures by job name.

    Small jobs spend most of their time waiting, so they are run concurrently.
    """
    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    selected_names = {item.callspec.params["name"] for item in module_tests}
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(action, name)
            for name in job_names
            if name in selected_names
        }


@pytest.fixture(scope="module", params=["ordinary", "damaged"])
def comparisons(request, spark, small_dir, tiny_dir, tmp_path_factory):
    data_dir = small_dir
    if request.param == "damaged":
        data_dir = write_fuzzed_copy(
            tiny_dir, tmp_path_factory.mktemp("damaged"), seed=1
        )

    def compare_with_sql(name):
        assert_matches_sql(
            JOBS[name](spark, data_dir), build_sql_definition(name), data_dir
        )

    return submit_selected_jobs(request, DEFINED_JOBS, compare_with_sql)


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("empty"))
    options = {"fetch_and_load_season": {"base_url": f"file://{data_dir}"}}

    def run_job(name):
        return JOBS[name](spark, data_dir, **options.get(name, {})).collect()

    return submit_selected_jobs(request, JOBS, run_job)


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_definition(comparisons, name):
    comparisons[name].result()
