"""Check that each job with reference SQL returns the same rows as that SQL on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from loadwright.cli import find_jobs
from loadwright.jobs.expected import load_expected_sql
from tests.support import assert_same_rows, connect_duckdb

EXPECTED_RESULTS = load_expected_sql()


@pytest.fixture(scope="session")
def comparisons(request, spark, any_hub, tmp_path_factory):
    """Yield a comparison future per selected job. They run concurrently as one small job leaves most cores idle."""

    def assert_job_matches_sql(name: str, warehouse_dir: str) -> None:
        assert_same_rows(
            find_jobs()[name](spark, any_hub, warehouse_dir),
            connect_duckdb(any_hub),
            EXPECTED_RESULTS[name],
        )

    selected_tests = [
        item
        for item in request.session.items
        if item.originalname == "test_job_returns_what_its_sql_does"
    ]
    job_names = dict.fromkeys(test.callspec.params["job"] for test in selected_tests)
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(
            assert_job_matches_sql, name, str(tmp_path_factory.mktemp(name))
        )
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_returns_what_its_sql_does(comparisons, job):
    comparisons[job].result()
