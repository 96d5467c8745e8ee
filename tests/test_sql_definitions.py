"""Test that each job with a SQL definition returns the same rows as that query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from ipatlas import plans
from ipatlas.plans.definitions import load_sql_definitions
from tests.support.compare import assert_same_rows
from tests.support.tables import run_sql

DEFINITIONS = load_sql_definitions()


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def results(request, spark):
    """Yield the data directory and a future per job. Jobs mostly wait on small tables, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)

    def run_job(job: str):
        return getattr(plans, job)(spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield data_dir, {job: pool.submit(run_job, job) for job in DEFINITIONS}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", DEFINITIONS)
def test_job_matches_sql_definition(results, job):
    data_dir, futures = results
    expected = run_sql(data_dir, DEFINITIONS[job])
    assert expected.num_rows > 0
    assert_same_rows(futures[job].result(), expected)
