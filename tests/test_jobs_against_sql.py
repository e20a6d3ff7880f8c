"""Tests that every job expressible in SQL matches its reference query."""

import pytest

from tests.sql_cases import SQL_BY_JOB
from tests.support import assert_matches_sql

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
@pytest.mark.parametrize("data_dir", ["small", "hostile", "empty"], indirect=True)
def test_result_matches_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, SQL_BY_JOB[job])
