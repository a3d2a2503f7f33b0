import pytest

from tests.support import assert_matches_sql
from tourmart.catalog import all_jobs, equivalent_sql

JOBS_WITH_SQL = {name: job for name, job in all_jobs().items() if equivalent_sql(job)}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(spark, any_tables, name):
    assert_matches_sql(JOBS_WITH_SQL[name], spark, any_tables)
