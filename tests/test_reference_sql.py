"""Every job that has reference SQL returns exactly what the SQL states."""

import pytest

from sentimill.plans import json_jobs, message_jobs, reference_sql, reference_sql_names, result_jobs, review_jobs, scoring_jobs
from tests.helpers import assert_matches_sql

JOBS = {}
for module in (review_jobs, scoring_jobs, message_jobs, result_jobs, json_jobs):
    for name in reference_sql_names():
        fn = getattr(module, name, None)
        if fn is not None and fn.__module__ == module.__name__:
            JOBS[name] = fn


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sf001, name):
    assert_matches_sql(JOBS[name](spark, sf001), reference_sql(name), sf001)
