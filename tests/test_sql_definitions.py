"""Tests that every job with an exact result matches its independent SQL definition."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, physical_plan
from tillwise.cli import all_jobs
from tillwise.sql_definitions import get_definition_names

EXACT_JOBS = {
    name: job for name, job in all_jobs().items() if name in get_definition_names()
}


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_definition_on_generated_edge_case_and_empty_tables(
    spark, generated_folder, odd_folder, empty_folder, name
):
    def validate_job(folder: str) -> int:
        result = EXACT_JOBS[name](spark, folder)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result)
        )
        return assert_matches_sql(result, folder, name)

    with ThreadPoolExecutor() as pool:
        generated_count, edge_case_count, _ = pool.map(
            validate_job, [generated_folder, odd_folder, empty_folder]
        )
    assert generated_count > 0 and edge_case_count > 0
