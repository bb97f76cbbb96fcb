"""Test every job expressible in SQL against its DuckDB reference query on the same input tables."""

import re

import pytest

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    get_reference_queries,
    run_sql,
)
from valuewatch.catalog import jobs

JOBS = jobs()
REFERENCE_QUERIES = get_reference_queries()


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(REFERENCE_QUERIES))
def test_job_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(data_dir, REFERENCE_QUERIES[name])
    assert expected.num_rows > 0
    result = JOBS[name](spark, data_dir)
    assert_same_rows(result, expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result)
    )
