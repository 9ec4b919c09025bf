"""Test that every job with a reference SQL query matches that query's result in DuckDB."""

import pytest

from moodwire import cli
from tests.support import (
    assert_same_rows,
    rows,
    run_sql,
    sorted_tuples,
    get_reference_sql,
)

JOBS = {name: job for name, job in cli.get_jobs().items() if get_reference_sql(job)}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(get_reference_sql(JOBS[name]), data_dir)

    result = JOBS[name](spark, data_dir)

    assert result.columns == expected.column_names
    assert len(expected) > 0
    assert_same_rows(rows(result), sorted_tuples(expected))
