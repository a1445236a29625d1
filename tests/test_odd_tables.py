"""Jobs with reference SQL on tables with NULLs, repeated rows and repeated keys.

The ``odd`` folder beside the scale folders holds a small copy of the
tables where logs are delivered twice, keys repeat and optional columns
are NULL.  Every job with reference SQL must still agree with DuckDB there.
"""

from __future__ import annotations

import os

import pytest
from compare import assert_same
from test_against_sql import JOBS, SQL_DIR, WITH_SQL

from conftest import data_dir


@pytest.fixture(scope="module")
def odd() -> str:
    root = f"{data_dir()}/odd"
    if not os.path.isdir(root):
        pytest.skip("no odd table folder")
    return root


@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_sql_on_odd_tables(spark, odd, name):
    job, key = JOBS[name]
    sql = (SQL_DIR / f"{name}.sql").read_text()
    assert_same(job(spark, odd), sql, odd, key, rel=1e-7, abs_tol=1e-7)
