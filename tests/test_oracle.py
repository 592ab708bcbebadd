"""Every job that has a SQL statement returns what the statement returns, on
the smallest tables and on the small tables with nulls, repeats and odd keys."""

from __future__ import annotations

import os

import pytest

from footfall import jobs, sql
from tests.oracle import assert_same, run_sql

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_sql(spark, data_root, name, scale):
    root = os.path.join(data_root, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    expected = run_sql(root, sql.load(name))
    got = getattr(jobs, name)(spark, root)
    assert_same(got, expected)
