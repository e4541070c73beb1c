"""Every report with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import os

import pytest

from carelens import jobs
from tests.checks import ORDERED, STATEFUL, statements
from tests.conftest import duck, normalise, rows_of, same_rows

SQL = statements()
PURE = sorted(n for n in SQL if n not in STATEFUL and hasattr(jobs, n))


def expected_rows(folder: str, name: str) -> list[tuple]:
    return [tuple(normalise(v) for v in r) for r in duck(folder).execute(SQL[name]).fetchall()]


@pytest.mark.parametrize("name", PURE)
def test_report_matches_sql(spark, sf001, name):
    got = rows_of(getattr(jobs, name)(spark, sf001))
    expected = expected_rows(sf001, name)
    assert same_rows(got, expected)
    if name in ORDERED:
        assert got == expected


@pytest.mark.parametrize("name", PURE)
def test_odd_tables_match_sql(spark, data_root, name):
    """The small copy with NULLs, repeated rows and repeated keys."""
    folder = f"{data_root}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the test data")
    assert same_rows(rows_of(getattr(jobs, name)(spark, folder)), expected_rows(folder, name))


@pytest.mark.parametrize("name", sorted(STATEFUL))
def test_stateful_jobs_match_sql_and_rerun(spark, sf0001, name):
    """Jobs that write tables give the same rows on a rerun over the same inputs."""
    first = rows_of(getattr(jobs, name)(spark, sf0001))
    again = rows_of(getattr(jobs, name)(spark, sf0001))
    assert same_rows(first, again)
    if name in SQL:
        assert same_rows(first, expected_rows(sf0001, name))


@pytest.mark.parametrize("name", sorted(STATEFUL & SQL.keys()))
def test_stateful_jobs_match_sql_on_odd_tables(spark, data_root, name):
    """NULLs, repeated rows and repeated keys also survive the stored tables."""
    folder = f"{data_root}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the test data")
    assert same_rows(rows_of(getattr(jobs, name)(spark, folder)), expected_rows(folder, name))
