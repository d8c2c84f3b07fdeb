"""Every report against an independent plain-SQL statement of its result.

The SQL files beside the jobs state each result in its plainest form
(bounded self-joins, NOT EXISTS, brute-force windows); DuckDB runs them
over the same tables and the Spark job must return the same rows. Runs on
the smallest tables and on a copy with NULLs, repeated rows and repeated
keys.
"""

from __future__ import annotations

import glob
import os

import pytest

from tests.conftest import duck
from tidemark.plans import jobs, reports
from tidemark.plans.compare import diff, duckdb_frame, spark_frame

SQL_DIR = os.path.join(os.path.dirname(reports.__file__), "sql")
NAMES = sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(SQL_DIR, "*.sql")))
# Jobs that write tables; they run once, on the smallest tables.
WRITERS = {
    "load_events": jobs.load_events,
    "load_users": jobs.load_users,
    "load_arr_ledger": jobs.load_arr_ledger,
    "monthly_active_users": jobs.monthly_active_users,
    "sessionize_events": jobs.sessionize_events,
    "snapshot_changes": jobs.snapshot_changes,
    "forget_users": jobs.forget_users_of_country,
}


def _job(name):
    return WRITERS.get(name) or getattr(reports, name)


def _check(spark, base, name):
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        sql = f.read()
    expected = duckdb_frame(duck(base), sql)
    actual = spark_frame(_job(name)(spark, base))
    problems = diff(actual, expected, rel=1e-9, abs_tol=1e-9)
    assert not problems, f"{name}: " + "; ".join(problems)


def test_every_sql_file_has_a_job():
    for name in NAMES:
        assert name in WRITERS or hasattr(reports, name), name


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_small(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", [n for n in NAMES if n not in WRITERS])
def test_matches_sql_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)
