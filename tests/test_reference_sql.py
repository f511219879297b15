"""Each job with a reference SQL file returns exactly the rows DuckDB computes.

The SQL files sit beside the job code in ``shoplake/plans``. They build the
period keys with ``strftime`` rather than the arithmetic the jobs use, so
the two are independent statements of the same result. Rows are compared as
multisets, and column names must agree.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
from importlib import resources

import duckdb
import pytest

from shoplake.catalog import JOBS

SQL_NAMES = sorted(p.name[:-4] for p in resources.files("shoplake.plans").iterdir()
                   if p.name.endswith(".sql"))


def _norm(value):
    if value is None:
        return "<null>"
    if isinstance(value, float):
        return f"{value:.9g}"
    if isinstance(value, (list, tuple)):
        return "[" + ",".join(_norm(v) for v in value) + "]"
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return str(value)


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, _duck(folder)


def test_every_sql_file_names_a_job():
    assert SQL_NAMES and set(SQL_NAMES) <= set(JOBS)


@pytest.mark.parametrize("name", SQL_NAMES)
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    sql = (resources.files("shoplake.plans") / f"{name}.sql").read_text()
    expected = con.execute(sql)
    columns = [d[0] for d in expected.description]
    want = sorted(tuple(_norm(v) for v in row) for row in expected.fetchall())
    result = JOBS[name](spark, folder)
    got = sorted(tuple(_norm(v) for v in row) for row in result.collect())
    assert result.columns == columns
    assert len(got) == len(want)
    assert got == want
