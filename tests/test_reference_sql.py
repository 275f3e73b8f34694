"""Jobs against independent DuckDB SQL over the sf0.01 and odd feed tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pytest

from receiptlens.plans import jobs
from receiptlens.plans.reference_sql import FILE_JOBS, REFERENCE_SQL

TABLES = ["receipt_feed", "open_feed"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf_dir(request, data_root):
    path = data_root / request.param
    if not path.exists():
        pytest.skip(f"{path} not present")
    return str(path)


@pytest.fixture(scope="module")
def con(sf_dir):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return c


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("name", sorted(set(REFERENCE_SQL) - FILE_JOBS))
def test_job_matches_reference(spark, con, sf_dir, name):
    got = getattr(jobs, name)(spark, sf_dir)
    expected = con.sql(REFERENCE_SQL[name])
    assert [c.lower() for c in got.columns] == [c.lower() for c in expected.columns]
    assert _rows(got.collect()) == _rows(expected.fetchall())
