"""Each query that has reference SQL beside its code agrees with it (DuckDB over the same tables)."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

import cartwright.plans.attribution as attribution
import cartwright.plans.catalog as catalog
import cartwright.plans.changes as changes
import cartwright.plans.delivery as delivery
import cartwright.plans.reports as reports
from cartwright.plans import reference_sql
from cartwright.sources import SCHEMAS

MODULES = [attribution, catalog, changes, delivery, reports]
SQL = reference_sql()


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SCHEMAS:
        path = f"{sf01}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


def _query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf01, duck, name):
    df = _query(name)(spark, sf01)
    cur = duck.execute(SQL[name])
    cols = [d[0] for d in cur.description]
    assert cols == df.columns
    want = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_key)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    assert len(got) == len(want)
    assert got == want
