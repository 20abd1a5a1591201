"""Queries against their reference SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from zonescore.plans import queries as q
from zonescore.plans.reference_sql import REFERENCE_SQL
from zonescore.sources.tables import SOURCES


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(data_dir, request):
    """A regular sample, and a small copy with nulls, repeated rows and
    repeated keys."""
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    for name in SOURCES:
        c.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, con, folder, name):
    got = getattr(q, name)(spark, folder)
    want = con.execute(REFERENCE_SQL[name]).fetchall()
    cols = [d[0] for d in con.description]
    assert [c.lower() for c in got.columns] == [c.lower() for c in cols]
    assert _rows(got.collect()) == _rows(want)
