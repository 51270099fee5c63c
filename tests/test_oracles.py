"""Named queries against the DuckDB statements that state their results."""

import decimal
import os

import duckdb
import pytest

from starload.plans import queries as named
from starload.plans.oracles import ORACLE_SQL


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_its_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from '{os.path.join(path, f)}'")
    want = _rows(con.execute(ORACLE_SQL[name]).fetchall())
    got = _rows(getattr(named, name)(spark, path).collect())
    assert len(got) == len(want)
    assert got == want
