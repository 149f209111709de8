import datetime as dt
import decimal
import inspect
import math
import os

import duckdb
import pytest
from run_date import AS_OF

from cleanstar.plans import runs
from cleanstar.plans.oracles import ORACLE_SQL

TABLES = ("motor_policies", "name_pool", "policy_csv_lines")


def _normal(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value == value.to_integral() else str(value)
    if isinstance(value, dt.datetime):
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _bag(rows):
    counts = {}
    for row in rows:
        key = tuple(_normal(v) for v in row)
        counts[key] = counts.get(key, 0) + 1
    return counts


def _duck(folder):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_duckdb_statement(spark, folder, name):
    query = getattr(runs, name)
    ours = query(spark, folder, **({"as_of": AS_OF} if "as_of" in inspect.signature(query).parameters else {}))
    expected = _duck(folder).execute(ORACLE_SQL[name]).fetchall()
    got = [tuple(r) for r in ours.collect()]
    assert len(got) == len(expected)
    assert _bag(got) == _bag(expected)
    if name == "distinct_policy_ids":
        assert [_normal(r[0]) for r in got] == [_normal(r[0]) for r in expected]
