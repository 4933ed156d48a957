"""Each query with reference SQL returns the same rows in Spark and DuckDB (sf0.01)."""

import math
import os

import duckdb
import pytest

from segmenta import jobs, sql

TABLES = ("contracts", "tickets", "cancellations", "base_export", "scoring_requests", "dashboard_export",
          "personas", "segment_centroids", "contract_history", "ticket_surveys")


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf01, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(spark, duck, sf01, name):
    want = duck.execute(sql.load(name))
    want_cols = [d[0] for d in want.description]
    want_rows = sorted((tuple(_norm(x) for x in r) for r in want.fetchall()), key=_key)
    got_df = getattr(jobs, name)(spark, sf01)
    assert got_df.columns == want_cols
    got_rows = sorted((tuple(_norm(x) for x in r) for r in got_df.collect()), key=_key)
    assert len(got_rows) == len(want_rows)
    assert got_rows == want_rows
