"""Comparing a Spark DataFrame with the result of reference SQL run in DuckDB."""

import math
import os

import duckdb

TABLES = ("order_events", "order_drops", "flows", "flow_runs", "run_events", "table_edges", "forecast_requests")


def duckdb_rows(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "__int__") and not isinstance(v, (bool, str)) and type(v).__name__ in ("int", "Decimal"):
        return int(v)
    return v


def _exact(v):
    return None if isinstance(v, float) else v


def assert_same_rows(df, root, sql):
    """Same multiset of rows; floats agree to 1e-9 relative (sums depend on order)."""
    cols, expected = duckdb_rows(root, sql)
    got = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    exp = [tuple(_norm(v) for v in row) for row in expected]
    def key(t):
        exact = tuple((x is None, str(_exact(x))) for x in t)
        return exact + tuple((x is None, x if isinstance(x, float) else 0.0) for x in t)

    got, exp = sorted(got, key=key), sorted(exp, key=key)
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)
