"""Helpers shared by the tests: DuckDB reference runs and row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["payables", "receivables", "fx_quotes", "payment_requests", "scenarios", "forecast_requests"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, places=9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, dt.datetime):
        # Fractional-day timestamps may differ by a microsecond of float rounding.
        return round(v.replace(tzinfo=dt.timezone.utc).timestamp(), 3)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, (list, tuple)) else str(x)) for x in row)


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_equal(spark_df, duck_result, places=6, rel=1e-9):
    """Compares a Spark DataFrame with a DuckDB result as multisets of rows, by column name.

    Rows are ordered by their values rounded to ``places`` and then compared
    with a relative tolerance ``rel`` on floating-point values.
    """
    cols, drows = duck_result
    names = spark_df.columns
    assert [c.lower() for c in names] == [c.lower() for c in cols], (names, cols)
    s = [tuple(_norm(v, 15) for v in r) for r in spark_df.collect()]
    d = [tuple(_norm(v, 15) for v in r) for r in drows]
    assert len(s) == len(d), f"row count {len(s)} != {len(d)}"

    def order(rows):
        return sorted(rows, key=lambda r: _key(tuple(_norm(v, places) if isinstance(v, (float, tuple)) else v
                                                       for v in r)))

    for a, b in zip(order(s), order(d)):
        assert _close(a, b, rel), f"{a} != {b}"
