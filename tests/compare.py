"""Compare a Spark result with rows from DuckDB, keyed, with a float tolerance."""

from __future__ import annotations

import math
from datetime import datetime


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in sorted(v.items())}
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_con, sql, key, tol=1e-9):
    cols = spark_df.columns
    got = {}
    for r in spark_df.collect():
        d = {c: _norm(r[c]) for c in cols}
        k = tuple(d[c] for c in key)
        assert k not in got, f"duplicate key {k}"
        got[k] = d
    rel = duck_con.sql(sql)
    dcols = rel.columns
    missing = [c for c in cols if c not in dcols]
    assert not missing, f"statement lacks columns {missing}"
    want = {}
    for row in rel.fetchall():
        d = {c: _norm(v) for c, v in zip(dcols, row)}
        want[tuple(d[c] for c in key)] = d
    assert set(got) == set(want), (
        f"keys differ: only spark {sorted(set(got) - set(want))[:5]}, only statement {sorted(set(want) - set(got))[:5]}")
    for k, g in got.items():
        w = want[k]
        for c in cols:
            assert _close(g[c], w[c], tol), f"{k} column {c}: spark {g[c]!r} statement {w[c]!r}"
    return len(got)
