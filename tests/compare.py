"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from collections.abc import Sequence

import duckdb
from pyspark.sql import DataFrame

TABLES = ["products", "token_transfers", "issuance_logs", "router_logs", "chain_txs", "pool_logs", "minute_prices",
          "dex_trades", "balances_daily", "set_positions", "protocol_logs", "address_labels", "pools",
          "wallet_owners"]


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def _rounded(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, tuple):
        return tuple(_rounded(x) for x in v)
    return v


def assert_same_rows(df: DataFrame, sql: str, root: str) -> int:
    """Assert equal multisets of rows (floats compared to 9 significant digits)."""
    cols, rows = duckdb_rows(sql, root)
    assert sorted(cols) == sorted(df.columns), (cols, df.columns)
    want = Counter(tuple(_rounded(_norm(r[cols.index(c)])) for c in df.columns) for r in rows)
    got = Counter(tuple(_rounded(_norm(r[c])) for c in df.columns) for r in df.collect())
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing={list(missing)[:3]} extra={list(extra)[:3]}"
    return sum(want.values())


def assert_same(df: DataFrame, sql: str, root: str, key: Sequence[str] | None, rel: float = 1e-9,
                abs_tol: float = 1e-9) -> int:
    """Assert that ``df`` and the SQL result hold the same rows (matched by ``key``)."""
    if not key:
        return assert_same_rows(df, sql, root)
    cols, rows = duckdb_rows(sql, root)
    assert sorted(cols) == sorted(df.columns), (cols, df.columns)
    want = {}
    for r in rows:
        d = dict(zip(cols, (_norm(v) for v in r)))
        k = tuple(d[c] for c in key)
        assert k not in want, f"key repeated in SQL result: {k}"
        want[k] = d
    got = {}
    for r in df.collect():
        d = {c: _norm(r[c]) for c in df.columns}
        k = tuple(d[c] for c in key)
        assert k not in got, f"key repeated in Spark result: {k}"
        got[k] = d
    missing = [k for k in want if k not in got]
    extra = [k for k in got if k not in want]
    assert not missing and not extra, f"missing={missing[:5]} ({len(missing)}) extra={extra[:5]} ({len(extra)})"
    bad = []
    for k, w in want.items():
        g = got[k]
        for c in cols:
            if not _close(g[c], w[c], rel, abs_tol):
                bad.append((k, c, g[c], w[c]))
    assert not bad, f"{len(bad)} differing values, e.g. {bad[:5]}"
    return len(want)
