"""Row-set comparison of a Spark result with a DuckDB result, tolerant on doubles."""

from __future__ import annotations

import datetime
import json
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["daily_bars", "intraday_bars", "index_members", "feed_records", "refresh_requests",
          "forecast_models"]


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _canonical_json(v):
    """JSON text compared as parsed JSON: keys sorted, every number as a double."""
    def walk(x):
        if isinstance(x, bool) or x is None or isinstance(x, str):
            return x
        if isinstance(x, (int, float)):
            return float(x)
        if isinstance(x, list):
            return [walk(y) for y in x]
        return {k: walk(y) for k, y in x.items()}
    try:
        return "json:" + json.dumps(walk(json.loads(v)), sort_keys=True)
    except ValueError:
        return v


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, str) and v[:1] in ("[", "{"):
        return _canonical_json(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None).to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def _rows(pdf: pd.DataFrame, cols):
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{round(v, 3):.3f}"))
        else:
            key.append((2, str(v)))
    return key


def _close(a, b, rel=1e-7, abs_=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_result, rel=1e-7, abs_=1e-6):
    """``duck_result`` is ``(column_names, rows)`` from DuckDB's ``fetchall``."""
    cols = list(spark_df.columns)
    names, duck_rows = duck_result
    assert sorted(cols) == sorted(names), (cols, names)
    pos = [names.index(c) for c in cols]
    a = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    b = sorted((tuple(_norm(r[i]) for i in pos) for r in duck_rows), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, rel, abs_) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def duck_rows(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()
