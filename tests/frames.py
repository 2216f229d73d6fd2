"""Helpers to compare a Spark result with a DuckDB reference as unordered bags of rows."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "snap_files", "snap_scalars", "snap_singles", "snap_binaries", "snap_triples",
    "log_lines", "scan_manifest", "gw_catalog",
)


def data_root(scale: str) -> str:
    """The folder of one test scale (``sf0.01``, ``odd``...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, float(f"{float(v):.6e}")))
        else:
            out.append((2, str(v)))
    return out


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    data = [tuple(_norm(v) for v in r) for r in pdf[cols].itertuples(index=False, name=None)]
    return sorted(data, key=_key)


def close(a, b, rel=1e-7, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(float(a)) or math.isinf(float(b)):
            return float(a) == float(b)
        return abs(float(a) - float(b)) <= max(abs_, rel * max(abs(float(a)), abs(float(b))))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def diff(spark_df, con, sql: str, rel=1e-7, abs_=1e-9) -> str | None:
    """None when equal as bags of rows (floats within tolerance), else a short description."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    cols = list(got.columns)
    missing = [c for c in cols if c not in want.columns]
    if missing:
        return f"reference lacks columns {missing}"
    a, b = rows_of(got, cols), rows_of(want, cols)
    if len(a) != len(b):
        return f"row count {len(a)} != reference {len(b)}"
    for i, (ra, rb) in enumerate(zip(a, b)):
        for c, x, y in zip(cols, ra, rb):
            if not close(x, y, rel, abs_):
                return f"row {i} column {c}: {x!r} != reference {y!r}\n got {ra}\n ref {rb}"
    return None
