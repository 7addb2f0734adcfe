"""Helpers that compare a Spark result with a reference result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["image_files", "image_frames", "float_bundle", "text_lines", "pgm_texts"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    # A reference query must never fill the disk with spill files.
    con.execute("SET max_temp_directory_size = '4GB'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, list):
        return [_norm(x) for x in v]
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        out.append(tuple(None if (not isinstance(x, (list, bytes, bytearray)) and not hasattr(x, "tolist")
                                  and pd.isna(x)) else _norm(x) for x in rec))
    return out


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, keys, rel: float = 1e-9, ordered: bool = False):
    """Same rows (doubles within ``rel``), matched by ``keys`` unless ``ordered``."""
    got = spark_df.toPandas()
    cols = list(expected.columns)
    assert sorted(got.columns) == sorted(cols), (list(got.columns), cols)
    g = rows_of(got, cols)
    e = rows_of(expected, cols)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    if not ordered:
        idx = [cols.index(k) for k in keys]
        keyf = lambda r: tuple((x is None, x) for x in (r[i] for i in idx))
        g = sorted(g, key=keyf)
        e = sorted(e, key=keyf)
    for a, b in zip(g, e):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), (a, b)
