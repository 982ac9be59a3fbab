"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("flux_readings", "feed_pulls", "archive_listings", "platforms", "detectors", "score_requests")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    if isinstance(v, (pd.Timestamp, np.datetime64)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        return float(v)
    return v


def _sort_key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, float):
            out.append((1, f"{x:.5e}"))
        else:
            out.append((1, repr(x)))
    return out


def _close(a, b, rel: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def rows_of(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in df.itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    got = spark_df.toPandas() if hasattr(spark_df, "toPandas") else spark_df
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got), rows_of(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    assert not bad, f"{len(bad)} rows differ, first:\n got      {bad[0][0]}\n expected {bad[0][1]}"


def assert_matches_sql(spark_df, data_dir: str, sql: str, rel: float = 1e-9) -> None:
    assert_same_rows(spark_df, duck(data_dir, sql), rel)
