"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("taxi_trips", "trips_legacy", "zone_lookup", "trip_files")


def _connect(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_frame(folder: str, sql: str) -> pd.DataFrame:
    return _connect(folder).execute(sql).df()


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of a DuckDB statement, NULL and NaN kept apart."""
    cur = _connect(folder).execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "")
        return (2, float(f"{v:.9g}"))
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return (3, pd.Timestamp(v).isoformat())
    if isinstance(v, dt.date):
        return (3, pd.Timestamp(v).isoformat())
    if isinstance(v, bool):
        return (4, int(v))
    if isinstance(v, int):
        return (2, float(v)) if abs(v) < 2**53 else (5, v)
    try:
        if pd.isna(v):
            return (0, "")
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    if hasattr(v, "as_tuple"):
        return _norm(float(v))
    return (6, str(v))


def assert_same(df, folder: str, sql: str, nan_as_null: bool = False) -> None:
    """The Spark DataFrame and the DuckDB statement return the same rows (any order).

    NULL and NaN are told apart unless ``nan_as_null`` is set.
    """
    names, duck = duck_rows(folder, sql)
    assert list(df.columns) == names, (list(df.columns), names)

    def key(record) -> tuple:
        return tuple((0, "") if nan_as_null and v == (1, "") else v for v in map(_norm, record))

    def same(x, y) -> bool:
        """Equal when rounded, or equal to 12 digits and on either side of a rounding edge."""
        floats = isinstance(x, float) and isinstance(y, float)
        return key([x]) == key([y]) or (floats and math.isclose(x, y, rel_tol=1e-12))

    a, b = (sorted(map(tuple, found), key=key) for found in (df.collect(), duck))
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    mismatches = [(x, y) for x, y in zip(a, b) if not all(map(same, x, y))]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
