"""Helpers for comparing Spark results with DuckDB reference statements."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections.abc import Sequence

import duckdb
import pandas as pd

TABLES = ("metric_history", "stream_records", "socket_lines", "metric_docs", "index_replies")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.01``, ``odd`` ...) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(sql: str, warehouse: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(warehouse, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "item") and not isinstance(value, (list, dict, str)):
        try:
            return value.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, list) and value and isinstance(value[0], tuple) and len(value[0]) == 2:
        return tuple(sorted((k, _norm(v)) for k, v in value))
    if isinstance(value, pd._libs.missing.NAType.__class__) or value is pd.NA:
        return None
    return value


def rows_of(frame: pd.DataFrame, columns: Sequence[str]) -> list[tuple]:
    out = []
    for rec in frame[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isinf(a) or math.isinf(b):
                return a == b
            return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def compare(actual: pd.DataFrame, expected: pd.DataFrame, columns: Sequence[str] | None = None,
            rel: float = 1e-9, max_report: int = 5) -> list[str]:
    """Multiset comparison of two frames; returns a list of differences (empty when equal)."""
    columns = list(columns or actual.columns)
    missing = [c for c in columns if c not in expected.columns]
    if missing:
        return [f"columns missing from expected: {missing}"]
    a = sorted(rows_of(actual, columns), key=_sort_key)
    e = sorted(rows_of(expected, columns), key=_sort_key)
    problems = []
    if len(a) != len(e):
        problems.append(f"row count {len(a)} != {len(e)}")
        sa, se = set(map(repr, a)), set(map(repr, e))
        problems += [f"only actual: {r}" for r in sorted(sa - se)[:max_report]]
        problems += [f"only expected: {r}" for r in sorted(se - sa)[:max_report]]
        return problems
    for ra, re_ in zip(a, e):
        if not all(_close(x, y, rel) for x, y in zip(ra, re_)):
            problems.append(f"{ra} != {re_}")
            if len(problems) >= max_report:
                break
    return problems
