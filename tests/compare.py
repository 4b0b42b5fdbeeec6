"""Helpers that compare a Spark result with the same result computed by DuckDB."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = [
    "upload_requests", "wallet_rows", "agent_rows", "wallet_json", "umtn_rows", "scan_cells",
    "bank_lines", "ledger_history", "score_assignments", "score_factors", "score_bands",
]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, datetime.date) and isinstance(b, datetime.date) and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same(spark_df, con, sql, rel=1e-9, abs_tol=1e-6, loose=None):
    """Equal as bags of rows; floats compared with tolerances.

    ``loose`` maps column names to an absolute tolerance (for values rounded
    to 2 places, where two engines may round a tie differently).
    """
    columns = spark_df.columns
    expected_df = con.execute(sql).fetchdf()
    assert list(expected_df.columns) == columns, (list(expected_df.columns), columns)
    got = sorted(_rows([r.asDict() for r in spark_df.collect()], columns), key=_sort_key)
    expected = sorted(_rows(expected_df.to_dict("records"), columns), key=_sort_key)
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)} expected"
    loose = loose or {}
    for g, e in zip(got, expected):
        for c, a, b in zip(columns, g, e):
            tol = loose.get(c, abs_tol)
            assert _close(a, b, rel, tol), f"column {c}: {a!r} != {b!r}\n got {g}\n exp {e}"
