"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("event_log_lines", "transform_runs", "table_snapshots", "versioned_rows",
          "transform_requests", "orders")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except (TypeError, ValueError):
            return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm_value(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        seq = v.tolist() if isinstance(v, np.ndarray) else v
        return tuple(_norm_value(x) for x in seq)
    if type(v).__name__ == "Decimal":
        return round(float(v), 6)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    if pd.isna(v) if not isinstance(v, (str, bytes)) else False:
        return None
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return sorted(out, key=repr)


def compare(spark_df, data_dir: str, sql: str) -> tuple[bool, str]:
    got = spark_df.toPandas()
    want = duck(data_dir, sql)
    cols = list(spark_df.columns)
    if list(want.columns) != cols:
        return False, f"columns differ: spark {cols} duckdb {list(want.columns)}"
    a, b = rows_of(got, cols), rows_of(want, cols)
    if a == b:
        return True, f"{len(a)} rows equal"
    extra = [r for r in a if r not in b][:3]
    missing = [r for r in b if r not in a][:3]
    return False, f"spark {len(a)} rows, duckdb {len(b)}; only spark {extra}; only duckdb {missing}"
