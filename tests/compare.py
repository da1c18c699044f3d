"""Helpers to compare a Spark result with a DuckDB result of reference SQL."""

import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(data_dir, f)}'")
    return con.execute(sql).df()


def _canon(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return "<null>"
    if isinstance(v, (float, np.floating)):
        return "nan" if math.isnan(v) else float(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return str([_canon(x) for x in v])
    if isinstance(v, (np.integer,)):
        return int(v)
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        return (ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts).isoformat()
    return v


def _eq(a, b) -> bool:
    # pandas turns missing numbers into NaN, so NaN and null compare equal here
    if a in ("nan", "<null>") and b in ("nan", "<null>"):
        return True
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(a)), abs(float(b)))
    return str(a) == str(b)


def _key(v):
    return round(v, 6) if isinstance(v, float) else v


def assert_same_rows(spark_df: pd.DataFrame, duck_df: pd.DataFrame) -> None:
    assert list(spark_df.columns) == list(duck_df.columns)
    assert len(spark_df) == len(duck_df)
    rows_a = sorted([tuple(_canon(v) for v in r) for r in spark_df.itertuples(index=False)],
                    key=lambda r: tuple(str(_key(v)) for v in r))
    rows_b = sorted([tuple(_canon(v) for v in r) for r in duck_df.itertuples(index=False)],
                    key=lambda r: tuple(str(_key(v)) for v in r))
    bad = [(a, b) for a, b in zip(rows_a, rows_b) if not all(_eq(x, y) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
