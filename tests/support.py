"""Helpers shared by the tests: DuckDB views over a table folder and
order-insensitive comparison of result sets."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())  # as for a Spark row, which is a tuple
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if v is pd.NaT:
        return None
    return v


def rows_of_pandas(pdf: pd.DataFrame, columns: list[str], digits: int) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x, digits) for x in rec))
    return out


def rows_of_spark(df, columns: list[str], digits: int) -> list[tuple]:
    return [tuple(_norm(r[c], digits) for c in columns) for r in df.select(*columns).collect()]


def assert_same(spark_df, expected: pd.DataFrame, digits: int = 9, ordered: bool = False) -> None:
    cols = list(expected.columns)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = rows_of_spark(spark_df, cols, digits)
    want = rows_of_pandas(expected, cols, digits)
    if ordered:
        bad = [(i, g, w) for i, (g, w) in enumerate(zip(got, want)) if g != w]
        assert len(got) == len(want) and not bad, (len(got), len(want), bad[:5])
        return
    g, w = Counter(got), Counter(want)
    extra, missing = g - w, w - g
    assert not extra and not missing, (
        f"{len(got)} rows vs {len(want)} expected; "
        f"unexpected {list(extra.items())[:5]}; missing {list(missing.items())[:5]}")
