"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["exam_candidates", "exam_types", "exam_items", "student_survey", "passengers", "post_stream"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value, digits):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, np.ndarray):
        return tuple(_norm(v, digits) for v in value.tolist())
    if type(value) is datetime.date:
        return pd.Timestamp(value)
    if isinstance(value, pd.Timestamp):
        return value.tz_localize(None) if value.tzinfo else value
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(value, np.generic):
        return _norm(value.item(), digits)
    return value


def rows(df: pd.DataFrame, digits: int = 6) -> list:
    out = [tuple(_norm(v, digits) for v in rec) for rec in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), str(v)) for v in r))


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True).values() for r in df.collect()],
                        columns=df.columns)


def assert_same(spark_df, tables_dir: str, sql: str, digits: int = 6, any_order: bool = False):
    got = spark_rows(spark_df)
    want = duck(tables_dir, sql)
    if any_order:
        assert sorted(got.columns) == sorted(want.columns)
        want = want[list(got.columns)]
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows(got, digits), rows(want, digits)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
