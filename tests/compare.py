"""Multiset comparison of a Spark result with a DuckDB reference result."""

import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if v is pd.NaT:
        return None
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, float) else f"{v:.6g}") for v in row)


def rows_of(frame: pd.DataFrame, columns):
    frame = frame[list(columns)]
    return sorted((tuple(_norm(v) for v in r) for r in frame.itertuples(index=False, name=None)), key=_key)


def assert_same_rows(spark_df, duck_rel, rel_tol=1e-9, abs_tol=1e-9):
    """Compare a Spark DataFrame and a DuckDB result as multisets of rows."""
    columns = spark_df.columns
    got = rows_of(spark_df.toPandas(), columns)
    want_frame = duck_rel.df()
    assert list(want_frame.columns) == columns, (list(want_frame.columns), columns)
    want = rows_of(want_frame, columns)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for name, a, b in zip(columns, g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (name, g, w)
                else:
                    assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=abs_tol), (name, g, w)
            else:
                a = a.date() if hasattr(a, "date") and hasattr(b, "year") and not hasattr(b, "hour") and hasattr(a, "hour") else a
                b = b.date() if hasattr(b, "date") and hasattr(a, "year") and not hasattr(a, "hour") and hasattr(b, "hour") else b
                assert a == b, (name, g, w)
