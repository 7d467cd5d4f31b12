"""Correlations of the numeric columns that a text delivery turns out to have."""

import math

import numpy as np
import pandas as pd

from airlens.operators.correlation import delivery_correlation


def test_equals_pairwise_correlations_of_pandas(spark):
    # Made-up columns: gaps, a large offset with a small spread, a constant, text, and one number only.
    rng = np.random.default_rng(5)
    x = rng.normal(size=300)
    frame = pd.DataFrame({"x": x, "far.off": 1e6 + x + rng.normal(size=300), "gaps": np.where(x > 0, x * x, np.nan),
                          "same": np.full(300, 0.1), "once": [3.5] + [np.nan] * 299})
    text = frame.astype(object).where(frame.notna(), None).map(lambda v: None if v is None else f" {v!r} ".replace("np.float64(", "").replace(")", ""))
    text.loc[0, "x"], frame.loc[0, "x"] = "n/a", np.nan
    text["town"] = "T1"
    delivery = spark.createDataFrame(text.values.tolist(), ", ".join(f"`{c}` string" for c in text.columns)).repartition(3)
    found = {(r.col_a, r.col_b): (r.n, r["corr"]) for r in delivery_correlation(delivery).collect()}
    assert len(found) == 25
    for (a, b), (n, r) in found.items():
        both = frame[a].notna() & frame[b].notna()
        assert n == both.sum()
        if n < 2 or frame[a][both].nunique() < 2 or frame[b][both].nunique() < 2:
            assert r is None, (a, b)
        else:
            assert math.isclose(r, np.corrcoef(frame[a][both], frame[b][both])[0, 1], rel_tol=1e-9), (a, b)


def test_a_delivery_without_numbers_or_lines_has_no_rows(spark):
    assert delivery_correlation(spark.createDataFrame([("T",)], "town string")).count() == 0
    assert delivery_correlation(spark.createDataFrame([], "aqi string")).count() == 0
