"""Stored forecast models carried into a new year."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlens.operators import drift
from airlens.sources.storage import new_run_folder


def test_only_drifted_and_new_series_are_fitted_again(spark):
    rng = np.random.default_rng(3)
    rows = []
    for state, shift, first in (("drifts", 6.0, 2013), ("steady", 0.0, 2013), ("new", 0.0, 2015), ("later", 0.0, 2016)):
        day = dt.date(first, 1, 1)
        while day.year < 2017:
            noise = rng.normal() * (0.3 if day.year == 2015 else 1)  # calm in 2015, so that nothing else passes the limit
            rows.append((state, "O3", day, float(30 + noise + shift * (day >= dt.date(2015, 7, 1)))))
            day += dt.timedelta(days=1)
    series = spark.createDataFrame(rows, "state string, pollutant string, date date, value double").cache()

    def carried(table):
        return drift.carry_forward(table, ["state", "pollutant"], new_run_folder(spark, "test-drift")).orderBy("state", "date").collect()

    found = carried(series)
    by_state = {state: [r for r in found if r.state == state] for state in ("drifts", "steady", "new", "later")}
    assert all(len(own) == 366 for own in by_state.values())
    assert {s: {r.refitted for r in own} for s, own in by_state.items()} == {"drifts": {True}, "steady": {False}, "new": {True}, "later": {True}}
    assert {r.drift_date for r in by_state["drifts"]} <= {dt.date(2015, 7, d) for d in range(1, 5)}
    assert {r.drift_date for s in ("steady", "new", "later") for r in by_state[s]} == {None}
    assert {(r.prediction, r.status) for r in by_state["later"]} == {(None, "no_training_data")}
    assert all(r.status == "ok" and abs(r.prediction - 30) < 1 for s in ("steady", "new") for r in by_state[s])
    changed = carried(series.withColumn("value", F.when(F.year("date") == 2016, 0.0).otherwise(F.col("value"))))
    assert [r[:3] + r[4:] for r in map(tuple, found)] == [r[:3] + r[4:] for r in map(tuple, changed)]
