"""Carrying stored forecast models into a new year, fitting only drifted series again.

Each value of the new year is predicted from those before it. The errors, in
standard deviations of the model's training errors, feed two running sums, one for
values above and one for values below the prediction (CUSUM). A series has drifted
on the day a sum passes the limit.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.functions.calendar import fourier_columns, fourier_names
from airlens.operators import arima
from airlens.operators.reshape import spread_groups

SLACK, LIMIT = 0.5, 5.0


def first_drift(errors: np.ndarray) -> int | None:
    """Position of the first standardised error at which a running sum passes LIMIT."""
    up = down = 0.0
    for k, z in enumerate(errors.tolist()):
        up, down = max(0.0, up + z - SLACK), max(0.0, down - z - SLACK)
        if up > LIMIT or down > LIMIT:
            return k
    return None


def follow(models: DataFrame, values: DataFrame, keys: list[str]) -> DataFrame:
    """Models moved past `values` (keys, date, value), with the date on which each series drifted or null.

    Models that were never fitted stay as they are.
    """
    names = fourier_names(2)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in models.schema) + ", drift_date date"

    def run(model: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if model.empty:
            return pd.DataFrame(columns=[*model.columns, "drift_date"])
        row, drifted = model.iloc[0].to_dict(), None
        if row["status"] == "ok" and len(rows):
            rows = rows.sort_values("date")
            row, errors = arima.advance(row, rows["value"].to_numpy(float), rows[names].to_numpy(float))
            at = first_drift(errors / np.sqrt(row["sigma2"]))
            drifted = None if at is None else rows["date"].iloc[at]
            row["last_date"] = rows["date"].iloc[-1]
        return pd.DataFrame([row | {"drift_date": drifted}]).astype({c: "Int32" for c in ("p", "d", "q")})

    rows = values.withColumns(fourier_columns(F.col("date"))).select(*keys, "date", "value", *names)
    return models.groupBy(*keys).cogroup(spread_groups(rows, keys).groupBy(*keys)).applyInPandas(run, schema)


def carry_forward(series: DataFrame, keys: list[str], path: str, year: int = 2016) -> DataFrame:
    """Forecast `year` with models fitted two years before it, renewed only where the year between shows drift.

    `series` is (keys, date, value), a stored table. Written under `path`: the
    first `models`, the `followed` ones with their drift dates, and the `renewed`
    ones. Returns keys, date, actual, prediction, drift_date, refitted and status
    for every date of `year`; predictions are made in one go from its beginning.
    """
    spark = series.sparkSession
    of_year = F.year("date")
    arima.fit_by_series(series.where(of_year < year - 1).withColumns(fourier_columns(F.col("date"))), keys).write.parquet(f"{path}/models")
    follow(spark.read.parquet(f"{path}/models"), series.where(of_year == year - 1), keys).write.parquet(f"{path}/followed")
    followed = spark.read.parquet(f"{path}/followed")
    steady = followed.where("status = 'ok' and drift_date is null").drop("drift_date")
    known = series.where(of_year < year).join(steady.select(*keys), keys, "left_anti")
    again = arima.fit_by_series(known.withColumns(fourier_columns(F.col("date"))), keys)
    steady.withColumn("refitted", F.lit(False)).unionByName(again.withColumn("refitted", F.lit(True))).write.parquet(f"{path}/renewed")
    renewed = spark.read.parquet(f"{path}/renewed")

    ahead = series.where(of_year == year)
    predicted = arima.forecast_by_series(renewed.drop("refitted"), ahead.withColumns(fourier_columns(F.col("date"))), keys)
    told = ahead.withColumnRenamed("value", "actual").join(predicted.select(*keys, "date", "prediction", "status"), [*keys, "date"])
    told = told.join(followed.select(*keys, "drift_date"), keys, "left").join(renewed.select(*keys, "refitted"), keys, "left")
    # A series that begins in `year` has no values to fit a model on.
    return told.fillna(True, ["refitted"]).select(*keys, "date", "actual", "prediction", "drift_date", "refitted", "status")
