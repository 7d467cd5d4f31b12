"""Forecast jobs: features, tree models, ARIMA and their comparison.

Every forecast trains on dates up to the end of 2014 and is scored on later
dates of the same series (the ARIMA stops at the end of 2016). Series are
daily means of the cleaned readings: national, per state or per site.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.operators import arima, drift, evaluation, features, next_year, trees
from airlens.operators.bands import group_day_values
from airlens.operators.cleaning import clean_readings
from airlens.operators.reshape import wide_to_long
from airlens.operators.summaries import daily_means, site_series
from airlens.plans.cleaning import cleaned, raw, with_clean
from airlens.plans.reports import national_series
from airlens.schema import AQI_COLUMNS, POLLUTANTS, SITE_KEYS
from airlens.sources import storage

MODELS = ("decision_tree", "random_forest", "boosted_trees", "arima")

FOURIER_TERMS_SQL = with_clean("""
, dates AS (SELECT DISTINCT date_local AS date FROM clean WHERE date_local IS NOT NULL)
SELECT date, CAST(dayofyear(date) AS INTEGER) AS doy,
       sin(2 * pi() * dayofyear(date) / 365.25) AS sin_1,
       cos(2 * pi() * dayofyear(date) / 365.25) AS cos_1,
       sin(4 * pi() * dayofyear(date) / 365.25) AS sin_2,
       cos(4 * pi() * dayofyear(date) / 365.25) AS cos_2
FROM dates
""")

CALENDAR_FEATURES_SQL = with_clean("""
, dates AS (SELECT DISTINCT date_local AS date FROM clean WHERE date_local IS NOT NULL)
, tr AS (SELECT date FROM dates WHERE year(date) <= 2014)
, di AS (SELECT CAST(day(date) AS VARCHAR) AS v, count(*) AS n FROM tr GROUP BY 1)
, mi AS (SELECT CAST(month(date) AS VARCHAR) AS v, count(*) AS n FROM tr GROUP BY 1)
, yi AS (SELECT CAST(year(date) AS VARCHAR) AS v, count(*) AS n FROM tr GROUP BY 1)
, dx AS (SELECT v, CAST(row_number() OVER (ORDER BY n DESC, v) - 1 AS INTEGER) AS idx FROM di)
, mx AS (SELECT v, CAST(row_number() OVER (ORDER BY n DESC, v) - 1 AS INTEGER) AS idx FROM mi)
, yx AS (SELECT v, CAST(row_number() OVER (ORDER BY n DESC, v) - 1 AS INTEGER) AS idx FROM yi)
, nd AS (SELECT CAST(count(*) AS INTEGER) AS n FROM dx)
, nm AS (SELECT CAST(count(*) AS INTEGER) AS n FROM mx)
, ny AS (SELECT CAST(count(*) AS INTEGER) AS n FROM yx)
, j AS (
  SELECT d.date, CASE WHEN year(d.date) <= 2014 THEN 'train' ELSE 'test' END AS split,
         coalesce(dx.idx, (SELECT n FROM nd)) AS day_index,
         coalesce(mx.idx, (SELECT n FROM nm)) AS month_index,
         coalesce(yx.idx, (SELECT n FROM ny)) AS year_index
  FROM dates d
  LEFT JOIN dx ON dx.v = CAST(day(d.date) AS VARCHAR)
  LEFT JOIN mx ON mx.v = CAST(month(d.date) AS VARCHAR)
  LEFT JOIN yx ON yx.v = CAST(year(d.date) AS VARCHAR))
SELECT date, split, day_index, month_index, year_index,
       list_concat(CASE WHEN day_index < (SELECT n FROM nd) THEN [day_index] ELSE [] END,
                   CASE WHEN month_index < (SELECT n FROM nm)
                        THEN [CAST((SELECT n FROM nd) + month_index AS INTEGER)] ELSE [] END,
                   CASE WHEN year_index < (SELECT n FROM ny)
                        THEN [CAST((SELECT n FROM nd) + (SELECT n FROM nm) + year_index AS INTEGER)]
                        ELSE [] END) AS active
FROM j
""")

TRAINING_MEAN_BASELINE_SQL = with_clean("""
, daily AS (SELECT date_local AS date, avg(no2_aqi) AS no2, avg(o3_aqi) AS o3,
                   avg(so2_aqi) AS so2, avg(co_aqi) AS co
            FROM clean WHERE date_local IS NOT NULL GROUP BY date_local)
, s AS (SELECT * FROM (
          SELECT 'NO2' AS pollutant, date, no2 AS value FROM daily
          UNION ALL SELECT 'O3', date, o3 FROM daily
          UNION ALL SELECT 'SO2', date, so2 FROM daily
          UNION ALL SELECT 'CO', date, co FROM daily) WHERE value IS NOT NULL)
, m AS (SELECT pollutant, avg(value) AS prediction FROM s WHERE year(date) <= 2014 GROUP BY pollutant)
, t AS (SELECT s.pollutant, s.date, s.value AS actual, m.prediction
        FROM s LEFT JOIN m ON s.pollutant = m.pollutant WHERE year(s.date) > 2014)
SELECT pollutant, date, actual, prediction,
       sqrt(avg((actual - prediction) * (actual - prediction)) OVER (PARTITION BY pollutant)) AS rmse,
       avg(abs(actual - prediction)) OVER (PARTITION BY pollutant) AS mae
FROM t
""")


def stored_days(spark: SparkSession, folder: str) -> DataFrame:
    """The national daily means, stored once so that every step reads this small table and not the delivery."""
    return _stored(daily_means(cleaned(spark, folder)), "national_days")


def _stored(rows: DataFrame, job: str) -> DataFrame:
    path = storage.new_run_folder(rows.sparkSession, job)
    storage.write_parquet(rows, path)
    return rows.sparkSession.read.parquet(path)


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Index and one-hot slots of day, month and year for each daily-series date."""
    return features.calendar_features(stored_days(spark, folder).select("date"))


def fourier_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Day of year and the yearly sin/cos regressors of each daily-series date."""
    return features.fourier_terms(daily_means(cleaned(spark, folder)).select("date"))


def _trees(spark: SparkSession, folder: str, model: str) -> DataFrame:
    days = stored_days(spark, folder)
    return trees.tree_forecast(wide_to_long(days), model, dates=days)


def decision_tree_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Regression-tree forecast of each pollutant's national daily AQI from 2015, with errors."""
    return _trees(spark, folder, "decision_tree")


def random_forest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Random-forest forecast of each pollutant's national daily AQI from 2015, with errors."""
    return _trees(spark, folder, "random_forest")


def boosted_trees_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient-boosted forecast of each pollutant's national daily AQI from 2015, with errors."""
    return _trees(spark, folder, "boosted_trees")


def training_mean_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """The training-period mean as a constant forecast of the test years, with errors."""
    return evaluation.training_mean_forecast(wide_to_long(stored_days(spark, folder)))


def arima_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Fourier regression with ARIMA errors per pollutant, forecasting 2015-2016, with errors."""
    return arima.arima_forecast(wide_to_long(stored_days(spark, folder)))


def state_days(spark: SparkSession, folder: str) -> DataFrame:
    """Every state's daily means, stored once: state, pollutant, date, value."""
    return _stored(group_day_values(cleaned(spark, folder), ["state"]), "state_days")


def state_arima_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The Fourier-regression ARIMA forecast fitted to every state's series in one job."""
    return arima.arima_forecast(state_days(spark, folder), ["state"])


def site_arima_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The Fourier-regression ARIMA forecast fitted to every site's series in one job."""
    values = site_series(cleaned(spark, folder)).drop("lines")
    return arima.arima_forecast(_stored(values, "site_days"), list(SITE_KEYS))


def all_series(clean: DataFrame) -> DataFrame:
    """National, state and site daily series in one table keyed by (level, series, pollutant)."""
    national = national_series(clean).select(
        F.lit("national").alias("level"), F.lit("").alias("series"), "pollutant", "date", "value")
    state = group_day_values(clean, ["state"]).select(
        F.lit("state").alias("level"), F.col("state").alias("series"), "pollutant", "date", "value")
    site = site_series(clean).select(
        F.lit("site").alias("level"), F.concat_ws("/", *SITE_KEYS).alias("series"), "pollutant", "date", "value")
    return national.unionByName(state).unionByName(site)


def fit_model_table(clean: DataFrame, train_end: str = "2014-12-31") -> DataFrame:
    """One fitted ARIMA model row per national, state and site series, in a single grouped job."""
    from airlens.functions.calendar import fourier_columns
    rows = all_series(clean).where(F.col("date") <= F.lit(train_end).cast("date"))
    rows = rows.withColumns(fourier_columns(F.col("date")))
    return arima.fit_by_series(rows, ["level", "series", "pollutant"])


def arima_model_table(spark: SparkSession, folder: str) -> DataFrame:
    """Fit every series' model once and store the table, partitioned by level, for later forecasts.

    The cleaned readings are stored first, as all three levels read them.
    """
    path = storage.new_run_folder(spark, "arima_models")
    storage.write_parquet(cleaned(spark, folder).select("state", *SITE_KEYS, "date_local", *AQI_COLUMNS), f"{path}/readings")
    models = fit_model_table(spark.read.parquet(f"{path}/readings"))
    storage.write_parquet(models, f"{path}/models", partition_by=["level"])
    return spark.read.parquet(f"{path}/models")


def model_forecasts(days: DataFrame) -> DataFrame:
    """Test predictions of the four models, labelled by model, from the national daily means.

    Each tree family fits its pollutants concurrently; the families run one
    after another, as more concurrent fits only queue on the scheduler.
    """
    series, dates = wide_to_long(days), days.select("date")
    tree_models = ("decision_tree", "random_forest", "boosted_trees")
    parts = [trees.tree_forecast(series, m, dates=dates).withColumn("model", F.lit(m)) for m in tree_models]
    parts.append(arima.arima_forecast(series).select(
        "pollutant", "date", "actual", "prediction", "rmse", "mae").withColumn("model", F.lit("arima")))
    return reduce(DataFrame.unionByName, parts).select(
        "model", "pollutant", "date", "actual", "prediction", "rmse", "mae")


def actual_vs_predicted(spark: SparkSession, folder: str) -> DataFrame:
    """Test actuals and predictions of the four models side by side, with each model's errors."""
    return model_forecasts(stored_days(spark, folder))


def forecast_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Training actuals, test actuals and predictions of each model on one axis."""
    days = stored_days(spark, folder)
    return timeline(days, model_forecasts(days))


def timeline(days: DataFrame, scored: DataFrame) -> DataFrame:
    """Segments train, test and predicted of each model's series: model, pollutant, date, segment, value."""
    train = wide_to_long(days).where(F.year("date") <= 2014)
    models = F.explode(F.array(*map(F.lit, MODELS))).alias("model")
    train_rows = train.select(models, "pollutant", "date", F.lit("train").alias("segment"), "value")
    test_rows = scored.select("model", "pollutant", "date", F.lit("test").alias("segment"),
                              F.col("actual").alias("value"))
    predicted = scored.select("model", "pollutant", "date", F.lit("predicted").alias("segment"),
                              F.col("prediction").alias("value"))
    return train_rows.unionByName(test_rows).unionByName(predicted)


def forecast_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Test errors of the four models and the training-mean yardstick, ranked per pollutant."""
    days = stored_days(spark, folder)
    baseline = evaluation.training_mean_forecast(wide_to_long(days)).withColumn(
        "model", F.lit("training_mean"))
    scored = model_forecasts(days).unionByName(baseline.select(
        "model", "pollutant", "date", "actual", "prediction", "rmse", "mae"))
    summary = scored.groupBy("model", "pollutant").agg(
        F.count("prediction").alias("n_test"), F.first("rmse", ignorenulls=True).alias("rmse"),
        F.first("mae", ignorenulls=True).alias("mae"))
    w = Window.partitionBy("pollutant").orderBy(F.asc_nulls_last("rmse"), "model")
    return summary.withColumn("rank", F.row_number().over(w))


def state_forest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """A random forest on calendar features for every state and pollutant."""
    return trees.forests_by_series(state_days(spark, folder), ["state"], storage.new_run_folder(spark, "state_forests"))


def run_forecast_suite(raw_readings: DataFrame, root: str, regressors: dict = trees.REGRESSORS) -> DataFrame:
    """Clean a delivery once, then fit, store and score all four models; fail before any work if `root` exists.

    Written under `root`: `days` (the national daily means), `models/` with each
    fitted model, `predictions` (made by the stored models) and `timeline`.
    Returns model, pollutant, n_train, n_test and the errors rounded to two
    decimals for every model and pollutant, also those without values.
    """
    spark = raw_readings.sparkSession
    if storage.exists(spark, root):
        raise FileExistsError(f"forecast folder already exists: {root}")
    storage.write_parquet(daily_means(clean_readings(raw_readings)), f"{root}/days")
    days = spark.read.parquet(f"{root}/days")
    series = wide_to_long(days)
    test = series.where(F.year("date") > 2014)
    scored = []
    for name, regressor in regressors.items():
        models = trees.fit_by_year(series, name, regressor=regressor(), dates=days)
        trees.store_pipelines(models, f"{root}/models/{name}")
        loaded = trees.load_pipelines(models, f"{root}/models/{name}")
        predicted = trees.predict(loaded, test.withColumnRenamed("value", "actual"))
        scored.append(evaluation.with_errors(predicted).withColumn("model", F.lit(name)))
    rows = features.split_by_date(series)
    storage.write_parquet(arima.fit_models(rows.where("split = 'train'")), f"{root}/models/arima")
    predicted = arima.score_models(spark.read.parquet(f"{root}/models/arima"), rows.where("split = 'test'"))
    scored.append(predicted.withColumn("model", F.lit("arima")))
    columns = ["model", "pollutant", "date", "actual", "prediction", "rmse", "mae"]
    storage.write_parquet(reduce(DataFrame.unionByName, [s.select(*columns) for s in scored]), f"{root}/predictions")
    predictions = spark.read.parquet(f"{root}/predictions")
    storage.write_parquet(timeline(days, predictions), f"{root}/timeline")

    every = spark.createDataFrame([(m, p) for m in MODELS for p in POLLUTANTS], "model string, pollutant string")
    trained = series.where(F.year("date") <= 2014).groupBy("pollutant").agg(F.count("*").alias("n_train"))
    errors = predictions.groupBy("model", "pollutant").agg(
        F.count("*").alias("n_test"), F.max("rmse").alias("rmse"), F.max("mae").alias("mae"))
    summary = every.join(trained, "pollutant", "left").join(errors, ["model", "pollutant"], "left")
    return evaluation.rounded_errors(summary.fillna(0, ["n_train", "n_test"])).select(
        "model", "pollutant", "n_train", "n_test", "rmse", "mae")


def forecast_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, store and score all four models on one cleaning of the delivery; their errors as published."""
    return run_forecast_suite(raw(spark, folder), storage.new_run_folder(spark, "forecast_suite"))


def next_year_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each pollutant's national daily AQI for the year after the data ends, by the model that did best on the last year."""
    path = storage.new_run_folder(spark, "next_year")
    return next_year.forecast_next_year(wide_to_long(stored_days(spark, folder)), path)


def refit_drifted_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Carry every state's stored forecast model into 2016, fitting only those again whose series drifted in 2015."""
    path = storage.new_run_folder(spark, "carried_forecasts")
    return drift.carry_forward(state_days(spark, folder), ["state", "pollutant"], path)


# Jobs of this module, by name.
JOBS = (
    "calendar_features",
    "fourier_terms",
    "training_mean_baseline",
    "decision_tree_forecast",
    "random_forest_forecast",
    "boosted_trees_forecast",
    "arima_forecast",
    "state_arima_forecast",
    "site_arima_forecast",
    "arima_model_table",
    "state_forest_forecast",
    "actual_vs_predicted",
    "forecast_timeline",
    "forecast_model_comparison",
    "forecast_suite",
    "next_year_forecast",
    "refit_drifted_forecasts",
)
