"""Jobs that store the cleaned readings and the exploration reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.operators import bands, correlation, series, summaries
from airlens.operators.cleaning import clean_readings as clean_op
from airlens.plans.cleaning import CLEAN_READINGS_SQL, cleaned, raw
from airlens.operators.reshape import by_pollutant
from airlens.plans.reports import national_series
from airlens.schema import AQI_COLUMNS, CLEAN_COLUMNS, MEASURES
from airlens.sources import storage


# Both stores read back exactly the cleaned readings (DuckDB).
EXPORT_CLEAN_CSV_SQL = CLEAN_READINGS_SQL
PARTITIONED_CLEAN_WRITE_SQL = CLEAN_READINGS_SQL


def export_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned readings as CSV with a header into a new folder and read them back."""
    path = storage.new_run_folder(spark, "clean_csv")
    storage.write_csv(cleaned(spark, folder), path)
    return storage.read_clean_csv(spark, path)


def write_by_year(clean: DataFrame, path: str) -> None:
    """One partition folder per year, so readers of some years skip the rest."""
    storage.write_parquet(clean, path, partition_by=["year"])


def read_by_year(spark: SparkSession, path: str, years=None) -> DataFrame:
    """Cleaned readings stored by write_by_year; a year filter prunes partitions."""
    df = spark.read.parquet(path).withColumn("year", F.col("year").cast("int"))
    if years is not None:
        df = df.where(F.col("year").isin(list(years)))
    return df.select(*CLEAN_COLUMNS)


def partitioned_clean_write(spark: SparkSession, folder: str) -> DataFrame:
    """Store the cleaned readings with one partition per year and read them back."""
    path = storage.new_run_folder(spark, "clean_by_year")
    write_by_year(cleaned(spark, folder), path)
    return read_by_year(spark, path)


REPORTS = ("clean_readings", "daily_report", "state_ranking", "state_band_shares",
           "trend_report", "correlation_report")


def build_reports(clean: DataFrame) -> dict:
    """The exploration reports of one cleaned snapshot, by name."""
    return {
        "daily_report": summaries.daily_report(clean),
        "state_ranking": summaries.state_ranking(clean),
        "state_band_shares": bands.state_band_shares(clean),
        "trend_report": series.trend(national_series(clean)).select("pollutant", "date", "trend"),
        "correlation_report": correlation.correlation_report(clean),
    }


def run_report_suite(spark: SparkSession, raw_readings: DataFrame, output_root: str) -> DataFrame:
    """Clean once, store the snapshot, then store every report computed from that snapshot.

    All target folders are checked first, so an existing one fails the run
    before anything is written. Returns (report, rows).
    """
    targets = {name: f"{output_root.rstrip('/')}/{name}" for name in REPORTS}
    existing = [p for p in targets.values() if storage.exists(spark, p)]
    if existing:
        raise FileExistsError(f"report folders already exist: {existing}")
    storage.write_parquet(clean_op(raw_readings), targets["clean_readings"])
    snapshot = spark.read.parquet(targets["clean_readings"])
    for name, report in build_reports(snapshot).items():
        storage.write_parquet(report, targets[name])
    counts = [
        spark.read.parquet(path).select(F.lit(name).alias("report"), F.count("*").alias("rows"))
        for name, path in targets.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def report_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Clean once, store every exploration report from that snapshot, return their row counts."""
    return run_report_suite(spark, raw(spark, folder), storage.new_run_folder(spark, "report_suite"))


def state_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of AQI values per state and pollutant.

    percentile_approx keeps a bounded sketch per group (rank error about
    1/accuracy of the group size) and merges sketches across tasks, so a
    state with a large share of the rows costs no more memory than others.
    """
    probs = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    aggs = []
    for a, m in zip(AQI_COLUMNS, MEASURES):
        aggs += [F.count(a).alias(f"{m}_n"), F.percentile_approx(a, probs, accuracy).alias(f"{m}_q")]
    wide = clean.groupBy("state").agg(*aggs)
    long = by_pollutant(wide, ["state"], {"n": "{m}_n", "q": "{m}_q"}).where(F.col("n") > 0)
    return long.select(
        "pollutant", "state", "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_state_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of cleaned AQIs per state and pollutant."""
    return state_quantiles(cleaned(spark, folder))


# Jobs of this module, by name.
JOBS = (
    "export_clean_csv",
    "partitioned_clean_write",
    "report_suite",
    "approx_state_quantiles",
)
