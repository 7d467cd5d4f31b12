"""Reading the input tables.

A folder of tables holds one Parquet file (or folder) per table name:
aqi_readings, aqi_feed, monitor_sites and state_areas. A raw delivery may also
be comma-separated text with a header; either way columns are bound by name,
never by position, so extra or reordered columns change nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.schema import RAW_COLUMNS, TEXT_COLUMNS
from airlens.sources import csv_records
from airlens.sources.storage import exists, new_run_folder

READINGS = "aqi_readings"
FEED = "aqi_feed"
SITES = "monitor_sites"
STATES = "state_areas"


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table in a folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A named Parquet table of a folder."""
    return spark.read.parquet(table_path(folder, name))


def column_name(header: str) -> str:
    """The column that a header names: lower case, with underscores for spaces; other headers stay."""
    name = header.strip().lower().replace(" ", "_")
    return name if name in RAW_COLUMNS else header


def read_columns(spark: SparkSession, path: str) -> DataFrame:
    """All columns of the delivery at `path`: text from CSV, as stored from Parquet.

    CSV is read with its header and no type inference, so codes keep their
    leading zeros; headers such as "State Code" or "NO2 AQI" are known too, and
    quoted text may hold commas, quotes and line breaks. It is parsed once, into
    a new table, which leaves out records with too few or too many fields.
    """
    if not path.rstrip("/").lower().endswith(".csv"):
        return spark.read.parquet(path)
    stored = new_run_folder(spark, "csv_records")
    csv_records.store_records(spark, path, stored)
    df = csv_records.whole_records(spark, stored)
    return df.toDF(*[column_name(c) for c in df.columns])


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """The raw delivery at `path`, Parquet or CSV, every analysis column as text and bound by its name."""
    df = read_columns(spark, path)
    return df.withColumns(
        {c: F.col(c).cast("string") for c in TEXT_COLUMNS if c in df.columns}
    )


def readings_path(spark: SparkSession, folder: str) -> str:
    """Where the readings delivery of a folder lies, as Parquet or else as CSV."""
    path = table_path(folder, READINGS)
    delivered = f"{folder.rstrip('/')}/{READINGS}.csv"
    return delivered if exists(spark, delivered) and not exists(spark, path) else path


def read_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The readings delivery of a folder, analysis columns as text."""
    return read_raw(spark, readings_path(spark, folder))


def load_raw_readings(raw: DataFrame) -> DataFrame:
    """record_no and the eleven analysis columns, as delivered text.

    Values pass unchanged: no trimming, case change or conversion.
    """
    cols = [F.col("record_no").cast("bigint").alias("record_no")] if "record_no" in raw.columns else [
        F.lit(None).cast("bigint").alias("record_no")
    ]
    return raw.select(*cols, *[F.col(c).cast("string").alias(c) for c in TEXT_COLUMNS])


def raw_columns(raw: DataFrame) -> DataFrame:
    """All 29 delivery columns in file order."""
    return raw.select(*RAW_COLUMNS)


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The correction feed of a folder."""
    return read_table(spark, folder, FEED)


def read_sites(spark: SparkSession, folder: str) -> DataFrame:
    """The site registry of a folder."""
    return read_table(spark, folder, SITES)


def read_states(spark: SparkSession, folder: str) -> DataFrame:
    """The state code list of a folder."""
    return read_table(spark, folder, STATES)
