"""Comma-separated deliveries, parsed once and stored as a Parquet table.

A record with too few or too many fields would shift values into wrong columns. It
is set aside with its text; all others pass unchanged. Spark parses a file with
line breaks inside quotes in one task, any other in parallel. A delivery is parsed
only once, and everything after reads the stored table in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.sources.storage import CSV_READ, csv_reading
from airlens.sources.versioned import numbered_folders

TEXT = "_record_text"
# Quoted parts of a record, in which commas separate nothing.
QUOTED = '"(?:[^"]++|"")*+"'


def store_records(spark: SparkSession, path: str, target: str) -> None:
    """Parse the CSV at `path` (a file or a folder of files, each with the header) into two new tables under `target`."""
    columns = spark.read.options(**CSV_READ).csv(path).columns
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in [*columns, TEXT])
    parsed = spark.read.options(**csv_reading(spark, path)).schema(schema).option("columnNameOfCorruptRecord", TEXT).csv(path)
    parsed.withColumn("broken", F.col(TEXT).isNotNull().cast("int")).write.partitionBy("broken").parquet(target)
    for missing in {0, 1}.difference(numbered_folders(spark, target, "broken=")):
        spark.createDataFrame([], schema).write.parquet(f"{target}/broken={missing}")


def whole_records(spark: SparkSession, target: str) -> DataFrame:
    """The records with as many fields as the header, all columns as text."""
    return spark.read.parquet(f"{target}/broken=0").drop(TEXT)


def broken_records(spark: SparkSession, target: str) -> DataFrame:
    """The text of each other record, its number of fields, and whether these are too few or too many."""
    stored = spark.read.parquet(f"{target}/broken=1")
    fields = F.length(F.regexp_replace(F.regexp_replace(TEXT, QUOTED, ""), "[^,]", "")) + 1
    reason = F.when(F.col("fields") < len(stored.columns) - 1, "too_few").otherwise("too_many")
    return stored.select(F.col(TEXT).alias("raw"), fields.alias("fields")).withColumn("reason", reason)
