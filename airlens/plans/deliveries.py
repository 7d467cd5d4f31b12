"""Taking in deliveries: one stored cleaned table, the reports made from it, and what a new delivery changes.

Under a root folder, every delivery that differs from the one before gets a folder
with its cleaned table and reports. The table `deliveries` names the current one
together with a mark of its lines; it is written last, so a stopped run leaves the
previous delivery in place.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.operators.cleaning import clean_readings
from airlens.plans.exports import build_reports
from airlens.schema import TEXT_COLUMNS
from airlens.sources import storage, versioned

# The columns that name a row of each report.
REPORT_KEYS = {
    "daily_report": ["date"],
    "state_ranking": ["pollutant", "state"],
    "state_band_shares": ["pollutant", "state"],
    "trend_report": ["pollutant", "date"],
    "correlation_report": ["col_a", "col_b"],
}
# Numbers that differ by no more than this are the same.
TOLERANCE = 1e-6


def mark_of(readings: DataFrame) -> str:
    """A mark of a delivery's lines, whatever their order: their number and the sum of their hashes."""
    total = F.sum(F.xxhash64(*TEXT_COLUMNS).cast("decimal(38,0)"))
    lines, hashes = readings.agg(F.count("*"), total).first()
    return f"{lines}:{hashes}"


def current(spark: SparkSession, root: str) -> tuple[str, str] | None:
    """Mark and folder of the current delivery, or None before the first."""
    if versioned.current_version(spark, f"{root}/deliveries") is None:
        return None
    return tuple(versioned.read_current(spark, f"{root}/deliveries").first())


def read_clean(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned readings of the current delivery, for any further report."""
    return spark.read.parquet(f"{current(spark, root)[1]}/clean_readings")


def take_delivery(readings: DataFrame, root: str) -> DataFrame:
    """Renew the cleaned table and all reports under `root`, and count what changed in each report.

    `readings` is a raw delivery. If its lines are those of the current delivery,
    nothing is cleaned or written. Returns report, old_rows, new_rows, and the
    numbers of rows added, removed and changed.
    """
    spark = readings.sparkSession
    before, mark = current(spark, root), mark_of(readings)
    folder = before[1] if before else None
    if not before or before[0] != mark:
        folder = f"{root}/{uuid.uuid4().hex}"
        storage.write_parquet(clean_readings(readings), f"{folder}/clean_readings")
        for name, report in build_reports(spark.read.parquet(f"{folder}/clean_readings")).items():
            storage.write_parquet(report, f"{folder}/{name}")
        versioned.write_next(spark.createDataFrame([(mark, folder)], "mark string, folder string"), f"{root}/deliveries")
    changes = []
    for name, keys in REPORT_KEYS.items():
        new = spark.read.parquet(f"{folder}/{name}")
        old = spark.read.parquet(f"{before[1]}/{name}") if before else new.limit(0)
        changes.append(changed_rows(old, new, keys).select(F.lit(name).alias("report"), "*"))
    return reduce(DataFrame.unionByName, changes)


def changed_rows(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """One row that counts the rows of both tables and those added, removed and changed, matched by `keys`."""
    def differs(name: str, kind: str) -> Column:
        a, b = F.col(f"old.{name}"), F.col(f"new.{name}")
        if kind in ("double", "float"):
            return (a.isNull() != b.isNull()) | F.coalesce(F.abs(a - b) > TOLERANCE, F.lit(False))
        return ~a.eqNullSafe(b)

    same_key = reduce(lambda x, y: x & y, [F.col(f"old.{k}") == F.col(f"new.{k}") for k in keys])
    both = old.withColumn("_here", F.lit(True)).alias("old").join(new.withColumn("_here", F.lit(True)).alias("new"), same_key, "full_outer")
    was, is_ = F.col("old._here").isNotNull(), F.col("new._here").isNotNull()
    other = reduce(lambda x, y: x | y, [differs(n, k) for n, k in new.dtypes if n not in keys], F.lit(False))
    return both.agg(
        F.count_if(was).alias("old_rows"), F.count_if(is_).alias("new_rows"), F.count_if(is_ & ~was).alias("added"),
        F.count_if(was & ~is_).alias("removed"), F.count_if(was & is_ & other).alias("changed"))
