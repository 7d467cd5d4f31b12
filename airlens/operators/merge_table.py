"""The stored site-day table that the correction feed keeps current.

Rows are stored by month. A feed writes new files for the months its events fall
in and then a new list of the files that make up the table, so a reader sees the
table before or after a feed, never in between, and a stopped merge leaves it as
it was. One merge at a time may write to a table.
"""

import itertools
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.operators import feed
from airlens.operators.reshape import TASK_ROWS
from airlens.sources import versioned

ROWS = (
    "state_code string, county_code string, site_num string, date date, pollutant string, "
    "aqi double, origin string, received_at timestamp_ntz, event_id bigint, deleted boolean"
)


def _month(date: str):
    """yyyymm, or 0 without a date."""
    return F.coalesce(F.year(date) * 100 + F.month(date), F.lit(0))


def _folders(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder that holds each month now; there are as many as the calendar has months."""
    return {row.month: row.folder for row in versioned.read_current(spark, f"{root}/months").collect()}


def _read(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    return spark.read.schema(ROWS).parquet(*[f"{root}/{f}" for f in folders]) if folders else spark.createDataFrame([], ROWS)


def _by_month(rows: DataFrame) -> DataFrame:
    """Deal `rows` out in the order of their months, at most about TASK_ROWS to a task.

    Writing by month sorts all rows of a task in memory, so tasks must not grow with
    the table. Small months share a task; a large one is divided among several.
    """
    spark = rows.sparkSession
    counts = sorted((r.month, r.rows) for r in rows.groupBy("month").agg(F.count("*").alias("rows")).collect())
    total = sum(n for _, n in counts)
    size = max(1, min(TASK_ROWS, -(-total // spark.sparkContext.defaultParallelism)))
    starts = itertools.accumulate((n for _, n in counts), initial=0)
    months = spark.createDataFrame(
        [(month, n, start) for (month, n), start in zip(counts, starts)], "month int, _rows bigint, _start bigint")
    place = F.col("_start") + F.pmod(F.xxhash64(*feed.FEED_KEYS), F.col("_rows"))
    placed = rows.join(F.broadcast(months.coalesce(1)), "month").withColumn("_task", F.floor(place / size).cast("int"))
    return placed.repartitionById(max(1, -(-total // size)), "_task").drop("_rows", "_start", "_task")


def _store(rows: DataFrame, root: str, others: dict[int, str]) -> None:
    """Write `rows` as the new state of their months, next to the `others`."""
    spark, part = rows.sparkSession, f"rows/{uuid.uuid4().hex}"
    # Kept on disk meanwhile, as they are counted first and then written.
    rows = rows.withColumn("month", _month("date")).persist(StorageLevel.DISK_ONLY)
    _by_month(rows).write.partitionBy("month").parquet(f"{root}/{part}")
    rows.unpersist()
    months = versioned.numbered_folders(spark, f"{root}/{part}", "month=")
    folders = others | {month: f"{part}/month={month}" for month in months}
    listed = spark.createDataFrame(list(folders.items()), "month int, folder string")
    versioned.write_next(listed.coalesce(1), f"{root}/months")


def create(base: DataFrame, root: str) -> None:
    """Store a site-day base (keys, aqi) as a merge table; an existing table stays as it is."""
    if versioned.current_version(base.sparkSession, f"{root}/months") is None:
        _store(feed.as_merge_table(base), root, {})


def apply_feed(spark: SparkSession, root: str, events: DataFrame) -> None:
    """Merge feed events into the table; each key keeps the newest event ever seen.

    Applying the same feed again, or feeds in any order, changes nothing more.
    """
    latest = feed.latest_events(feed.normalize_events(events))
    by_month = latest.groupBy(_month("date").alias("month")).agg(F.count("*").alias("events"))
    touched = {row.month: row.events for row in by_month.collect()}
    if touched:
        folders = _folders(spark, root)
        rows = _read(spark, root, [folders[m] for m in touched.keys() & folders.keys()])
        merged = feed.apply_events(rows, latest, rows.count() + sum(touched.values()))
        _store(merged, root, {m: f for m, f in folders.items() if m not in touched})


def read(spark: SparkSession, root: str) -> DataFrame:
    """The merged readings: keys, aqi and origin; deleted keys left out."""
    return feed.visible_rows(_read(spark, root, list(_folders(spark, root).values())))
