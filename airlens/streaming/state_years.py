"""A yearly air-quality report per state, kept current while readings and corrections arrive.

Both arrive as one stream of files, in any order. A batch stores its lines and
events by month, then works out again only the state-days that they touch, from all
that has arrived for them, and renews the report. As these values are never changed
by adding and subtracting, late, repeated and deleted ones give the same report as a
full recomputation, and a batch that is replayed after a stop counts nothing twice.

State folders:
    <state>/checkpoint   how far both kinds of files have been read
    <state>/year_lines, <state>/year_events   what has arrived, by batch and month
    <state>/state_days, <state>/report        tables as of each finished batch
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.functions.bands import band_count_aggs
from airlens.functions.parsing import parse_date
from airlens.operators import feed
from airlens.schema import AQI_COLUMNS, SITE_KEYS
from airlens.sources import storage, versioned
from airlens.streaming.sources import delivery_stream, run_until_caught_up

LINES = "record_no bigint, " + ", ".join(f"{c} string" for c in (*SITE_KEYS, "date_local", *AQI_COLUMNS))
EVENTS = (
    "event_id bigint, state_code string, county_code string, site_num string, date_local date, "
    "pollutant string, aqi double, action string, source string, received_at timestamp_ntz"
)
STATE_DAYS = "state_code string, date date, pollutant string, aqi double"


def state_days(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Mean AQI per state, date and pollutant over the sites that have a value once the events are applied."""
    latest = feed.latest_events(feed.normalize_events(events))
    merged = feed.merge_latest(feed.site_day_readings(lines).drop("lines"), latest)
    return merged.groupBy("state_code", "date", "pollutant").agg(F.avg("aqi").alias("aqi"))


def year_report(days: DataFrame) -> DataFrame:
    """Per state, year and pollutant: days with a value, their mean and highest AQI, and the days in each band."""
    return days.groupBy("state_code", F.year("date").alias("year"), "pollutant").agg(
        F.count("*").alias("days"), F.avg("aqi").alias("mean_aqi"), F.max("aqi").alias("max_aqi"),
        *band_count_aggs(F.col("aqi")))


def stream_state_year_report(spark: SparkSession, source: str, state: str, readings: str = "aqi_readings*.parquet",
                             events: str = "aqi_feed*.parquet", max_files_per_trigger: int | None = None) -> None:
    """Take in all files of readings and events that have arrived in `source` and bring the report up to date.

    `readings` and `events` are patterns of file names; either kind may be missing so far.
    """
    line, event = (F.struct(*[F.col(f.split()[0]) for f in s.split(", ")]) for s in (LINES, EVENTS))
    lines = delivery_stream(spark, source, readings, max_files_per_trigger, LINES).select(
        line.alias("line"), F.lit(None).cast(f"struct<{_fields(EVENTS)}>").alias("event"))
    corrections = delivery_stream(spark, source, events, max_files_per_trigger, EVENTS).select(
        F.lit(None).cast(f"struct<{_fields(LINES)}>").alias("line"), event.alias("event"))

    def commit(batch: DataFrame, batch_id: int) -> None:
        take_batch(batch, batch_id, state)

    run_until_caught_up(lines.unionByName(corrections).writeStream.foreachBatch(commit), f"{state}/checkpoint")


def take_batch(batch: DataFrame, batch_id: int, state: str) -> None:
    """Store a batch of lines and events and renew the state-days they touch; a batch taken before changes nothing."""
    spark = batch.sparkSession
    if batch_id in versioned.committed_versions(spark, f"{state}/report"):
        return
    # Copies of a line or event collapse in each task, before anything is shuffled.
    lines = batch.where("line is not null").select("line.*").dropDuplicates(["record_no"])
    _store(lines.withColumn("month", _month(parse_date("date_local"))).where("month is not null"), f"{state}/year_lines", batch_id)
    events = batch.where("event is not null").select("event.*").dropDuplicates(["event_id"])
    _store(events.withColumn("month", _month(F.col("date_local"))), f"{state}/year_events", batch_id)

    new_lines = _stored(spark, f"{state}/year_lines", LINES).where(F.col("batch") == batch_id)
    new_events = _stored(spark, f"{state}/year_events", EVENTS).where(F.col("batch") == batch_id)
    touched = new_lines.select("state_code", parse_date("date_local").alias("date"), "month").unionByName(
        new_events.select("state_code", F.col("date_local").alias("date"), "month")).distinct().persist()
    months = [row.month for row in touched.select("month").distinct().collect()]  # at most those of the calendar

    def arrived(table: str, schema: str, date: Column) -> DataFrame:
        rows = _stored(spark, f"{state}/{table}", schema).where(F.col("month").isin(months)).withColumn("date", date)
        return rows.join(touched.select("state_code", "date"), ["state_code", "date"], "left_semi").drop("date", "batch", "month")

    renewed = state_days(arrived("year_lines", LINES, parse_date("date_local")), arrived("year_events", EVENTS, F.col("date_local")))
    if batch_id:
        before = spark.read.schema(STATE_DAYS).parquet(versioned.version_path(f"{state}/state_days", batch_id - 1))
        renewed = renewed.unionByName(before.join(touched, ["state_code", "date"], "left_anti"))
    versioned.write_next(renewed, f"{state}/state_days", version=batch_id)
    days = spark.read.schema(STATE_DAYS).parquet(versioned.version_path(f"{state}/state_days", batch_id))
    versioned.write_next(year_report(days), f"{state}/report", version=batch_id)
    touched.unpersist()


def read_state_year_report(spark: SparkSession, state: str) -> DataFrame:
    """The report as of the last finished batch."""
    return versioned.read_current(spark, f"{state}/report")


def _fields(schema: str) -> str:
    return schema.replace(" ", ":").replace(",:", ",")


def _month(date: Column) -> Column:
    return F.year(date) * 100 + F.month(date)


def _store(rows: DataFrame, root: str, batch_id: int) -> None:
    """Write a batch's rows by month, once, each month by few tasks."""
    path = f"{root}/batch={batch_id}"
    if not storage.committed(rows.sparkSession, path):
        rows.hint("rebalance", F.col("month")).write.mode("overwrite").partitionBy("month").parquet(path)


def _stored(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All rows stored so far, with their batch and month."""
    return spark.read.schema(f"{schema}, batch int, month int").parquet(root)
