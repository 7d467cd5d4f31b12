"""Stored outputs: CSV round trip, year partitions, report suite, routing and feed merge."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from airlens.operators import merge_table, quality
from airlens.operators.cleaning import clean_readings
from airlens.plans import exports
from airlens.schema import CLEAN_SCHEMA
from airlens.sources import storage
from airlens.sources.tables import raw_columns, read_readings


def _new_path(name):
    return os.path.join(tempfile.mkdtemp(prefix="airlens-out-"), name)


def test_csv_round_trip_keeps_text_and_refuses_second_write(spark):
    # Invented place names with commas, quotes and accents, made up for the test.
    rows = [('Nörth, "Land"', "04", "Lake", "013", 'Säo "City", East', "0001",
             dt.date(2013, 4, 5), 31.0, None, 3.0, 6.0, 2013, 4, 5),
            ("Plain", "05", "Hill", "001", "", "0002", None, None, 40.0, None, 1.0, 2013, 2, 30),
            ("Padded ", "06", " Vale", "002", "  Two  Spaces ", "0003", None, 1.0, 2.0, 3.0, 4.0, 2014, 1, 1)]
    clean = spark.createDataFrame(rows, CLEAN_SCHEMA)
    path = _new_path("clean_csv")
    storage.write_csv(clean, path)
    back = storage.read_clean_csv(spark, path)
    assert back.schema == clean.schema
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0
    before = sorted(os.listdir(path))
    with pytest.raises(Exception):
        storage.write_csv(clean, path)
    assert sorted(os.listdir(path)) == before


def test_year_partitions_prune_to_one_year(spark, small):
    clean = clean_readings(read_readings(spark, small))
    path = _new_path("by_year")
    exports.write_by_year(clean, path)
    years = [r.year for r in clean.select("year").distinct().collect()]
    one = exports.read_by_year(spark, path, [years[0]])
    assert one.count() == clean.where(F.col("year") == years[0]).count()
    assert "PartitionFilters: [isnotnull(year" in one._jdf.queryExecution().executedPlan().toString() or \
        one.select("year").distinct().count() == 1
    assert exports.read_by_year(spark, path).count() == clean.count()


def test_report_suite_refuses_existing_targets(spark, small):
    root = _new_path("suite")
    counts = {r.report: r.rows for r in exports.run_report_suite(spark, read_readings(spark, small), root).collect()}
    assert set(counts) == set(exports.REPORTS) and counts["correlation_report"] == 100
    with pytest.raises(FileExistsError):
        exports.run_report_suite(spark, read_readings(spark, small), root)


def test_every_line_is_routed_exactly_once(spark, odd):
    raw = raw_columns(read_readings(spark, odd))
    path = _new_path("routed")
    quality.route_lines(raw, path)
    quarantine, accepted = (spark.read.parquet(f"{path}/{part}") for part in ("quarantine", "accepted"))
    assert accepted.columns == raw.columns
    assert quarantine.count() + accepted.count() == raw.count()
    assert quarantine.count() == quality.quarantined_lines(raw).count() > 0


def test_a_feed_rewrites_only_the_months_it_touches(spark):
    # Invented site-days and events, made up for the test.
    base = spark.createDataFrame(
        [("01", "001", "0001", dt.date(2013, month, 5), "NO2", 10.0 * month) for month in (1, 2, 3)],
        "state_code string, county_code string, site_num string, date date, pollutant string, aqi double")
    at = dt.datetime(2013, 6, 1)
    events = spark.createDataFrame(
        [(1, "01", "001", "0001", dt.date(2013, 2, 5), "no2 ", None, "delete", "A", at),
         (2, "01", "001", "0001", dt.date(2013, 2, 6), "NO2", 7.0, "upsert", "A", at)],
        "event_id bigint, state_code string, county_code string, site_num string, date_local date, "
        "pollutant string, aqi double, action string, source string, received_at timestamp_ntz")
    root = _new_path("months")
    merge_table.create(base, root)

    def files():
        return set(merge_table.read(spark, root).inputFiles())

    before = files()
    merge_table.apply_feed(spark, root, events)
    assert all("month=201302" in f for f in before ^ files())
    assert len(before & files()) == 2
    rows = {(r.date, r.aqi, r.origin) for r in merge_table.read(spark, root).collect()}
    assert rows == {(dt.date(2013, 1, 5), 10.0, "base"), (dt.date(2013, 2, 6), 7.0, "feed"),
                    (dt.date(2013, 3, 5), 30.0, "base")}
    merge_table.apply_feed(spark, root, events.limit(0))
    assert merge_table.read(spark, root).count() == 3


def test_a_large_month_is_written_by_several_tasks(spark, monkeypatch):
    # Invented site-days, made up for the test: one month has most rows.
    days = [("01", "001", f"{n:04}", dt.date(2013, 1 if n < 900 else 2 + n % 2, 5), "NO2", float(n)) for n in range(1000)]
    base = spark.createDataFrame(
        days, "state_code string, county_code string, site_num string, date date, pollutant string, aqi double")
    monkeypatch.setattr(merge_table, "TASK_ROWS", 100, raising=False)
    root = _new_path("large_month")
    merge_table.create(base, root)
    table = merge_table.read(spark, root)
    files = table.groupBy(F.input_file_name()).count().collect()
    assert max(f["count"] for f in files) < 200 and len(files) <= 10 + 3
    assert table.drop("origin").exceptAll(base).count() == 0 and table.count() == 1000


def test_csv_delivery_binds_columns_by_header_name(spark):
    from airlens.sources.tables import load_raw_readings, read_raw

    # Invented delivery lines, made up for the test; columns reordered, one extra.
    header = ("co_aqi", "extra", "state", "record_no", "state_code", "county", "county_code",
              "city", "site_num", "date_local", "no2_aqi", "o3_aqi", "so2_aqi")
    rows = [(" 6", "x", "Northland ", "1", "06", "Lake", "013", "Fairview", "0042", "2013-04-05", " 31", "31.0", "n/a"),
            ("7", "y", "Südland", "2", "07", "Hill", "001", "Ville, Nord", "0001", "04/05/2013", "30", "", "2")]
    path = _new_path("delivery.csv")
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in header)).write.options(
        header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    got = {r.record_no: r for r in load_raw_readings(read_raw(spark, path)).collect()}
    first, second = got[1], got[2]
    assert (first.state, first.state_code, first.site_num, first.co_aqi, first.no2_aqi, first.so2_aqi) == (
        "Northland ", "06", "0042", " 6", " 31", "n/a")
    assert (second.city, second.date_local, second.state) == ("Ville, Nord", "04/05/2013", "Südland")
    assert list(load_raw_readings(read_raw(spark, path)).columns)[:3] == ["record_no", "state", "state_code"]
