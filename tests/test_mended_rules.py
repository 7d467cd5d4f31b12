"""Rules with hand-written answers: correlation, trend, CSV text, forecasts of short series."""

import datetime

import numpy as np

from airlens.operators import correlation, quality, series
from airlens.operators.cleaning import clean_readings
from airlens.functions.parsing import parse_date, parse_number
from airlens.plans import cleaning
from airlens.schema import CLEAN_SCHEMA, TEXT_COLUMNS
from airlens.sources import storage, tables


def days(n, start=datetime.date(2014, 1, 1)):
    return [start + datetime.timedelta(k) for k in range(n)]


def test_constant_columns_have_no_correlation(spark):
    df = spark.createDataFrame([(0.1, float(k), 2.0 * k) for k in range(10)], "a double, b double, c double")
    r = {(x.col_a, x.col_b): x.corr for x in correlation.correlation_matrix(df.repartition(4), ["a", "b", "c"]).collect()}
    assert [r["a", "a"], r["a", "b"], r["b", "a"], r["b", "b"]] == [None, None, None, 1.0]
    assert abs(r["b", "c"] - 1) < 1e-12


def test_correlation_report_is_complete_without_rows(spark):
    assert correlation.correlation_report(spark.createDataFrame([], CLEAN_SCHEMA)).count() == 100


def test_one_huge_value_spoils_only_its_own_windows(spark):
    rows = [("NO2", day, 1e16 if k == 0 else 40.1) for k, day in enumerate(days(900))]
    found = series.trend(spark.createDataFrame(rows, "pollutant string, date date, value double")).orderBy("date").collect()
    assert abs(found[600].trend - 40.1) < 1e-9 and found[182].trend > 1e13


def test_a_line_break_after_a_value_is_not_part_of_it(spark):
    df = spark.createDataFrame([("31\n", "2012-01-01\n"), ("31", "2012-01-01")], "n string, d string")
    rows = df.select(parse_number("n").alias("n"), parse_date("d").alias("d")).collect()
    assert [tuple(r) for r in rows] == [(None, None), (31.0, datetime.date(2012, 1, 1))]


def test_text_survives_a_csv_delivery_with_its_own_headers(spark):
    odd = ['St "A" x, y', "\\N", "", " b ", "two\nlines", "\r\n", None, "é"]
    rows = [(t, *["1"] * 5, "2012-01-01", *["3"] * 4) for t in odd]
    path = storage.new_run_folder(spark, "test") + "/aqi_readings.csv"
    headers = ["State", "State Code", "County", "County Code", "City", "Site Num", "Date Local",
               "NO2 AQI", "O3 AQI", "SO2 AQI", "CO AQI"]
    storage.write_csv(spark.createDataFrame(rows, ", ".join(f"`{h}` string" for h in headers)), path)
    read = tables.load_raw_readings(tables.read_readings(spark, path.rsplit("/", 1)[0])).collect()
    assert {r.state for r in read} == set(odd) and all(r.co_aqi == "3" for r in read)


def test_cleaned_readings_are_stored_as_csv(spark, odd):
    stored = cleaning.clean_readings(spark, odd)
    assert "/clean_readings/" in stored.inputFiles()[0]
    direct = clean_readings(tables.read_readings(spark, odd))
    assert stored.exceptAll(direct).count() == direct.exceptAll(stored).count() == 0


def test_numeric_columns_tell_numbers_from_text(spark):
    df = spark.createDataFrame([("013", "a", 1.0), (" 1e3", "2", float("nan")), ("n/a", None, None)], "x string, y string, z double")
    assert sorted(tuple(r) for r in quality.numeric_columns(df).collect()) == [
        ("x", 1, 2, 0, True), ("y", 1, 1, 1, False), ("z", 2, 1, 0, True)]
    assert len(TEXT_COLUMNS) == 11
