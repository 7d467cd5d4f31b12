"""Hand-built inputs for the cleaning, band, mean and decomposition rules."""

import datetime as dt
import random

import pytest

from airlens.operators import bands, cleaning, correlation, series, summaries
from airlens.schema import TEXT_COLUMNS

RAW_SCHEMA = ", ".join(f"{c} string" for c in ("record_no",) + TEXT_COLUMNS)


def line(site="0001", city="Alpha", date="2013-04-05", no2="30", o3="40", so2="5", co="6",
         state="Northland", county="Lake", state_code="04", county_code="013", record_no="1"):
    # Invented site and place names, made up for the test.
    return (record_no, state, state_code, county, county_code, city, site, date, no2, o3, so2, co)


def years(first, last, **kw):
    return [line(date=f"{y}-06-01", **kw) for y in range(first, last + 1)]


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_exactly_seven_years_is_kept(spark):
    rows = years(2010, 2015, site="0006") + years(2010, 2016, site="0007") + years(2010, 2017, site="0008")
    clean = cleaning.clean_readings(raw_df(spark, rows))
    assert {r.site_num for r in clean.collect()} == {"0007"}


def test_null_in_used_column_drops_line_and_can_drop_site(spark):
    rows = years(2010, 2016, site="0001")
    rows[2] = line(site="0001", date="2012-06-01", so2=None)
    clean = cleaning.clean_readings(raw_df(spark, rows))
    assert clean.count() == 0


def test_junk_text_survives_as_null_and_impossible_dates_become_null(spark):
    rows = years(2010, 2016, site="0001")
    rows.append(line(site="0001", date="2013-02-30", no2="n/a", o3=" 31", so2="31.0", co=""))
    out = {r.o3_aqi: r for r in cleaning.clean_readings(raw_df(spark, rows)).collect()}
    odd = out[31.0]
    assert odd.date_local is None and odd.no2_aqi is None and odd.so2_aqi == 31.0 and odd.co_aqi is None
    assert (odd.year, odd.month, odd.day) == (2013, 2, 30)


def test_any_qualifying_city_label_keeps_all_site_rows(spark):
    rows = years(2010, 2016, site="0005", city="Old") + years(2010, 2016, site="0005", city="New")
    rows += [line(site="0005", city="Brief", date="2012-02-01")]
    clean = cleaning.clean_readings(raw_df(spark, rows))
    assert clean.count() == 15


def test_site_renamed_midway_qualifies_under_neither_label(spark):
    rows = years(2010, 2012, site="0009", city="Before") + years(2013, 2016, site="0009", city="After")
    assert cleaning.clean_readings(raw_df(spark, rows)).count() == 0


def test_state_mean_is_row_weighted(spark):
    rows = years(2010, 2016, site="0001", no2="20")
    rows += [line(site="0001", date="2016-06-01", no2="20"), line(site="0001", date="2016-06-02", no2="20")]
    clean = cleaning.clean_readings(raw_df(spark, rows))
    means = {(r.pollutant, r.state): r.mean_aqi for r in summaries.state_ranking(clean).collect()}
    assert means[("NO2", "Northland")] == 20.0


def test_bands_use_unrounded_means_and_edges_fall_worse(spark):
    days = [49.5, 50.0, 99.5, 100.0, 149.5, 150.0]
    rows = [("S", dt.date(2015, 1, i + 1), "NO2", v) for i, v in enumerate(days)]
    values = spark.createDataFrame(rows, "state string, date date, pollutant string, value double")
    counts = bands.band_day_counts(values).collect()[0]
    assert (counts.good_days, counts.moderate_days, counts.unhealthy_days, counts.bad_days) == (1, 2, 2, 1)


def test_state_without_good_day_is_dropped_unless_asked(spark):
    rows = years(2010, 2016, site="0001", no2="120")
    clean = cleaning.clean_readings(raw_df(spark, rows))
    kept = bands.state_band_shares(clean).where("pollutant = 'NO2'").count()
    assert kept == 0
    full = bands.state_band_shares(clean, keep_all_states=True).where("pollutant = 'NO2'").collect()[0]
    assert full.unhealthy_pct == 100.0 and full.good_pct == 0.0


def _series(spark, values, start=dt.date(2015, 1, 1), shuffle=True):
    rows, day = [], start
    for i, v in enumerate(values):
        rows.append(("NO2", day, float(v)))
        day += dt.timedelta(days=1 + (i % 3))  # uneven gaps: positions, not days, count
    if shuffle:
        random.Random(7).shuffle(rows)
    return spark.createDataFrame(rows, "pollutant string, date date, value double").repartition(3)


def test_trend_counts_positions_on_uneven_dates(spark):
    got = series.decompose(_series(spark, range(1, 8)), period=3).orderBy("date").collect()
    assert [r.trend for r in got] == [None, 2.0, 3.0, 4.0, 5.0, 6.0, None]
    assert all(abs(r.seasonal) < 1e-12 for r in got)


def test_seasonal_component_of_repeating_pattern(spark):
    got = series.decompose(_series(spark, [9, 10, 11] * 3), period=3).orderBy("date").collect()
    assert all(abs(r.trend - 10.0) < 1e-12 for r in got[1:-1])
    assert [round(r.seasonal, 12) for r in got[:3]] == [-1.0, 0.0, 1.0]
    assert all(abs(r.resid) < 1e-12 for r in got[1:-1])


def test_short_series_has_null_components(spark):
    got = series.decompose(_series(spark, [1, 2, 3, 4, 5]), period=3).collect()
    assert all(r.trend is None and r.seasonal is None and r.resid is None for r in got)


def test_pairwise_complete_correlation(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, None, 5.0), (4.0, 3.0, 5.0), (None, 9.0, 5.0), (7.0, 8.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, k double")
    r = {(x.col_a, x.col_b): x.corr for x in correlation.correlation_matrix(df, ["a", "b", "k"]).collect()}
    assert r[("a", "b")] == pytest.approx(0.9332565, abs=1e-7)
    assert r[("a", "b")] == r[("b", "a")]
    assert r[("k", "b")] is None and r[("k", "k")] is None and r[("a", "a")] == 1.0


def test_global_row_number_matches_window_row_number(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from airlens.operators.ranking import global_row_number

    rows = [(f"g{i % 3}", float(i % 17), f"k{i:04d}") for i in range(900)]
    df = spark.createDataFrame(rows, "grp string, v double, k string").repartition(7)
    order = [F.desc("v"), F.col("k")]
    got = {(r.grp, r.k): r.rank for r in global_row_number(df, "grp", order).collect()}
    w = Window.partitionBy("grp").orderBy(*order)
    want = {(r.grp, r.k): r.rank for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == want


def test_band_applies_to_the_state_day_mean_not_to_readings(spark):
    rows = years(2010, 2016, site="0001", no2="20")
    rows.append(line(site="0001", date="2016-06-01", no2="80", record_no="2"))
    clean = cleaning.clean_readings(raw_df(spark, rows))
    counts = {r.pollutant: r for r in bands.state_band_counts(clean).collect()}["NO2"]
    # Six days at 20 and one day with readings 20 and 80: its mean, 50, is Moderate.
    assert (counts.good_days, counts.moderate_days, counts.total_days) == (6, 1, 7)
