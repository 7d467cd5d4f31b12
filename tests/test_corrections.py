"""Reports on corrected and suspect values, with answers worked out by hand."""

import datetime as dt

from airlens.operators import bands

DAY = dt.date(2013, 4, 5)
# Invented readings and events, made up for the tests.
KEYS = "state_code string, county_code string, site_num string, date date, pollutant string"
EVENTS = f"{KEYS}, event_id bigint, action string, aqi double, received_at timestamp_ntz, valid boolean"


def _event(site, number, action, aqi, hour, valid=True):
    return ("01", "001", site, DAY, "NO2", number, action, aqi, dt.datetime(2013, 5, 1, hour), valid)


def _base(spark):
    return spark.createDataFrame([("01", "001", site, DAY, "NO2", aqi) for site, aqi in
                                  (("1", 40.0), ("2", 50.0))], f"{KEYS}, aqi double")


def test_tied_pollutants_count_for_the_first(spark):
    days = spark.createDataFrame(
        [("A", dt.date(2013, 1, 1), 10.0, 10.0, None, None), ("A", dt.date(2013, 1, 2), None, None, None, 150.0),
         ("A", dt.date(2013, 1, 3), None, None, None, None)],
        "state string, date date, no2 double, o3 double, so2 double, co double")
    [row] = bands.annual_report(days).collect()
    assert (row.days, row.max_aqi, row.good_days, row.bad_days) == (2, 150.0, 1, 1)
    assert (row.no2_days, row.o3_days, row.so2_days, row.co_days) == (1, 0, 0, 1)
