"""Approximate reports against exact answers, and stored ARIMA models against direct forecasts."""

import math

from pyspark.sql import functions as F
from airlens.operators import quality
from airlens.operators.cleaning import clean_readings
from airlens.plans import exports, forecasts
from airlens.sources.tables import read_readings


def test_quantiles_are_values_within_rank_tolerance(spark, medium):
    clean = clean_readings(read_readings(spark, medium))
    got = exports.state_quantiles(clean).collect()
    assert got
    exact = clean.select("state", "no2_aqi", "o3_aqi", "so2_aqi", "co_aqi").toPandas()
    columns = {"NO2": "no2_aqi", "O3": "o3_aqi", "SO2": "so2_aqi", "CO": "co_aqi"}
    for r in got:
        values = sorted(exact.loc[exact.state == r.state, columns[r.pollutant]].dropna())
        assert r.n == len(values)
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values) + 1e-9


def test_approximate_sites_per_day_close_to_exact(spark, medium):
    raw = read_readings(spark, medium)
    approx = quality.approx_sites_per_state_day(raw)
    dated = raw.withColumn("date", F.try_to_date("date_local", "yyyy-MM-dd")).where(
        F.col("date_local").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.col("date").isNotNull())
    exact = dated.groupBy("state_code", "date").agg(F.count_distinct("county_code", "site_num").alias("exact"))
    joined = approx.join(exact, ["state_code", "date"], "full_outer").collect()
    assert all(r.sites is not None and r.exact is not None and r.sites >= 1 for r in joined)
    close = sum(1 for r in joined if abs(r.sites - r.exact) <= 0.05 * r.exact)
    assert close >= 0.95 * len(joined)
