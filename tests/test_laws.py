"""Laws the reports obey on the odd tables (nulls, repeated lines, repeated keys)."""

from pyspark.sql import functions as F

from airlens.operators import bands, cleaning, correlation, summaries
from airlens.sources.tables import read_readings


def _clean(spark, path):
    return cleaning.clean_readings(read_readings(spark, path))


def test_band_shares_sum_to_one_hundred(spark, odd):
    clean = _clean(spark, odd)
    for shares in (bands.state_band_shares(clean, keep_all_states=True), bands.county_band_shares(clean),
                   bands.state_year_band_shares(clean), bands.national_band_shares(clean)):
        total = F.col("good_pct") + F.col("moderate_pct") + F.col("unhealthy_pct") + F.col("bad_pct")
        assert shares.where(F.abs(total - 100) > 1e-9).count() == 0
    assert bands.state_band_shares(clean).where("good_pct <= 0").count() == 0


def test_correlation_is_symmetric_with_unit_diagonal(spark, odd):
    got = {(r.state, r.col_a, r.col_b): r.corr for r in correlation.state_correlation(_clean(spark, odd)).collect()}
    for (state, a, b), r in got.items():
        assert r == got[(state, b, a)]
        if a == b:
            assert r in (None, 1.0)
        elif r is not None:
            assert -1.0 <= r <= 1.0


def test_cleaning_ignores_row_order_and_partitioning(spark, odd):
    raw = read_readings(spark, odd)
    once = cleaning.clean_readings(raw)
    shuffled = cleaning.clean_readings(raw.orderBy(F.rand(3)).repartition(5))
    assert once.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(once).count() == 0


def test_funnel_is_monotone_and_state_means_are_row_weighted(spark, odd):
    funnel = {r.stage: r["count"] for r in cleaning.cleaning_funnel(read_readings(spark, odd)).collect()}
    assert funnel["input"] >= funnel["non_null"] >= funnel["min_year"] >= funnel["cleaned"]
    assert funnel["site_groups"] >= funnel["qualifying_groups"]
    clean = _clean(spark, odd)
    ranked = {(r.pollutant, r.state): r.mean_aqi for r in summaries.state_ranking(clean).collect()}
    direct = clean.groupBy("state").agg(F.avg("no2_aqi").alias("m")).collect()
    assert all(abs(ranked[("NO2", r.state)] - r.m) < 1e-12 for r in direct if r.m is not None)


def test_results_do_not_depend_on_broadcasting(spark, odd):
    from airlens.operators import registry
    from airlens.sources.tables import read_sites

    def run():
        clean = _clean(spark, odd)
        attrs = registry.readings_with_site_attributes(clean, read_sites(spark, odd))
        ranks = summaries.site_ranking(clean)
        return clean.collect(), attrs.collect(), ranks.collect()

    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    with_broadcast = run()
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        plan = cleaning.clean_readings(read_readings(spark, odd))._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
        without = run()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    for a, b in zip(with_broadcast, without):
        assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
