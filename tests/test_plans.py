"""Physical plans keep the properties the jobs rely on at scale."""

import re

from airlens.operators import cleaning, series, summaries
from airlens.plans.reports import national_series
from airlens.sources.tables import read_readings


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_analysis_columns_and_pushes_null_checks(spark, small):
    plan = plan_of(cleaning.clean_readings(read_readings(spark, small)))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        assert "address" not in schema and "no2_mean" not in schema and "record_no" not in schema
    assert "PushedFilters: [IsNotNull(site_num)" in plan


def test_decomposition_windows_share_one_series_exchange(spark, small):
    clean = cleaning.clean_readings(read_readings(spark, small))
    plan = plan_of(series.decompose(national_series(clean)))
    assert plan.count("Exchange hashpartitioning(pollutant") == 1


def test_state_means_aggregate_before_the_shuffle(spark, small):
    clean = cleaning.clean_readings(read_readings(spark, small))
    plan = plan_of(summaries.state_ranking(clean))
    assert "partial_avg" in plan
    assert plan.index("Exchange hashpartitioning(state") < plan.index("partial_avg")
