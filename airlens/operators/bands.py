"""Quality-band day counts and shares.

A group-day value (state-day, county-day, national day) is the unrounded
mean of a pollutant over the group's cleaned rows that day. The group-day
aggregate is keyed by (group, date); the band counts then reduce those far
smaller rows with conditional counts in one aggregate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.functions.bands import BAND_NAMES, band_count_aggs, band_share_columns
from airlens.operators.reshape import wide_to_long
from airlens.operators.summaries import daily_means
from airlens.schema import MEASURES


def group_day_values(clean: DataFrame, keys=("state",)) -> DataFrame:
    """(pollutant, keys, date, value) with the value of each group-day, null values dropped."""
    return wide_to_long(daily_means(clean, list(keys)), list(keys))


def band_day_counts(values: DataFrame, keys=("state",)) -> DataFrame:
    """Days in each band per pollutant and group, with total_days their sum."""
    counts = values.groupBy("pollutant", *keys).agg(*band_count_aggs(F.col("value")))
    total = sum((F.col(f"{b}_days") for b in BAND_NAMES[1:]), F.col("good_days"))
    return counts.withColumn("total_days", total)


def band_shares(counts: DataFrame, keys=("state",)) -> DataFrame:
    """Shares count * 100 / total_days, unrounded."""
    return counts.withColumns(band_share_columns(F.col("total_days"))).select(
        "pollutant", *keys, "total_days", *[f"{b}_pct" for b in BAND_NAMES]
    )


def state_band_counts(clean: DataFrame) -> DataFrame:
    """Band day counts per state and pollutant, with total_days."""
    return band_day_counts(group_day_values(clean, ["state"]), ["state"]).select(
        "pollutant", "state", *[f"{b}_days" for b in BAND_NAMES], "total_days"
    )


def state_band_shares(clean: DataFrame, keep_all_states: bool = False) -> DataFrame:
    """Band shares per state and pollutant, worst air first.

    By default a state with no Good day for a pollutant is left out: the
    report is built from the Good counts outward. `keep_all_states` keeps
    every state with a state-day value and adds total_days.
    """
    counts = state_band_counts(clean)
    if not keep_all_states:
        counts = counts.where(F.col("good_days") > 0)
    shares = band_shares(counts, ["state"])
    if keep_all_states:
        return shares
    return shares.drop("total_days").orderBy("pollutant", "good_pct", "state")


def national_band_shares(clean: DataFrame) -> DataFrame:
    """Band day counts and shares of the national daily means per pollutant."""
    counts = band_day_counts(group_day_values(clean, []), [])
    return counts.withColumns(band_share_columns(F.col("total_days"))).select(
        "pollutant", *[f"{b}_days" for b in BAND_NAMES], *[f"{b}_pct" for b in BAND_NAMES]
    )


def county_band_shares(clean: DataFrame) -> DataFrame:
    """Band shares of (state, county)-days per pollutant."""
    keys = ["state", "county"]
    return band_shares(band_day_counts(group_day_values(clean, keys), keys), keys)


def state_year_band_shares(clean: DataFrame) -> DataFrame:
    """Band shares of state-days per state, year and pollutant."""
    values = group_day_values(clean, ["state"]).withColumn("year", F.year("date"))
    keys = ["state", "year"]
    return band_shares(band_day_counts(values, keys), keys)


def annual_report(state_days: DataFrame) -> DataFrame:
    """Days per band and per main pollutant for each state and year, from daily means per state.

    A day counts by its highest pollutant; on a tie the first of NO2, O3, SO2 and CO is the main one.
    Days without any value are left out.
    """
    worst = F.greatest(*MEASURES)
    days = state_days.withColumn("aqi", worst).where(F.col("aqi").isNotNull())
    main = F.coalesce(*[F.when(F.col(m) == F.col("aqi"), F.lit(m)) for m in MEASURES])
    return days.groupBy("state", F.year("date").alias("year")).agg(
        F.count("*").alias("days"),
        F.max("aqi").alias("max_aqi"),
        *band_count_aggs(F.col("aqi")),
        *[F.count_if(main == m).alias(f"{m}_days") for m in MEASURES],
    )
