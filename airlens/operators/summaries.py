"""Row-weighted means of the cleaned readings.

Nothing is deduplicated: every cleaned row counts once, so a state mean is
not a mean of daily means and the national mean is not a mean of state
means. All grouping keys compare as exact text. Each summary is one
aggregate with partial aggregation before the shuffle, so a state holding a
large share of the rows is pre-reduced on every map task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.operators.reshape import by_pollutant
from airlens.schema import AQI_COLUMNS, MEASURES, SITE_KEYS


def daily_means(clean: DataFrame, keys=()) -> DataFrame:
    """Mean of each pollutant per (keys, date); rows with a null date are left out."""
    return (
        clean.where(F.col("date_local").isNotNull())
        .groupBy(*keys, F.col("date_local").alias("date"))
        .agg(*[F.avg(a).alias(m) for a, m in zip(AQI_COLUMNS, MEASURES)])
    )


def daily_report(clean: DataFrame) -> DataFrame:
    """National daily means, ordered by date."""
    return daily_means(clean).orderBy("date")


def grouped_means(clean: DataFrame, keys) -> DataFrame:
    """(pollutant, keys, mean_aqi, values) per group of rows, nulls skipped."""
    aggs = []
    for a, m in zip(AQI_COLUMNS, MEASURES):
        aggs += [F.avg(a).alias(f"{m}_mean"), F.count(a).alias(f"{m}_values")]
    wide = clean.groupBy(*keys).agg(*aggs)
    return by_pollutant(wide, keys, {"mean_aqi": "{m}_mean", "values": "{m}_values"})


def state_ranking(clean: DataFrame) -> DataFrame:
    """States by mean AQI per pollutant, highest first; null dates still count."""
    return (
        grouped_means(clean, ["state"])
        .select("pollutant", "state", "mean_aqi")
        .orderBy("pollutant", F.desc_nulls_last("mean_aqi"), "state")
    )


def yearly_state_means(clean: DataFrame) -> DataFrame:
    """Mean AQI and value count per pollutant, state and year."""
    return grouped_means(clean, ["state", "year"]).select(
        "pollutant", "state", "year", "mean_aqi", "values"
    )


def monthly_profile(clean: DataFrame) -> DataFrame:
    """Mean AQI by calendar month over all years and sites."""
    months = clean.where(F.col("month").between(1, 12))
    return grouped_means(months, ["month"]).select("pollutant", "month", "mean_aqi", "values")


def site_means(clean: DataFrame) -> DataFrame:
    """Mean and count of non-null values per site (state_code, county_code, site_num)."""
    return grouped_means(clean, list(SITE_KEYS)).where(F.col("values") > 0)


def site_ranking(clean: DataFrame) -> DataFrame:
    """Sites ranked by mean AQI within each pollutant, ties by the site codes.

    The number of sites grows with the data, so the rank is a distributed
    row number rather than a window holding a pollutant's sites in one task.
    """
    from airlens.operators.ranking import global_row_number
    order = [F.desc("mean_aqi"), *[F.col(k) for k in SITE_KEYS]]
    return global_row_number(site_means(clean), "pollutant", order).select(
        "pollutant", *SITE_KEYS, "mean_aqi", "values", "rank"
    )


def site_series(clean: DataFrame) -> DataFrame:
    """Daily value per site and pollutant: the mean over the site's rows that day, and their count."""
    aggs = []
    for a, m in zip(AQI_COLUMNS, MEASURES):
        aggs += [F.avg(a).alias(f"{m}_value"), F.count(a).alias(f"{m}_lines")]
    wide = (
        clean.where(F.col("date_local").isNotNull())
        .groupBy(*SITE_KEYS, F.col("date_local").alias("date"))
        .agg(*aggs)
    )
    long = by_pollutant(wide, [*SITE_KEYS, "date"], {"value": "{m}_value", "lines": "{m}_lines"})
    return long.where(F.col("lines") > 0).select(*SITE_KEYS, "pollutant", "date", "value", "lines")


def state_daily_means(clean: DataFrame) -> DataFrame:
    """Mean AQI of each pollutant per state and day."""
    return daily_means(clean, ["state"]).select("state", "date", *MEASURES)


def region_daily_means(clean: DataFrame, states: DataFrame) -> DataFrame:
    """Daily means per region of the state code list; unknown codes are left out."""
    regions = states.select("state_code", "region")
    joined = clean.join(regions, "state_code", "inner")
    return daily_means(joined, ["region"]).select("region", "date", *MEASURES)


def state_trend_slope(clean: DataFrame) -> DataFrame:
    """Least-squares change of each state's yearly mean AQI per year, per pollutant.

    Built on the yearly means, so each year weighs the same whatever its
    number of readings; null with fewer than two years.
    """
    yearly = yearly_state_means(clean).where(F.col("mean_aqi").isNotNull())
    return yearly.groupBy("pollutant", "state").agg(
        F.count("*").alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.regr_slope("mean_aqi", "year").alias("slope_per_year"),
    )
