"""Operators on long daily series (keys, pollutant, date, value).

Each series is one window partition ordered by date, so all series of a
table (national, per state or per site) are processed in parallel by one
job. A series is bounded by the calendar, not by the data volume, so a
partition never grows with the number of sites.

The centred moving average uses positions, not calendar days: gaps are not
filled. Each position's window is summed by itself, so a huge value affects
only the positions whose window holds it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _series_window(keys):
    return Window.partitionBy(*keys, "pollutant").orderBy("date")


def with_trend(series: DataFrame, keys=(), period: int = 365) -> DataFrame:
    """Add `pos` (0-based position) and `trend`, the centred moving average.

    For an odd period the trend at position i is the plain mean of positions
    i-h .. i+h with h = period // 2; for an even one the two end points get
    half weight. Positions closer than h to either end, and every position
    of a series shorter than two periods, get a null trend.
    """
    keys = list(keys)
    w = _series_window(keys)
    h = period // 2
    df = series.withColumns({
        "pos": F.row_number().over(w) - 1,
        "_sum": F.sum("value").over(w.rowsBetween(-h, h)),
        "_n": F.count("*").over(Window.partitionBy(*keys, "pollutant")),
    })
    window_sum = F.col("_sum")
    if period % 2 == 0:
        # The two end points count half.
        window_sum -= F.lit(0.5) * (F.lag("value", h).over(w) + F.lead("value", h).over(w))
    valid = (F.col("pos") >= h) & (F.col("pos") <= F.col("_n") - 1 - h) & (F.col("_n") >= 2 * period)
    trend = F.when(valid, window_sum / F.lit(float(period)))
    return df.withColumn("trend", trend).drop("_sum", "_n")


def trend(series: DataFrame, keys=(), period: int = 365) -> DataFrame:
    """(keys, pollutant, date, value, trend) for every series position."""
    return with_trend(series, keys, period).select(*keys, "pollutant", "date", "value", "trend")


def decompose(series: DataFrame, keys=(), period: int = 365) -> DataFrame:
    """Additive decomposition into trend, seasonal and residual.

    The seasonal value of a phase (position mod period) is the mean of
    value - trend over the phase's positions with a trend, centred so the
    phase means average zero. Every window below is partitioned by the
    series key (plus the phase), so the whole decomposition is one shuffle.
    """
    keys = list(keys)
    df = with_trend(series, keys, period).withColumn("phase", F.col("pos") % F.lit(period))
    phase_w = Window.partitionBy(*keys, "pollutant", "phase").orderBy("pos")
    whole_phase = phase_w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    df = df.withColumns({
        "_phase_mean": F.avg(F.col("value") - F.col("trend")).over(whole_phase),
        "_first": F.row_number().over(phase_w) == 1,
    })
    series_w = Window.partitionBy(*keys, "pollutant")
    centre = F.avg(F.when(F.col("_first"), F.col("_phase_mean"))).over(series_w)
    df = df.withColumn("seasonal", F.col("_phase_mean") - centre)
    df = df.withColumn("resid", F.col("value") - F.col("trend") - F.col("seasonal"))
    return df.select(*keys, "pollutant", "date", "value", "trend", "seasonal", "resid")


def top_days(values: DataFrame, keys=("state",), k: int = 10) -> DataFrame:
    """The k highest group-days per pollutant and group, ties by earlier date."""
    keys = list(keys)
    w = Window.partitionBy("pollutant", *keys).orderBy(F.desc("value"), "date")
    ranked = values.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("pollutant", *keys, "rank", "date", "value")


def episodes(values: DataFrame, keys=("state",), threshold: float = 100.0) -> DataFrame:
    """Longest run of consecutive calendar days at or above `threshold` per pollutant and group.

    Days at or above the threshold are numbered in date order; date minus
    that number is constant along a run of consecutive days (gaps and
    islands), so runs are one aggregate. Groups without such a day get 0.
    Windows are partitioned by (pollutant, group), bounded by the calendar.
    """
    keys = list(keys)
    group = ["pollutant", *keys]
    high = values.where(F.col("value") >= threshold)
    w = Window.partitionBy(*group).orderBy("date")
    runs = high.withColumn("_island", F.date_sub("date", F.row_number().over(w))).groupBy(*group, "_island").agg(
        F.count("*").alias("_len"), F.min("date").alias("_start"), F.max("date").alias("_end"))
    best = runs.groupBy(*group).agg(
        F.sum("_len").alias("days_at_or_above"),
        F.max(F.struct(F.col("_len"), F.negative(F.datediff("_start", F.lit("1970-01-01"))).alias("_neg"),
                       F.col("_start"), F.col("_end"))).alias("_best"))
    every = values.select(*group).distinct()
    out = every.join(best, group, "left")
    return out.select(
        *group,
        F.coalesce(F.col("days_at_or_above"), F.lit(0)).cast("bigint").alias("days_at_or_above"),
        F.coalesce(F.col("_best._len"), F.lit(0)).cast("bigint").alias("longest_run"),
        F.col("_best._start").alias("run_start"),
        F.col("_best._end").alias("run_end"),
    )
