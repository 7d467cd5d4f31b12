"""Exploration reports over the cleaned readings: means, bands, trends, correlations."""

from pyspark.sql import DataFrame, SparkSession

from airlens.operators import bands, correlation, series, summaries
from airlens.operators.reshape import wide_to_long
from airlens.plans.cleaning import cleaned, with_clean
from airlens.schema import POLLUTANTS, SITE_KEYS
from airlens.sources import tables

# Pollutant label and cleaned AQI column pairs, used to spell the reference SQL.
_PAIRS = tuple(zip(POLLUTANTS, ("no2", "o3", "so2", "co")))


def _long_sql(source: str, keys: str, value: str) -> str:
    """UNION ALL of one SELECT per pollutant, turning wide columns into long rows."""
    parts = [
        f"SELECT '{p}' AS pollutant, {keys}{', ' if keys else ''}{value.format(m=m)} FROM {source}"
        for p, m in _PAIRS
    ]
    return "\nUNION ALL ".join(parts)


_DAILY_CTE = """
, daily AS (
  SELECT date_local AS date, avg(no2_aqi) AS no2, avg(o3_aqi) AS o3,
         avg(so2_aqi) AS so2, avg(co_aqi) AS co
  FROM clean WHERE date_local IS NOT NULL GROUP BY date_local)
"""

_STATE_DAY_CTE = """
, sd AS (
  SELECT state, date_local AS date, avg(no2_aqi) AS no2, avg(o3_aqi) AS o3,
         avg(so2_aqi) AS so2, avg(co_aqi) AS co
  FROM clean WHERE date_local IS NOT NULL GROUP BY state, date_local)
, sv AS (SELECT * FROM (""" + _long_sql("sd", "state, date", "{m} AS value") + """) WHERE value IS NOT NULL)
"""

_BANDS = """
  count_if(value < 50) AS good_days,
  count_if(value >= 50 AND value < 100) AS moderate_days,
  count_if(value >= 100 AND value < 150) AS unhealthy_days,
  count_if(value >= 150) AS bad_days,
  count(*) AS total_days
"""

_SHARES = """
  good_days * 100 / total_days AS good_pct,
  moderate_days * 100 / total_days AS moderate_pct,
  unhealthy_days * 100 / total_days AS unhealthy_pct,
  bad_days * 100 / total_days AS bad_pct
"""

DAILY_REPORT_SQL = with_clean(_DAILY_CTE + "SELECT date, no2, o3, so2, co FROM daily ORDER BY date")

STATE_DAILY_MEANS_SQL = with_clean("""
SELECT state, date_local AS date, avg(no2_aqi) AS no2, avg(o3_aqi) AS o3,
       avg(so2_aqi) AS so2, avg(co_aqi) AS co
FROM clean WHERE date_local IS NOT NULL GROUP BY state, date_local
""")

STATE_RANKING_SQL = with_clean("""
, m AS (SELECT state, avg(no2_aqi) AS no2, avg(o3_aqi) AS o3, avg(so2_aqi) AS so2,
               avg(co_aqi) AS co FROM clean GROUP BY state)
SELECT * FROM (""" + _long_sql("m", "state", "{m} AS mean_aqi") + """)
ORDER BY pollutant, mean_aqi DESC NULLS LAST, state
""")

YEARLY_STATE_MEANS_SQL = with_clean("""
, m AS (SELECT state, year,
               avg(no2_aqi) AS no2, count(no2_aqi) AS no2_n, avg(o3_aqi) AS o3, count(o3_aqi) AS o3_n,
               avg(so2_aqi) AS so2, count(so2_aqi) AS so2_n, avg(co_aqi) AS co, count(co_aqi) AS co_n
        FROM clean GROUP BY state, year)
""" + _long_sql("m", "state, year", '{m} AS mean_aqi, {m}_n AS "values"'))

MONTHLY_PROFILE_SQL = with_clean("""
, m AS (SELECT month,
               avg(no2_aqi) AS no2, count(no2_aqi) AS no2_n, avg(o3_aqi) AS o3, count(o3_aqi) AS o3_n,
               avg(so2_aqi) AS so2, count(so2_aqi) AS so2_n, avg(co_aqi) AS co, count(co_aqi) AS co_n
        FROM clean WHERE month BETWEEN 1 AND 12 GROUP BY month)
""" + _long_sql("m", "month", '{m} AS mean_aqi, {m}_n AS "values"'))

SITE_SERIES_SQL = with_clean("""
, m AS (SELECT state_code, county_code, site_num, date_local AS date,
               avg(no2_aqi) AS no2, count(no2_aqi) AS no2_n, avg(o3_aqi) AS o3, count(o3_aqi) AS o3_n,
               avg(so2_aqi) AS so2, count(so2_aqi) AS so2_n, avg(co_aqi) AS co, count(co_aqi) AS co_n
        FROM clean WHERE date_local IS NOT NULL GROUP BY state_code, county_code, site_num, date_local)
SELECT state_code, county_code, site_num, pollutant, date, value, lines FROM (
""" + _long_sql("m", "state_code, county_code, site_num, date", "{m} AS value, {m}_n AS lines") + """
) WHERE lines > 0
""")

SITE_RANKING_SQL = with_clean("""
, m AS (SELECT state_code, county_code, site_num,
               avg(no2_aqi) AS no2, count(no2_aqi) AS no2_n, avg(o3_aqi) AS o3, count(o3_aqi) AS o3_n,
               avg(so2_aqi) AS so2, count(so2_aqi) AS so2_n, avg(co_aqi) AS co, count(co_aqi) AS co_n
        FROM clean GROUP BY state_code, county_code, site_num)
, l AS (SELECT * FROM (""" + _long_sql(
    "m", "state_code, county_code, site_num", '{m} AS mean_aqi, {m}_n AS "values"') + """) WHERE "values" > 0)
SELECT pollutant, state_code, county_code, site_num, mean_aqi, "values",
       CAST(row_number() OVER (PARTITION BY pollutant
            ORDER BY mean_aqi DESC, state_code, county_code, site_num) AS INTEGER) AS rank
FROM l
""")

REGION_DAILY_MEANS_SQL = with_clean("""
SELECT s.region, c.date_local AS date, avg(no2_aqi) AS no2, avg(o3_aqi) AS o3,
       avg(so2_aqi) AS so2, avg(co_aqi) AS co
FROM clean c JOIN state_areas s ON c.state_code = s.state_code
WHERE c.date_local IS NOT NULL GROUP BY s.region, c.date_local
""")

BAND_DAY_COUNTS_SQL = with_clean(_STATE_DAY_CTE + """
SELECT pollutant, state, """ + _BANDS + """ FROM sv GROUP BY pollutant, state
""")

STATE_BAND_SHARES_SQL = with_clean(_STATE_DAY_CTE + """
, c AS (SELECT pollutant, state, """ + _BANDS + """ FROM sv GROUP BY pollutant, state)
SELECT pollutant, state, """ + _SHARES + """ FROM c WHERE good_days > 0
ORDER BY pollutant, good_pct, state
""")

STATE_BAND_SHARES_ALL_STATES_SQL = with_clean(_STATE_DAY_CTE + """
, c AS (SELECT pollutant, state, """ + _BANDS + """ FROM sv GROUP BY pollutant, state)
SELECT pollutant, state, total_days, """ + _SHARES + """ FROM c
""")

NATIONAL_BAND_SHARES_SQL = with_clean(_DAILY_CTE + """
, v AS (SELECT * FROM (""" + _long_sql("daily", "date", "{m} AS value") + """) WHERE value IS NOT NULL)
, c AS (SELECT pollutant, """ + _BANDS + """ FROM v GROUP BY pollutant)
SELECT pollutant, good_days, moderate_days, unhealthy_days, bad_days, """ + _SHARES + """ FROM c
""")

COUNTY_BAND_SHARES_SQL = with_clean("""
, cd AS (SELECT state, county, date_local AS date, avg(no2_aqi) AS no2, avg(o3_aqi) AS o3,
                avg(so2_aqi) AS so2, avg(co_aqi) AS co
         FROM clean WHERE date_local IS NOT NULL GROUP BY state, county, date_local)
, v AS (SELECT * FROM (""" + _long_sql("cd", "state, county, date", "{m} AS value") + """) WHERE value IS NOT NULL)
, c AS (SELECT pollutant, state, county, """ + _BANDS + """ FROM v GROUP BY pollutant, state, county)
SELECT pollutant, state, county, total_days, """ + _SHARES + """ FROM c
""")

STATE_YEAR_BAND_SHARES_SQL = with_clean(_STATE_DAY_CTE + """
, c AS (SELECT pollutant, state, CAST(year(date) AS INTEGER) AS year, """ + _BANDS + """
        FROM sv GROUP BY pollutant, state, year(date))
SELECT pollutant, state, year, total_days, """ + _SHARES + """ FROM c
""")

TOP_STATE_DAYS_SQL = with_clean(_STATE_DAY_CTE + """
SELECT pollutant, state, rank, date, value FROM (
  SELECT pollutant, state, CAST(row_number() OVER (PARTITION BY pollutant, state
         ORDER BY value DESC, date) AS INTEGER) AS rank, date, value FROM sv)
WHERE rank <= 10
""")

_TREND = """CASE WHEN count(*) OVER w = 365 AND count(*) OVER (PARTITION BY {part}) >= 730
            THEN avg(value) OVER w END"""

TREND_REPORT_SQL = with_clean(_DAILY_CTE + """
, s AS (SELECT * FROM (""" + _long_sql("daily", "date", "{m} AS value") + """) WHERE value IS NOT NULL)
SELECT pollutant, date, """ + _TREND.format(part="pollutant") + """ AS trend
FROM s WINDOW w AS (PARTITION BY pollutant ORDER BY date ROWS BETWEEN 182 PRECEDING AND 182 FOLLOWING)
""")

SEASONAL_DECOMPOSITION_SQL = with_clean(_DAILY_CTE + """
, s AS (SELECT * FROM (""" + _long_sql("daily", "date", "{m} AS value") + """) WHERE value IS NOT NULL)
, t AS (SELECT pollutant, date, value,
               row_number() OVER (PARTITION BY pollutant ORDER BY date) - 1 AS pos,
               """ + _TREND.format(part="pollutant") + """ AS trend
        FROM s WINDOW w AS (PARTITION BY pollutant ORDER BY date
                            ROWS BETWEEN 182 PRECEDING AND 182 FOLLOWING))
, ph AS (SELECT pollutant, pos % 365 AS phase, avg(value - trend) AS pm
         FROM t WHERE trend IS NOT NULL GROUP BY pollutant, pos % 365)
, ce AS (SELECT pollutant, avg(pm) AS centre FROM ph GROUP BY pollutant)
SELECT t.pollutant, t.date, t.value, t.trend, ph.pm - ce.centre AS seasonal,
       t.value - t.trend - (ph.pm - ce.centre) AS resid
FROM t LEFT JOIN ph ON t.pollutant = ph.pollutant AND t.pos % 365 = ph.phase
       LEFT JOIN ce ON t.pollutant = ce.pollutant
""")

STATE_TREND_REPORT_SQL = with_clean(_STATE_DAY_CTE + """
SELECT state, pollutant, date, value, """ + _TREND.format(part="state, pollutant") + """ AS trend
FROM sv WINDOW w AS (PARTITION BY state, pollutant ORDER BY date
                     ROWS BETWEEN 182 PRECEDING AND 182 FOLLOWING)
""")

SITE_TREND_REPORT_SQL = SITE_SERIES_SQL.replace(
    "SELECT state_code, county_code, site_num, pollutant, date, value, lines FROM (",
    ", ss AS (SELECT state_code, county_code, site_num, pollutant, date, value, lines FROM (",
).rstrip() + """)
SELECT state_code, county_code, site_num, pollutant, date, value,
       """ + _TREND.format(part="state_code, county_code, site_num, pollutant") + """ AS trend
FROM ss WINDOW w AS (PARTITION BY state_code, county_code, site_num, pollutant ORDER BY date
                     ROWS BETWEEN 182 PRECEDING AND 182 FOLLOWING)
"""


SITE_BAND_SHARES_SQL = SITE_SERIES_SQL.replace(
    "SELECT state_code, county_code, site_num, pollutant, date, value, lines FROM (",
    ", ss AS (SELECT state_code, county_code, site_num, pollutant, date, value, lines FROM (",
).rstrip() + """)
, c AS (SELECT pollutant, state_code, county_code, site_num, """ + _BANDS + """
        FROM ss GROUP BY pollutant, state_code, county_code, site_num)
SELECT pollutant, state_code, county_code, site_num, total_days, """ + _SHARES + """ FROM c
"""

STATE_MONTHLY_PROFILE_SQL = with_clean("""
, m AS (SELECT state, month,
               avg(no2_aqi) AS no2, count(no2_aqi) AS no2_n, avg(o3_aqi) AS o3, count(o3_aqi) AS o3_n,
               avg(so2_aqi) AS so2, count(so2_aqi) AS so2_n, avg(co_aqi) AS co, count(co_aqi) AS co_n
        FROM clean WHERE month BETWEEN 1 AND 12 GROUP BY state, month)
""" + _long_sql("m", "state, month", '{m} AS mean_aqi, {m}_n AS "values"'))


STATE_TREND_SLOPE_SQL = with_clean("""
, m AS (SELECT state, year,
               avg(no2_aqi) AS no2, avg(o3_aqi) AS o3, avg(so2_aqi) AS so2, avg(co_aqi) AS co
        FROM clean GROUP BY state, year)
, y AS (SELECT * FROM (""" + _long_sql("m", "state, year", "{m} AS mean_aqi") + """) WHERE mean_aqi IS NOT NULL)
SELECT pollutant, state, count(*) AS years, min(year) AS first_year, max(year) AS last_year,
       regr_slope(mean_aqi, year) AS slope_per_year
FROM y GROUP BY pollutant, state
""")

UNHEALTHY_EPISODES_SQL = with_clean(_STATE_DAY_CTE + """
, hi AS (SELECT pollutant, state, date,
                date - CAST(row_number() OVER (PARTITION BY pollutant, state ORDER BY date) AS INTEGER) AS island
         FROM sv WHERE value >= 100)
, runs AS (SELECT pollutant, state, island, count(*) AS len, min(date) AS s, max(date) AS e
           FROM hi GROUP BY pollutant, state, island)
, best AS (SELECT pollutant, state, sum(len) OVER (PARTITION BY pollutant, state) AS total, len, s, e
           FROM runs QUALIFY row_number() OVER (PARTITION BY pollutant, state ORDER BY len DESC, s) = 1)
, every AS (SELECT DISTINCT pollutant, state FROM sv)
SELECT v.pollutant, v.state, CAST(coalesce(b.total, 0) AS BIGINT) AS days_at_or_above,
       CAST(coalesce(b.len, 0) AS BIGINT) AS longest_run, b.s AS run_start, b.e AS run_end
FROM every v LEFT JOIN best b ON v.pollutant = b.pollutant AND v.state = b.state
""")


def _corr_sql(cols, source, keys=""):
    rows = []
    for a in cols:
        for b in cols:
            rows.append(
                f"SELECT {keys}{', ' if keys else ''}'{a}' AS col_a, '{b}' AS col_b, "
                f"CASE WHEN regr_syy({a}, {b}) > 0 AND regr_sxx({a}, {b}) > 0 "
                f"THEN greatest(-1.0, least(1.0, regr_sxy({a}, {b}) / sqrt(regr_syy({a}, {b}) * regr_sxx({a}, {b})))) "
                f"END AS corr FROM {source}{' GROUP BY ' + keys if keys else ''}"
            )
    return "\nUNION ALL ".join(rows)


_NUM = "CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(trim({c}, ' ') AS DOUBLE) END AS {c}"

CORRELATION_REPORT_SQL = with_clean("""
, num AS (SELECT """ + ", ".join(_NUM.format(c=c) for c in ("state_code", "county_code", "site_num")) + """,
                 no2_aqi, o3_aqi, so2_aqi, co_aqi, CAST(year AS DOUBLE) AS year,
                 CAST(month AS DOUBLE) AS month, CAST(day AS DOUBLE) AS day FROM clean)
""" + _corr_sql(correlation.NUMERIC_COLUMNS, "num"))

STATE_CORRELATION_SQL = with_clean(_corr_sql(("no2_aqi", "o3_aqi", "so2_aqi", "co_aqi"), "clean", "state"))


ANNUAL_AQI_REPORT_SQL = with_clean(_STATE_DAY_CTE + """
, w AS (SELECT *, greatest(no2, o3, so2, co) AS value FROM sd)
SELECT state, CAST(year(date) AS INTEGER) AS year, count(*) AS days, max(value) AS max_aqi,
       count_if(value < 50) AS good_days, count_if(value >= 50 AND value < 100) AS moderate_days,
       count_if(value >= 100 AND value < 150) AS unhealthy_days, count_if(value >= 150) AS bad_days,
       count(*) FILTER (WHERE main = 'no2') AS no2_days, count(*) FILTER (WHERE main = 'o3') AS o3_days,
       count(*) FILTER (WHERE main = 'so2') AS so2_days, count(*) FILTER (WHERE main = 'co') AS co_days
FROM (SELECT *, CASE value WHEN no2 THEN 'no2' WHEN o3 THEN 'o3' WHEN so2 THEN 'so2' ELSE 'co' END AS main
      FROM w WHERE value IS NOT NULL)
GROUP BY state, year(date)
""")


def daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """National daily mean AQI of each pollutant, ordered by date."""
    return summaries.daily_report(cleaned(spark, folder))


def state_daily_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean AQI of each pollutant per state and day."""
    return summaries.state_daily_means(cleaned(spark, folder))


def state_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """States by mean AQI per pollutant, highest first."""
    return summaries.state_ranking(cleaned(spark, folder))


def yearly_state_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean AQI of each pollutant per state and year."""
    return summaries.yearly_state_means(cleaned(spark, folder))


def monthly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean AQI of each pollutant per calendar month over all years and sites."""
    return summaries.monthly_profile(cleaned(spark, folder))


def site_series(spark: SparkSession, folder: str) -> DataFrame:
    """Daily value of each site and pollutant, with the number of rows averaged."""
    return summaries.site_series(cleaned(spark, folder))


def site_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Sites by mean AQI per pollutant, highest first, with their rank."""
    return summaries.site_ranking(cleaned(spark, folder))


def region_daily_means(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean AQI of each pollutant per region of the state code list."""
    return summaries.region_daily_means(cleaned(spark, folder), tables.read_states(spark, folder))


def band_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """State-days in each quality band per state and pollutant."""
    return bands.state_band_counts(cleaned(spark, folder))


def state_band_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Band shares per state and pollutant, states without a Good day left out."""
    return bands.state_band_shares(cleaned(spark, folder))


def state_band_shares_all_states(spark: SparkSession, folder: str) -> DataFrame:
    """Band shares per state and pollutant, every state kept."""
    return bands.state_band_shares(cleaned(spark, folder), keep_all_states=True)


def national_band_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Band day counts and shares of the national daily means."""
    return bands.national_band_shares(cleaned(spark, folder))


def county_band_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Band shares of county-days per county and pollutant."""
    return bands.county_band_shares(cleaned(spark, folder))


def state_year_band_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Band shares of state-days per state, year and pollutant."""
    return bands.state_year_band_shares(cleaned(spark, folder))


def top_state_days(spark: SparkSession, folder: str) -> DataFrame:
    """The ten worst state-days per state and pollutant."""
    return series.top_days(bands.group_day_values(cleaned(spark, folder), ["state"]), ["state"], k=10)


def national_series(clean: DataFrame) -> DataFrame:
    """(pollutant, date, value) of the national daily means."""
    return wide_to_long(summaries.daily_means(clean))


def trend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Centred 365-position moving average of each pollutant's national daily series."""
    return series.trend(national_series(cleaned(spark, folder))).select("pollutant", "date", "trend")


def seasonal_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Trend, yearly seasonal component and residual of each national series."""
    return series.decompose(national_series(cleaned(spark, folder)))


def state_trend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Centred 365-position moving average of every state's daily series."""
    values = bands.group_day_values(cleaned(spark, folder), ["state"])
    return series.trend(values, ["state"])


def site_trend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Centred 365-position moving average of every site's daily series."""
    values = summaries.site_series(cleaned(spark, folder)).drop("lines")
    return series.trend(values, list(SITE_KEYS))


def correlation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations of the ten numeric columns of the cleaned readings."""
    return correlation.correlation_report(cleaned(spark, folder))


def state_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations of the four AQIs within each state."""
    return correlation.state_correlation(cleaned(spark, folder))


def site_band_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Share of site-days in each band per monitoring site and pollutant, every site kept."""
    values = summaries.site_series(cleaned(spark, folder)).drop("lines")
    keys = list(SITE_KEYS)
    return bands.band_shares(bands.band_day_counts(values, keys), keys)


def state_monthly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean AQI per state, pollutant and calendar month, to compare seasonal cycles between states."""
    clean = cleaned(spark, folder)
    months = clean.where(clean.month.between(1, 12))
    return summaries.grouped_means(months, ["state", "month"]).select(
        "pollutant", "state", "month", "mean_aqi", "values")


def state_trend_slope(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each state's yearly mean AQI per year, by least squares over the years it reports."""
    return summaries.state_trend_slope(cleaned(spark, folder))


def unhealthy_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Per state and pollutant: state-days at Unhealthy or worse (100 and above) and the longest run of them."""
    values = bands.group_day_values(cleaned(spark, folder), ["state"])
    return series.episodes(values, ["state"], threshold=100.0)


def annual_aqi_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per state and year: days in each band by the day's worst pollutant, and how often each one was the worst."""
    return bands.annual_report(summaries.state_daily_means(cleaned(spark, folder)))


# Jobs of this module, by name.
JOBS = (
    "daily_report",
    "state_daily_means",
    "state_ranking",
    "yearly_state_means",
    "monthly_profile",
    "site_series",
    "site_ranking",
    "region_daily_means",
    "band_day_counts",
    "state_band_shares",
    "state_band_shares_all_states",
    "national_band_shares",
    "county_band_shares",
    "state_year_band_shares",
    "top_state_days",
    "trend_report",
    "seasonal_decomposition",
    "state_trend_report",
    "site_trend_report",
    "correlation_report",
    "state_correlation",
    "site_band_shares",
    "state_monthly_profile",
    "state_trend_slope",
    "unhealthy_episodes",
    "annual_aqi_report",
)
