"""Correction-feed jobs: normalise, pick the latest event per key, merge into site-day readings."""

from pyspark.sql import DataFrame, SparkSession

from airlens.operators import feed as ops
from airlens.operators import merge_table
from airlens.plans.cleaning import raw
from airlens.sources import storage, tables

_FEED = """
, f AS (SELECT * FROM aqi_feed QUALIFY row_number() OVER (PARTITION BY event_id) = 1)
, n AS (SELECT event_id, state_code, county_code, site_num, CAST(date_local AS DATE) AS date,
               upper(trim(pollutant, ' ')) AS pollutant, aqi, action, source, received_at
        FROM f)
, v AS (SELECT *, (pollutant IN ('NO2', 'O3', 'SO2', 'CO') AND action IN ('upsert', 'delete')
                   AND (action = 'delete' OR (aqi IS NOT NULL AND NOT isnan(aqi) AND aqi >= 0))) AS valid
        FROM n)
"""

NORMALIZE_FEED_SQL = "WITH dummy AS (SELECT 1)" + _FEED + "SELECT * FROM v"

_LATEST = _FEED + """
, l AS (SELECT state_code, county_code, site_num, date, pollutant,
               arg_max(event_id, (received_at, event_id)) AS event_id,
               arg_max(action, (received_at, event_id)) AS action,
               arg_max(aqi, (received_at, event_id)) AS aqi,
               max(received_at) AS received_at, count(DISTINCT event_id) AS versions
        FROM v WHERE valid GROUP BY state_code, county_code, site_num, date, pollutant)
"""

LATEST_FEED_VALUES_SQL = "WITH dummy AS (SELECT 1)" + _LATEST + """
SELECT state_code, county_code, site_num, date, pollutant, event_id, action,
       CASE WHEN action = 'upsert' THEN aqi END AS aqi, received_at, versions FROM l
"""

_SITE_DAY = """
, r AS (SELECT * FROM (
          SELECT *, CASE WHEN regexp_full_match(date_local, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         THEN CAST(try_strptime(date_local, '%Y-%m-%d') AS DATE) END AS d
          FROM aqi_readings) WHERE d IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY record_no) = 1)
, x AS (SELECT state_code, county_code, site_num, d AS date, 'NO2' AS pollutant, no2_aqi AS t FROM r
        UNION ALL SELECT state_code, county_code, site_num, d, 'O3', o3_aqi FROM r
        UNION ALL SELECT state_code, county_code, site_num, d, 'SO2', so2_aqi FROM r
        UNION ALL SELECT state_code, county_code, site_num, d, 'CO', co_aqi FROM r)
, sdr AS (SELECT state_code, county_code, site_num, date, pollutant, avg(v) AS aqi, count(v) AS lines
          FROM (SELECT *, CASE WHEN regexp_full_match(trim(t, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                               THEN TRY_CAST(trim(t, ' ') AS DOUBLE) END AS v FROM x)
          GROUP BY state_code, county_code, site_num, date, pollutant HAVING count(v) > 0)
"""

SITE_DAY_READINGS_SQL = "WITH dummy AS (SELECT 1)" + _SITE_DAY + "SELECT * FROM sdr"

_MERGED = """
SELECT coalesce(b.state_code, l.state_code) AS state_code, coalesce(b.county_code, l.county_code) AS county_code,
       coalesce(b.site_num, l.site_num) AS site_num, coalesce(b.date, l.date) AS date,
       coalesce(b.pollutant, l.pollutant) AS pollutant,
       CASE WHEN l.action = 'upsert' THEN l.aqi ELSE b.aqi END AS aqi,
       CASE WHEN l.action = 'upsert' THEN 'feed' ELSE 'base' END AS origin
FROM sdr b FULL OUTER JOIN l
  ON b.state_code = l.state_code AND b.county_code = l.county_code AND b.site_num = l.site_num
 AND b.date = l.date AND b.pollutant = l.pollutant
WHERE l.action IS NULL OR l.action = 'upsert'
"""

MERGE_FEED_INTO_READINGS_SQL = "WITH dummy AS (SELECT 1)" + _SITE_DAY + _LATEST + _MERGED

FEED_SOURCE_QUALITY_SQL = "WITH dummy AS (SELECT 1)" + _LATEST + """
, r AS (SELECT v.*, CASE WHEN pollutant IS NULL OR pollutant NOT IN ('NO2', 'O3', 'SO2', 'CO') THEN 'bad_pollutant'
                        WHEN action IS NULL OR action NOT IN ('upsert', 'delete') THEN 'bad_action'
                        WHEN action = 'upsert' AND aqi IS NULL THEN 'missing_aqi'
                        WHEN action = 'upsert' AND (aqi < 0 OR isnan(aqi)) THEN 'negative_aqi' END AS reason
        FROM v)
SELECT r.source, count(*) AS events, count(*) FILTER (WHERE NOT r.valid) AS invalid_events,
       count(*) FILTER (WHERE reason = 'bad_pollutant') AS bad_pollutant,
       count(*) FILTER (WHERE reason = 'bad_action') AS bad_action,
       count(*) FILTER (WHERE reason = 'missing_aqi') AS missing_aqi,
       count(*) FILTER (WHERE reason = 'negative_aqi') AS negative_aqi,
       count(*) FILTER (WHERE r.valid AND r.event_id <> l.event_id) AS superseded_events,
       count(*) FILTER (WHERE NOT r.valid) / count(*) AS invalid_share
FROM r LEFT JOIN l ON r.state_code = l.state_code AND r.county_code = l.county_code
  AND r.site_num = l.site_num AND r.date = l.date AND r.pollutant = l.pollutant
GROUP BY r.source
"""

FEED_LATENESS_SQL = """
WITH f AS (SELECT *, date_diff('day', CAST(date_local AS DATE), CAST(received_at AS DATE)) AS lag_days
           FROM aqi_feed QUALIFY row_number() OVER (PARTITION BY event_id) = 1)
SELECT source, count(*) AS events, count_if(lag_days > 30) AS late_events,
       count_if(lag_days > 30) / count(*) AS late_share, CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM f GROUP BY source
"""


CORRECTION_IMPACT_SQL = "WITH dummy AS (SELECT 1)" + _SITE_DAY + _LATEST + ", m AS (" + _MERGED + """)
, j AS (SELECT state_code, date, pollutant, b.aqi AS old, m.aqi AS new
        FROM sdr b FULL OUTER JOIN m USING (state_code, county_code, site_num, date, pollutant))
, g AS (SELECT state_code, date, pollutant, count_if(old IS DISTINCT FROM new) AS changed_sites,
               avg(old) AS aqi_before, avg(new) AS aqi_after
        FROM j GROUP BY state_code, date, pollutant)
, banded AS (SELECT *, CASE WHEN aqi_before < 50 THEN 'Good' WHEN aqi_before < 100 THEN 'Moderate'
                       WHEN aqi_before < 150 THEN 'Unhealthy' WHEN aqi_before >= 150 THEN 'Bad' END AS band_before,
               CASE WHEN aqi_after < 50 THEN 'Good' WHEN aqi_after < 100 THEN 'Moderate'
                    WHEN aqi_after < 150 THEN 'Unhealthy' WHEN aqi_after >= 150 THEN 'Bad' END AS band_after
        FROM g WHERE changed_sites > 0)
SELECT *, band_before IS DISTINCT FROM band_after AS band_changed FROM banded
"""

READING_VERSION_HISTORY_SQL = "WITH dummy AS (SELECT 1)" + _SITE_DAY + _FEED + """
, e AS (SELECT state_code, county_code, site_num, date, pollutant, action, event_id,
               CASE WHEN action = 'upsert' THEN aqi END AS aqi, received_at AS valid_from FROM v WHERE valid)
, h AS (SELECT * FROM e UNION ALL
        SELECT state_code, county_code, site_num, date, pollutant, 'base', NULL, aqi, NULL
        FROM sdr SEMI JOIN e USING (state_code, county_code, site_num, date, pollutant))
SELECT state_code, county_code, site_num, date, pollutant, CAST(row_number() OVER k AS INTEGER) AS version,
       action, event_id, aqi, valid_from, lead(valid_from) OVER k AS valid_to
FROM h WINDOW k AS (PARTITION BY state_code, county_code, site_num, date, pollutant
                    ORDER BY event_id IS NOT NULL, valid_from NULLS FIRST, event_id)
"""

SUSPECT_SITE_VALUES_SQL = "WITH dummy AS (SELECT 1)" + _SITE_DAY + """
, u AS (SELECT state_code, county_code, site_num, pollutant, month(date) AS month, avg(aqi) AS usual_mean,
               stddev_pop(aqi) AS usual_sd
        FROM sdr GROUP BY ALL HAVING min(aqi) < max(aqi))
SELECT s.state_code, s.county_code, s.site_num, s.date, s.pollutant, s.aqi, usual_mean, usual_sd,
       (s.aqi - usual_mean) / usual_sd AS score
FROM sdr s JOIN u ON s.state_code IS NOT DISTINCT FROM u.state_code AND s.county_code IS NOT DISTINCT FROM u.county_code
  AND s.site_num IS NOT DISTINCT FROM u.site_num AND s.pollutant = u.pollutant AND month(s.date) = u.month
WHERE abs(s.aqi - usual_mean) > 4 * usual_sd
"""


def normalize_feed(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct feed event, pollutant names standardised, validity flagged."""
    return ops.normalize_feed(tables.read_feed(spark, folder))


def latest_feed_values(spark: SparkSession, folder: str) -> DataFrame:
    """The winning valid event per site, day and pollutant, with its number of versions."""
    return ops.latest_events(ops.normalize_feed(tables.read_feed(spark, folder)))


def site_day_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One AQI per site, valid day and pollutant, averaged over distinct delivery lines."""
    return ops.site_day_readings(raw(spark, folder))


def merge_feed_into_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Store the site-day table as a new merge table, merge the feed into it, return the result."""
    root = storage.new_run_folder(spark, "merged_readings")
    merge_table.create(ops.site_day_readings(raw(spark, folder)).drop("lines"), root)
    merge_table.apply_feed(spark, root, tables.read_feed(spark, folder))
    return merge_table.read(spark, root)


def feed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per sending source: events, those more than 30 days late, their share and the largest lag."""
    return ops.feed_lateness(tables.read_feed(spark, folder))


def feed_source_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per sending source: invalid events by reason and valid events later superseded."""
    return ops.source_quality(tables.read_feed(spark, folder))


def correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    """State-days that the feed changes, with their mean and band before and after, to revise published figures."""
    return ops.correction_impact(site_day_readings(spark, folder), latest_feed_values(spark, folder))


def reading_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store all versions of every corrected site-day value with the time each was current, for audits."""
    path = storage.new_run_folder(spark, "reading_versions")
    history = ops.version_history(site_day_readings(spark, folder), normalize_feed(spark, folder))
    storage.write_parquet(history, path)
    return spark.read.parquet(path)


def suspect_site_values(spark: SparkSession, folder: str) -> DataFrame:
    """Site-day values far from what their site usually reports in that month, for instrument checks."""
    return ops.suspect_values(site_day_readings(spark, folder))


# Jobs of this module, by name.
JOBS = (
    "normalize_feed",
    "latest_feed_values",
    "site_day_readings",
    "merge_feed_into_readings",
    "feed_lateness",
    "feed_source_quality",
    "correction_impact",
    "reading_version_history",
    "suspect_site_values",
)
