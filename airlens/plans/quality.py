"""Profiles and routing of the raw delivery, and registry checks."""

from pyspark.sql import DataFrame, SparkSession

from airlens.operators import quality, registry
from airlens.plans.cleaning import cleaned, raw, with_clean
from airlens.sources import storage, tables
from airlens.sources.tables import raw_columns

# A valid yyyy-MM-dd date of the delivered text, else null (DuckDB).
_DATE = ("CASE WHEN regexp_full_match(date_local, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
         "THEN CAST(try_strptime(date_local, '%Y-%m-%d') AS DATE) END")
_NUMBER = "regexp_full_match(trim({c}, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')"
_TEXT = ("state", "state_code", "county", "county_code", "city", "site_num",
         "date_local", "no2_aqi", "o3_aqi", "so2_aqi", "co_aqi")
_AQI = ("no2_aqi", "o3_aqi", "so2_aqi", "co_aqi")

VALIDATE_RAW_READINGS_SQL = "\nUNION ALL ".join(
    [f"SELECT '{c}' AS \"column\", 'null' AS issue, count_if({c} IS NULL) AS lines FROM aqi_readings"
     for c in _TEXT]
    + [f"SELECT 'date_local', 'bad_date', count_if(date_local IS NOT NULL AND {_DATE} IS NULL) FROM aqi_readings"]
    + [f"SELECT '{c}', 'not_number', count_if({c} IS NOT NULL AND NOT {_NUMBER.format(c=c)}) FROM aqi_readings"
       for c in _AQI]
)

_REASON = ("CASE WHEN date_local IS NOT NULL AND " + _DATE + " IS NULL THEN 'bad_date_local' "
           + " ".join(f"WHEN {c} IS NOT NULL AND NOT {_NUMBER.format(c=c)} THEN 'bad_{c}'" for c in _AQI)
           + " END")
_BAD_VALUE = ("CASE WHEN date_local IS NOT NULL AND " + _DATE + " IS NULL THEN date_local "
              + " ".join(f"WHEN {c} IS NOT NULL AND NOT {_NUMBER.format(c=c)} THEN {c}" for c in _AQI)
              + " END")

QUARANTINE_BAD_READINGS_SQL = f"""
SELECT record_no, reason, bad_value FROM (
  SELECT record_no, {_REASON} AS reason, {_BAD_VALUE} AS bad_value FROM aqi_readings)
WHERE reason IS NOT NULL
"""

DUPLICATE_LINES_SQL = """
SELECT record_no, count(*) AS copies FROM aqi_readings GROUP BY record_no HAVING count(*) > 1
"""

DEDUPE_READINGS_SQL = """
SELECT * FROM aqi_readings QUALIFY row_number() OVER (PARTITION BY record_no) = 1
"""

MULTI_METHOD_SITE_DAYS_SQL = """
SELECT state_code, county_code, site_num, date_local, count(DISTINCT record_no) AS lines
FROM aqi_readings WHERE date_local IS NOT NULL
GROUP BY state_code, county_code, site_num, date_local HAVING count(DISTINCT record_no) > 1
"""

SITE_CITY_LABELS_SQL = """
SELECT state_code, county_code, site_num, list_sort(list(DISTINCT city)) AS cities,
       count(DISTINCT city) AS n_cities
FROM aqi_readings GROUP BY state_code, county_code, site_num HAVING count(DISTINCT city) > 1
"""

COVERAGE_BY_STATE_YEAR_SQL = f"""
SELECT state_code, CAST(year(d) AS INTEGER) AS year,
       count(DISTINCT (county_code, site_num)) AS sites, count(*) AS lines,
       count(DISTINCT record_no) AS distinct_lines
FROM (SELECT *, {_DATE} AS d FROM aqi_readings) WHERE d IS NOT NULL
GROUP BY state_code, year(d)
"""

STATE_NAME_CONFLICTS_SQL = """
SELECT p.state_code, p.state, s.state_name AS canonical, p.lines
FROM (SELECT state_code, state, count(*) AS lines FROM aqi_readings GROUP BY state_code, state) p
LEFT JOIN state_areas s ON p.state_code = s.state_code
WHERE s.state_name IS NULL OR s.state_name <> p.state
"""

UNREGISTERED_SITES_SQL = f"""
SELECT state_code, county_code, site_num, count(*) AS lines, min({_DATE}) AS first_date,
       max({_DATE}) AS last_date
FROM aqi_readings r
WHERE NOT EXISTS (SELECT 1 FROM monitor_sites m WHERE m.state_code = r.state_code
                  AND m.county_code = r.county_code AND m.site_num = r.site_num)
GROUP BY state_code, county_code, site_num
"""

SILENT_REGISTRY_SITES_SQL = """
SELECT site_id, state_code, county_code, site_num, CAST(opened AS DATE) AS opened,
       CAST(closed AS DATE) AS closed
FROM monitor_sites m
WHERE NOT EXISTS (SELECT 1 FROM aqi_readings r WHERE m.state_code = r.state_code
                  AND m.county_code = r.county_code AND m.site_num = r.site_num)
"""

_MATCH = """
, m AS (SELECT * FROM monitor_sites QUALIFY row_number() OVER (
          PARTITION BY state_code, county_code, site_num ORDER BY site_id) = 1)
"""

READINGS_WITH_SITE_ATTRIBUTES_SQL = with_clean(_MATCH + """
SELECT c.*, m.site_id, m.latitude, m.longitude, m.land_use, m.location_setting
FROM clean c LEFT JOIN m ON c.state_code = m.state_code AND c.county_code = m.county_code
                        AND c.site_num = m.site_num
""")

LAND_USE_MEANS_SQL = with_clean(_MATCH + """
, j AS (SELECT c.*, m.land_use, m.location_setting FROM clean c JOIN m
        ON c.state_code = m.state_code AND c.county_code = m.county_code AND c.site_num = m.site_num)
, g AS (SELECT land_use, location_setting,
               avg(no2_aqi) AS no2, count(no2_aqi) AS no2_n, avg(o3_aqi) AS o3, count(o3_aqi) AS o3_n,
               avg(so2_aqi) AS so2, count(so2_aqi) AS so2_n, avg(co_aqi) AS co, count(co_aqi) AS co_n
        FROM j GROUP BY land_use, location_setting)
""" + "\nUNION ALL ".join(
    f"SELECT '{p}' AS pollutant, land_use, location_setting, {m} AS mean_aqi, {m}_n AS \"values\" FROM g"
    for p, m in (("NO2", "no2"), ("O3", "o3"), ("SO2", "so2"), ("CO", "co"))
))


def validate_raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Null, malformed-date and non-numeric counts per analysis column of the delivery."""
    return quality.validate_raw_readings(raw(spark, folder))


def numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of the delivery hold numbers, with the lines that are missing, numbers and neither."""
    return quality.numeric_columns(tables.read_columns(spark, tables.readings_path(spark, folder)))


def quarantine_bad_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Store malformed lines and the accepted rest as two new tables, and return the malformed ones."""
    path = storage.new_run_folder(spark, "quarantine_bad_readings")
    quality.route_lines(raw_columns(raw(spark, folder)), path)
    return spark.read.parquet(f"{path}/quarantine")


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """record_no values delivered on more than one line, with their copies."""
    return quality.duplicate_lines(raw(spark, folder))


def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the delivery with one line per record_no to a new table and return it."""
    path = storage.new_run_folder(spark, "dedupe_readings")
    storage.write_parquet(quality.dedupe_readings(raw_columns(raw(spark, folder))), path)
    return spark.read.parquet(path)


def multi_method_site_days(spark: SparkSession, folder: str) -> DataFrame:
    """Site-days reported on more than one distinct delivery line."""
    return quality.multi_method_site_days(raw(spark, folder))


def site_city_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Sites whose lines carry more than one city label."""
    return quality.site_city_labels(raw(spark, folder))


def coverage_by_state_year(spark: SparkSession, folder: str) -> DataFrame:
    """Sites, lines and distinct lines per state code and year of the raw delivery."""
    return quality.coverage_by_state_year(raw(spark, folder))


def state_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """State names that differ from the official name of their state code."""
    return quality.state_name_conflicts(raw(spark, folder), tables.read_states(spark, folder))


def approx_sites_per_state_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of reporting sites per state code and day."""
    return quality.approx_sites_per_state_day(raw(spark, folder))


def unregistered_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting sites missing from the site registry."""
    return registry.unregistered_sites(raw(spark, folder), tables.read_sites(spark, folder))


def silent_registry_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Registered sites that never appear in the readings."""
    return registry.silent_registry_sites(tables.read_sites(spark, folder), raw(spark, folder))


def readings_with_site_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned reading with its registry id, position, land use and setting."""
    return registry.readings_with_site_attributes(cleaned(spark, folder), tables.read_sites(spark, folder))


def land_use_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean AQI per pollutant by land use and setting of registered sites."""
    return registry.land_use_means(cleaned(spark, folder), tables.read_sites(spark, folder))


# Jobs of this module, by name.
JOBS = (
    "validate_raw_readings",
    "numeric_columns",
    "quarantine_bad_readings",
    "duplicate_lines",
    "dedupe_readings",
    "multi_method_site_days",
    "site_city_labels",
    "coverage_by_state_year",
    "state_name_conflicts",
    "approx_sites_per_state_day",
    "unregistered_sites",
    "silent_registry_sites",
    "readings_with_site_attributes",
    "land_use_means",
)
