"""Loading and cleaning jobs over the raw delivery."""

from pyspark.sql import DataFrame, SparkSession

from airlens.operators import cleaning as ops
from airlens.sources import storage, tables

# Cleaned readings in DuckDB SQL: the same line rules, coverage rule and
# semi-join as the Spark job. Later reference queries read it as `clean`.
CLEAN_READINGS_SQL = r"""
WITH lines AS (
  SELECT state, state_code, county, county_code, city, site_num, date_local,
         no2_aqi, o3_aqi, so2_aqi, co_aqi,
         CASE WHEN regexp_full_match(substr(date_local, 1, 4), '[0-9]+')
              THEN TRY_CAST(substr(date_local, 1, 4) AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(substr(date_local, 6, 2), '[0-9]+')
              THEN TRY_CAST(substr(date_local, 6, 2) AS INTEGER) END AS month,
         CASE WHEN regexp_full_match(substr(date_local, 9, 2), '[0-9]+')
              THEN TRY_CAST(substr(date_local, 9, 2) AS INTEGER) END AS day
  FROM aqi_readings
  WHERE state IS NOT NULL AND state_code IS NOT NULL AND county IS NOT NULL
    AND county_code IS NOT NULL AND city IS NOT NULL AND site_num IS NOT NULL
    AND date_local IS NOT NULL AND no2_aqi IS NOT NULL AND o3_aqi IS NOT NULL
    AND so2_aqi IS NOT NULL AND co_aqi IS NOT NULL
), kept AS (
  SELECT * FROM lines WHERE year >= 2010
), labels AS (
  SELECT state, county, city, site_num FROM kept
  GROUP BY state, county, city, site_num
  HAVING count(DISTINCT year) = 7
)
SELECT state, state_code, county, county_code, city, site_num,
       CASE WHEN regexp_full_match(date_local, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(date_local, '%Y-%m-%d') AS DATE) END AS date_local,
       CASE WHEN regexp_full_match(trim(no2_aqi, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(trim(no2_aqi, ' ') AS DOUBLE) END AS no2_aqi,
       CASE WHEN regexp_full_match(trim(o3_aqi, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(trim(o3_aqi, ' ') AS DOUBLE) END AS o3_aqi,
       CASE WHEN regexp_full_match(trim(so2_aqi, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(trim(so2_aqi, ' ') AS DOUBLE) END AS so2_aqi,
       CASE WHEN regexp_full_match(trim(co_aqi, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(trim(co_aqi, ' ') AS DOUBLE) END AS co_aqi,
       year, month, day
FROM kept k
WHERE EXISTS (SELECT 1 FROM labels l
              WHERE l.site_num = k.site_num AND l.state = k.state AND l.county = k.county)
"""


def with_clean(sql: str) -> str:
    """Prefix a query over `clean` with the cleaned-readings CTE."""
    return f"WITH clean AS ({CLEAN_READINGS_SQL})\n{sql}"


LOAD_RAW_READINGS_SQL = """
SELECT record_no, state, state_code, county, county_code, city, site_num,
       date_local, no2_aqi, o3_aqi, so2_aqi, co_aqi
FROM aqi_readings
"""

SITE_YEAR_COVERAGE_SQL = CLEAN_READINGS_SQL.split("), labels AS (")[0] + """)
SELECT state, county, city, site_num, count(DISTINCT year) AS n_years
FROM kept GROUP BY state, county, city, site_num
"""

COMPLETE_SITES_SQL = CLEAN_READINGS_SQL.split("SELECT state, state_code, county, county_code, city, site_num,\n       CASE")[0] + """
SELECT l.state, l.county, l.site_num, l.qualifying_labels, c.cleaned_rows
FROM (SELECT state, county, site_num, count(*) AS qualifying_labels
      FROM labels GROUP BY state, county, site_num) l
JOIN (SELECT state, county, site_num, count(*) AS cleaned_rows
      FROM kept k WHERE EXISTS (SELECT 1 FROM labels q WHERE q.site_num = k.site_num
                                AND q.state = k.state AND q.county = k.county)
      GROUP BY state, county, site_num) c
  ON l.state = c.state AND l.county = c.county AND l.site_num = c.site_num
"""

CLEANING_FUNNEL_SQL = CLEAN_READINGS_SQL.split("SELECT state, state_code, county, county_code, city, site_num,\n       CASE")[0] + """
SELECT 'input' AS stage, (SELECT count(*) FROM aqi_readings) AS count
UNION ALL SELECT 'non_null', (SELECT count(*) FROM lines)
UNION ALL SELECT 'min_year', (SELECT count(*) FROM kept)
UNION ALL SELECT 'cleaned', (SELECT count(*) FROM kept k WHERE EXISTS (
    SELECT 1 FROM labels q WHERE q.site_num = k.site_num AND q.state = k.state AND q.county = k.county))
UNION ALL SELECT 'site_groups', (SELECT count(*) FROM (
    SELECT DISTINCT state, county, city, site_num FROM kept))
UNION ALL SELECT 'qualifying_groups', (SELECT count(*) FROM labels)
"""


def raw(spark: SparkSession, folder: str) -> DataFrame:
    """The raw delivery of the folder, analysis columns as text."""
    return tables.read_readings(spark, folder)


def cleaned(spark: SparkSession, folder: str, min_year: int = 2010, required_years: int = 7) -> DataFrame:
    """The cleaned readings of the folder."""
    return ops.clean_readings(raw(spark, folder), min_year, required_years)


def load_raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Store the delivery's lines, record_no and the eleven analysis columns as text, as a new table."""
    path = storage.new_run_folder(spark, "raw_readings")
    storage.write_parquet(tables.load_raw_readings(raw(spark, folder)), path)
    return spark.read.parquet(path)


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, typed readings: complete lines from 2010 on, of sites with exactly seven years.

    They are written as CSV with a header into a new folder and read back.
    """
    path = storage.new_run_folder(spark, "clean_readings")
    storage.write_csv(cleaned(spark, folder), path)
    return storage.read_clean_csv(spark, path)


def site_year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct years per site label (state, county, city, site_num) after the line rules."""
    return ops.site_year_coverage(ops.filtered_lines(raw(spark, folder))).select(
        "state", "county", "city", "site_num", "n_years"
    )


def complete_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Sites kept by the coverage rule, with qualifying city labels and cleaned row counts."""
    return ops.complete_sites(raw(spark, folder))


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and site labels left after each cleaning stage."""
    return ops.cleaning_funnel(raw(spark, folder))


# Jobs of this module, by name.
JOBS = (
    "load_raw_readings",
    "clean_readings",
    "site_year_coverage",
    "complete_sites",
    "cleaning_funnel",
)
