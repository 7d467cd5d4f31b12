"""Jobs that compare monitoring sites by where they stand."""

from pyspark.sql import DataFrame, SparkSession

from airlens.operators import neighbours
from airlens.operators.registry import registry_match
from airlens.plans import feed
from airlens.schema import SITE_KEYS
from airlens.sources import storage, tables

_PLACES = """
WITH sdr AS (""" + feed.SITE_DAY_READINGS_SQL + """)
, pos AS (SELECT state_code, county_code, site_num, latitude, longitude FROM monitor_sites
          QUALIFY row_number() OVER (PARTITION BY state_code, county_code, site_num ORDER BY site_id) = 1)
, p AS (SELECT DISTINCT pollutant, state_code, county_code, site_num, latitude, longitude
        FROM sdr JOIN pos USING (state_code, county_code, site_num)
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
"""

# Every pair of sites is compared, which only small tables allow.
NEAREST_SITE_AGREEMENT_SQL = _PLACES + """
, d AS (SELECT a.pollutant, a.state_code, a.county_code, a.site_num, b.state_code AS near_state_code,
               b.county_code AS near_county_code, b.site_num AS near_site_num,
               2 * 6371 * asin(sqrt(least(1, power(sin(radians(a.latitude - b.latitude) / 2), 2)
                 + cos(radians(a.latitude)) * cos(radians(b.latitude))
                   * power(sin(radians(a.longitude - b.longitude) / 2), 2)))) AS distance_km
        FROM p a JOIN p b ON a.pollutant = b.pollutant
        WHERE (a.state_code, a.county_code, a.site_num) <> (b.state_code, b.county_code, b.site_num))
, n AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY pollutant, state_code, county_code, site_num
          ORDER BY distance_km, near_state_code, near_county_code, near_site_num) = 1)
, v AS (SELECT n.pollutant, n.state_code, n.county_code, n.site_num, a.aqi AS own, b.aqi AS other
        FROM n JOIN sdr a USING (pollutant, state_code, county_code, site_num)
        JOIN sdr b ON b.pollutant = n.pollutant AND b.state_code = near_state_code
          AND b.county_code = near_county_code AND b.site_num = near_site_num AND b.date = a.date)
, m AS (SELECT pollutant, state_code, county_code, site_num, count(*) AS common_days, avg(own) AS site_mean,
               avg(other) AS near_mean,
               CASE WHEN min(own) < max(own) AND min(other) < max(other)
                    THEN regr_sxy(own, other) / sqrt(regr_sxx(own, other) * regr_syy(own, other)) END AS corr
        FROM v GROUP BY ALL)
SELECT pollutant, state_code, county_code, site_num, near_state_code, near_county_code, near_site_num, distance_km,
       coalesce(common_days, 0) AS common_days, site_mean, near_mean, corr
FROM n LEFT JOIN m USING (pollutant, state_code, county_code, site_num)
"""


def nearest_site_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Every site against its nearest neighbour by pollutant, to find redundant monitors and drifting instruments.

    The site-day table is stored first, as the search and the comparison read it.
    """
    path = storage.new_run_folder(spark, "site_days")
    storage.write_parquet(feed.site_day_readings(spark, folder).drop("lines"), path)
    site_days = spark.read.parquet(path)
    keys = list(SITE_KEYS)
    reporting = site_days.select("pollutant", *keys).distinct()
    places = reporting.join(registry_match(tables.read_sites(spark, folder)), keys)
    return neighbours.agreement(site_days, neighbours.nearest(places, "pollutant", keys), keys)


# Jobs of this module, by name.
JOBS = ("nearest_site_agreement",)
