"""Joins between the readings and the site registry.

The registry grows with the number of sites, so no join here assumes it
fits in memory: the readings side is reduced to one row per site first
wherever the question allows, and adaptive execution broadcasts the
registry only when its runtime size is under the broadcast threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.functions.parsing import parse_date
from airlens.operators.summaries import grouped_means
from airlens.schema import CLEAN_COLUMNS, SITE_KEYS

ATTRIBUTES = ("site_id", "latitude", "longitude", "land_use", "location_setting")


def unregistered_sites(raw: DataFrame, sites: DataFrame) -> DataFrame:
    """Reporting sites with no registry row, with line counts and valid-date span."""
    dated = raw.withColumn("_date", parse_date("date_local"))
    per_site = dated.groupBy(*SITE_KEYS).agg(
        F.count("*").alias("lines"),
        F.min("_date").alias("first_date"),
        F.max("_date").alias("last_date"),
    )
    return per_site.join(sites.select(*SITE_KEYS), list(SITE_KEYS), "left_anti")


def silent_registry_sites(sites: DataFrame, raw: DataFrame) -> DataFrame:
    """Registered sites that no line of the readings names."""
    reporting = raw.select(*SITE_KEYS).distinct()
    return sites.join(reporting, list(SITE_KEYS), "left_anti").select(
        "site_id", *SITE_KEYS, F.col("opened").cast("date"), F.col("closed").cast("date")
    )


def registry_match(sites: DataFrame) -> DataFrame:
    """One registry row per site codes: the smallest site_id when several share them."""
    best = F.min(F.struct(*[F.col(a) for a in ATTRIBUTES])).alias("_best")
    return sites.groupBy(*SITE_KEYS).agg(best).select(*SITE_KEYS, "_best.*")


def readings_with_site_attributes(clean: DataFrame, sites: DataFrame) -> DataFrame:
    """Every cleaned row with its registry attributes (null when unregistered)."""
    return clean.join(registry_match(sites), list(SITE_KEYS), "left").select(*CLEAN_COLUMNS, *ATTRIBUTES)


def land_use_means(clean: DataFrame, sites: DataFrame) -> DataFrame:
    """Mean AQI by land use and location setting of registered sites."""
    matched = clean.join(registry_match(sites), list(SITE_KEYS), "inner")
    return grouped_means(matched, ["land_use", "location_setting"]).select(
        "pollutant", "land_use", "location_setting", "mean_aqi", "values"
    )
