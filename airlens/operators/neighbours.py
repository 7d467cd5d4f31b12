"""Nearest neighbours among places on the globe.

Places are put into the cells of a cubic grid around the globe, so neither the
date line nor the poles are special. A search looks at a place's own cell and the
26 around it: whatever lies closer than the width of a cell is in one of them.
Places whose nearest neighbour is farther search again in wider cells. Few are
left each time, and these lie far apart from each other, so the work stays in
proportion to the number of places, however unevenly they are spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.sources.storage import shared_folder

EARTH_KM = 6371.0
# Width of the cells in the first search and how much wider they get each time.
FIRST_KM, WIDER = 10.0, 5.0


def distance_km(a_lat: Column, a_lon: Column, b_lat: Column, b_lon: Column) -> Column:
    """Great-circle distance of two positions in degrees, null if one is unknown."""
    def half(x: Column, y: Column) -> Column:
        return F.pow(F.sin(F.radians(x - y) / 2), 2)

    inner = half(a_lat, b_lat) + F.cos(F.radians(a_lat)) * F.cos(F.radians(b_lat)) * half(a_lon, b_lon)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.when(inner > 1, 1.0).otherwise(inner)))


def cell(width: float) -> Column:
    """The grid cell of a position (columns latitude and longitude): a struct x, y, z."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return F.struct(*[F.floor(value * EARTH_KM / width).alias(name) for name, value in axes.items()])


def cells_around(width: float) -> Column:
    """The cell of a position and the 26 that touch it."""
    own, steps = cell(width), F.array(*[F.lit(s) for s in (-1, 0, 1)])
    near = F.transform(steps, lambda x: F.transform(steps, lambda y: F.transform(steps, lambda z: F.struct(
        (own["x"] + x).alias("x"), (own["y"] + y).alias("y"), (own["z"] + z).alias("z")))))
    return F.flatten(F.flatten(near))


def nearest(places: DataFrame, group: str, keys: list[str], first_km: float = FIRST_KM) -> DataFrame:
    """Each place's nearest other place of the same group: group, keys, near_ keys and distance_km.

    `places` has the group, keys that name a place once in its group, latitude
    and longitude. Ties go to the lowest keys. Places without a position are left
    out, and one that is alone in its group has no row.
    """
    spark = places.sparkSession
    shared_folder(spark)  # for the checkpoints
    name = F.struct(*keys)
    finite = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("latitude", "longitude")]
    positions = places.where(finite[0] & finite[1]).groupBy(group, "latitude", "longitude").agg(
        F.min(name).alias("first"), F.count("*").alias("n"))
    # Others at the very same position need no search: the lowest is nearest to all but itself.
    named = places.select(group, "latitude", "longitude", name.alias("name")).join(positions, [group, "latitude", "longitude"])
    second = named.where(F.col("name") != F.col("first")).groupBy(group, "latitude", "longitude").agg(F.min("name").alias("second"))
    same = named.where("n > 1").join(second, [group, "latitude", "longitude"])
    other = F.when(F.col("name") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    found = [same.select(group, "name", other.alias("near"), F.lit(0.0).alias("distance_km"))]

    points = positions.select(group, "first", "latitude", "longitude", "n").checkpoint()
    open_, width = points.where("n = 1"), first_km
    while not open_.isEmpty():
        last = width > 2 * EARTH_KM  # every cell touches every other
        around = open_.select(group, F.col("first").alias("name"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                              F.explode(cells_around(width)).alias("cell"))
        pairs = around.join(points.withColumn("cell", cell(width)), [group, "cell"]).where(F.col("name") != F.col("first"))
        far = distance_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude"))
        best = pairs.groupBy(group, "name").agg(F.min(F.struct(far.alias("distance_km"), F.col("first").alias("near"))).alias("best"))
        # A little less than the width, so that rounding cannot hide a closer place.
        sure = best.select(group, "name", "best.near", "best.distance_km").where(F.lit(last) | (F.col("distance_km") < 0.999 * width)).checkpoint()
        found.append(sure)
        if last:
            break
        open_ = open_.join(sure.select(group, F.col("name").alias("first")), [group, "first"], "left_anti").checkpoint()
        width *= WIDER
    rows = found[0]
    for part in found[1:]:
        rows = rows.unionByName(part)
    return rows.select(group, "name.*", *[F.col(f"near.{k}").alias(f"near_{k}") for k in keys], "distance_km")


def agreement(site_days: DataFrame, near: DataFrame, keys: list[str]) -> DataFrame:
    """How well each site agrees with its neighbour on the days both have a value.

    `site_days` has keys, pollutant, date and aqi; `near` is the result of
    `nearest` by pollutant. Adds common_days, the means of both over those days
    (site_mean, near_mean) and their correlation, null where undefined.
    """
    own = site_days.select("pollutant", *keys, "date", F.col("aqi").alias("own"))
    others = site_days.select("pollutant", *[F.col(k).alias(f"near_{k}") for k in keys], "date", F.col("aqi").alias("other"))
    near_keys = [f"near_{k}" for k in keys]
    both = own.join(near.drop("distance_km"), ["pollutant", *keys]).join(others, ["pollutant", *near_keys, "date"])
    varies = (F.min("own") < F.max("own")) & (F.min("other") < F.max("other"))
    r = F.try_divide(F.regr_sxy("own", "other"), F.sqrt(F.regr_sxx("own", "other") * F.regr_syy("own", "other")))
    measured = both.groupBy("pollutant", *keys).agg(
        F.count("*").alias("common_days"), F.avg("own").alias("site_mean"), F.avg("other").alias("near_mean"),
        F.when(varies, r).alias("corr"))
    return near.join(measured, ["pollutant", *keys], "left").fillna(0, ["common_days"]).select(
        "pollutant", *keys, *near_keys, "distance_km", "common_days", "site_mean", "near_mean", "corr")
