"""Nearest places against comparing all pairs, with ties, shared positions, the date line and the poles."""

import random

import pytest
from pyspark.sql import functions as F

from airlens.operators import neighbours

SCHEMA = "pollutant string, a string, b string, latitude double, longitude double"


def brute_force(spark, places):
    left, right = places, places.select("pollutant", *[F.col(c).alias(f"near_{c}") for c in ("a", "b")], F.col("latitude").alias("y"), F.col("longitude").alias("x"))
    far = neighbours.distance_km(F.col("latitude"), F.col("longitude"), F.col("y"), F.col("x"))
    pairs = left.join(right, "pollutant").where("struct(a, b) != struct(near_a, near_b)").withColumn("d", far)
    return pairs.where("d is not null").groupBy("pollutant", "a", "b").agg(F.min(F.struct("d", "near_a", "near_b")).alias("m")).select(
        "pollutant", "a", "b", "m.near_a", "m.near_b", F.col("m.d").alias("distance_km"))


@pytest.mark.parametrize("first_km", [0.5, 10.0, 20_000.0])
def test_nearest_equals_brute_force(spark, first_km):
    rng = random.Random(1)
    spots = [(40 + rng.gauss(0, 0.1), -90 + rng.gauss(0, 0.1)) for _ in range(60)]
    spots += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(30)]
    spots += [(10.0, 179.99), (10.0, -179.99), (10.0, 179.0), (89.9, 0.0), (89.9, 180.0), (-90.0, 5.0), (-89.0, 77.0)]
    spots += [(0.0, 0.0), (0.0, 1.0), (0.0, -1.0)] + [spots[0]] * 5 + [(None, 3.0), (3.0, None)]
    rows = [("O3", f"{k % 7:02d}", f"{k:03d}", *spot) for k, spot in enumerate(spots)]
    rows += [("CO", "00", "000", 1.0, 1.0), ("CO", "01", "000", -1.0, -179.0), ("SO2", "00", "000", 5.0, 5.0)]
    places = spark.createDataFrame(rows, SCHEMA)
    got = {r[:3]: r[3:] for r in map(tuple, neighbours.nearest(places, "pollutant", ["a", "b"], first_km).collect())}
    want = {r[:3]: r[3:] for r in map(tuple, brute_force(spark, places).collect())}
    assert got == want and not any(key[0] == "SO2" for key in got)
    assert neighbours.nearest(places.limit(0), "pollutant", ["a", "b"]).count() == 0
