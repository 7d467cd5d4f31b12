"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.sources.storage import new_run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """node and root (smallest node reachable) for every node of `links` (columns a, b).

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest neighbour, then its smaller neighbours are.
    Chains shorten by halves, so a component of any length or size needs few
    rounds. Minima are aggregated before the shuffle and joined back, which
    adaptive execution can split when one node holds most links. Each round is
    written to the shared folder, from where a lost executor's work is redone.
    Links with a null end and self-links are ignored.
    """
    spark = links.sparkSession
    folder = new_run_folder(spark, "components")
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges.distinct().write.parquet(f"{folder}/0")
    state, turn = None, 0
    while True:
        edges = spark.read.parquet(f"{folder}/{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct()
            )
        state, turn = now, turn + 1
        _link_smaller(_link_larger(edges)).write.parquet(f"{folder}/{turn}")


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    near = both.where("b > a").join(lowest, "a")
    return near.select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; every link has a > b."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    near = edges.join(lowest, "a")
    moved = near.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", "low")).distinct()


def join_groups(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking positions a and b: each position's label is the lowest position of its group."""
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, before[a], low)
        np.minimum.at(label, before[b], low)
        while (shorter := label[label]).tobytes() != label.tobytes():
            label = shorter
        if (label[a] == label[b]).all():
            return label
