"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products.

Vectors are compared within cells of similar direction. A pair at or above the
threshold may be parted by the border of two cells, so a vector also visits
every lower-numbered cell whose border lies within the largest distance such a
pair can have. Each pair then meets exactly once, and none is lost.

Equal vectors are one node with a number of copies. Cells with many vectors are
cut into blocks, each pair of blocks is compared in a task of its own, and what
leaves it is a count for each vector and links that join groups, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.llm.components import connected_components, join_groups
from airlens.sources.storage import new_run_folder

SEED = 5
BLOCK = 4_096
STRIP = 512


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of unit length in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that no square overflows
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(rows: np.ndarray, cells: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids that unit `rows` are most similar to; fewer than `cells` if there are fewer rows."""
    rng = np.random.default_rng(SEED)
    centres = rows[rng.permutation(len(rows))[:cells]]
    for _ in range(rounds):
        home = (rows @ centres.T).argmax(axis=1)
        sums = np.stack([np.bincount(home, column, minlength=len(centres)) for column in rows.T], axis=1)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-12, sums / np.maximum(size, 1e-12), centres)
    return centres


def _place(nodes: DataFrame, centres: np.ndarray, threshold: float) -> DataFrame:
    """One row for each cell a node lives in or visits."""
    reach = np.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-9  # between the ends of two unit vectors
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)

    def cells(batches):
        for batch in batches:
            widths = batch["width"].to_numpy()
            home = np.zeros(len(widths), int)
            visits = np.zeros((len(widths), max(1, len(centres))), bool)
            for at in [np.flatnonzero(widths == centres.shape[1])]:
                if len(at):
                    near = _units(batch["embedding"].take(pa.array(at)), centres.shape[1]) @ centres.T
                    home[at] = near.argmax(axis=1)
                    own = home[at]
                    gap = near[np.arange(len(at)), own][:, None] - near
                    visits[at] = (gap <= reach * apart[own]) & (np.arange(len(centres)) < own[:, None])
            visits[np.arange(len(widths)), home] = True
            row, cell = np.nonzero(visits)
            rows = batch.take(pa.array(row))
            names = [*batch.schema.names, "cell", "visitor"]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(cell), pa.array(cell != home[row])], names)

    fields = ", ".join(f"{name} {kind}" for name, kind in nodes.dtypes)
    return nodes.mapInArrow(cells, f"{fields}, cell long, visitor boolean")


def _compare(threshold: float):
    """Compare one block of a cell with another, or with itself."""

    def links(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        width = table["width"][0].as_py()
        node, copies, own, visitor = (table[c].to_numpy() for c in ("node", "copies", "own", "visitor"))
        units = _units(table["embedding"].combine_chunks(), width)
        first = np.flatnonzero(own == own.min())
        second = np.flatnonzero(own == own.max())
        alone = table["alone"][0].as_py()
        if not alone and own.min() == own.max():
            first = first[:0]  # the other block is empty
        count, label = np.zeros(len(node), np.int64), np.arange(len(node))
        for at in range(0, len(first), STRIP):
            a = first[at : at + STRIP]
            near = (units[a] @ units[second].T >= threshold) & ~(visitor[a][:, None] & visitor[second])
            if alone:
                near[np.arange(len(a)), np.arange(at, at + len(a))] = False
            count[a] += near @ copies[second]
            if not alone:
                count[second] += copies[a] @ near
            i, j = np.nonzero(near)
            i, j = a[i], second[j]
            new = label[i] != label[j]
            if new.any():
                label = join_groups(label, i[new], j[new])
        seen = np.flatnonzero(count)
        return pa.table({"node": node[seen], "links": count[seen], "root": node[label[seen]]})

    return links


def near_vectors(vectors: DataFrame, threshold: float = 0.98, cells: int = 8, sample: int = 8_192) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of `vectors` (vec_id, embedding, label).

    Vectors are linked when their labels are equal and their cosine is at least
    `threshold`. Rows with a null label, or a vector that is null, empty, zero or
    has null or non-finite components, are linked with nothing; so are vectors of
    different lengths. component_id is the smallest vec_id that links reach, and
    only that row is kept; rows that repeat a vec_id are vectors of their own.
    Centroids are fitted on at most `sample` vectors; every vector is compared.
    Nodes are named by a 64-bit hash of label and vector.
    """
    spark = vectors.sparkSession
    folder = new_run_folder(spark, "vectors")
    node = F.when(F.col("label").isNotNull() & _usable(F.col("embedding")), F.xxhash64("label", "embedding"))
    named = vectors.select("vec_id", "label", "embedding", node.alias("node"))
    distinct = named.where("node is not null").groupBy("node", "label", "embedding")
    distinct.agg(F.count("*").alias("copies"), F.min("vec_id").alias("lowest")).withColumn(
        "width", F.size("embedding").cast("long")
    ).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    common = nodes.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    width = common["width"] if common else 1
    drawn = nodes.where(F.col("width") == width).orderBy(F.xxhash64(F.lit(SEED), "node")).limit(sample)
    drawn = drawn.select("embedding").toArrow()["embedding"].combine_chunks()
    centres = spherical_kmeans(_units(drawn, width), cells) if len(drawn) else np.zeros((0, width))

    placed = _place(nodes.select("node", "label", "embedding", "copies", "width"), centres, threshold)
    crowd = placed.groupBy("label", "width", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    blocked = placed.join(crowd, ["label", "width", "cell"]).withColumn(
        "own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    )
    pairs = blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"low": F.least("own", "other"), "high": F.greatest("own", "other"), "alone": F.col("own") == F.col("other")}
    )
    pairs.groupBy("label", "width", "cell", "low", "high").applyInArrow(
        _compare(threshold), "node long, links long, root long"
    ).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = (
        nodes.select("node", "copies", "lowest")
        .join(counts, "node", "left")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    lowest = known.groupBy("root").agg(F.min("lowest").alias("component_id"))
    known = known.join(lowest, "root").select(
        "node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"
    )
    found = named.select("vec_id", "node").join(known, "node", "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
