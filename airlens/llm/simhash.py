"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

Each bit of a document's 64-bit fingerprint is the majority vote of the hashes
of its word shingles, so texts that share most shingles differ in few bits.
To find all pairs within `distance` bits, fingerprints are cut into
`distance + 3` blocks: however the differing bits fall, at least three blocks
agree entirely, so every such pair meets under one of the keys made of three
blocks. With about half the bits in a key, unrelated fingerprints rarely meet.

Documents with equal fingerprints are one node from the start. Under each key,
fingerprints are compared exactly but only links that join two groups not yet
joined are kept, so a large group of near copies gives a chain of links and not
all its pairs. A key with very many fingerprints is cut into chunks, and every
pair of chunks is compared in a group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from airlens.llm.components import connected_components, join_groups
from airlens.sources.storage import new_run_folder

HASH_SEED = 42
CHUNK = 2_000


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of one text as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        words = [b" ".join(words)]
        shingle = 1
    runs = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    hashes = np.array([digest(run, seed) for run in runs], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * votes > len(hashes), bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash over lower-cased shingles of `shingle` words (ASCII letters are lower-cased)."""

    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return pandas_udf(of_texts, "long")(text)


def block_keys(fingerprint: Column, distance: int) -> Column:
    """One key for each choice of three of the distance + 3 blocks, numbered in its top bits."""
    count = distance + 3
    edges = [round(64 * k / count) for k in range(count + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(count), 3)):
        mask = sum((1 << edges[k + 1]) - (1 << edges[k]) for k in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(number).alias("n"), fingerprint.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def near_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all fingerprints of `nodes` (column fp, distinct) within `distance` bits."""
    keyed = nodes.select("fp", F.explode(block_keys(F.col("fp"), distance)).alias("key"))
    crowds = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = keyed.join(crowds, "key").withColumn("chunks", F.ceil(F.col("size") / CHUNK).cast("int"))
    own = F.pmod(F.xxhash64("fp"), F.col("chunks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")
    pairs = members.select("fp", "key", own.alias("own"), other)
    groups = pairs.select(
        "fp", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("grp")
    )
    placed = groups.repartition("grp").sortWithinPartitions("grp", "fp")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((2, 0), np.int64)
        for batch in batches:
            rows = np.stack([batch["grp"].to_numpy(), batch["fp"].to_numpy()])
            rows = np.concatenate([held, rows], axis=1)
            # The last group may go on in the next batch.
            done = np.searchsorted(rows[0], rows[0, -1]) if rows.size else 0
            held = rows[:, done:]
            yield _links(rows[:, :done], distance)
        yield _links(held, distance)

    return placed.select("grp", "fp").mapInArrow(link, "a long, b long").distinct()


def _links(rows: np.ndarray, distance: int) -> pa.RecordBatch:
    """Compare each fingerprint with those after it in its group, keeping links between groups not yet joined."""
    group, fps = rows
    label = np.arange(len(fps))
    found_a, found_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    here = np.arange(len(fps))
    step = 1
    while len(here := here[here + step < len(fps)]):
        here = here[group[here] == group[here + step]]
        near = here[np.bitwise_count((fps[here] ^ fps[here + step]).view(np.uint64)) <= distance]
        near = near[label[near] != label[near + step]]
        if len(near):
            found_a.append(fps[near])
            found_b.append(fps[near + step])
            label = join_groups(label, near, near + step)
        step += 1
    a, b = np.concatenate(found_a), np.concatenate(found_b)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _grouped(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """doc_id, text_hash, fp, component_id and root (the group's name, never null) for every row."""
    spark = docs.sparkSession
    path = new_run_folder(spark, "simhash")
    text = F.col("text")
    docs.select("doc_id", F.xxhash64(text).alias("text_hash"), fingerprint(text, shingle).alias("fp")).write.parquet(path)
    prints = spark.read.parquet(path)
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("doc_id"))
    linked = connected_components(near_links(nodes.select("fp"), distance))
    rooted = nodes.join(linked, nodes["fp"] == linked["node"], "left").withColumn("root", F.coalesce("root", "fp"))
    lowest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return prints.join(rooted.join(lowest, "root").select("fp", "component_id", "root"), "fp")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fp (signed 64-bit fingerprint) and component_id for every row of `docs`.

    component_id is the smallest doc_id among the documents reachable over links
    of at most `distance` differing bits, the document itself included. Null and
    empty texts have fingerprint 0 and are linked like others. Repeated rows
    each get a row; a null doc_id stays null and never names a component unless
    all its doc_ids are null. Columns other than doc_id and text are ignored.
    """
    return _grouped(docs, shingle, distance).select("doc_id", "fp", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """`docs` with one row of each near-duplicate group: the one with the smallest doc_id.

    Rows that share that doc_id are told apart by their text, and of equal rows one stays.
    """
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("best")
    kept = _grouped(docs, shingle, distance).groupBy("root").agg(best)
    kept = kept.select(F.col("best.doc_id").alias("_kept"), F.col("best.text_hash").alias("_text"))
    hashed = docs.withColumn("_hash", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_kept")) & (F.col("_hash") == F.col("_text"))
    return hashed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_hash"]).drop("_hash")
