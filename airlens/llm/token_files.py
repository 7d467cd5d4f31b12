"""Tokenised documents stored as ORC files in ascending doc_id order.

ORC writes the ids as integer runs, keeps minimum and maximum of doc_id for
every row group and a Bloom filter on it, so a reader that asks for a few
documents skips files, stripes and row groups by their metadata alone, and a
reader of everything gets one task per run of stripes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.llm.encoding import encoder, with_end
from airlens.llm.text import slices

STRIPE_BYTES = 64 << 20
ROW_GROUP = 1_000
BLOOM_FALSE_POSITIVES = 0.01
# Most files whose totals are sent to every task; beyond that the join shuffles.
BROADCAST_FILES = 100_000


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode every text, append `end_id` and write new ORC files at `path` in ascending doc_id order.

    Columns written: doc_id, file_start (ids before the document in its file),
    n_tokens, tokens. Null and empty texts are the end id alone, null doc_ids
    come first, rows that share a doc_id are ordered by their text, and other
    columns of `docs` are not stored. Ranges are cut by id, text hash and row
    position, so rows that repeat one id still spread over many files.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for batch in batches:
            for part in slices(batch, "text"):
                ids, offsets = with_end(*encoder(tokenizer).encode(part["text"]), end_id)
                tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view(np.int32)))
                columns = [part["doc_id"], pa.array(written + offsets[:-1]), pa.array(np.diff(offsets)), tokens]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "file_start", "n_tokens", "tokens"])
                written += int(offsets[-1])

    ordered = (
        docs.select("doc_id", "text", F.xxhash64("text").alias("mix"), F.monotonically_increasing_id().alias("row"))
        .repartitionByRange("doc_id", "mix", "row")
        .sortWithinPartitions("doc_id", "mix", "row")
        .select("doc_id", "text")
    )
    (
        ordered.mapInArrow(encode, "doc_id long, file_start long, n_tokens long, tokens array<int>")
        .write.option("orc.compress", "ZSTD")
        .option("orc.stripe.size", STRIPE_BYTES)
        .option("orc.row.index.stride", ROW_GROUP)
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", BLOOM_FALSE_POSITIVES)
        .option("maxRecordsPerFile", 0)  # starts are counted by file, and a task writes one
        .orc(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Stored documents: doc_id, start (ids of all documents before it), n_tokens, tokens.

    File numbers follow the doc_id order, so a document's start is the total of
    the files before its own, one small row per file, plus its start there.
    """
    stored = spark.read.orc(path).withColumn("file", F.col("_metadata.file_name"))
    totals = stored.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    number = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    before = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    if len(stored.inputFiles()) <= BROADCAST_FILES:
        totals = F.broadcast(totals)
    return stored.join(totals, "file").select(
        "doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "tokens"
    )


def find_tokens(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The stored rows of a few documents; the filter reaches ORC, which skips by ranges and Bloom filters."""
    return spark.read.orc(path).where(F.col("doc_id").isin(doc_ids)).select("doc_id", "n_tokens", "tokens")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace the tokens column by ids_crc32, the CRC-32 of the ids as little-endian 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["tokens"]
            offsets = lists.offsets.to_numpy().tolist()
            ids = memoryview(lists.values.to_numpy().astype("<i4", copy=False)).cast("B")
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(offsets, offsets[1:])]
            columns = [batch[c] for c in ("doc_id", "start", "n_tokens")] + [pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(
        digest, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
