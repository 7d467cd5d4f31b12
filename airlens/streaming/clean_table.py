"""The stored table of cleaned readings that a stream of deliveries keeps current.

Sites are spread over a fixed number of buckets by their name. A batch adds files
for the lines it brings. When its lines complete a site's years, all lines of the
site that arrived before are added too; when they break them, the site's bucket is
written anew without it. A list of folders says which files make up the table, so
a reader sees it before or after a batch, never in between.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.operators import cleaning
from airlens.schema import CLEAN_COLUMNS, CLEAN_SCHEMA
from airlens.sources import versioned

BUCKETS = 32
# A bucket that lies in more folders than this is written anew as one.
MOST_FOLDERS = 16
SITE = list(cleaning.SITE_JOIN_KEYS)


def bucket() -> Column:
    return F.pmod(F.xxhash64(*SITE), F.lit(BUCKETS)).cast("int")


def qualified_sites(label_years: DataFrame, required_years: int) -> DataFrame:
    """Sites with a label that spans exactly the required years."""
    return cleaning.complete_labels(cleaning.site_year_coverage(label_years), required_years).select(*SITE).distinct()


def update(batch: DataFrame, root: str, batch_id: int, years_before: DataFrame, years: DataFrame,
           lines: Callable[[list[int]], DataFrame], required_years: int = 7) -> None:
    """Bring the table at `root` up to date with a batch of lines; a batch applied before changes nothing.

    `years_before` and `years` hold the label-years stored without and with the
    batch; `lines` gives all lines stored so far of some buckets.
    """
    spark = batch.sparkSession
    if batch_id in versioned.committed_versions(spark, f"{root}/folders"):
        return
    touched = batch.select(*SITE).distinct()
    was, now = (qualified_sites(y.join(touched, SITE, "left_semi"), required_years) for y in (years_before, years))
    moves = was.withColumn("was", F.lit(True)).join(now.withColumn("now", F.lit(True)), SITE, "full_outer").fillna(False).withColumn("bucket", bucket()).persist()
    entering, staying, leaving = (moves.where(c).select(*SITE, "bucket") for c in ("now and not was", "now and was", "was and not now"))

    folders = _folders(spark, root)
    anew = {row.bucket for row in leaving.select("bucket").distinct().collect()} | {b for b, own in folders.items() if len(own) > MOST_FOLDERS}
    new = [row.bucket for row in entering.select("bucket").distinct().collect()]
    rows = cleaning.type_columns(batch.join(staying, SITE, "left_semi"))
    if new:
        rows = rows.unionByName(cleaning.type_columns(lines(new).join(entering, SITE, "left_semi")))
    kept = _read(spark, root, [f for b in anew for f in folders.get(b, [])]).join(leaving, SITE, "left_anti")
    part = f"rows/{uuid.uuid4().hex}"
    placed = rows.unionByName(kept).withColumn("bucket", bucket())
    placed.hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(f"{root}/{part}")

    listed = [(b, f) for b, own in folders.items() if b not in anew for f in own]
    listed += [(b, f"{part}/bucket={b}") for b in versioned.numbered_folders(spark, f"{root}/{part}", "bucket=")]
    versioned.write_next(spark.createDataFrame(listed, "bucket int, folder string").coalesce(1), f"{root}/folders", version=batch_id)
    moves.unpersist()


def read(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned readings as of the last finished batch."""
    return _read(spark, root, [f for own in _folders(spark, root).values() for f in own])


def _folders(spark: SparkSession, root: str) -> dict[int, list[str]]:
    """The folders that hold each bucket now."""
    if versioned.current_version(spark, f"{root}/folders") is None:
        return {}
    found: dict[int, list[str]] = {}
    for row in versioned.read_current(spark, f"{root}/folders").collect():
        found.setdefault(row.bucket, []).append(row.folder)
    return found


def _read(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], CLEAN_SCHEMA)
    return spark.read.schema(CLEAN_SCHEMA).parquet(*[f"{root}/{f}" for f in folders]).select(*CLEAN_COLUMNS)
