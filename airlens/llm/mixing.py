"""Mixing sources to target weights by capped water-filling.

Every source gets words in proportion to its weight, but never more than
`max_epochs` times what it has; what a capped source can't take is shared out
among the others by weight. The level at which this settles has a closed form:
with sources ordered by cap per weight, the first source that the remaining
budget does not fill marks it.

Whole repetitions are taken of every document. The fractional one is taken of
documents in a seeded order until the source's target is reached. That order is
cut into bins whose sizes are summed first, so only the documents of the one
bin in which a source reaches its target are ordered one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.sources.storage import new_run_folder

WEIGHTS = (3.0, 1.0, 2.0)
BUDGET = 1.5
MAX_EPOCHS = 2.0

# A draw has 63 bits; its highest ones name its bin.
BIN_BITS = 12
# Most sources that are sent to every task; beyond that the documents are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple = WEIGHTS, budget: float = BUDGET, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """source, source_size and target for a table of one row per source (source, source_size).

    Sources in code-point order, null last, take the weights in turn. Targets add
    up to `budget` times all words, or to all caps where those are lower.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    weighted = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * max_epochs)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = budget * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levelled = weighted.withColumns({"place": F.row_number().over(order), "level": left / open_weight})
    # The level of the first source that stays below its cap holds for all after it.
    below = F.col("level") * F.col("weight") <= F.col("cap")
    settled = F.min(F.when(below, F.struct("place", "level")))
    level = settled.over(everything)["level"]
    target = F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap")))
    return levelled.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple = WEIGHTS,
    budget: float = BUDGET,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 42,
) -> DataFrame:
    """`docs` with size, source_size, target and copies: how often the mix holds each document.

    `docs` needs doc_id, text and source; columns of it that clash with the added
    ones are replaced. Null texts have size 0 and rows without words are never
    counted. Equal seeds give equal mixes. A source's copies come within half
    a document of its target; `copies` is at most `max_epochs` rounded up.
    """
    spark = docs.sparkSession
    added = ("size", "source_size", "target", "copies")
    docs = docs.drop(*added).withColumns(
        {
            "size": count_words(F.col("text")),
            "_draw": F.xxhash64(F.lit(seed), "doc_id").bitwiseAND(F.lit(2**63 - 1)),
        }
    )
    folder = new_run_folder(spark, "mixing")
    docs.select("source", "size", "_draw").write.parquet(f"{folder}/sizes")
    limits = _limits(spark.read.parquet(f"{folder}/sizes"), weights, budget, max_epochs)
    limits.write.parquet(f"{folder}/limits")
    limits = spark.read.parquet(f"{folder}/limits").withColumnRenamed("source", "_source")
    if limits.count() <= BROADCAST_SOURCES:
        limits = F.broadcast(limits)
    extra = F.coalesce(F.col("_draw") <= F.col("_last"), F.lit(False)).cast("int")
    mixed = docs.join(limits, F.col("source").eqNullSafe(F.col("_source")))
    return mixed.withColumn("copies", F.col("_whole") + extra).drop("_source", "_whole", "_last", "_draw")


def _limits(sizes: DataFrame, weights: tuple, budget: float, max_epochs: float) -> DataFrame:
    """Per source: its size, target, whole repetitions and the last draw that gets one more."""
    bin_of = F.shiftright("_draw", 63 - BIN_BITS)
    bins = sizes.groupBy("source", bin_of.alias("_bin")).agg(F.sum("size").alias("_words"))
    totals = bins.groupBy("source").agg(F.sum("_words").alias("source_size"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = (
        source_targets(totals, weights, budget, max_epochs)
        .withColumn("_whole", F.floor(ratio).cast("int"))
        .withColumn("_rest", F.col("target") - F.col("_whole") * F.col("source_size"))
    )
    before = Window.partitionBy("source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    placed = bins.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
    same = F.col("source").eqNullSafe(F.col("s"))
    reached = (
        placed.join(targets.select(F.col("source").alias("s"), "_rest"), same)
        .where((F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("_words") >= F.col("_rest")))
        .select("s", "_bin", (F.col("_rest") - F.col("_before")).alias("_room"))
    )
    # Repeated rows share a draw and are taken together, so sizes are summed by draw first.
    draws = sizes.withColumn("_at", bin_of).join(reached, same & (F.col("_at") == F.col("_bin")))
    draws = draws.groupBy("s", "_room", "_draw").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("s").orderBy("_draw").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.coalesce(F.sum("_words").over(earlier), F.lit(0)) + F.col("_words") / 2
    # Where not even the bin's first draw fits, the bins before it are taken.
    floor = F.shiftleft(F.min(F.shiftright("_draw", 63 - BIN_BITS)), 63 - BIN_BITS) - 1
    last = (
        draws.withColumn("_fits", middle <= F.col("_room"))
        .groupBy("s")
        .agg(F.coalesce(F.max(F.when(F.col("_fits"), F.col("_draw"))), floor).alias("_last"))
    )
    return targets.join(last, same, "left").select("source", "source_size", "target", "_whole", "_last")
