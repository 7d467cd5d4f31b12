"""Row numbers over a whole ordered table without gathering a group in one task.

A window partitioned by a handful of values (four pollutants, say) puts
every row of a value into one task. Instead the rows are range-partitioned
and sorted on (group, order keys) across all task slots and checkpointed,
so both passes below see the same partitions. Each task's rows of a group
are then contiguous, and monotonically_increasing_id numbers them in place.
A small table of counts per (partition, group), bounded by the number of
partitions, gives each partition's starting offset, and is broadcast back.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.sources.storage import shared_folder


def global_row_number(df: DataFrame, group: str, order, name: str = "rank") -> DataFrame:
    """Add `name`: 1, 2, ... within each `group` value, following `order` (columns)."""
    spark = df.sparkSession
    shared_folder(spark)
    slots = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    keys = [F.col(group), *order]
    placed = (
        df.repartitionByRange(slots, *keys)
        .sortWithinPartitions(*keys)
        .withColumns({"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()})
        .checkpoint(eager=True)
    )
    counts = placed.groupBy("_part", group).agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = placed.join(F.broadcast(offsets.select("_part", group, "_before", "_first")), ["_part", group])
    rank = (F.col("_before") + F.col("_id") - F.col("_first") + F.lit(1)).cast("int")
    return numbered.withColumn(name, rank).drop("_part", "_id", "_before", "_first")
