"""Moving between wide tables (one column per pollutant) and long ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.schema import MEASURES, POLLUTANTS

# Rows of a site-day table that a task may sort in memory: some 100 MB.
TASK_ROWS = 500_000


def by_pollutant(df: DataFrame, keys, fields: dict) -> DataFrame:
    """One row per input row and pollutant.

    `fields` maps an output name to a template such as "{m}_mean", filled
    with each measure name (no2, o3, so2, co); the output gets `pollutant`
    (NO2, O3, SO2, CO), the keys and those fields.
    """
    structs = [
        F.struct(
            F.lit(p).alias("pollutant"),
            *[F.col(t.format(m=m)).alias(name) for name, t in fields.items()],
        )
        for p, m in zip(POLLUTANTS, MEASURES)
    ]
    return df.select(*keys, F.inline(F.array(*structs))).select(
        "pollutant", *keys, *fields.keys()
    )


def to_series(clean: DataFrame, pollutants=POLLUTANTS, keys=()) -> DataFrame:
    """(keys, pollutant, date, value) of the named pollutants' cleaned rows, one row per reading."""
    from airlens.schema import POLLUTANT_COLUMN
    structs = [
        F.struct(F.lit(p).alias("pollutant"), F.col(POLLUTANT_COLUMN[p]).alias("value")) for p in pollutants
    ]
    return clean.select(*keys, F.col("date_local").alias("date"), F.inline(F.array(*structs))).select(
        *keys, "pollutant", "date", "value")


def wide_to_long(daily: DataFrame, keys=(), date_col: str = "date") -> DataFrame:
    """(keys, pollutant, date, value) rows of a wide daily table; null values dropped."""
    long = by_pollutant(daily, [*keys, date_col], {"value": "{m}"})
    return long.where(F.col("value").isNotNull())


def spread_groups(df: DataFrame, keys, rows: int = 0) -> DataFrame:
    """Hash-partition rows by group key over all task slots before a grouped Python step.

    Adaptive execution would merge the small shuffle output of compact
    series tables into a few partitions, leaving most cores idle while each
    group runs CPU-heavy Python. An explicit partition count is kept as is;
    the grouped step then needs no further shuffle, as its clustering is met.
    If `rows` tells how many rows there are, a partition gets about TASK_ROWS at most.
    """
    spark = df.sparkSession
    slots = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(max(slots, -(-rows // TASK_ROWS)), *keys)
