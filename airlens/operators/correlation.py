"""Pearson correlation matrices, pairwise-complete, in one aggregate over the rows.

Spark keeps the sums of squared and cross deviations of each column pair over
the rows where both have a value, and combines them on each task before the
shuffle. A pair with fewer than two rows or a constant column has no correlation.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.functions.parsing import parse_number
from airlens.operators.quality import NUMERIC_TEXT, numeric_columns
from airlens.schema import AQI_COLUMNS

# The ten numeric columns of the cleaned readings, codes read as numbers.
NUMERIC_COLUMNS = (
    "state_code", "county_code", "site_num", "no2_aqi", "o3_aqi", "so2_aqi",
    "co_aqi", "year", "month", "day",
)


def correlation_matrix(df: DataFrame, cols, keys=()) -> DataFrame:
    """(keys, col_a, col_b, corr) for every ordered pair, a column with itself included.

    Without keys the matrix is complete even for an empty table.
    """
    cols, keys = list(cols), list(keys)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    numbers = df.select(*keys, *[F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(cols)])
    sums = []
    for i, j in pairs:
        # Deviations over the rows where both columns have a value.
        columns = F.col(f"_{i}"), F.col(f"_{j}")
        sums += [F.regr_sxy(*columns).alias(f"xy_{i}_{j}"), F.regr_syy(*columns).alias(f"xx_{i}_{j}"),
                 F.regr_sxx(*columns).alias(f"yy_{i}_{j}")]
    found = numbers.groupBy(*keys).agg(*sums)

    def entry(i, j):
        xy, xx, yy = (F.col(f"{s}_{min(i, j)}_{max(i, j)}") for s in ("xy", "xx", "yy"))
        r = F.lit(1.0) if i == j else F.greatest(F.lit(-1.0), F.least(F.lit(1.0), xy / F.sqrt(xx) / F.sqrt(yy)))
        defined = (xx > 0) & (yy > 0)  # so there are two rows at least
        return F.struct(F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"), F.when(defined, r).alias("corr"))

    entries = [entry(i, j) for i in range(len(cols)) for j in range(len(cols))]
    return found.select(*keys, F.explode(F.array(*entries)).alias("_p")).select(*keys, "_p.*")


def correlation_report(clean: DataFrame) -> DataFrame:
    """Correlations of the ten numeric columns of the cleaned readings (100 rows)."""
    numeric = clean.select(
        *[parse_number(c).alias(c) for c in ("state_code", "county_code", "site_num")],
        *[F.col(c).cast("double") for c in NUMERIC_COLUMNS[3:]],
    )
    return correlation_matrix(numeric, NUMERIC_COLUMNS)


def state_correlation(clean: DataFrame) -> DataFrame:
    """Correlations of the four AQIs within each state (16 rows per state)."""
    return correlation_matrix(clean, AQI_COLUMNS, ["state"])


# What each task gathers for an ordered column pair, over the rows where both have a number.
PAIR_SUMS = ("n", "sum_a", "sum_b", "sq_a", "sq_b", "cross")
PAIR_EDGES = ("low_a", "low_b", "high_a", "high_b")


def delivery_correlation(delivery: DataFrame) -> DataFrame:
    """(col_a, col_b, n, corr) for every ordered pair of the numeric columns of a text delivery.

    The columns are found from the data. n counts the lines where both hold a number;
    corr is null if there are fewer than two, or if either column is constant over them.
    A delivery without numeric columns gives no rows.

    Many columns make too many pairs for one SQL aggregate, so each task gathers the
    sums of all pairs by matrix products, and only these are shuffled.
    """
    names = [row.column for row in numeric_columns(delivery).where("is_numeric").select("column").collect()]
    if not names:
        return delivery.sparkSession.createDataFrame([], "col_a string, col_b string, n bigint, corr double")
    texts = [F.trim(F.col(f"`{name}`").cast("string")) for name in names]
    numbers = delivery.select(*[F.when(t.rlike(NUMERIC_TEXT), t.cast("double")).alias(f"_{i}") for i, t in enumerate(texts)])
    # Sums are taken from about the mean, so that large values with a small spread keep their digits.
    origin = np.array(numbers.agg(*[F.avg(c) for c in numbers.columns]).first(), dtype=float)

    def pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns]) - origin
            known = np.isfinite(values)
            filled, ones = np.where(known, values, 0.0), known.astype(float)
            total, squares = filled.T @ ones, (filled * filled).T @ ones
            low, high = (np.stack([edge(np.where(known & known[:, [b]], values, start), axis=0, initial=start) for b in range(len(names))], axis=1)
                         for edge, start in ((np.min, np.inf), (np.max, -np.inf)))
            a, b = np.indices(total.shape)
            columns = (a, b, ones.T @ ones, total, total.T, squares, squares.T, filled.T @ filled, low, low.T, high, high.T)
            yield pa.RecordBatch.from_arrays([pa.array(c.ravel()) for c in columns], ["a", "b", *PAIR_SUMS, *PAIR_EDGES])

    schema = "a bigint, b bigint, " + ", ".join(f"{c} double" for c in (*PAIR_SUMS, *PAIR_EDGES))
    pairs = numbers.mapInArrow(pair_sums, schema).groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in PAIR_SUMS],
        *[(F.min if c.startswith("low") else F.max)(c).alias(c) for c in PAIR_EDGES])
    spread_a, spread_b, shared = (F.expr(f"{s} - {x} * {y} / nullif(n, 0)") for s, x, y in (
        ("sq_a", "sum_a", "sum_a"), ("sq_b", "sum_b", "sum_b"), ("cross", "sum_a", "sum_b")))
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), shared / F.sqrt(spread_a) / F.sqrt(spread_b)))
    varies = (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b"))
    labels = F.array(*[F.lit(name) for name in names])
    return pairs.select(
        labels[F.col("a")].alias("col_a"), labels[F.col("b")].alias("col_b"), F.col("n").cast("bigint").alias("n"),
        F.when(varies, F.when(F.col("a") == F.col("b"), 1.0).when((spread_a > 0) & (spread_b > 0), r)).alias("corr"))
