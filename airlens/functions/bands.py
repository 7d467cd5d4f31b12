"""Air-quality bands of a daily AQI value.

Good is below 50, Moderate 50 to below 100, Unhealthy 100 to below 150 and
Bad 150 and above; a value on an edge falls in the worse band. Bands apply to
unrounded values, and a null value has no band.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower edges of Moderate, Unhealthy and Bad.
BAND_EDGES = (50.0, 100.0, 150.0)
BAND_NAMES = ("good", "moderate", "unhealthy", "bad")


def band_conditions(value: Column, edges=BAND_EDGES) -> dict:
    """Boolean condition of each band for a value column."""
    lo, mid, hi = edges
    return {
        "good": value < lo,
        "moderate": (value >= lo) & (value < mid),
        "unhealthy": (value >= mid) & (value < hi),
        "bad": value >= hi,
    }


def quality_band(value: Column, edges=BAND_EDGES) -> Column:
    """Band name of a value; null stays null (no otherwise branch)."""
    conds = band_conditions(value, edges)
    expr = None
    for name in BAND_NAMES:
        expr = F.when(conds[name], F.lit(name)) if expr is None else expr.when(conds[name], F.lit(name))
    return expr


def band_count_aggs(value: Column, edges=BAND_EDGES) -> list:
    """good_days .. bad_days as conditional counts (0 for an empty band)."""
    conds = band_conditions(value, edges)
    return [F.count_if(conds[name]).alias(f"{name}_days") for name in BAND_NAMES]


def band_share_columns(total: Column) -> dict:
    """good_pct .. bad_pct as count * 100 / total, unrounded."""
    return {
        f"{name}_pct": F.try_divide(F.col(f"{name}_days") * F.lit(100), total)
        for name in BAND_NAMES
    }
