"""Checks on the raw delivery before cleaning.

These profile and route lines by exact text, so a data team can see what
the cleaning rules will drop and why. Each is a single scan with
conditional aggregates or a per-key aggregate reduced map-side.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.functions.parsing import is_number, is_valid_date, parse_date
from airlens.schema import AQI_COLUMNS, SITE_KEYS, TEXT_COLUMNS

# Order in which a line's fields are checked when routing it to quarantine.
QUARANTINE_CHECKS = ("date_local",) + AQI_COLUMNS


def _bad(c: str):
    """True when a non-null field is malformed; null is not malformed."""
    if c == "date_local":
        return F.col(c).isNotNull() & ~is_valid_date(c)
    return F.col(c).isNotNull() & ~is_number(c)


def validate_raw_readings(raw: DataFrame) -> DataFrame:
    """(column, issue, lines): nulls per analysis column, bad dates, non-numeric AQIs; 16 rows."""
    checks = [(c, "null", F.col(c).isNull()) for c in TEXT_COLUMNS]
    checks.append(("date_local", "bad_date", _bad("date_local")))
    checks += [(c, "not_number", _bad(c)) for c in AQI_COLUMNS]
    counts = raw.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)])
    rows = [
        F.struct(F.lit(c).alias("column"), F.lit(issue).alias("issue"), F.col(f"c{i}").cast("bigint").alias("lines"))
        for i, (c, issue, _) in enumerate(checks)
    ]
    return counts.select(F.inline(F.array(*rows)))


def with_quarantine_reason(raw: DataFrame) -> DataFrame:
    """Add `reason` and `bad_value` for the first failing check; both null on a good line."""
    reason, value = None, None
    for c in QUARANTINE_CHECKS:
        cond = _bad(c)
        label = F.lit(f"bad_{c}")
        reason = F.when(cond, label) if reason is None else reason.when(cond, label)
        value = F.when(cond, F.col(c)) if value is None else value.when(cond, F.col(c))
    return raw.withColumns({"reason": reason, "bad_value": value})


def quarantined_lines(raw: DataFrame) -> DataFrame:
    """(record_no, reason, bad_value) of every malformed line, repeats kept."""
    routed = with_quarantine_reason(raw)
    return routed.where(F.col("reason").isNotNull()).select("record_no", "reason", "bad_value")


def accepted_lines(raw: DataFrame) -> DataFrame:
    """The lines with no malformed field, unchanged."""
    routed = with_quarantine_reason(raw)
    return routed.where(F.col("reason").isNull()).drop("reason", "bad_value")


def route_lines(raw: DataFrame, path: str) -> None:
    """Write malformed lines with their reason to `path`/quarantine and all others, unchanged, to `path`/accepted.

    Neither folder may exist yet.
    """
    quarantined_lines(raw).write.mode("errorifexists").parquet(f"{path}/quarantine")
    accepted_lines(raw).write.mode("errorifexists").parquet(f"{path}/accepted")


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """record_no values carried by more than one line, with their number of copies."""
    counts = raw.groupBy("record_no").agg(F.count("*").alias("copies"))
    return counts.where(F.col("copies") > 1)


def dedupe_readings(raw: DataFrame) -> DataFrame:
    """One line per record_no; copies of a record_no are identical, so any one is kept."""
    return raw.dropDuplicates(["record_no"])


def multi_method_site_days(raw: DataFrame) -> DataFrame:
    """Site-days (exact text) reported on more than one distinct record_no."""
    keys = [*SITE_KEYS, "date_local"]
    counts = (
        raw.where(F.col("date_local").isNotNull())
        .groupBy(*keys)
        .agg(F.count_distinct("record_no").alias("lines"))
    )
    return counts.where(F.col("lines") > 1)


def site_city_labels(raw: DataFrame) -> DataFrame:
    """Sites whose lines carry more than one city text, with the texts in code-point order."""
    labels = raw.groupBy(*SITE_KEYS).agg(F.array_sort(F.collect_set("city")).alias("cities"))
    labels = labels.withColumn("n_cities", F.size("cities").cast("bigint"))
    return labels.where(F.col("n_cities") > 1)


def coverage_by_state_year(raw: DataFrame) -> DataFrame:
    """Sites, lines and distinct record_no per state code and year of valid-date lines."""
    dated = raw.withColumn("_date", parse_date("date_local")).where(F.col("_date").isNotNull())
    return dated.groupBy("state_code", F.year("_date").alias("year")).agg(
        F.count_distinct("county_code", "site_num").alias("sites"),
        F.count("*").alias("lines"),
        F.count_distinct("record_no").alias("distinct_lines"),
    )


def state_name_conflicts(raw: DataFrame, states: DataFrame) -> DataFrame:
    """(state_code, state) pairs whose name differs from the code list, or whose code is unknown.

    Pairs are counted first, so the join meets few rows.
    """
    pairs = raw.groupBy("state_code", "state").agg(F.count("*").alias("lines"))
    names = states.select("state_code", F.col("state_name").alias("canonical"))
    joined = pairs.join(names, "state_code", "left")
    return joined.where(
        F.col("canonical").isNull() | (F.col("canonical") != F.col("state"))
    ).select("state_code", "state", "canonical", "lines")


def approx_sites_per_state_day(raw: DataFrame, rsd: float = 0.025) -> DataFrame:
    """Estimated distinct (county_code, site_num) per state code and valid date (HyperLogLog++)."""
    dated = raw.withColumn("date", parse_date("date_local")).where(F.col("date").isNotNull())
    site = F.concat_ws("\u0001", "county_code", "site_num")
    counts = dated.groupBy("state_code", "date").agg(F.approx_count_distinct(site, rsd).alias("sites"))
    return counts.withColumn("sites", F.greatest(F.col("sites"), F.lit(1)).cast("bigint"))


# A decimal number with an optional exponent.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def numeric_columns(df: DataFrame) -> DataFrame:
    """Per column of `df`: lines missing a value, lines with a number, other lines, and whether it is numeric.

    Null, NaN and the texts '' and 'n/a' (spaces aside) are missing. One aggregate
    over the lines gives all columns.
    """
    counts, found = [], []
    for k, (name, kind) in enumerate(df.dtypes):
        column = F.col(f"`{name}`")
        numeric = kind in ("tinyint", "smallint", "int", "bigint", "float", "double") or kind.startswith("decimal")
        text = F.trim(column.cast("string")) if kind == "string" else None
        missing = column.isNull()
        if kind in ("float", "double"):
            missing |= F.isnan(column)
        if text is not None:
            missing |= text.isin("", "n/a")
        number = text.rlike(NUMERIC_TEXT) if text is not None else F.lit(numeric)
        counts += [F.count_if(missing).alias(f"m{k}"), F.count_if(~missing & number).alias(f"n{k}")]
        m, n = F.col(f"m{k}"), F.col(f"n{k}")
        other = F.col("lines") - m - n
        found.append(F.struct(F.lit(name).alias("column"), m.alias("missing"), n.alias("numbers"), other.alias("other"),
                              ((n > 0) & (other == 0)).alias("is_numeric")))
    return df.agg(F.count("*").alias("lines"), *counts).select(F.inline(F.array(*found)))
