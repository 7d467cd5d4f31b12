"""Cleaning of raw readings.

A raw line is kept when its eleven analysis columns are all present and its
year (characters 1-4 of the date text) is at least `min_year`. A site label
(state, county, city, site_num) qualifies when its kept lines span exactly
`required_years` distinct years. Every kept line of a (site_num, state,
county) that some qualifying label matches survives, whatever its city, so a
site renamed midway is kept through either label, or through neither.

Plan: the coverage aggregate is a partial-then-final distinct count keyed by
site label; the qualifying labels feed a left-semi join that adaptive
execution turns into a broadcast join only when the runtime size of the
qualifying side is under the broadcast threshold, and a sort-merge join
otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.functions.parsing import date_parts, parse_date, parse_number
from airlens.schema import AQI_COLUMNS, CLEAN_COLUMNS, TEXT_COLUMNS

LABEL_KEYS = ("state", "county", "city", "site_num")
SITE_JOIN_KEYS = ("site_num", "state", "county")


def select_readings(raw: DataFrame) -> DataFrame:
    """The eleven analysis columns as text."""
    return raw.select(*[F.col(c).cast("string").alias(c) for c in TEXT_COLUMNS])


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop a line if any analysis column is null; empty or junk text is not null."""
    return df.dropna(how="any", subset=list(TEXT_COLUMNS))


def with_date_parts(df: DataFrame) -> DataFrame:
    """Add year, month and day sliced from the date text."""
    return df.withColumns(date_parts(F.col("date_local")))


def since_year(df: DataFrame, min_year: int = 2010) -> DataFrame:
    """Keep lines whose year is at least `min_year`."""
    return df.where(F.col("year") >= F.lit(min_year))


def filtered_lines(raw: DataFrame, min_year: int = 2010) -> DataFrame:
    """Lines after the line rules of cleaning, text columns plus year, month, day."""
    return since_year(with_date_parts(drop_incomplete(select_readings(raw))), min_year)


def site_year_coverage(lines: DataFrame) -> DataFrame:
    """Distinct years per site label (state, county, city, site_num).

    The set of years is collected with partial aggregation: each task keeps
    at most one entry per label and calendar year, so a single shuffle by
    label carries calendar-bounded sets, however many lines a label has.
    """
    years = F.size(F.collect_set("year")).cast("bigint")
    return lines.groupBy(*LABEL_KEYS).agg(years.alias("n_years"))


def complete_labels(coverage: DataFrame, required_years: int = 7) -> DataFrame:
    """Labels spanning exactly `required_years` years (more is rejected too)."""
    return coverage.where(F.col("n_years") == F.lit(required_years))


def keep_sites(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Lines whose (site_num, state, county) matches a qualifying label, any city."""
    return lines.join(labels.select(*SITE_JOIN_KEYS), list(SITE_JOIN_KEYS), "left_semi")


def type_columns(df: DataFrame) -> DataFrame:
    """Date and AQIs typed; malformed text becomes null instead of failing."""
    typed = {"date_local": parse_date("date_local")}
    typed.update({c: parse_number(c) for c in AQI_COLUMNS})
    return df.withColumns(typed).select(*CLEAN_COLUMNS)


def clean_readings(raw: DataFrame, min_year: int = 2010, required_years: int = 7) -> DataFrame:
    """The cleaned readings table: one typed row per kept line, repeats included."""
    lines = filtered_lines(raw, min_year)
    labels = complete_labels(site_year_coverage(lines), required_years)
    return type_columns(keep_sites(lines, labels))


def complete_sites(raw: DataFrame, min_year: int = 2010, required_years: int = 7) -> DataFrame:
    """Surviving sites with their qualifying city labels and cleaned row counts."""
    lines = filtered_lines(raw, min_year)
    labels = complete_labels(site_year_coverage(lines), required_years)
    per_site = labels.groupBy(*SITE_JOIN_KEYS).agg(F.count("*").alias("qualifying_labels"))
    rows = keep_sites(lines, labels).groupBy(*SITE_JOIN_KEYS).agg(F.count("*").alias("cleaned_rows"))
    return per_site.join(rows, list(SITE_JOIN_KEYS), "inner").select(
        "state", "county", "site_num", "qualifying_labels", "cleaned_rows"
    )


def cleaning_funnel(raw: DataFrame, min_year: int = 2010, required_years: int = 7) -> DataFrame:
    """Lines and site labels left after each cleaning stage.

    One pass counts input, non-null and min-year lines; the label stages come
    from the coverage aggregate, and the cleaned count from the semi-join.
    """
    text = with_date_parts(select_readings(raw))
    complete = F.lit(True)
    for c in TEXT_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    line_counts = text.agg(
        F.count("*").alias("input"),
        F.count_if(complete).alias("non_null"),
        F.count_if(complete & (F.col("year") >= F.lit(min_year))).alias("min_year"),
    )
    lines = filtered_lines(raw, min_year)
    coverage = site_year_coverage(lines)
    label_counts = coverage.agg(
        F.count("*").alias("site_groups"),
        F.count_if(F.col("n_years") == F.lit(required_years)).alias("qualifying_groups"),
    )
    cleaned = keep_sites(lines, complete_labels(coverage, required_years)).agg(
        F.count("*").alias("cleaned")
    )
    return _as_stages(line_counts).unionByName(_as_stages(cleaned)).unionByName(_as_stages(label_counts))


def _as_stages(counts: DataFrame) -> DataFrame:
    """Turn a one-row table of counts into (stage, count) rows."""
    return counts.select(
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("stage"), F.col(c).cast("bigint").alias("count"))
            for c in counts.columns
        ]))
    )
