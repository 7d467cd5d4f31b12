"""Parsing of the delivered text columns.

Raw readings arrive as text. These expressions turn text into typed values
without raising, so one malformed line never stops a job (Spark's ANSI mode
stays on): a value that is not well formed becomes null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written exactly as yyyy-MM-dd.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A plain decimal number: optional sign, digits with an optional fraction.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DIGITS = r"^[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c) -> Column:
    """Date of a yyyy-MM-dd text; null for other layouts and impossible days."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def is_valid_date(c) -> Column:
    """True when the text is a valid yyyy-MM-dd date."""
    return parse_date(c).isNotNull()


def is_number(c) -> Column:
    """True when the text is a decimal number once spaces are trimmed."""
    return F.trim(_col(c)).rlike(NUMBER_TEXT)


def parse_number(c) -> Column:
    """Double of a decimal text after trimming spaces; null otherwise.

    Spark's own cast also accepts 'NaN', 'Infinity' and Java suffixes such
    as '31d'; the pattern check keeps those out.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def text_int(c, pos: int, length: int) -> Column:
    """Integer held in characters pos..pos+length-1 of a text; null unless digits."""
    s = F.substring(_col(c), pos, length)
    return F.when(s.rlike(DIGITS), s.cast("int"))


def date_parts(c) -> dict:
    """year, month and day sliced from characters 1-4, 6-7 and 9-10 of a date text."""
    return {
        "year": text_int(c, 1, 4),
        "month": text_int(c, 6, 2),
        "day": text_int(c, 9, 2),
    }
