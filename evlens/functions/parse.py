"""Strict parsing of uploaded CSV fields, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]

_DATE_PATTERN = r"^([0-9]{2})-([A-Za-z]{3})-([0-9]{2})\z"
_DIGITS = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and line breaks too)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_month_date(c: Column | str) -> Column:
    """Parse ``dd-MMM-yy`` (month name in any case) to the first of that month.

    Returns NULL unless the text is exactly two digits, a hyphen, an English
    month abbreviation, a hyphen and two digits, with day ``01``; ``yy`` is
    read as ``20yy``.
    """
    text = _col(c)
    shaped = text.rlike(_DATE_PATTERN)
    day = F.regexp_extract(text, _DATE_PATTERN, 1)
    mon = F.lower(F.regexp_extract(text, _DATE_PATTERN, 2))
    yy = F.regexp_extract(text, _DATE_PATTERN, 3)
    months = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS)
                            for x in (F.lit(m), F.lit(i + 1))])
    month_no = months[mon]
    ok = shaped & (day == F.lit("01")) & month_no.isNotNull()
    return F.when(ok, F.make_date(F.lit(2000) + yy.cast("int"), month_no, F.lit(1)))


def parse_count(c: Column | str) -> Column:
    """Parse a plain non-negative integer (ASCII digits only after trimming).

    Signs, grouping commas, decimal points, exponents and words give NULL, as
    does a value too large for a long.
    """
    text = strip_space(c)
    return F.when(text.rlike(_DIGITS), text.try_cast("long"))
