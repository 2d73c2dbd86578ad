"""Normalised keys for free-text names and category matching."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(c: Column | str) -> Column:
    """Maker or state key: trimmed, white-space runs made one space, upper case.

    Upper-casing is full Unicode (``straße`` becomes ``STRASSE``) and accents
    are kept, so ``Café Motors`` and ``CAFE MOTORS`` stay distinct.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(F.regexp_replace(col, r"\s+", " ")))


def python_name_key(name: str) -> str:
    """The same normalisation, of ASCII white space, for a parameter given on the driver."""
    return re.sub(r"[ \t\n\x0b\f\r]+", " ", name).strip(" ").upper()


def in_ignoring_case(c: Column | str, values: list[str]) -> Column:
    """Case-insensitive membership for filters; grouping keeps stored spelling."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(col).isin([v.lower() for v in values])

