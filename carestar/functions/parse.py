"""Tolerant parsers: bad text becomes NULL, the row is kept."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestar.schemas import DATE_FORMATS

# A plain decimal number: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str, formats=DATE_FORMATS) -> Column:
    """First format that matches the whole text and names a real calendar date wins.

    A time part, when a format carries one, is dropped. Anything else gives NULL.
    """
    c = _col(c)
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


def whole_number(c: Column | str) -> Column:
    """Space-trimmed text read as a decimal number, rounded half away from zero to a bigint."""
    d = F.trim(_col(c)).try_cast("decimal(38,12)")
    return F.round(d, 0).try_cast("bigint")


def money(c: Column | str) -> Column:
    """A plain decimal number rounded half-up to cents as decimal(18,2); anything else is NULL.

    Grouping commas, words and scientific notation are rejected.
    """
    c = _col(c)
    d = F.when(c.rlike(PLAIN_DECIMAL), c).try_cast("decimal(38,12)")
    return F.round(d, 2).try_cast("decimal(18,2)")
