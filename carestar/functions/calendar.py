"""Date arithmetic and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stay_days(admission: Column | str, discharge: Column | str) -> Column:
    """Whole days from admission to discharge; same-day is 0 and negatives are kept."""
    return F.datediff(_col(discharge), _col(admission)).cast("bigint")


def iso_weekday(c: Column | str) -> Column:
    """ISO day of week, Monday 1 to Sunday 7."""
    return (F.weekday(_col(c)) + 1).cast("bigint")


def month_start(c: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def calendar_columns(c: Column | str) -> dict[str, Column]:
    """ISO weekday, month, quarter and calendar year of a date."""
    c = _col(c)
    return {
        "day_of_week": iso_weekday(c),
        "month_num": F.month(c).cast("bigint"),
        "quarter_num": F.quarter(c).cast("bigint"),
        "year_num": F.year(c).cast("bigint"),
    }
