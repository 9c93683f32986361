"""Hospital, disease and date dimensions: insert-only merges that never change existing keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions import calendar_columns
from carestar.operators.keys import highest_key, small_dense_ids


def distinct_members(df: DataFrame, cols) -> DataFrame:
    """Distinct non-NULL tuples of ``cols``."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    out = df.select(*cols)
    return out.where(F.col(cols[0]).isNotNull()).distinct() if len(cols) == 1 else out.distinct()


def merge_members(dim: DataFrame, candidates: DataFrame, key: str, name: str) -> DataFrame:
    """Insert candidate names the dimension lacks (exact, case-sensitive match).

    New members get the highest existing key plus their rank by name in code-point order. NULL
    candidates never become members, so merging the same data again adds nothing.
    """
    names = candidates.where(F.col(name).isNotNull()).select(name).distinct()
    new = names.join(dim.select(name).where(F.col(name).isNotNull()), name, "left_anti")
    keyed = small_dense_ids(new, [F.col(name)], key, base=highest_key(dim, key))
    return dim.select(key, name).unionByName(keyed.select(key, name))


def member_lookup(dim: DataFrame, key: str, name: str) -> DataFrame:
    """One row per member name with its smallest key."""
    return dim.where(F.col(name).isNotNull()).groupBy(name).agg(F.min(key).alias(key))


def role_dates(clean: DataFrame) -> DataFrame:
    """Distinct dates used as admission or discharge, with the roles each plays."""
    roles = F.explode(F.array(
        F.struct(F.col("admission_date").alias("date_value"),
                 F.lit(True).alias("as_admission"), F.lit(False).alias("as_discharge")),
        F.struct(F.col("discharge_date").alias("date_value"),
                 F.lit(False).alias("as_admission"), F.lit(True).alias("as_discharge")),
    ))
    return (
        clean.select(roles.alias("r")).select("r.*")
        .where(F.col("date_value").isNotNull())
        .groupBy("date_value")
        .agg(F.max("as_admission").alias("as_admission"), F.max("as_discharge").alias("as_discharge"))
    )


def with_calendar(dates: DataFrame, column: str = "date_value") -> DataFrame:
    return dates.withColumns(calendar_columns(column))


def merge_dates(dim: DataFrame, clean: DataFrame) -> DataFrame:
    """Insert unseen admission and discharge dates with their calendar attributes.

    The calendar is not gap-filled: only dates that occur become members. New dates are keyed
    after the highest existing key in date order.
    """
    dates = role_dates(clean).select("date_value")
    new = dates.join(dim.select("date_value"), "date_value", "left_anti")
    keyed = small_dense_ids(new, [F.col("date_value")], "date_sk", base=highest_key(dim, "date_sk"))
    cols = ["date_sk", "date_value", "day_of_week", "month_num", "quarter_num", "year_num"]
    return dim.select(*cols).unionByName(with_calendar(keyed).select(*cols))
