"""Lineage hash of a landed line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def record_hash(*cols: Column | str, sep: str = "|") -> Column:
    """Lower-case hex SHA-256 of the fields joined by ``sep``.

    Dates render as yyyy-MM-dd and NULL joins as the empty string, so equal inputs always
    give equal hashes.
    """
    parts = [_as_text(F.col(c) if isinstance(c, str) else c) for c in cols]
    return F.sha2(F.concat_ws(sep, *parts), 256)
