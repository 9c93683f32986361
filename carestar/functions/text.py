"""Text cleaning expressions for landed encounter columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestar.schemas import NULL_TOKENS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_token(c: Column | str, tokens=NULL_TOKENS) -> Column:
    """NULL when the text is exactly one of the missing-value tokens, else the text unchanged."""
    c = _col(c)
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def is_null_token(c: Column | str, tokens=NULL_TOKENS) -> Column:
    """True when the text is exactly one of the missing-value tokens."""
    return F.coalesce(_col(c).isin(*tokens), F.lit(False))


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs, case and inner spaces stay."""
    return F.trim(_col(c))


def normalize_gender(c: Column | str, allowed=("M", "F"), default: str = "U") -> Column:
    """Space-trim and upper-case a sex code; anything outside ``allowed`` (NULL too) is ``default``."""
    g = F.upper(F.trim(_col(c)))
    return F.when(g.isin(*allowed), g).otherwise(F.lit(default))


def canonical_name(c: Column | str) -> Column:
    """Lower-cased form with surrounding white space (spaces, tabs, no-break spaces) removed."""
    return F.lower(F.regexp_replace(_col(c), r"^[\s ]+|[\s ]+$", ""))
