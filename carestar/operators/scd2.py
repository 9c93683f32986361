"""Type-2 patient dimension: change detection, one-day apply and the one-pass rebuild.

A version is valid on the half-open interval [valid_from, valid_to); the open version ends on
9999-12-31. Change detection treats a NULL name as '', a NULL age as -1 and a NULL gender as '',
so a NULL and its sentinel never open a new version; the stored version keeps its own values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar import schemas
from carestar.operators.keys import dense_ids, highest_key

OPEN_END = dt.date(9999, 12, 31)
TRACKED = ("patient_name", "age", "gender")


def _filled(col: Column, c: str) -> Column:
    return F.coalesce(col, F.lit(-1).cast("bigint")) if c == "age" else F.coalesce(col, F.lit(""))


def _sentinel(c: str, prefix: str = "") -> Column:
    return _filled(F.col(prefix + c), c)


def differs(c: str, left: str, right: str) -> Column:
    """True when tracked attribute ``c`` differs between two row prefixes under the sentinels."""
    return _sentinel(c, left) != _sentinel(c, right)


def open_versions(dim: DataFrame) -> DataFrame:
    """Each patient's open version: its current row, the latest ``valid_from`` if several."""
    w = Window.partitionBy("patient_id").orderBy(F.col("valid_from").desc(), F.col("patient_sk").desc_nulls_last())
    return (dim.where(F.col("is_current"))
            .withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r"))


def versions_of(dim: DataFrame, rows: DataFrame) -> DataFrame:
    """Versions of the patients present in ``rows`` only (a semi-join), so later windows touch
    the day's patients rather than the whole dimension."""
    return dim.join(rows.select("patient_id").distinct(), "patient_id", "left_semi")


def detect_changes(dim: DataFrame, clean_day: DataFrame) -> DataFrame:
    """Per patient of one day's clean rows: new, or which tracked attributes changed."""
    cur = open_versions(versions_of(dim, clean_day)).select("patient_id", *[F.col(c).alias("cur_" + c) for c in TRACKED],
                                    F.lit(True).alias("_has_current"))
    j = clean_day.select("patient_id", *TRACKED).join(cur, "patient_id", "left")
    is_new = F.col("_has_current").isNull()
    flags = {f"{short}_changed": ~is_new & differs(c, "", "cur_")
             for short, c in (("name", "patient_name"), ("age", "age"), ("gender", "gender"))}
    changed = flags["name_changed"] | flags["age_changed"] | flags["gender_changed"]
    return j.select("patient_id", is_new.alias("is_new"),
                    *[v.alias(k) for k, v in flags.items()], changed.alias("changed"))


def apply_day(dim: DataFrame, clean_day: DataFrame, d) -> DataFrame:
    """The patient dimension after batch day ``d``.

    Current rows of changed patients are expired (``is_current`` false, ``valid_to = d``); each
    new or changed patient gets a current version from its clean row, keyed after the highest
    existing key in (patient_id, patient_name) order. Patients absent from ``d`` stay current.
    """
    d = F.lit(dt.date.fromisoformat(d) if isinstance(d, str) else d)
    changes = detect_changes(dim, clean_day)
    expire_ids = changes.where(F.col("changed")).select("patient_id", F.lit(True).alias("_expire"))
    marked = dim.join(expire_ids, "patient_id", "left")
    expire = F.coalesce(F.col("_expire"), F.lit(False)) & F.col("is_current")
    kept = marked.withColumns({
        "valid_to": F.when(expire, d).otherwise(F.col("valid_to")),
        "is_current": F.when(expire, F.lit(False)).otherwise(F.col("is_current")),
    }).select(*schemas.DIM_PATIENT.fieldNames())
    opening = changes.where(F.col("is_new") | F.col("changed")).select("patient_id")
    new = (clean_day.join(opening, "patient_id")
           .select("patient_id", *TRACKED, d.alias("valid_from"),
                   F.lit(OPEN_END).alias("valid_to"), F.lit(True).alias("is_current")))
    keyed = dense_ids(new, [F.col("patient_id"), F.col("patient_name").asc_nulls_first()],
                      "patient_sk", base=highest_key(dim, "patient_sk"))
    return kept.unionByName(keyed.select(*schemas.DIM_PATIENT.fieldNames()))


def with_version_start(clean: DataFrame) -> DataFrame:
    """Clean rows with ``opens`` (the row starts a version) and ``version_from``.

    Each patient's rows are ordered by batch day; a row opens a version when it is the first or
    a tracked attribute differs from the previous row. One pass over a window per patient, whose
    size is bounded by the number of batch days since the clean layer has one row per patient
    and day.
    """
    w = Window.partitionBy("patient_id").orderBy("batch_date")
    opens = F.lag("batch_date").over(w).isNull()
    for c in TRACKED:
        opens = opens | (_filled(F.col(c), c) != _filled(F.lag(c).over(w), c))
    running = Window.partitionBy("patient_id").orderBy("batch_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (clean.withColumn("opens", opens)
            .withColumn("version_from", F.max(F.when(F.col("opens"), F.col("batch_date"))).over(running)))


def versions_from_clean(clean: DataFrame, keyed: bool = True) -> DataFrame:
    """All patient versions implied by loading every clean batch day in order.

    Equals day-by-day loading except that zero-length versions (same-day reruns with changed
    values) cannot arise. Keys number versions by (valid_from, patient_id).
    """
    starts = with_version_start(clean).where(F.col("opens"))
    w = Window.partitionBy("patient_id").orderBy("batch_date")
    versions = starts.select(
        "patient_id", *TRACKED,
        F.col("batch_date").alias("valid_from"),
        F.coalesce(F.lead("batch_date").over(w), F.lit(OPEN_END)).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to") == F.lit(OPEN_END))
    if not keyed:
        return versions
    return dense_ids(versions, ["valid_from", "patient_id"], "patient_sk").select(
        *schemas.DIM_PATIENT.fieldNames())


def follow_history(start: DataFrame, clean: DataFrame) -> DataFrame:
    """Clean rows with the version that each belongs to when history goes on from the dimension ``start``.

    Per patient, the open version is followed by the clean rows in batch order; a row opens a version
    (``opens``) when there is none or a tracked attribute differs from the state before it. ``version_from`` is
    that version's first day. ``known_sk`` is the key of the version from ``start`` while that one is still open.
    """
    seed = open_versions(start).select("patient_id", *TRACKED, F.col("valid_from").alias("_from"),
                                       F.col("patient_sk").alias("_sk"), F.lit(True).alias("_stored"))
    rows = clean.withColumn("_stored", F.lit(False)).unionByName(seed, allowMissingColumns=True)
    w = Window.partitionBy("patient_id").orderBy(F.col("_stored").desc(), "batch_date")
    opens = F.lag("_stored").over(w).isNull()
    for c in TRACKED:
        opens = opens | (_filled(F.col(c), c) != _filled(F.lag(c).over(w), c))
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opened = F.max(F.when(F.col("opens"), F.col("batch_date"))).over(so_far)
    return (rows.withColumn("opens", opens & ~F.col("_stored"))
            .withColumns({"_opened": opened, "_from": F.max("_from").over(so_far), "_sk": F.max("_sk").over(so_far)})
            .where(~F.col("_stored"))
            .withColumns({"version_from": F.coalesce("_opened", "_from"), "known_sk": F.when(F.col("_opened").isNull(), F.col("_sk"))})
            .drop("_stored", "_opened", "_from", "_sk"))


def continue_history(history: DataFrame, clean: DataFrame, known: DataFrame | None = None, base: int = 0) -> DataFrame:
    """Carry a patient dimension through every day of the clean rows, in one pass.

    Equals applying the days one by one. On a patient's first change all their current rows expire on that day.
    New versions get keys after ``base`` and the highest one in ``history`` and ``known``, by first day and patient. A version
    that ``known`` (an earlier state of the dimension) has for the same patient and day takes its key from there.
    """
    opening = follow_history(history, clean).where(F.col("opens"))
    following = Window.partitionBy("patient_id").orderBy("batch_date")
    new = opening.select(
        "patient_id", *TRACKED, F.col("batch_date").alias("valid_from"),
        F.coalesce(F.lead("batch_date").over(following), F.lit(OPEN_END)).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to") == F.lit(OPEN_END))
    kept = history.join(new.groupBy("patient_id").agg(F.min("valid_from").alias("_changed_on")), "patient_id", "left")
    expire = F.col("is_current") & F.col("_changed_on").isNotNull()
    kept = kept.withColumns({
        "valid_to": F.when(expire, F.col("_changed_on")).otherwise(F.col("valid_to")),
        "is_current": F.when(expire, F.lit(False)).otherwise(F.col("is_current")),
    })
    columns, base = schemas.DIM_PATIENT.fieldNames(), max(base, highest_key(history, "patient_sk"))
    out = kept.select(*columns)
    if known is not None:
        base = max(base, highest_key(known, "patient_sk"))
        keys = known.groupBy("patient_id", "valid_from").agg(F.max("patient_sk").alias("patient_sk"))
        new = new.join(keys, ["patient_id", "valid_from"], "left")
        out = out.unionByName(new.where(F.col("patient_sk").isNotNull()).select(*columns))
        new = new.where(F.col("patient_sk").isNull()).drop("patient_sk")
    return out.unionByName(dense_ids(new, ["valid_from", "patient_id"], "patient_sk", base=base).select(*columns))


def rewound(dim: DataFrame, day) -> DataFrame:
    """The dimension as it stood before batch day ``day``: later versions go, those that ended since are open again."""
    open_then = F.col("valid_to") >= F.lit(day)
    return dim.where(F.col("valid_from") < F.lit(day)).withColumns({
        "valid_to": F.when(open_then, F.lit(OPEN_END)).otherwise(F.col("valid_to")), "is_current": open_then})


def in_effect(versions: DataFrame, t) -> DataFrame:
    """Versions in effect on date ``t`` (valid_from <= t < valid_to); zero-length ones never are."""
    t = F.lit(dt.date.fromisoformat(t) if isinstance(t, str) else t)
    return versions.where((F.col("valid_from") <= t) & (t < F.col("valid_to")))
