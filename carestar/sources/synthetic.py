"""Seeded synthetic encounters for load tests, generated by Spark itself.

Every value is a hash of (seed, field, row id), so the same ``n`` and ``seed`` give the same rows
however the range is partitioned. Rows are always valid: unique ids, ages 20-80, codes M or F,
admissions within the year before ``as_of`` and discharges between admission and ``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar import schemas

# Made-up name parts and members; any lists can be passed instead.
GIVEN = ("Ada", "Ben", "Cara", "Dev", "Eli", "Fay", "Gus", "Hana", "Ivo", "Jun", "Kai", "Lea")
FAMILY = ("Abbot", "Brook", "Crane", "Dale", "Ember", "Frost", "Grove", "Hale", "Ives", "Joss")
HOSPITALS = ("North General", "South Clinic", "East Medical Centre", "West Community Hospital")
DISEASES = ("Influenza", "Asthma", "Diabetes", "Fracture", "Migraine")


def _draw(seed: int, field: str, m) -> Column:
    """A value in 0..m-1 drawn from the row id; ``m`` may be a column."""
    m = F.lit(m) if isinstance(m, int) else m
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), F.col("id")), m.cast("bigint"))


def _pick(seed: int, field: str, values) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (_draw(seed, field, len(values)) + 1).cast("int"))


def synthetic_encounters(spark: SparkSession, n: int, seed: int = 42, as_of: dt.date = dt.date(2024, 12, 31),
                         hospitals=HOSPITALS, diseases=DISEASES, partitions: int | None = None) -> DataFrame:
    """``n`` valid encounters as the nine text columns of a landed file."""
    rows = spark.range(1, n + 1, numPartitions=partitions) if partitions else spark.range(1, n + 1)
    end = F.lit(as_of)
    admission = F.date_sub(end, _draw(seed, "admission", 366).cast("int"))
    out = rows.withColumn("_adm", admission)
    span = F.datediff(end, F.col("_adm")) + F.lit(1)
    discharge = F.date_add(F.col("_adm"), _draw(seed, "stay", span).cast("int"))
    cols = {
        "patient_id": F.col("id").cast("string"),
        "patient_name": F.concat(_pick(seed, "given", GIVEN), F.lit(" "), _pick(seed, "family", FAMILY)),
        "age": (F.lit(20) + _draw(seed, "age", 61)).cast("string"),
        "gender": _pick(seed, "gender", ("M", "F")),
        "hospital": _pick(seed, "hospital", hospitals),
        "disease": _pick(seed, "disease", diseases),
        "admission_date": F.date_format("_adm", "yyyy-MM-dd"),
        "discharge_date": F.date_format(discharge, "yyyy-MM-dd"),
        "treatment_cost": (F.lit(200) + _draw(seed, "cost", 4801)).cast("string"),
    }
    return out.select(*[cols[c].alias(c) for c in schemas.SOURCE_COLUMNS])


def as_landed_file(encounters: DataFrame, source_file: str, batch_date: dt.date,
                   received_at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Encounters as the lines and manifest row of one landed file of ``batch_date``."""
    lines = encounters.select(
        F.monotonically_increasing_id().alias("source_seq"), F.lit(source_file).alias("source_file"),
        F.lit(batch_date).alias("batch_date"), F.lit(received_at).cast("timestamp_ntz").alias("received_at"),
        *schemas.SOURCE_COLUMNS)
    manifest = encounters.sparkSession.createDataFrame(
        [(source_file, batch_date, received_at, ",".join(schemas.SOURCE_COLUMNS), None, None)], schemas.MANIFEST)
    return lines, manifest
