"""De-identified extracts of treatment facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar import schemas

GROUP = ("age_band", "gender", "hospital_name", "admission_year")
_SHOWN = ("disease_name", "stay_days", "treatment_cost")
_BLOCK = 64  # bytes that SHA-256 takes at a time


def age_band(age: Column | str = "age") -> Column:
    """Age rounded down to a multiple of ten, 90 from 90 upwards; NULL for a missing or negative age."""
    age = F.col(age) if isinstance(age, str) else age
    return F.when(age >= 0, F.least(age - age % 10, F.lit(90))).cast("bigint")


def pseudonym(value: Column, secret: str) -> Column:
    """Keyed digest (HMAC with SHA-256) of a value: without the secret it cannot be recomputed from the value."""
    key = secret.encode()
    if len(key) > _BLOCK:
        raise ValueError(f"a secret may have {_BLOCK} bytes at most")
    key = key.ljust(_BLOCK, b"\0")
    inner = F.sha2(F.concat(F.lit(bytes(b ^ 0x36 for b in key)), value.cast("string").cast("binary")), 256)
    return F.sha2(F.concat(F.lit(bytes(b ^ 0x5C for b in key)), F.unhex(inner)), 256)


def grouped_for_sharing(facts: DataFrame) -> DataFrame:
    """Facts of identified patients with the four attributes by which someone could be singled out, and what an extract shows."""
    return (facts.where(F.col("patient_id") != schemas.PLACEHOLDER_PATIENT_ID)
            .withColumns({"age_band": age_band(), "admission_year": F.year("admission_date").cast("bigint")})
            .select("patient_id", *GROUP, *_SHOWN))


def group_sizes(grouped: DataFrame) -> DataFrame:
    """Facts and distinct patients of every combination of the four attributes."""
    return grouped.groupBy(*GROUP).agg(F.count_distinct("patient_id").alias("patients"), F.count(F.lit(1)).alias("facts"))


def shareable(grouped: DataFrame, sizes: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """Facts in groups of at least ``k`` patients, under pseudonyms and sorted by them, so that the order tells nothing."""
    large = sizes.where(F.col("patients") >= k).select(*[F.col(c).alias(f"_{c}") for c in GROUP])
    same = F.lit(True)
    for c in GROUP:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    columns = ["person", *GROUP, *_SHOWN]
    # Digests are moved and sorted as bytes, which take half the room of their text and have the same order.
    rows = grouped.join(large, same, "left_semi").withColumn("person", F.unhex(pseudonym(F.col("patient_id"), secret))).select(*columns)
    return rows.repartitionByRange("person").sortWithinPartitions(*columns).withColumn("person", F.lower(F.hex("person")))
