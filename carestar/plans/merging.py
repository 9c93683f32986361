"""Merging stored dimension members that are spellings of one name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.text import canonical_name
from carestar.plans import stages
from carestar.sources.tables import Warehouse


def merge_hospitals(wh: Warehouse) -> DataFrame:
    """Merge hospitals whose names differ only in letter case or outer white space; return the members that went.

    The member with the most facts stays, and among equals the name that sorts first. Facts of the others get its
    key. Only days with such facts are rewritten, and both tables are published together. Clean rows keep the
    spelling they came with, so a later load of new or changed days can bring members back; merge again after it.
    """
    hospitals, facts = stages.read(wh, stages.DIM_HOSPITAL), stages.read(wh, stages.FACT)
    used = facts.groupBy("hospital_sk").agg(F.count(F.lit(1)).alias("n"))
    same = Window.partitionBy(canonical_name("hospital_name")).orderBy(F.desc("n"), "hospital_name", "hospital_sk")
    counted = (hospitals.where(F.col("hospital_name").isNotNull()).join(used, "hospital_sk", "left")
               .withColumn("n", F.coalesce("n", F.lit(0))))
    merged = (counted.withColumns({"kept_sk": F.first("hospital_sk").over(same), "kept_name": F.first("hospital_name").over(same)})
              .where("hospital_sk <> kept_sk").checkpoint())
    if not merged.isEmpty():
        keys = F.broadcast(merged.select("hospital_sk", "kept_sk"))
        # At most one value for each batch day.
        days = [r[0] for r in facts.join(keys, "hospital_sk", "left_semi").select("batch_date").distinct().collect()]
        with wh.published_together():
            if days:
                repointed = (stages.read(wh, stages.FACT, days).join(keys, "hospital_sk", "left")
                             .withColumn("hospital_sk", F.coalesce("kept_sk", "hospital_sk")).select(*facts.columns))
                # Stored days are read as they lie, so their rows need no move.
                wh.replace_days(repointed, stages.FACT, days, clustered=True)
            wh.replace_table(hospitals.join(keys, "hospital_sk", "left_anti").select(*hospitals.columns), stages.DIM_HOSPITAL)
    return merged.select("hospital_name", "kept_name", F.col("n").alias("facts_moved"))
