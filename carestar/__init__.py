"""carestar: a PySpark engine that turns landed patient-encounter files into a star schema.

Layers follow the classic medallion layout:

* raw (bronze): landed lines, typed dates, a lineage hash, one partition per batch day;
* clean (silver): one typed, deduplicated row per patient and batch day;
* gold: hospital, disease, date and type-2 patient dimensions, a treatment fact table and a
  daily summary.

Every step is a function over DataFrames built from Spark's own functions, so Catalyst can push
filters into the Parquet scans and keep the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
