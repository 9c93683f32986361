"""Declared schemas of the feed and of every stored table.

Schemas are declared once and never inferred; readers apply them so a missing column reads as
NULL instead of failing (schema evolution only ever adds columns).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns of a landed encounter file, in their declared order.
SOURCE_COLUMNS = (
    "patient_id",
    "patient_name",
    "age",
    "gender",
    "hospital",
    "disease",
    "admission_date",
    "discharge_date",
    "treatment_cost",
)

# A header is loadable only when both stay-date columns are present.
REQUIRED_COLUMNS = ("admission_date", "discharge_date")

# Values that mean "missing" in the landed text, compared exactly.
NULL_TOKENS = ("NA", "N/A", "null", "")

# Accepted stay-date layouts, tried in this order.
DATE_FORMATS = ("yyyy-M-d", "yyyy-M-d H:m:s", "M/d/yyyy")

# Placeholder business id used for unidentified patients.
PLACEHOLDER_PATIENT_ID = 999999

# Open end of a current type-2 version.
OPEN_END = "9999-12-31"


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "decimal(18,2)": T.DecimalType(18, 2),
}


def _fields(spec: str) -> T.StructType:
    """A nullable struct from ``"name type, name type, ..."`` using the types above."""
    fields = []
    for item in spec.split(", "):
        name, kind = item.split(" ")
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


FEED_LINE = _fields(
    "source_seq bigint, source_file string, batch_date date, received_at timestamp_ntz, "
    + ", ".join(f"{c} string" for c in SOURCE_COLUMNS)
)

MANIFEST = _fields(
    "source_file string, batch_date date, received_at timestamp_ntz, header string, "
    "declared_rows bigint, file_bytes bigint"
)

EXTRACTED = _fields(
    "source_seq bigint, source_file string, batch_date date, received_at timestamp_ntz, "
    "patient_id string, patient_name string, age string, gender string, hospital string, "
    "disease string, admission_date date, discharge_date date, treatment_cost string"
)

RAW = _fields(
    "source_seq bigint, source_file string, batch_date date, received_at timestamp_ntz, "
    "patient_id string, patient_name string, age string, gender string, hospital string, "
    "disease string, admission_date date, discharge_date date, treatment_cost string, "
    "record_hash string, ingested_at timestamp_ntz"
)

#: Raw rows as a run over many days stores them: with whether a row is the one of its patient and day that counts.
RANKED_RAW = T.StructType([*RAW, T.StructField("latest", T.BooleanType(), True)])

CLEAN = _fields(
    "patient_id bigint, patient_name string, age bigint, gender string, hospital string, "
    "disease string, admission_date date, discharge_date date, stay_days bigint, "
    "treatment_cost decimal(18,2), batch_date date, record_hash string"
)

QUARANTINE = _fields(
    "source_seq bigint, source_file string, batch_date date, reason string"
)

DIM_HOSPITAL = _fields("hospital_sk bigint, hospital_name string")
DIM_DISEASE = _fields("disease_sk bigint, disease_name string")
DIM_DATE = _fields(
    "date_sk bigint, date_value date, day_of_week bigint, month_num bigint, "
    "quarter_num bigint, year_num bigint"
)
DIM_PATIENT = _fields(
    "patient_sk bigint, patient_id bigint, patient_name string, age bigint, gender string, "
    "valid_from date, valid_to date, is_current boolean"
)

FACT = _fields(
    "treatment_fact_id bigint, patient_sk bigint, hospital_sk bigint, disease_sk bigint, "
    "admission_date_sk bigint, discharge_date_sk bigint, patient_id bigint, "
    "version_from date, treatment_cost decimal(18,2), stay_days bigint, batch_date date, "
    "inserted_at timestamp_ntz"
)

# Facts as analysts see them: natural names and dates next to the surrogate keys.
FACT_VIEW = _fields(
    "patient_id bigint, version_from date, hospital_name string, disease_name string, "
    "admission_date date, discharge_date date, treatment_cost decimal(18,2), stay_days bigint, "
    "batch_date date, patient_sk bigint, hospital_sk bigint, disease_sk bigint, "
    "admission_date_sk bigint, discharge_date_sk bigint"
)

SUMMARY = _fields(
    "report_date date, total_rows_processed bigint, total_treatment_cost decimal(18,2), "
    "avg_stay_days decimal(18,2), unique_patients bigint, updated_at timestamp_ntz"
)

TASK_RUNS = _fields(
    "run_date date, task string, try_number bigint, state string, started_at timestamp_ntz, "
    "ended_at timestamp_ntz, rows_out bigint"
)

# Order in which the daily tasks run.
TASK_ORDER = ("extract_data", "load_bronze", "transform_silver", "build_gold")
