"""Names and readers for the raw (landed) tables.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HOSPITAL = "hospital_general"
READMISSIONS = "readmissions"
PATIENT_SURVEY = "patient_survey"
TIMELY_CARE = "timely_care"
BED_COUNTS = "bed_counts"
MEASURE_VOCABULARY = "measure_vocabulary"
QUALITY_LOG = "dq_run_summary"

RAW_TABLES = (HOSPITAL, READMISSIONS, PATIENT_SURVEY, TIMELY_CARE)
MEASURE_TABLES = (READMISSIONS, PATIENT_SURVEY, TIMELY_CARE)

AUDIT_COLUMNS = ("_ingest_ts", "_source_file", "_batch_id")

# Source columns of each raw extract, in file order.
SOURCE_COLUMNS = {
    HOSPITAL: (
        "facility_id", "facility_name", "address", "city_town", "state", "zip_code",
        "county_parish", "telephone_number", "hospital_type", "hospital_ownership",
        "emergency_services", "hospital_overall_rating",
    ),
    READMISSIONS: (
        "facility_id", "facility_name", "state", "measure_id", "measure_name",
        "number_of_discharges", "footnote", "excess_readmission_ratio",
        "predicted_readmission_rate", "expected_readmission_rate",
        "number_of_readmissions", "start_date", "end_date",
    ),
    PATIENT_SURVEY: (
        "facility_id", "facility_name", "state", "hcahps_measure_id", "hcahps_question",
        "top_box_percent", "bottom_box_percent", "response_rate_percent",
        "number_of_completed_surveys", "footnote", "start_date", "end_date",
    ),
    TIMELY_CARE: (
        "facility_id", "facility_name", "state", "condition", "measure_id", "measure_name",
        "score", "sample", "footnote", "start_date", "end_date",
    ),
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of a source folder as a DataFrame."""
    return spark.read.parquet(table_path(source_dir, name))


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A raw extract table with its source columns in file order, then audit columns."""
    df = read_table(spark, source_dir, name)
    return df.select(*SOURCE_COLUMNS[name], *AUDIT_COLUMNS)
