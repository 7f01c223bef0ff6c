"""Quality checks of the curated tables, the quality log and the gate.

The hospital suite and the measure suites produce result rows; a quality
run appends them to the quality log with its run id, writes the rows that
fail soft checks, and only then lets the gate decide.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.functions.columns import facility_key
from wardline.operators import quality as Q
from wardline.plans import silver as S
from wardline.sources import raw as R
from wardline.sources import tables
from wardline.session import fresh_dir

DEFAULT_AS_OF = dt.datetime(2025, 1, 31, tzinfo=dt.timezone.utc)
DEFAULT_RUN_ID = "20250131T000000"
FRESHNESS_DAYS = 180
FAILED_ROWS = "dq_failed_rows"
DETAIL_LIMIT = 500

LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("run_ts", T.TimestampType()),
    *Q.RESULT_SCHEMA.fields,
])
FAILED_ROWS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in (
    "hospital_id", "batch_id", "table", "check", "column_name", "value")])

# Soft checks of the hospital table whose failing rows are listed.
HOSPITAL_NULL_LIMITS = (("state", 0.0), ("hospital_name", 0.01), ("overall_rating", 0.25))
RATING_RANGE = (1, 5)


def hospital_suite(hospitals: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Six checks of the curated hospital table: key, three null rates, range, freshness."""
    table = S.SILVER_HOSPITAL
    stats = [Q.NullRate(c, limit) for c, limit in HOSPITAL_NULL_LIMITS]
    stats += [Q.InRange("overall_rating", *RATING_RANGE),
              Q.Freshness("_ingest_ts", FRESHNESS_DAYS, as_of)]
    return Q.primary_key(hospitals, table, ["hospital_id"]).unionByName(
        Q.column_checks(hospitals, table, stats))


def measure_suites(readm: DataFrame, experience: DataFrame, care: DataFrame,
                   hospitals: DataFrame) -> DataFrame:
    """Eight checks of the three curated measure tables against the hospital table."""
    parts = [
        Q.primary_key(readm, S.SILVER_READMISSION, list(S.READMISSION_KEY)),
        Q.referential(readm, hospitals, "hospital_id", "hospital_id", S.SILVER_READMISSION),
        Q.column_checks(readm, S.SILVER_READMISSION,
                        [Q.NullRate("predicted_readmission_rate", 0.15)]),
        Q.primary_key(experience, S.SILVER_EXPERIENCE, list(S.EXPERIENCE_KEY)),
        Q.referential(experience, hospitals, "hospital_id", "hospital_id", S.SILVER_EXPERIENCE),
        Q.column_checks(experience, S.SILVER_EXPERIENCE, [Q.InRange("top_box_percent", 0, 100)]),
        Q.primary_key(care, S.SILVER_CARE, list(S.CARE_KEY)),
        Q.referential(care, hospitals, "hospital_id", "hospital_id", S.SILVER_CARE),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def failed_rows(hospitals: DataFrame) -> DataFrame:
    """One row per curated hospital row and soft check it fails; the table keeps every row."""
    lo, hi = RATING_RANGE
    rating = F.col("overall_rating")
    cases = [
        F.when(F.col(c).isNull(), F.struct(F.lit(f"null_rate({c})").alias("check"),
                                           F.lit(c).alias("column_name"),
                                           F.lit(None).cast("string").alias("value")))
        for c, _ in HOSPITAL_NULL_LIMITS
    ]
    cases.append(F.when((rating < lo) | (rating > hi),
                        F.struct(F.lit(f"range(overall_rating,{lo}..{hi})").alias("check"),
                                 F.lit("overall_rating").alias("column_name"),
                                 rating.cast("string").alias("value"))))
    fails = F.filter(F.array(*cases), lambda x: x.isNotNull())
    return hospitals.select("hospital_id", F.col("_batch_id").alias("batch_id"),
                            F.explode(fails).alias("f")).select(
        "hospital_id", "batch_id", F.lit(S.SILVER_HOSPITAL).alias("table"),
        "f.check", "f.column_name", "f.value")


def measure_failed_rows(readm: DataFrame, experience: DataFrame) -> DataFrame:
    """Rows of the measure tables failing their soft checks, kept in their tables.

    A readmission row with no predicted rate fails null_rate(predicted_readmission_rate);
    a survey row whose top-box percentage lies outside 0..100 fails
    range(top_box_percent,0..100). The key of the row is given as text.
    """
    rate = readm.where(F.col("predicted_readmission_rate").isNull()).select(
        "hospital_id", F.col("_batch_id").alias("batch_id"),
        F.lit(S.SILVER_READMISSION).alias("table"),
        F.lit("null_rate(predicted_readmission_rate)").alias("check"),
        F.concat_ws("|", "measure_id", F.col("start_date").cast("string")).alias("row_key"),
        F.lit("predicted_readmission_rate").alias("column_name"),
        F.lit(None).cast("string").alias("value"))
    top = F.col("top_box_percent")
    box = experience.where((top < 0) | (top > 100)).select(
        "hospital_id", F.col("_batch_id").alias("batch_id"),
        F.lit(S.SILVER_EXPERIENCE).alias("table"),
        F.lit("range(top_box_percent,0..100)").alias("check"),
        F.col("hcahps_measure_id").alias("row_key"),
        F.lit("top_box_percent").alias("column_name"), top.cast("string").alias("value"))
    return rate.unionByName(box)


def measure_soft_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure-table rows that fail a soft check, with their batch and failing column."""
    cur = S.Curated(spark, source_dir)
    return measure_failed_rows(cur.readmissions(), cur.patient_experience())


def log_rows(results: DataFrame, run_id: str, run_ts: dt.datetime) -> DataFrame:
    """Results as quality-log rows of one run, with details cut to 500 characters."""
    return results.select(F.lit(run_id).alias("batch_id"),
                          F.lit(run_ts).cast("timestamp").alias("run_ts"),
                          "table", "check", "severity", "result", "rows_failed",
                          F.substring("detail", 1, DETAIL_LIMIT).alias("detail"))


def write_log(entries: DataFrame, log_path: str, run_id: str) -> None:
    """Make ``entries`` the rows of a run in the quality log; other runs' rows stay as they are.

    A new run is appended in one file, so its rows appear all at once. A repeated run replaces its
    earlier rows as a whole, because a check that now fails goes by another label than it did.
    """
    spark = entries.sparkSession
    tables.recover(spark, log_path)
    if tables.exists(spark, log_path):
        log = tables.read(spark, log_path)
        problems = tables.check_append_schema(log.schema, entries.schema)
        if problems:
            raise tables.SchemaMismatch("; ".join(problems))
        if not log.where(F.col("batch_id") == run_id).isEmpty():
            others = log.where(~F.col("batch_id").eqNullSafe(F.lit(run_id)))
            tables.replace(others.unionByName(tables.align_to_schema(entries, log.schema))
                           .coalesce(1), log_path)
            return
    tables.schema_checked_append(entries.coalesce(1), log_path)


def run_quality(hospitals: DataFrame, readm: DataFrame, experience: DataFrame,
                care: DataFrame, log_path: str, failed_rows_path: str,
                run_id: str = DEFAULT_RUN_ID, as_of: dt.datetime = DEFAULT_AS_OF,
                enforce: bool = True) -> DataFrame:
    """Check every curated table, log the results, write failing rows, then gate.

    The log ends up with exactly this run's results under its id, however often it is repeated. The
    failed-rows table holds the hospital and measure rows that fail a soft check now. Returns the
    run's rows. With ``enforce`` a HARD failure raises :class:`QualityGateBlocked` after both writes.
    """
    spark = hospitals.sparkSession
    results = hospital_suite(hospitals, as_of).unionByName(
        measure_suites(readm, experience, care, hospitals))
    entries = _local(log_rows(results, run_id, as_of))
    write_log(entries, log_path, run_id)
    failing = failed_rows(hospitals).unionByName(measure_failed_rows(readm, experience)
                                                 .drop("row_key"))
    tables.replace(failing, failed_rows_path)
    if enforce:
        Q.enforce_gate(entries)
    return entries


def _local(results: DataFrame) -> DataFrame:
    """Check results, a row per check, computed now and independent of the tables they judge."""
    return results.sparkSession.createDataFrame(results.collect(), results.schema)


# --- single-check queries -----------------------------------------------------

def dq_hospital_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six checks of the curated hospital table."""
    return hospital_suite(S.Curated(spark, source_dir).hospitals)


def dq_measure_suites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key, referential, null-rate and range checks of the curated measure tables."""
    cur = S.Curated(spark, source_dir).materialized()
    try:
        return _local(measure_suites(cur.readmissions(), cur.patient_experience(), cur.care(),
                                     cur.hospitals))
    finally:
        cur.discard_copies()


def dq_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Composite key check on the raw survey table: (hospital, survey measure, batch)."""
    raw = R.read_raw(spark, source_dir, R.PATIENT_SURVEY).select(
        facility_key("facility_id").alias("hospital_id"), "hcahps_measure_id", "_batch_id")
    return Q.primary_key(raw, R.PATIENT_SURVEY, ["hospital_id", "hcahps_measure_id", "_batch_id"])


def dq_null_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of missing readmission rates in the curated readmission table, limit 15%."""
    readm = S.type_readmissions(R.read_raw(spark, source_dir, R.READMISSIONS), S.build_time())
    return Q.column_checks(readm, S.SILVER_READMISSION,
                           [Q.NullRate("predicted_readmission_rate", 0.15)])


def dq_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated hospital ratings within 1..5."""
    return Q.column_checks(S.Curated(spark, source_dir).hospitals, S.SILVER_HOSPITAL,
                           [Q.InRange("overall_rating", *RATING_RANGE)])


def dq_referential(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated care rows whose hospital is missing from the curated hospital table."""
    cur = S.Curated(spark, source_dir)
    return Q.referential(cur.care(), cur.hospitals, "hospital_id", "hospital_id", S.SILVER_CARE)


def dq_freshness(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
                 ) -> DataFrame:
    """Warn when the newest curated hospital row is older than 180 days at as_of."""
    return Q.column_checks(S.Curated(spark, source_dir).hospitals, S.SILVER_HOSPITAL,
                           [Q.Freshness("_ingest_ts", FRESHNESS_DAYS, as_of)])


def dq_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw table and batch: warn when rows move more than 10% from the previous batch."""
    raws = {name: R.read_table(spark, source_dir, name).select("_batch_id", "_ingest_ts")
            for name in R.RAW_TABLES}
    return Q.volume_check(raws)


def check_before_builds(spark: SparkSession, source_dir: str, warehouse: str) -> DataFrame:
    """The gate job: check the curated tables, keep the results, and stop the caller if one is bad.

    Raises :class:`QualityGateBlocked` when a HARD check failed, after the results are in the
    warehouse's quality log. Returns the decision otherwise.
    """
    cur = S.Curated(spark, source_dir).materialized()
    try:
        entries = run_quality(cur.hospitals, cur.readmissions(), cur.patient_experience(),
                              cur.care(), f"{warehouse}/{R.QUALITY_LOG}",
                              f"{warehouse}/{FAILED_ROWS}")
    finally:
        cur.discard_copies()
    return Q.gate(entries)


def dq_gate(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Start the gate job and report its decision, also when it was stopped by a HARD failure."""
    try:
        return check_before_builds(spark, source_dir, warehouse or fresh_dir(spark, "warehouse"))
    except Q.QualityGateBlocked as blocked:
        return Q.gate(blocked.results)


def dq_failed_rows(spark: SparkSession, source_dir: str, warehouse: str | None = None
                   ) -> DataFrame:
    """Write and return the curated hospital rows failing soft checks."""
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    path = f"{warehouse}/{FAILED_ROWS}"
    return tables.roundtrip(failed_rows(S.Curated(spark, source_dir).hospitals), path)
