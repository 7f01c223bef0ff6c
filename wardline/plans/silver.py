"""Curated (silver) tables built from the raw extracts.

Every build keeps, per key, the newest raw row: greatest ``_ingest_ts``,
then ``_batch_id``, then ``_source_file``, then the source columns in file
order compared as text with NULL lowest. Typing happens after the choice,
on the winning row only, so the shuffle carries raw text once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.functions.columns import (
    digits_to_int, facility_key, pad_digits, parse_period_date, plain_decimal,
    sentinel_flag, signed_int, yes_no_flag,
)
from wardline.operators.dedup import latest_per_key
from wardline.operators.upsert import upsert_table
from wardline.sources import raw as R
from wardline.session import fresh_dir

NEWEST_FIRST = ("_ingest_ts", "_batch_id", "_source_file")

HOSPITAL_COLUMNS = (
    "hospital_id", "hospital_name", "state", "city", "address", "zip_code",
    "hospital_type", "hospital_ownership", "county", "phone",
    "has_emergency_services", "is_overall_rating_suppressed", "overall_rating",
    "_ingest_ts", "_batch_id", "_silver_ts",
)
HOSPITAL_KEY = ("hospital_id",)
READMISSION_KEY = ("hospital_id", "measure_id", "start_date")
EXPERIENCE_KEY = ("hospital_id", "hcahps_measure_id")
CARE_KEY = ("hospital_id", "measure_id")

SILVER_HOSPITAL = "silver_hospital"
SILVER_READMISSION = "silver_readmission_measure"
SILVER_EXPERIENCE = "silver_patient_experience"
SILVER_CARE = "silver_care_measure"


def build_time(at: dt.datetime | None = None) -> Column:
    """The build timestamp as a literal, fixed once for the whole plan."""
    at = at or dt.datetime.now(dt.timezone.utc)
    return F.lit(at).cast(T.TimestampType())


def raw_key(source: str) -> dict[str, Column]:
    """The key of a curated table, computed from the rows of its raw table."""
    if source == R.HOSPITAL:
        return {"hospital_id": facility_key("facility_id")}
    if source == R.PATIENT_SURVEY:
        return {"hospital_id": facility_key("facility_id"),
                "hcahps_measure_id": F.trim("hcahps_measure_id")}
    key = {"hospital_id": facility_key("facility_id"), "measure_id": F.trim("measure_id")}
    return key | ({"start_date": parse_period_date("start_date")}
                  if source == R.READMISSIONS else {})


def newest_rows(raw: DataFrame, source: str, per_landing: bool = False,
                per: dict[str, Column] | None = None) -> DataFrame:
    """Raw rows with their key computed (as ``key_<name>``), NULL keys dropped,
    newest row per key.

    With ``per_landing`` the newest row per key and ``_ingest_ts`` is kept: at each of those
    moments, it is the row that a build of everything landed until then would keep. ``per`` names
    further columns that split the rows, such as the year of landing.
    """
    src = R.SOURCE_COLUMNS[source]
    keys = raw_key(source) | (per or {})
    if per_landing:
        keys = {**keys, "landed_at": F.col("_ingest_ts")}
    named = {f"key_{k}": e for k, e in keys.items()}
    framed = raw.select(*[e.alias(k) for k, e in named.items()], *src, *R.AUDIT_COLUMNS)
    not_null = F.lit(True)
    for k in named:
        not_null = not_null & F.col(k).isNotNull()
    return latest_per_key(framed.where(not_null), list(named), [*NEWEST_FIRST, *src])


# --- hospitals -------------------------------------------------------------

def newest_hospital_rows(raw: DataFrame, per_landing: bool = False) -> DataFrame:
    """Newest raw hospital row per normalised id (before the state filter)."""
    return newest_rows(raw, R.HOSPITAL, per_landing)


def type_hospital(newest: DataFrame, built_at: Column) -> DataFrame:
    """Typed, standardised hospital rows; rows whose state is NULL are dropped."""
    t = F.trim
    return newest.where(F.col("state").isNotNull()).select(
        F.col("key_hospital_id").alias("hospital_id"),
        t("facility_name").alias("hospital_name"),
        F.upper(t("state")).alias("state"),
        t("city_town").alias("city"),
        t("address").alias("address"),
        pad_digits("zip_code", 5).alias("zip_code"),
        t("hospital_type").alias("hospital_type"),
        t("hospital_ownership").alias("hospital_ownership"),
        t("county_parish").alias("county"),
        t("telephone_number").alias("phone"),
        yes_no_flag("emergency_services").alias("has_emergency_services"),
        sentinel_flag("hospital_overall_rating").alias("is_overall_rating_suppressed"),
        signed_int("hospital_overall_rating").alias("overall_rating"),
        "_ingest_ts", "_batch_id",
        built_at.alias("_silver_ts"),
    )


def clean_hospitals(raw: DataFrame, built_at: Column | None = None) -> DataFrame:
    """One typed row per hospital from every raw hospital landing."""
    return type_hospital(newest_hospital_rows(raw), built_at if built_at is not None else build_time())


def hospital_states(hospitals: DataFrame) -> DataFrame:
    """The (hospital_id, state) pairs used to attach states to measure rows."""
    return hospitals.select("hospital_id", F.col("state").alias("_state"))


def attach_state(measures: DataFrame, hospitals: DataFrame, before: str) -> DataFrame:
    """Add the curated hospital's state (NULL for orphans, which stay).

    A left join on hospital_id; adaptive execution broadcasts the hospital
    side only when its measured size is under the broadcast threshold.
    """
    joined = measures.join(hospital_states(hospitals), "hospital_id", "left")
    cols = []
    for c in measures.columns:
        if c == before:
            cols.append(F.col("_state").alias("state"))
        cols.append(F.col(c))
    return joined.select(*cols)


# --- readmissions ----------------------------------------------------------

def newest_readmission_rows(raw: DataFrame, measure_ids=None, per_landing: bool = False
                            ) -> DataFrame:
    """Newest raw readmission row per (hospital, measure, period start), keys as ``key_*``."""
    if measure_ids is not None:
        raw = raw.where(F.trim("measure_id").isin(*measure_ids))
    return newest_rows(raw, R.READMISSIONS, per_landing)


def type_readmissions(raw: DataFrame, built_at: Column, measure_ids=None) -> DataFrame:
    """Typed readmission rows, newest per (hospital, measure, period start), without state."""
    return readmission_projection(newest_readmission_rows(raw, measure_ids), built_at)


def readmission_projection(newest: DataFrame, built_at: Column) -> DataFrame:
    """Typed readmission columns of the newest rows, without state."""
    return newest.select(
        F.col("key_hospital_id").alias("hospital_id"),
        F.col("key_measure_id").alias("measure_id"),
        F.trim("measure_name").alias("measure_name"),
        F.col("key_start_date").alias("start_date"),
        parse_period_date("end_date").alias("end_date"),
        plain_decimal("excess_readmission_ratio", 5, 4).alias("excess_readmission_ratio"),
        plain_decimal("predicted_readmission_rate", 5, 4).alias("predicted_readmission_rate"),
        plain_decimal("expected_readmission_rate", 5, 4).alias("expected_readmission_rate"),
        digits_to_int("number_of_discharges").alias("number_of_discharges"),
        "_ingest_ts", "_batch_id", built_at.alias("_silver_ts"),
    )


def clean_readmissions(raw: DataFrame, hospitals: DataFrame, built_at: Column | None = None
                       ) -> DataFrame:
    built_at = built_at if built_at is not None else build_time()
    return attach_state(type_readmissions(raw, built_at), hospitals, before="_ingest_ts")


# --- patient experience ----------------------------------------------------

def newest_survey_rows(raw: DataFrame, measure_ids=None, per_landing: bool = False) -> DataFrame:
    """Newest raw survey row per (hospital, survey measure), keys as ``key_*`` columns."""
    if measure_ids is not None:
        raw = raw.where(F.trim("hcahps_measure_id").isin(*measure_ids))
    return newest_rows(raw, R.PATIENT_SURVEY, per_landing)


def type_patient_experience(raw: DataFrame, built_at: Column, measure_ids=None) -> DataFrame:
    """Typed survey rows, newest per (hospital, survey measure), without state."""
    return experience_projection(newest_survey_rows(raw, measure_ids), built_at)


def experience_projection(newest: DataFrame, built_at: Column) -> DataFrame:
    """Typed survey columns of the newest rows, without state."""
    return newest.select(
        F.col("key_hospital_id").alias("hospital_id"),
        F.col("key_hcahps_measure_id").alias("hcahps_measure_id"),
        F.trim("hcahps_question").alias("hcahps_question"),
        plain_decimal("top_box_percent", 5, 2).alias("top_box_percent"),
        plain_decimal("bottom_box_percent", 5, 2).alias("bottom_box_percent"),
        plain_decimal("response_rate_percent", 5, 2).alias("response_rate_percent"),
        "_ingest_ts", "_batch_id", built_at.alias("_silver_ts"),
    )


def clean_patient_experience(raw: DataFrame, hospitals: DataFrame,
                             built_at: Column | None = None) -> DataFrame:
    built_at = built_at if built_at is not None else build_time()
    return attach_state(type_patient_experience(raw, built_at), hospitals, before="_ingest_ts")


# --- timely care -----------------------------------------------------------

def newest_care_rows(raw: DataFrame, measure_ids=None, per_landing: bool = False) -> DataFrame:
    """Newest raw care row per (hospital, measure), keys as ``key_*`` columns."""
    if measure_ids is not None:
        raw = raw.where(F.trim("measure_id").isin(*measure_ids))
    return newest_rows(raw, R.TIMELY_CARE, per_landing)


def care_order(newest: DataFrame) -> Column:
    """The full newest-first order of a care row, as one comparable struct."""
    return F.struct(*[F.col(c) for c in (*NEWEST_FIRST, *R.SOURCE_COLUMNS[R.TIMELY_CARE])])


def care_projection(newest: DataFrame, built_at: Column, *extra: str) -> DataFrame:
    """Typed care columns of the newest rows; score stays text. Without state."""
    return newest.select(
        F.col("key_hospital_id").alias("hospital_id"),
        F.col("key_measure_id").alias("measure_id"),
        F.trim("measure_name").alias("measure_name"),
        F.trim("score").alias("score"),
        digits_to_int("sample").alias("sample"),
        F.trim("footnote").alias("footnote"),
        "_ingest_ts", "_batch_id", built_at.alias("_silver_ts"), *extra,
    )


def type_care(raw: DataFrame, built_at: Column, measure_ids=None) -> DataFrame:
    """Care rows, newest per (hospital, measure); score stays text. Without state."""
    return care_projection(newest_care_rows(raw, measure_ids), built_at)


def clean_care(raw: DataFrame, hospitals: DataFrame, built_at: Column | None = None) -> DataFrame:
    built_at = built_at if built_at is not None else build_time()
    return attach_state(type_care(raw, built_at), hospitals, before="_ingest_ts")


# --- curated tables as a set -----------------------------------------------

class Curated:
    """The four curated tables of one build, as lazy DataFrames sharing one build time."""

    def __init__(self, spark: SparkSession, source_dir: str, built_at: Column | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.built_at = built_at if built_at is not None else build_time()
        self._hospitals = None
        self._stored: dict[str, DataFrame] = {}
        self._copies: list[str] = []

    def raw(self, name: str) -> DataFrame:
        return R.read_raw(self.spark, self.source_dir, name)

    @property
    def hospitals(self) -> DataFrame:
        if self._hospitals is None:
            self._hospitals = clean_hospitals(self.raw(R.HOSPITAL), self.built_at)
        return self._hospitals

    def readmissions(self) -> DataFrame:
        if SILVER_READMISSION in self._stored:
            return self._stored[SILVER_READMISSION]
        return clean_readmissions(self.raw(R.READMISSIONS), self.hospitals, self.built_at)

    def patient_experience(self) -> DataFrame:
        if SILVER_EXPERIENCE in self._stored:
            return self._stored[SILVER_EXPERIENCE]
        return clean_patient_experience(self.raw(R.PATIENT_SURVEY), self.hospitals, self.built_at)

    def care(self) -> DataFrame:
        if SILVER_CARE in self._stored:
            return self._stored[SILVER_CARE]
        return clean_care(self.raw(R.TIMELY_CARE), self.hospitals, self.built_at)

    def materialized(self) -> "Curated":
        """The same tables, each computed once and read back from staged Parquet.

        For jobs where one curated table feeds several checks or joins:
        Spark cannot share a subplan that column pruning shapes differently
        per consumer, so each would otherwise rebuild it from the raw
        tables. The staged copies also cut the lineage, so a lost executor
        costs a re-read, not a rebuild.
        """
        from concurrent.futures import ThreadPoolExecutor

        from wardline.sources import tables
        out = Curated(self.spark, self.source_dir, self.built_at)

        def stored(df: DataFrame) -> DataFrame:
            path = tables.stage(df)
            out._copies.append(path)
            return self.spark.read.schema(df.schema).parquet(path)

        out._hospitals = stored(self.hospitals)
        measures = {
            SILVER_READMISSION: clean_readmissions(self.raw(R.READMISSIONS), out._hospitals,
                                                   self.built_at),
            SILVER_EXPERIENCE: clean_patient_experience(self.raw(R.PATIENT_SURVEY),
                                                        out._hospitals, self.built_at),
            SILVER_CARE: clean_care(self.raw(R.TIMELY_CARE), out._hospitals, self.built_at),
        }
        # The three measure tables are independent: their jobs run side by side.
        with ThreadPoolExecutor(max_workers=len(measures)) as pool:
            futures = {name: pool.submit(stored, df) for name, df in measures.items()}
            out._stored = {name: f.result() for name, f in futures.items()}
        return out

    def discard_copies(self) -> None:
        """Delete what :meth:`materialized` wrote, once nothing reads these tables any more."""
        from wardline.sources import tables
        while self._copies:
            tables.discard(self.spark, self._copies.pop())


# --- sink jobs -------------------------------------------------------------

def upsert_hospitals(rows: DataFrame, path: str) -> DataFrame:
    """Upsert curated hospital rows into the table at ``path`` by hospital_id."""
    return upsert_table(rows, path, HOSPITAL_KEY, ignore=("_silver_ts",))


def silver_hospital_build(spark: SparkSession, source_dir: str, warehouse: str | None = None
                          ) -> DataFrame:
    """Clean every raw hospital landing and upsert into the curated hospital table."""
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    rows = clean_hospitals(R.read_raw(spark, source_dir, R.HOSPITAL))
    return upsert_hospitals(rows, f"{warehouse}/{SILVER_HOSPITAL}")


def silver_readmission_build(spark: SparkSession, source_dir: str, warehouse: str | None = None
                             ) -> DataFrame:
    """Type, deduplicate and upsert readmission rows, with the hospital's state."""
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    rows = Curated(spark, source_dir).readmissions()
    return upsert_table(rows, f"{warehouse}/{SILVER_READMISSION}", READMISSION_KEY,
                        ignore=("_silver_ts",))


def silver_patient_experience_build(spark: SparkSession, source_dir: str,
                                    warehouse: str | None = None) -> DataFrame:
    """Type, deduplicate and upsert survey rows, one per hospital and survey measure."""
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    rows = Curated(spark, source_dir).patient_experience()
    return upsert_table(rows, f"{warehouse}/{SILVER_EXPERIENCE}", EXPERIENCE_KEY,
                        ignore=("_silver_ts",))


def silver_care_build(spark: SparkSession, source_dir: str, warehouse: str | None = None
                      ) -> DataFrame:
    """Deduplicate and upsert care rows, one per hospital and measure, score as text."""
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    rows = Curated(spark, source_dir).care()
    return upsert_table(rows, f"{warehouse}/{SILVER_CARE}", CARE_KEY, ignore=("_silver_ts",))
