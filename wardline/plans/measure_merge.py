"""Bring the curated measure tables up to date from new landings only.

Each table remembers what it has seen by its newest row: later landings are read, cleaned by the
rules of the full build, and merged into the hash buckets of their hospitals. Landing times order the
rows of a key first, so whatever is read this way is newer than what the table holds. A hospital
whose state has changed has its older rows corrected too.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.plans import silver as S
from wardline.session import fresh_dir
from wardline.sources import buckets, tables
from wardline.sources import raw as R


@dataclass(frozen=True)
class MeasureTable:
    """How one curated measure table is built from its raw extract."""

    name: str
    source: str
    keys: Sequence[str]
    typed: Callable[..., DataFrame]


MEASURE_TABLES = (
    MeasureTable(S.SILVER_READMISSION, R.READMISSIONS, S.READMISSION_KEY, S.type_readmissions),
    MeasureTable(S.SILVER_EXPERIENCE, R.PATIENT_SURVEY, S.EXPERIENCE_KEY,
                 S.type_patient_experience),
    MeasureTable(S.SILVER_CARE, R.TIMELY_CARE, S.CARE_KEY, S.type_care),
)


def merge_landings(raw: DataFrame, hospitals: DataFrame, table: MeasureTable, path: str,
                   bucket_count: int = buckets.DEFAULT_BUCKETS) -> DataFrame:
    """Merge raw rows that landed after the table's newest row; return the table.

    Only buckets of hospitals with new rows or another state are read and rewritten, in one change
    that takes effect as a whole. Without any, nothing is written.
    """
    spark = raw.sparkSession
    column, bucket = buckets.bucket_column(bucket_count), buckets.bucket_of("hospital_id",
                                                                            bucket_count)
    schema = S.attach_state(table.typed(raw, S.build_time()), hospitals, "_ingest_ts").schema
    current = buckets.read(spark, path, schema, bucket_count)
    newest = current.agg(F.max("_ingest_ts")).first()[0]
    fresh = raw if newest is None else raw.where(F.col("_ingest_ts") > F.lit(newest))
    staged = tables.stage(table.typed(fresh, S.build_time()), near=path)
    try:
        incoming = spark.read.parquet(staged)
        states = S.hospital_states(hospitals)
        moved = current.join(states, "hospital_id", "left").where(
            ~F.col("state").eqNullSafe(F.col("_state")))
        touched = [r[0] for r in incoming.select(bucket).union(moved.select(column))
                   .distinct().collect()]
        if touched:
            kept = buckets.read(spark, path, schema, bucket_count, touched).drop("state", column)
            merged = kept.join(incoming, list(table.keys), "left_anti").unionByName(incoming)
            buckets.replace_buckets(S.attach_state(merged, hospitals, "_ingest_ts")
                                    .withColumn(column, bucket), path, bucket_count)
    finally:
        tables.discard(spark, staged)
    return buckets.read(spark, path, schema, bucket_count).drop(column)


def merge_all(spark: SparkSession, source_dir: str, warehouse: str,
              until: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Merge new landings into all three tables of a warehouse, side by side.

    States come from the hospital extract as it is now. ``until`` leaves later measure rows for the
    next run.
    """
    hospitals = S.clean_hospitals(R.read_raw(spark, source_dir, R.HOSPITAL))
    states = tables.stage(hospitals.select("hospital_id", "state"))
    hospitals = spark.read.parquet(states)

    def merge(table: MeasureTable) -> DataFrame:
        raw = R.read_raw(spark, source_dir, table.source)
        if until is not None:
            raw = raw.where(F.col("_ingest_ts") <= F.lit(until))
        return merge_landings(raw, hospitals, table, f"{warehouse}/{table.name}")

    with ThreadPoolExecutor(max_workers=len(MEASURE_TABLES)) as pool:
        return dict(zip((t.name for t in MEASURE_TABLES), pool.map(merge, MEASURE_TABLES)))


def common_columns(merged: dict[str, DataFrame]) -> DataFrame:
    """Rows of all measure tables under common columns, each with its main value as text."""
    start = {S.SILVER_READMISSION: F.col("start_date")}
    value = {S.SILVER_READMISSION: "predicted_readmission_rate",
             S.SILVER_EXPERIENCE: "top_box_percent", S.SILVER_CARE: "score"}
    measure = {S.SILVER_EXPERIENCE: "hcahps_measure_id"}
    parts = [df.select(F.lit(name).alias("table"), "hospital_id",
                       F.col(measure.get(name, "measure_id")).alias("measure_id"),
                       start.get(name, F.lit(None).cast("date")).alias("start_date"),
                       F.col(value[name]).cast("string").alias("value"), "state", "_ingest_ts",
                       "_batch_id")
             for name, df in merged.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def incremental_measure_merge(
        spark: SparkSession, source_dir: str,
        cutoff: dt.datetime = dt.datetime(2022, 7, 1, tzinfo=dt.timezone.utc),
        warehouse: str | None = None) -> DataFrame:
    """Measure tables as of ``cutoff``, then merged with everything that landed since."""
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    merge_all(spark, source_dir, warehouse, until=cutoff)
    return common_columns(merge_all(spark, source_dir, warehouse))
