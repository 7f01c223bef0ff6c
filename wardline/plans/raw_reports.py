"""Queries over the append-only raw tables: batch accounting, orphans,
vocabulary mapping, point-in-time snapshots, landing diffs and
incremental merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions.columns import facility_key
from wardline.operators.upsert import merge, validate_keys
from wardline.plans import silver as S
from wardline.sources import raw as R
from wardline.sources import tables
from wardline.session import fresh_dir


def _raws(spark: SparkSession, source_dir: str, *cols: str) -> dict[str, DataFrame]:
    return {t: R.read_table(spark, source_dir, t).select(*cols) for t in R.RAW_TABLES}


def batch_counts(raws: dict[str, DataFrame]) -> DataFrame:
    """Rows per landing batch of each raw table (one aggregate per table, then a union)."""
    parts = [df.groupBy("_batch_id").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("source"), "_batch_id", "rows")
             for name, df in raws.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per landing batch for each of the four raw tables."""
    return batch_counts(_raws(spark, source_dir, "_batch_id"))


def summaries(raws: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("_batch_id").alias("batches"),
                    F.max("_ingest_ts").alias("latest"))
             .select(F.lit(name).alias("tbl"), "n", "batches", "latest")
             for name, df in raws.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("tbl")


def ingest_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw table: rows, distinct batches and newest landing time."""
    return summaries(_raws(spark, source_dir, "_batch_id", "_ingest_ts"))


def batch_history(raw: DataFrame) -> DataFrame:
    """One row per batch: version (landing order), first landing time, rows.

    The window numbers per-batch aggregates, one row per batch, so its
    single partition stays small however many rows the batches hold.
    """
    per_batch = raw.groupBy("_batch_id").agg(F.min("_ingest_ts").alias("first_ingest_ts"),
                                             F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy("first_ingest_ts", "_batch_id")
    return per_batch.select(F.row_number().over(w).cast("int").alias("version"),
                            "_batch_id", "first_ingest_ts", "rows")


def raw_batch_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The writes to the raw hospital table, one row per batch with its version."""
    return batch_history(R.read_table(spark, source_dir, R.HOSPITAL)
                         .select("_batch_id", "_ingest_ts"))


def orphans(raws: dict[str, DataFrame], hospitals: DataFrame) -> DataFrame:
    """Raw measure facility ids without a curated hospital, with counts and landing span.

    Each source is aggregated per id first (combined before the shuffle),
    then anti-joined with the curated ids.
    """
    ids = hospitals.select("hospital_id")
    parts = []
    for name, df in raws.items():
        per_id = (df.select(facility_key("facility_id").alias("hospital_id"), "_ingest_ts")
                  .where(F.col("hospital_id").isNotNull())
                  .groupBy("hospital_id")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.min("_ingest_ts").alias("first_ingest_ts"),
                       F.max("_ingest_ts").alias("last_ingest_ts")))
        parts.append(per_id.join(ids, "hospital_id", "left_anti")
                     .select(F.lit(name).alias("source"), "hospital_id", "rows",
                             "first_ingest_ts", "last_ingest_ts"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_facility_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facility ids in raw measure extracts that have no curated hospital."""
    cur = S.Curated(spark, source_dir)
    raws = {t: R.read_table(spark, source_dir, t).select("facility_id", "_ingest_ts")
            for t in R.MEASURE_TABLES}
    return orphans(raws, cur.hospitals)


# Raw columns holding the measure id and wording in each measure extract.
MEASURE_NAME_COLUMNS = {
    R.READMISSIONS: ("measure_id", "measure_name"),
    R.PATIENT_SURVEY: ("hcahps_measure_id", "hcahps_question"),
    R.TIMELY_CARE: ("measure_id", "measure_name"),
}


def vocabulary_map(raws: dict[str, DataFrame], vocabulary: DataFrame) -> DataFrame:
    """Every raw measure wording mapped to the controlled vocabulary, case-insensitively.

    Wordings are counted per source first; the vocabulary is joined on the
    lower-cased wording. Of wordings that differ in letter case only, the
    vocabulary's first in binary order counts, so the join adds no rows.
    """
    parts = []
    for name, df in raws.items():
        mid, wording = MEASURE_NAME_COLUMNS[name]
        parts.append(df.select(F.lit(name).alias("source"), F.trim(mid).alias("measure_id"),
                               F.trim(wording).alias("raw_name"))
                     .groupBy("source", "measure_id", "raw_name")
                     .agg(F.count(F.lit(1)).alias("rows")))
    words = parts[0]
    for p in parts[1:]:
        words = words.unionByName(p)
    first = F.min(F.struct("measure_name", "measure_id", "canonical_name"))
    vocab = (vocabulary.groupBy(F.lower("measure_name").alias("_match")).agg(first.alias("_first"))
             .select("_match", F.col("_first.canonical_name").alias("_canonical"),
                     F.col("_first.measure_id").alias("_vocab_id")))
    joined = words.join(vocab, F.lower(words["raw_name"]) == vocab["_match"], "left")
    mapped = F.col("_match").isNotNull()
    return joined.select("source", "measure_id", "raw_name", "rows",
                         mapped.alias("mapped"),
                         F.when(mapped, F.col("_canonical")).otherwise(F.col("raw_name"))
                         .alias("canonical_name"),
                         F.col("_vocab_id").alias("vocab_measure_id"))


def measure_vocabulary_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map measure wordings of the raw extracts to the controlled vocabulary."""
    raws = {t: R.read_table(spark, source_dir, t) for t in R.MEASURE_TABLES}
    return vocabulary_map(raws, R.read_table(spark, source_dir, R.MEASURE_VOCABULARY))


# --- point-in-time views ---------------------------------------------------------

SNAPSHOT_COLUMNS = tuple(c for c in S.HOSPITAL_COLUMNS if c != "_silver_ts")
COMPARED_COLUMNS = S.HOSPITAL_COLUMNS[1:13]  # hospital_name .. overall_rating


def snapshot_as_of(raw: DataFrame, moment: dt.datetime) -> DataFrame:
    """The curated hospital table as it stood at ``moment``, from raw landings up to it."""
    rows = raw.where(F.col("_ingest_ts") <= F.lit(moment))
    return S.clean_hospitals(rows).select(*SNAPSHOT_COLUMNS)


def hospital_snapshot_as_of(spark: SparkSession, source_dir: str,
                            moment: dt.datetime = dt.datetime(2022, 12, 31, 23, 59, 59,
                                                              tzinfo=dt.timezone.utc)
                            ) -> DataFrame:
    """Curated hospitals reconstructed as of 2022-12-31T23:59:59Z."""
    return snapshot_as_of(R.read_raw(spark, source_dir, R.HOSPITAL), moment)


def landing_bounds(raw: DataFrame) -> tuple[str, str]:
    """The batch ids with the earliest and the latest first landing time."""
    per_batch = raw.groupBy("_batch_id").agg(F.min("_ingest_ts").alias("t"))
    first = per_batch.orderBy("t", "_batch_id").first()
    last = per_batch.orderBy(F.desc("t"), F.desc("_batch_id")).first()
    return first["_batch_id"], last["_batch_id"]


def batch_diff(raw: DataFrame, batch_a: str, batch_b: str) -> DataFrame:
    """Hospitals added, removed or changed between two landings, with changed columns.

    Each side is the curated build over one landing's rows; a full outer
    join on hospital_id compares the cleaned columns NULL-safely.
    """
    a = S.clean_hospitals(raw.where(F.col("_batch_id") == F.lit(batch_a)))
    b = S.clean_hospitals(raw.where(F.col("_batch_id") == F.lit(batch_b)))
    a = a.select("hospital_id", *[F.col(c).alias(f"a_{c}") for c in COMPARED_COLUMNS],
                 F.lit(True).alias("in_a"))
    b = b.select("hospital_id", *[F.col(c).alias(f"b_{c}") for c in COMPARED_COLUMNS],
                 F.lit(True).alias("in_b"))
    j = a.join(b, "hospital_id", "full_outer")
    changed = F.filter(F.array(*[F.when(~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")), F.lit(c))
                                 for c in sorted(COMPARED_COLUMNS)]),
                       lambda x: x.isNotNull())
    change = (F.when(F.col("in_a").isNull(), "added").when(F.col("in_b").isNull(), "removed")
              .when(F.size(changed) > 0, "changed"))
    empty = F.array().cast("array<string>")
    return j.select("hospital_id", change.alias("change"),
                    F.when(change == "changed", changed).otherwise(empty)
                    .alias("changed_columns")).where(F.col("change").isNotNull())


def hospital_batch_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes between the first and the latest hospital landing."""
    raw = R.read_raw(spark, source_dir, R.HOSPITAL)
    first, last = landing_bounds(raw)
    return batch_diff(raw, first, last)


def incremental_merge(raw: DataFrame, target_path: str) -> DataFrame:
    """Merge raw landings newer than the target's newest row into the target.

    Reads only raw rows with ``_ingest_ts`` after the target's newest
    ``_ingest_ts`` (a pushed-down filter), builds curated rows from them and
    upserts by hospital_id, source wins, nothing deleted. The new version is
    staged and swapped in, so a failed run leaves the old table readable;
    re-running with no newer landings changes nothing.
    """
    spark = raw.sparkSession
    target = tables.read(spark, target_path)
    newest = target.agg(F.max("_ingest_ts")).first()[0]
    fresh = raw if newest is None else raw.where(F.col("_ingest_ts") > F.lit(newest))
    source = S.clean_hospitals(fresh).select(*target.columns)
    validate_keys(source, S.HOSPITAL_KEY)
    merged = merge(target, source, S.HOSPITAL_KEY, ignore=("_silver_ts",))
    tables.replace(merged, target_path)
    return tables.read(spark, target_path, target.schema)


def incremental_silver_merge(spark: SparkSession, source_dir: str,
                             cutoff: dt.datetime = dt.datetime(2022, 7, 1,
                                                               tzinfo=dt.timezone.utc),
                             warehouse: str | None = None) -> DataFrame:
    """Curated hospitals as of ``cutoff``, then merge every later landing into them."""
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    path = f"{warehouse}/{S.SILVER_HOSPITAL}"
    raw = R.read_raw(spark, source_dir, R.HOSPITAL)
    initial = S.clean_hospitals(raw.where(F.col("_ingest_ts") <= F.lit(cutoff)))
    tables.replace(initial, path)
    return incremental_merge(raw, path)
