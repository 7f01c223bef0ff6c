"""Scorecard, peer benchmarks and other gold-layer tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.functions.columns import facility_key, half_up_mean, plain_decimal, utc_date
from wardline.operators.dedup import latest_per_key
from wardline.operators.percentile import value_ranks, with_peer_percentile, with_peer_percentiles
from wardline.plans import silver as S
from wardline.sources import raw as R
from wardline.sources import tables
from wardline.session import fresh_dir, staged_dir

GOLD_SCORECARD = "gold_hospital_scorecard"
GOLD_BENCHMARKS = "gold_peer_benchmarks"
READMISSION_TRENDS = "readmission_trends"
PEER_GROUP = ("state", "hospital_type")

# Scorecard measures: (column, source table, measure id, value column, precision, scale).
# Precision 0 marks an INT column (mean rounded half up to a whole number).
MEASURES = (
    ("readmission_rate_overall", R.READMISSIONS, "READM_30_HOSP_WIDE", "predicted_readmission_rate", 6, 4),
    ("excess_readmission_ratio_heart_attack", R.READMISSIONS, "READM_30_AMI", "excess_readmission_ratio", 6, 4),
    ("excess_readmission_ratio_heart_failure", R.READMISSIONS, "READM_30_HF", "excess_readmission_ratio", 6, 4),
    ("hcahps_communication_topbox", R.PATIENT_SURVEY, "H_COMP_1_A_P", "top_box_percent", 5, 2),
    ("hcahps_cleanliness_topbox", R.PATIENT_SURVEY, "H_CLEAN_HSP_A_P", "top_box_percent", 5, 2),
    ("hcahps_overall_topbox", R.PATIENT_SURVEY, "H_OVERALL", "top_box_percent", 5, 2),
    ("ed_wait_time_minutes", R.TIMELY_CARE, "OP_18b", "score", 0, 0),
    ("sepsis_care_pct", R.TIMELY_CARE, "SEP_1", "score", 5, 2),
)
MEASURE_COLUMNS = tuple(m[0] for m in MEASURES)

SCORECARD_SCHEMA = T.StructType([
    T.StructField("hospital_id", T.StringType()),
    T.StructField("hospital_name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("hospital_type", T.StringType()),
    T.StructField("overall_rating", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    *[T.StructField(c, T.IntegerType() if p == 0 else T.DecimalType(p, s))
      for c, _, _, _, p, s in MEASURES],
    T.StructField("_gold_ts", T.TimestampType()),
    T.StructField("_source_batch_id", T.StringType()),
])
# Ranked measures: (scorecard column, percentile column, whether higher values rank higher).
RATING_METRIC = ("overall_rating", "overall_rating_pctile", True)
BENCHMARK_METRICS = (
    RATING_METRIC,
    ("readmission_rate_overall", "readmission_rate_pctile", False),
    ("hcahps_overall_topbox", "patient_experience_pctile", True),
)
PERCENTILE_FIELDS = [
    T.StructField("overall_rating_pctile", T.DoubleType()),
    T.StructField("readmission_rate_pctile", T.DoubleType()),
    T.StructField("patient_experience_pctile", T.DoubleType()),
    T.StructField("peer_group_size", T.LongType()),
]
BENCHMARKS_SCHEMA = T.StructType(SCORECARD_SCHEMA.fields + PERCENTILE_FIELDS)


def measure_ids(table: str, columns: Sequence[str] = MEASURE_COLUMNS) -> list[str]:
    """Ids of the measures in ``columns`` that come from one raw table."""
    return [m[2] for m in MEASURES if m[1] == table and m[0] in columns]


def measure_values(readm: DataFrame, experience: DataFrame, care: DataFrame,
                   columns: Sequence[str] = MEASURE_COLUMNS, keep: Sequence[str] = ()) -> DataFrame:
    """Long-to-wide input: per curated measure row, its value in its scorecard column.

    Tables that hold none of the measures in ``columns`` are not read. ``keep`` names further
    columns of all three tables to pass on.
    """
    parts = {
        R.READMISSIONS: readm,
        R.PATIENT_SURVEY: experience.withColumnRenamed("hcahps_measure_id", "measure_id"),
        R.TIMELY_CARE: care.withColumn("score", plain_decimal("score", 18, 6)),
    }
    frames = []
    for table, df in parts.items():
        ids = measure_ids(table, columns)
        if not ids:
            continue
        cols = [F.when(F.col("measure_id") == mid, F.col(value)).alias(col)
                for col, t, mid, value, _, _ in MEASURES if t == table and col in columns]
        frames.append(df.where(F.col("measure_id").isin(*ids)).select("hospital_id", *keep, *cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def pivot_measures(values: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS) -> DataFrame:
    """One row per hospital: each measure's mean over its rows, rounded half up."""
    return values.groupBy("hospital_id").agg(*measure_means(columns))


def measure_means(columns: Sequence[str] = MEASURE_COLUMNS) -> list[Column]:
    """The aggregates that turn measure values into scorecard figures."""
    aggs = []
    for col, _, _, _, p, s in MEASURES:
        if col not in columns:
            continue
        if p == 0:
            mean = F.try_divide(F.sum(col), F.count(col))
            aggs.append(F.round(mean, 0).try_cast("int").alias(col))
        else:
            aggs.append(half_up_mean(col, p, s).alias(col))
    return aggs


def scorecard_of(hospitals: DataFrame, readm: DataFrame, experience: DataFrame,
                 care: DataFrame, built_at: Column | None = None,
                 columns: Sequence[str] = MEASURE_COLUMNS) -> DataFrame:
    """One row per curated hospital with identity, rating and the measures in ``columns``.

    The three measure tables are unioned into one narrow frame and pivoted
    by a single aggregate on hospital_id (pre-combined per partition), then
    left-joined to the hospitals once.
    """
    gold_ts = built_at if built_at is not None else S.build_time()
    if columns:
        measures = pivot_measures(measure_values(readm, experience, care, columns), columns)
        hospitals = hospitals.join(measures, "hospital_id", "left")
    return hospitals.select(
        "hospital_id", "hospital_name", "state", "hospital_type", "overall_rating",
        F.year(utc_date("_ingest_ts")).alias("year"),
        *[c for c in MEASURE_COLUMNS if c in columns],
        gold_ts.alias("_gold_ts"),
        F.col("_batch_id").alias("_source_batch_id"),
    )


def build_scorecard(curated: S.Curated, built_at: Column | None = None,
                    columns: Sequence[str] = MEASURE_COLUMNS) -> DataFrame:
    """The scorecard straight from raw tables.

    Only the measure ids the scorecard uses are typed; the filter runs
    before deduplication, which is valid because the measure id is part of
    every measure key. States are not needed, so the state join is skipped.
    """
    b = curated.built_at
    readm = S.type_readmissions(curated.raw(R.READMISSIONS), b, measure_ids(R.READMISSIONS, columns))
    experience = S.type_patient_experience(curated.raw(R.PATIENT_SURVEY), b,
                                           measure_ids(R.PATIENT_SURVEY, columns))
    care = S.type_care(curated.raw(R.TIMELY_CARE), b, measure_ids(R.TIMELY_CARE, columns))
    return scorecard_of(curated.hospitals, readm, experience, care, built_at, columns)


def build_benchmarks(scorecard: DataFrame, group=PEER_GROUP, metrics=BENCHMARK_METRICS
                     ) -> DataFrame:
    """Scorecard rows with the percentiles of ``metrics`` in their peer groups, and its size."""
    out = with_peer_percentiles(scorecard, group, metrics, size_col="peer_group_size")
    return out.select(*[c for c in BENCHMARKS_SCHEMA.fieldNames() if c in out.columns])


def materialized(df: DataFrame, name: str = "stage") -> DataFrame:
    """``df`` computed once, written under the shared checkpoint folder and read back.

    Used where one plan feeds several aggregates and joins: Spark cannot
    reuse a subplan that column pruning has shaped differently for each
    consumer, so without this every consumer would recompute the whole
    lineage from the raw tables. Writing also cuts the lineage, so a lost
    executor does not force a recomputation from the raw tables.
    """
    path = staged_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scorecard(spark: SparkSession, source_dir: str, columns: Sequence[str] = MEASURE_COLUMNS
              ) -> DataFrame:
    """The scorecard, with the measures in ``columns``, computed from the raw tables."""
    return build_scorecard(S.Curated(spark, source_dir), columns=columns)


def benchmarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The peer benchmarks computed from the raw tables of ``source_dir`` (not written)."""
    return build_benchmarks(materialized(scorecard(spark, source_dir)))


def rating_benchmarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating percentiles alone, for which the hospital table is enough."""
    card = materialized(scorecard(spark, source_dir, columns=()))
    return build_benchmarks(card, metrics=[RATING_METRIC])


# --- sink jobs -------------------------------------------------------------

ROWS_PER_FILE = 1_000_000


def write_by_state(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Replace the table at ``path`` (data and schema), partitioned by state.

    Rows are gathered by state first, so a state folder gets one file
    instead of one per writing task; adaptive execution spreads a state that
    is too large for one task over several.
    """
    tables.replace(df.hint("rebalance", "state"), path, partition_by=["state"],
                   max_records_per_file=ROWS_PER_FILE)
    return tables.read(df.sparkSession, path, schema).select(*schema.fieldNames())


def gold_scorecard_build(spark: SparkSession, source_dir: str, warehouse: str | None = None
                         ) -> DataFrame:
    """Build and write the scorecard, partitioned by state; return the written rows."""
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    return write_by_state(scorecard(spark, source_dir), f"{warehouse}/{GOLD_SCORECARD}",
                          SCORECARD_SCHEMA)


def gold_peer_benchmarks_build(spark: SparkSession, source_dir: str,
                               warehouse: str | None = None) -> DataFrame:
    """Build and write the peer benchmarks, partitioned by state; return the written rows."""
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    return write_by_state(benchmarks(spark, source_dir), f"{warehouse}/{GOLD_BENCHMARKS}",
                          BENCHMARKS_SCHEMA)


# --- other peer views --------------------------------------------------------

def rated_only_percentile(card: DataFrame, group=PEER_GROUP) -> DataFrame:
    """Rating percentile among the rated rows of each peer group; unrated rows get NULL."""
    out = with_peer_percentile(card, group, "overall_rating", "rated_pctile",
                               ascending=True, nulls="exclude", size_col="peer_group_size")
    return out.select("hospital_id", "year", "state", "hospital_type", "overall_rating",
                      "rated_pctile", "peer_group_size")


def peer_rating_percentile_rated_only(spark: SparkSession, source_dir: str) -> DataFrame:
    return rated_only_percentile(scorecard(spark, source_dir))


def to_long(bench: DataFrame) -> DataFrame:
    """Three rows per benchmark row: one per metric with value, percentile, group size."""
    metrics = [("overall_rating", "overall_rating", "overall_rating_pctile"),
               ("readmission_rate_overall", "readmission_rate_overall", "readmission_rate_pctile"),
               ("hcahps_overall_topbox", "hcahps_overall_topbox", "patient_experience_pctile")]
    entries = F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(value).cast("double").alias("value"),
                 F.col(pct).alias("peer_percentile"))
        for name, value, pct in metrics])
    return bench.select("hospital_id", "year", "state", "peer_group_size",
                        F.inline(entries)).select(
        "hospital_id", "year", "state", "metric", "value", "peer_percentile", "peer_group_size")


def peer_benchmarks_long(spark: SparkSession, source_dir: str) -> DataFrame:
    return to_long(benchmarks(spark, source_dir))


# --- bed counts and size bands ---------------------------------------------

SIZE_BANDS = ((100, "<100"), (300, "100-299"))  # upper bounds (exclusive) and labels
LARGEST_BAND = "300+"


def size_band(beds: Column) -> Column:
    """Bed-count band for peer grouping: <100, 100-299, 300+; NULL stays NULL."""
    out = None
    for upper, label in SIZE_BANDS:
        out = F.when(beds < upper, label) if out is None else out.when(beds < upper, label)
    return F.when(beds.isNotNull(), out.otherwise(LARGEST_BAND))


def latest_bed_counts(beds: DataFrame, hospitals: DataFrame, low: int = 1, high: int = 5000
                      ) -> DataFrame:
    """Per curated hospital, the latest valid bed count and its size band.

    Valid rows have beds within [low, high]. Latest means greatest fiscal
    year, then greatest report time, then the largest count.
    """
    valid = beds.select(facility_key("facility_id").alias("hospital_id"),
                        "fiscal_year", "reported_at", "beds") \
        .where(F.col("beds").between(low, high) & F.col("hospital_id").isNotNull())
    newest = latest_per_key(valid, ["hospital_id"], ["fiscal_year", "reported_at", "beds"])
    joined = hospitals.select("hospital_id").join(newest, "hospital_id", "left")
    return joined.select("hospital_id", F.col("beds").alias("bed_count"),
                         size_band(F.col("beds")).alias("size_band"))


def bed_size_band(spark: SparkSession, source_dir: str) -> DataFrame:
    cur = S.Curated(spark, source_dir)
    return latest_bed_counts(R.read_table(spark, source_dir, R.BED_COUNTS), cur.hospitals)


def percentile_by_size(card: DataFrame, bands: DataFrame) -> DataFrame:
    """Rating percentile within (state, hospital type, size band) peers."""
    banded = card.join(bands.select("hospital_id", "size_band"), "hospital_id", "left")
    out = with_peer_percentile(banded, ["state", "hospital_type", "size_band"], "overall_rating",
                               "overall_rating_pctile", size_col="peer_group_size")
    return out.select("hospital_id", "year", "state", "hospital_type", "size_band",
                      "overall_rating", "overall_rating_pctile", "peer_group_size")


def peer_percentile_by_size(spark: SparkSession, source_dir: str) -> DataFrame:
    cur = S.Curated(spark, source_dir)
    bands = latest_bed_counts(R.read_table(spark, source_dir, R.BED_COUNTS), cur.hospitals)
    return percentile_by_size(build_scorecard(cur), bands)


# --- readmission trends ------------------------------------------------------

def trends(readmissions: DataFrame) -> DataFrame:
    """Per hospital and measure, each period's rate, the previous rate and the change.

    Windows are partitioned by (hospital, measure): after deduplication a
    partition holds one row per reporting period, so no partition is large.
    """
    w = Window.partitionBy("hospital_id", "measure_id").orderBy("start_date")
    prev = F.lag("predicted_readmission_rate").over(w)
    return readmissions.select(
        "hospital_id", "measure_id", "start_date", "end_date", "state",
        "predicted_readmission_rate", "excess_readmission_ratio",
        prev.alias("previous_rate"),
        (F.col("predicted_readmission_rate") - prev).cast("decimal(6,4)").alias("rate_change"),
        F.row_number().over(w).alias("period_index"),
    )


def readmission_trends_build(spark: SparkSession, source_dir: str, warehouse: str | None = None
                             ) -> DataFrame:
    """Build the readmission time series and write it as a table."""
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    return tables.roundtrip(trends(S.Curated(spark, source_dir).readmissions()),
                            f"{warehouse}/{READMISSION_TRENDS}")


# --- state-level views -------------------------------------------------------

def heart_outcomes(card: DataFrame, state: str = "VA") -> DataFrame:
    """A state's hospitals ranked by heart-attack excess readmission ratio, lowest first."""
    rows = card.where((F.col("state") == F.lit(state))
                      & F.col("excess_readmission_ratio_heart_attack").isNotNull())
    ranks = value_ranks(rows, [], F.col("excess_readmission_ratio_heart_attack"))
    ranked = ranks.select("_v", (F.col("_ahead") + 1).cast("int").alias("_rank"))
    joined = rows.join(ranked, rows["excess_readmission_ratio_heart_attack"] == ranked["_v"])
    rank = F.col("_rank")
    return joined.select("hospital_id", "hospital_name", "hospital_type",
                         F.col("excess_readmission_ratio_heart_attack").alias("excess_ratio"),
                         rank.alias("outcome_rank"))


def heart_outcomes_in_state(spark: SparkSession, source_dir: str, state: str = "VA") -> DataFrame:
    card = scorecard(spark, source_dir, ["excess_readmission_ratio_heart_attack"])
    return heart_outcomes(card, state)


def trend_summary(trend_rows: DataFrame) -> DataFrame:
    """Per state and readmission measure: how hospitals' rates moved between periods.

    Counts period-over-period changes (rows with both rates): improved
    (rate fell), worsened (rate rose) and unchanged, with the mean change.
    Rows without a state are grouped under NULL.
    """
    moved = trend_rows.where(F.col("rate_change").isNotNull())
    change = F.col("rate_change")
    return moved.groupBy("state", "measure_id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("hospital_id").alias("n_hospitals"),
        F.count_if(change < 0).alias("improved"),
        F.count_if(change > 0).alias("worsened"),
        F.count_if(change == 0).alias("unchanged"),
        F.avg(change.cast("double")).alias("mean_change"))


def readmission_trend_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state and measure, hospitals whose readmission rate improved, worsened or held."""
    return trend_summary(trends(S.Curated(spark, source_dir).readmissions()))
