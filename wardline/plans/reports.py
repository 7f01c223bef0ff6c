"""Dashboard and summary queries over the curated and gold tables.

Each query has a DataFrame-level function (taking the table it reads) and
a job of (spark, source_dir) that derives that table from the raw data.
Parameters are passed as values (``lit``), never spliced into SQL text.
Every limited query breaks ties on a unique key, so results are stable.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import plain_number, utc_date
from wardline.plans import gold as G
from wardline.plans import silver as S
from wardline.sources import raw as R
from wardline.sources import tables


def half_up(numerator: Column, denominator: Column, scale: int) -> Column:
    """numerator / denominator as an exact decimal, rounded half up to ``scale``, as DOUBLE."""
    q = F.try_divide(numerator.cast("decimal(38,6)"), denominator.cast("decimal(20,0)"))
    return F.round(q, scale).cast("double")


def mean_half_up(c: Column, scale: int, factor: int = 1) -> Column:
    """Mean of non-NULL values times ``factor``, rounded half up, as DOUBLE."""
    return half_up(F.sum(c) * factor, F.count(c), scale)


# --- scorecard tiles ---------------------------------------------------------
#
# With a ``warehouse``, these jobs read its written gold tables; without one they compute the
# same rows from the raw tables.

def read_gold(spark: SparkSession, warehouse: str) -> tuple[DataFrame, DataFrame]:
    """The written scorecard and peer benchmarks of a warehouse.

    Every dashboard function below takes these as its input; filters on
    state prune the state partitions of both tables.
    """
    card = tables.read(spark, f"{warehouse}/{G.GOLD_SCORECARD}", G.SCORECARD_SCHEMA)
    bench = tables.read(spark, f"{warehouse}/{G.GOLD_BENCHMARKS}", G.BENCHMARKS_SCHEMA)
    return (card.select(*G.SCORECARD_SCHEMA.fieldNames()),
            bench.select(*G.BENCHMARKS_SCHEMA.fieldNames()))


def _scorecard(spark: SparkSession, source_dir: str, warehouse: str | None,
               columns: Sequence[str] = G.MEASURE_COLUMNS) -> DataFrame:
    if warehouse:
        return read_gold(spark, warehouse)[0]
    return G.scorecard(spark, source_dir, columns)


def _rating_benchmarks(spark: SparkSession, source_dir: str, warehouse: str | None) -> DataFrame:
    return read_gold(spark, warehouse)[1] if warehouse else G.rating_benchmarks(spark, source_dir)


def hospital_count(card: DataFrame) -> DataFrame:
    return card.agg(F.count_distinct("hospital_id").alias("hospitals_tracked"))


def dash_hospital_count(spark: SparkSession, source_dir: str, warehouse: str | None = None
                        ) -> DataFrame:
    """Number of distinct hospitals in the scorecard."""
    return hospital_count(_scorecard(spark, source_dir, warehouse))


def average_rating(card: DataFrame) -> DataFrame:
    return card.agg(mean_half_up(F.col("overall_rating"), 2).alias("avg_overall_rating"))


def dash_average_rating(spark: SparkSession, source_dir: str, warehouse: str | None = None
                        ) -> DataFrame:
    """Mean rating of rated hospitals, two decimals."""
    return average_rating(_scorecard(spark, source_dir, warehouse))


def state_ratings(card: DataFrame) -> DataFrame:
    rated = card.where(F.col("overall_rating").isNotNull())
    return (rated.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_hospitals"),
        mean_half_up(F.col("overall_rating"), 2).alias("avg_rating"),
        mean_half_up(F.col("readmission_rate_overall"), 2, 100).alias("avg_readmission_pct"))
        .orderBy(F.desc("n_hospitals"), F.asc("state")))


def dash_state_ratings(spark: SparkSession, source_dir: str, warehouse: str | None = None
                       ) -> DataFrame:
    """Per state: rated hospitals, average rating, average readmission percentage."""
    return state_ratings(_scorecard(spark, source_dir, warehouse, ["readmission_rate_overall"]))


def _peer_rows(bench: DataFrame, ascending: bool, n: int = 10, min_group: int = 10) -> DataFrame:
    eligible = bench.where(F.col("peer_group_size") >= min_group)
    pct = F.col("overall_rating_pctile")
    top = eligible.orderBy(pct.asc() if ascending else pct.desc(), F.asc("hospital_id")).limit(n)
    return top.select("hospital_name", "state", "hospital_type", "overall_rating",
                      F.round("overall_rating_pctile", 1).alias("peer_pctile"),
                      "peer_group_size")


def top_peers(bench: DataFrame) -> DataFrame:
    return _peer_rows(bench, ascending=False)


def bottom_peers(bench: DataFrame) -> DataFrame:
    return _peer_rows(bench, ascending=True)


def dash_top_peers(spark: SparkSession, source_dir: str, warehouse: str | None = None
                   ) -> DataFrame:
    """Ten highest rating percentiles among peer groups of at least ten."""
    return top_peers(_rating_benchmarks(spark, source_dir, warehouse))


def dash_bottom_peers(spark: SparkSession, source_dir: str, warehouse: str | None = None
                      ) -> DataFrame:
    """Ten lowest rating percentiles among peer groups of at least ten."""
    return bottom_peers(_rating_benchmarks(spark, source_dir, warehouse))


def percentile_histogram(bench: DataFrame, width: int = 5) -> DataFrame:
    band = (F.floor(F.col("overall_rating_pctile") / width) * width).cast("long")
    return (bench.groupBy(band.alias("pctile_band"))
            .agg(F.count(F.lit(1)).alias("n_hospitals"))
            .orderBy(F.asc_nulls_first("pctile_band")))


def dash_percentile_histogram(spark: SparkSession, source_dir: str, warehouse: str | None = None
                              ) -> DataFrame:
    """Rating percentiles in bands of five points."""
    return percentile_histogram(_rating_benchmarks(spark, source_dir, warehouse))


def readmission_by_type(card: DataFrame) -> DataFrame:
    rows = card.where(F.col("readmission_rate_overall").isNotNull())
    return (rows.groupBy("hospital_type").agg(
        mean_half_up(F.col("readmission_rate_overall"), 2, 100).alias("avg_readmission_pct"),
        F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc_nulls_last("avg_readmission_pct"), F.asc("hospital_type")))


def dash_readmission_by_type(spark: SparkSession, source_dir: str, warehouse: str | None = None
                             ) -> DataFrame:
    """Average overall readmission percentage by hospital type, highest first."""
    card = _scorecard(spark, source_dir, warehouse, ["readmission_rate_overall"])
    return readmission_by_type(card)


def hospital_lookup(card: DataFrame, bench: DataFrame) -> DataFrame:
    """What the lookup shows of each hospital, with its id, in no order."""
    pct = bench.select("hospital_id", "year", "overall_rating_pctile")
    return card.join(pct, ["hospital_id", "year"], "left").select(
        "hospital_id", "hospital_name", "state", "hospital_type", "overall_rating",
        F.round(F.col("readmission_rate_overall") * 100, 2).cast("double").alias("readmission_pct"),
        F.col("hcahps_overall_topbox").alias("patient_exp_topbox_pct"),
        F.round("overall_rating_pctile", 1).alias("peer_pctile"))


def lookup_order() -> list[Column]:
    """Best-rated hospitals first, as the lookup lists those of a state."""
    return [F.desc_nulls_last("overall_rating"), F.asc("hospital_name"), F.asc("hospital_id")]


def state_lookup(card: DataFrame, bench: DataFrame, state: str) -> DataFrame:
    rows = hospital_lookup(card.where(F.col("state") == F.lit(state)), bench)
    return rows.orderBy(*lookup_order()).drop("hospital_id")


def dash_state_lookup(spark: SparkSession, source_dir: str, state: str = "TX",
                      warehouse: str | None = None) -> DataFrame:
    """One state's hospitals with rating, readmission, experience and peer percentile.

    Peer groups lie within a state, so only that state's hospitals are ranked.
    """
    in_state = F.col("state") == F.lit(state)
    if warehouse:
        card, bench = read_gold(spark, warehouse)
        return state_lookup(card, bench.where(in_state), state)
    card = G.materialized(G.scorecard(spark, source_dir).where(in_state))
    return state_lookup(card, G.build_benchmarks(card, metrics=[G.RATING_METRIC]), state)


def gold_freshness(card: DataFrame, as_of: dt.datetime | None = None, stale_days: int = 30
                   ) -> DataFrame:
    moment = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    days = F.datediff(utc_date(moment), utc_date(F.max("_gold_ts")))
    return card.agg(days.cast("int").alias("days_since_last_gold_build")) \
        .withColumn("is_stale", F.col("days_since_last_gold_build") > stale_days)


def dash_gold_freshness(spark: SparkSession, source_dir: str,
                        as_of: dt.datetime | None = None, warehouse: str | None = None
                        ) -> DataFrame:
    """Calendar days since the newest scorecard build; stale beyond 30."""
    return gold_freshness(_scorecard(spark, source_dir, warehouse), as_of)


# --- summaries ---------------------------------------------------------------

def state_summary_of(card: DataFrame, n: int = 15) -> DataFrame:
    return (card.groupBy("state").agg(F.count(F.lit(1)).alias("n_hospitals"),
                                      F.avg("overall_rating").alias("avg_rating"))
            .orderBy(F.desc("n_hospitals"), F.asc("state")).limit(n))


def state_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 15 states with the most scorecard hospitals, with average rating."""
    return state_summary_of(G.scorecard(spark, source_dir))


def peer_group_summary_of(bench: DataFrame, n: int = 20) -> DataFrame:
    # A percentile is 100 x (hospitals ahead) / (group size - 1), so its mean follows from counts.
    others = F.col("peer_group_size") - 1
    ahead = F.round(F.col("overall_rating_pctile") * others / 100).cast("long")
    mean = half_up(F.sum(ahead) * 100, F.count(ahead) * F.max(others), 1)
    return (bench.groupBy("state", "hospital_type").agg(
        F.coalesce(mean, F.lit(0.0)).alias("avg_pctile"),
        F.avg("peer_group_size").alias("peer_size"))
        .orderBy(F.desc("peer_size"), F.asc("state"), F.asc("hospital_type")).limit(n))


def peer_group_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 largest peer groups with mean rating percentile and size."""
    return peer_group_summary_of(G.rating_benchmarks(spark, source_dir))


def top_rated(hospitals: DataFrame, state: str, n: int = 20) -> DataFrame:
    rows = hospitals.where(F.col("state") == F.lit(state))
    return (rows.orderBy(F.desc_nulls_last("overall_rating"), F.asc("hospital_id")).limit(n)
            .select("hospital_id", "hospital_name", "state", "city", "hospital_type",
                    "is_overall_rating_suppressed", "overall_rating"))


def top_rated_in_state(spark: SparkSession, source_dir: str, state: str = "VA") -> DataFrame:
    """The twenty highest-rated curated hospitals of one state."""
    return top_rated(S.Curated(spark, source_dir).hospitals, state)


def key_uniqueness(hospitals: DataFrame) -> DataFrame:
    return hospitals.agg(F.count(F.lit(1)).alias("total_rows"),
                         F.count_distinct("hospital_id").alias("unique_hospitals"))


def key_uniqueness_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total curated hospital rows against distinct hospital ids."""
    return key_uniqueness(S.Curated(spark, source_dir).hospitals)


def coverage(hospitals: DataFrame) -> DataFrame:
    return hospitals.agg(F.count(F.lit(1)).alias("hospitals"),
                         F.count_distinct("state").alias("n_states"))


def coverage_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of curated hospitals and of distinct states."""
    return coverage(S.Curated(spark, source_dir).hospitals)


def reported_values(readm: DataFrame, experience: DataFrame, care: DataFrame) -> DataFrame:
    """Every numeric value of the curated measure tables whose hospital has a state."""
    wording = F.col("measure_name").alias("wording")
    parts = [
        readm.select("state", "measure_id", F.lit("readmission").alias("domain"), "hospital_id", wording,
                     F.col("predicted_readmission_rate").cast("double").alias("value")),
        experience.select("state", F.col("hcahps_measure_id").alias("measure_id"),
                          F.lit("patient_experience").alias("domain"), "hospital_id",
                          F.col("hcahps_question").alias("wording"),
                          F.col("top_box_percent").cast("double").alias("value")),
        care.select("state", "measure_id", F.lit("timely_care").alias("domain"), "hospital_id", wording,
                    plain_number(F.col("score")).alias("value")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]) \
        .where(F.col("state").isNotNull() & F.col("value").isNotNull())


def value_statistics() -> list[Column]:
    """The figures of a benchmark: reporting hospitals, and mean, least and greatest value."""
    return [F.count_distinct("hospital_id").alias("n_hospitals"), F.avg("value").alias("mean_value"),
            F.min("value").alias("min_value"), F.max("value").alias("max_value")]


def measure_benchmarks(readm: DataFrame, experience: DataFrame, care: DataFrame) -> DataFrame:
    """Per state and measure: reporting hospitals and mean, min, max value."""
    return reported_values(readm, experience, care).groupBy("state", "measure_id", "domain").agg(
        *value_statistics())


def state_measure_benchmarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """State-level benchmark per quality measure."""
    cur = S.Curated(spark, source_dir)
    return measure_benchmarks(cur.readmissions(), cur.patient_experience(), cur.care())


# --- quality log views -------------------------------------------------------

LOG_COLUMNS = ("run_ts", "batch_id", "table", "check", "severity", "result", "rows_failed",
               "detail")


def latest_run(log: DataFrame) -> DataFrame:
    """Every result of the run with the greatest batch id (a one-row semi-join)."""
    newest = log.agg(F.max("batch_id").alias("newest"))
    rows = log.join(newest, log["batch_id"] == newest["newest"], "left_semi")
    return (rows.orderBy(F.desc("severity"), F.asc("result"), F.asc("table"), F.asc("check"))
            .select(*LOG_COLUMNS))


def dash_latest_dq_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every result of the latest quality run in the quality log."""
    return latest_run(R.read_table(spark, source_dir, R.QUALITY_LOG))


def recent_results(log: DataFrame, n: int = 50) -> DataFrame:
    return (log.orderBy(F.desc("run_ts"), F.desc("batch_id"), F.asc("table"), F.asc("check"))
            .limit(n)
            .select("batch_id", "table", "check", "severity", "result", "rows_failed"))


def dq_recent_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 most recent results of the quality log."""
    return recent_results(R.read_table(spark, source_dir, R.QUALITY_LOG))
