"""What was known when: hospital periods, restated rates, and features free of later knowledge.

Raw landings are never changed, and landing time comes first in the order that decides which row of a
key is kept. The newest row per key and landing therefore tells what a build would have kept at any
moment, without building once per moment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions.columns import plain_decimal, utc_date
from wardline.plans import gold as G
from wardline.plans import silver as S
from wardline.session import fresh_dir
from wardline.sources import raw as R
from wardline.sources import tables

HOSPITAL_HISTORY = "hospital_history"
YEARLY_SCORECARD = "hospital_scorecard_by_year"
READMISSION_FEATURES = "readmission_features"
DETAILS = S.HOSPITAL_COLUMNS[1:13]  # hospital_name .. overall_rating
RESULT_MEASURE = "READM_30_HOSP_WIDE"


# --- hospitals -------------------------------------------------------------------

def hospital_landings(raw: DataFrame) -> DataFrame:
    """Per hospital and landing, the curated details from then on.

    ``is_listed`` is false, and the details are NULL, where the newest row has no state, because the
    curated table leaves such a hospital out.
    """
    newest = S.newest_hospital_rows(raw, per_landing=True)
    listed = S.type_hospital(newest, S.build_time()).withColumn("is_listed", F.lit(True))
    unlisted = newest.where(F.col("state").isNull()).select(
        F.col("key_hospital_id").alias("hospital_id"), "_ingest_ts", F.lit(False).alias("is_listed"))
    return listed.unionByName(unlisted, allowMissingColumns=True).select(
        "hospital_id", "_ingest_ts", "is_listed", *DETAILS)


def hospital_periods(raw: DataFrame) -> DataFrame:
    """One row per hospital and unbroken period with the same details.

    A period ends where the details change or the hospital is no longer listed. The windows run over
    a hospital's landings, after repeated and superseded rows are gone.
    """
    landings = Window.partitionBy("hospital_id").orderBy("_ingest_ts")
    details = F.struct("is_listed", *DETAILS)
    changes = hospital_landings(raw).withColumn("before", F.lag(details).over(landings)) \
        .where(~F.col("before").eqNullSafe(details))
    periods = changes.withColumn("valid_to", F.lead("_ingest_ts").over(landings)).where("is_listed")
    return periods.select(
        "hospital_id", F.row_number().over(landings).alias("version"),
        F.col("_ingest_ts").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"), *DETAILS)


def hospital_history_build(spark: SparkSession, source_dir: str, warehouse: str | None = None
                           ) -> DataFrame:
    """Write every hospital's history, one row per period with the same details."""
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    return tables.roundtrip(hospital_periods(R.read_raw(spark, source_dir, R.HOSPITAL)),
                            f"{warehouse}/{HOSPITAL_HISTORY}")


# --- scorecards of past years --------------------------------------------------------

def yearly_scorecards(raw: dict[str, DataFrame]) -> DataFrame:
    """One scorecard per calendar year, each from that year's landings alone, in a single pass."""
    landed_in = F.year(utc_date("_ingest_ts"))
    at = S.build_time()

    def newest(source: str) -> DataFrame:
        rows = raw[source]
        if source != R.HOSPITAL:
            name = "hcahps_measure_id" if source == R.PATIENT_SURVEY else "measure_id"
            rows = rows.where(F.trim(name).isin(*G.measure_ids(source)))
        return S.newest_rows(rows, source, per={"year": landed_in})

    values = G.measure_values(*[
        typed(newest(source), at).withColumn("year", landed_in) for source, typed in (
            (R.READMISSIONS, S.readmission_projection),
            (R.PATIENT_SURVEY, S.experience_projection), (R.TIMELY_CARE, S.care_projection))
    ], keep=("year",))
    measures = values.groupBy("hospital_id", "year").agg(*G.measure_means())
    hospitals = S.type_hospital(newest(R.HOSPITAL), at).withColumn("year", landed_in)
    return hospitals.join(measures, ["hospital_id", "year"], "left").select(
        "hospital_id", "year", "hospital_name", "state", "hospital_type", "overall_rating",
        *G.MEASURE_COLUMNS, at.alias("_gold_ts"), F.col("_batch_id").alias("_source_batch_id"))


def with_yearly_changes(cards: DataFrame) -> DataFrame:
    """Rating and readmission rate against the year before; NULL where that year has none."""
    years = Window.partitionBy("hospital_id").orderBy("year")
    follows = F.lag("year").over(years) == F.col("year") - 1

    def change(column: str) -> Column:
        return F.when(follows, F.col(column) - F.lag(column).over(years))

    return cards.select(
        *[c for c in cards.columns if not c.startswith("_")],
        change("overall_rating").alias("rating_change"),
        change("readmission_rate_overall").cast("decimal(7,4)").alias("readmission_rate_change"),
        "_gold_ts", "_source_batch_id")


def scorecard_by_year(spark: SparkSession, source_dir: str, warehouse: str | None = None
                      ) -> DataFrame:
    """Write the scorecard over time, partitioned by state: a row per hospital and year."""
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    cards = with_yearly_changes(yearly_scorecards(
        {name: R.read_raw(spark, source_dir, name) for name in R.RAW_TABLES}))
    return G.write_by_state(cards, f"{warehouse}/{YEARLY_SCORECARD}", cards.schema)


# --- readmission results -----------------------------------------------------------

def readmission_publications(raw: DataFrame, measure_ids: Sequence[str] | None = None) -> DataFrame:
    """Typed readmission rows, newest per (hospital, measure, period start) and landing."""
    newest = S.newest_readmission_rows(raw, measure_ids, per_landing=True)
    return S.readmission_projection(newest, S.build_time())


def restatements(raw: DataFrame) -> DataFrame:
    """Keys whose predicted rate was republished with another value, with the first and last one.

    A suppressed rate differs from any number. A change that is taken back counts as two.
    """
    key = Window.partitionBy(*S.READMISSION_KEY).orderBy("_ingest_ts")
    rate = F.col("predicted_readmission_rate")
    # A struct tells "no publication before" from "a suppressed rate before".
    before = F.lag(F.struct(rate.alias("rate"))).over(key)
    steps = readmission_publications(raw).select(
        *S.READMISSION_KEY, "_ingest_ts", rate.alias("rate"),
        (before.isNotNull() & ~before["rate"].eqNullSafe(rate)).alias("is_restated"))
    return steps.groupBy(*S.READMISSION_KEY).agg(
        F.count("*").alias("publications"), F.count_if("is_restated").alias("restatements"),
        F.min_by("rate", "_ingest_ts").alias("first_rate"),
        F.max_by("rate", "_ingest_ts").alias("latest_rate"),
        F.min("_ingest_ts").alias("first_published"),
        F.max(F.when(F.col("is_restated"), F.col("_ingest_ts"))).alias("last_restated"),
    ).where("restatements > 0")


def restated_readmission_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readmission rates that were republished with a different value for the same period."""
    return restatements(R.read_raw(spark, source_dir, R.READMISSIONS))


def first_results(raw: DataFrame) -> DataFrame:
    """The first published hospital-wide excess ratio per hospital and reporting period."""
    ratio = F.col("excess_readmission_ratio")
    published = readmission_publications(raw, [RESULT_MEASURE]).where(ratio.isNotNull())
    return published.groupBy("hospital_id", "start_date").agg(
        F.min("_ingest_ts").alias("published_at"),
        F.min_by(ratio, "_ingest_ts").alias("excess_readmission_ratio"),
    ).withColumn("exceeds_expected", ratio > 1)


def figures_over_time(hospitals: DataFrame, readmissions: DataFrame, survey: DataFrame,
                      care: DataFrame) -> DataFrame:
    """Every value that ever entered a scorecard, with the landings between which it counted.

    A value counts for moments after ``known_from``, up to and including ``known_to``.
    """
    def until_next(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        landings = Window.partitionBy(*keys).orderBy("known_from")
        return rows.withColumnRenamed("_ingest_ts", "known_from").withColumn(
            "known_to", F.lead("known_from").over(landings))

    at = S.build_time()
    readm = readmission_publications(readmissions, G.measure_ids(R.READMISSIONS))
    experience = S.experience_projection(S.newest_survey_rows(
        survey, G.measure_ids(R.PATIENT_SURVEY), per_landing=True), at)
    timely = S.care_projection(S.newest_care_rows(
        care, G.measure_ids(R.TIMELY_CARE), per_landing=True), at)
    values = G.measure_values(
        until_next(readm, S.READMISSION_KEY), until_next(experience, S.EXPERIENCE_KEY),
        until_next(timely, S.CARE_KEY), keep=("known_from", "known_to"))
    ratings = until_next(hospital_landings(hospitals), S.HOSPITAL_KEY).where("is_listed").select(
        "hospital_id", "known_from", "known_to", "is_listed", "overall_rating")
    return values.unionByName(ratings, allowMissingColumns=True)


def features_before(results: DataFrame, figures: DataFrame) -> DataFrame:
    """Each result with the scorecard that a build would have given just before it was published.

    An as-of join: a value meets a result of its hospital only if the result was published while the
    value counted, so each result meets one scorecard's worth of rows.
    """
    r = results.alias("r")
    f = figures.withColumnRenamed("hospital_id", "_hospital").alias("f")
    published = F.col("published_at")
    met = r.join(f, (F.col("hospital_id") == F.col("_hospital")) & (F.col("known_from") < published)
                 & (F.col("known_to").isNull() | (F.col("known_to") >= published)), "left")
    card = met.groupBy(*results.columns).agg(
        F.max("is_listed").alias("is_listed"), F.max("overall_rating").alias("overall_rating"),
        *G.measure_means())
    listed = F.col("is_listed")
    return card.select(*results.columns, *[F.when(listed, F.col(c)).alias(c)
                                           for c in ("overall_rating", *G.MEASURE_COLUMNS)])


def readmission_feature_history(spark: SparkSession, source_dir: str, warehouse: str | None = None
                                ) -> DataFrame:
    """Write the feature table for readmission models, where no feature knows its result."""
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    raw = {name: R.read_raw(spark, source_dir, name) for name in R.RAW_TABLES}
    figures = figures_over_time(raw[R.HOSPITAL], raw[R.READMISSIONS], raw[R.PATIENT_SURVEY],
                                raw[R.TIMELY_CARE])
    return tables.roundtrip(features_before(first_results(raw[R.READMISSIONS]), figures),
                            f"{warehouse}/{READMISSION_FEATURES}")


# --- lineage -----------------------------------------------------------------------

AUDIT = ("_source_file", "_batch_id", "_ingest_ts")


def figure_sources(hospitals: DataFrame, newest: dict[str, DataFrame]) -> DataFrame:
    """The raw value behind each value that enters a scorecard, and where it was landed.

    ``hospitals`` and ``newest`` hold the newest raw rows per key, by raw table.
    """
    parts = [hospitals.where(S.signed_int("hospital_overall_rating").isNotNull()).select(
        F.col("key_hospital_id").alias("hospital_id"),
        F.lit("overall_rating").alias("scorecard_column"), F.lit(None).cast("date")
        .alias("start_date"), F.lit(None).cast("string").alias("measure_id"),
        F.col("hospital_overall_rating").alias("raw_value"), *AUDIT)]
    for column, source, measure_id, value, precision, scale in G.MEASURES:
        rows = newest[source]
        key = "key_hcahps_measure_id" if source == R.PATIENT_SURVEY else "key_measure_id"
        start = F.col("key_start_date") if source == R.READMISSIONS else F.lit(None).cast("date")
        number = plain_decimal(value, 18, 6) if source == R.TIMELY_CARE else plain_decimal(
            value, 5, 4 if source == R.READMISSIONS else 2)
        parts.append(rows.where((F.col(key) == measure_id) & number.isNotNull()).select(
            F.col("key_hospital_id").alias("hospital_id"), F.lit(column).alias("scorecard_column"),
            start.alias("start_date"), F.col(key).alias("measure_id"),
            F.col(value).alias("raw_value"), *AUDIT))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def lineage(scorecard: DataFrame, sources: DataFrame) -> DataFrame:
    """One row per scorecard figure and raw value that entered it."""
    columns = ("overall_rating", *G.MEASURE_COLUMNS)
    figures = scorecard.select("hospital_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("scorecard_column"), F.col(c).cast("double")
                 .alias("scorecard_value")) for c in columns])).alias("figure")) \
        .select("hospital_id", "figure.*").where("scorecard_value IS NOT NULL")
    return sources.join(figures, ["hospital_id", "scorecard_column"]).select(
        "hospital_id", "scorecard_column", "start_date", "measure_id", "scorecard_value",
        "raw_value", *AUDIT)


def scorecard_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace every figure of the scorecard to the raw file and row it came from."""
    raw = {name: R.read_raw(spark, source_dir, name) for name in R.RAW_TABLES}
    # The scorecard and its sources come from the same newest rows, which are chosen once.
    hospitals = G.materialized(S.newest_hospital_rows(raw[R.HOSPITAL]), "newest-hospitals")
    choose = {R.READMISSIONS: S.newest_readmission_rows, R.PATIENT_SURVEY: S.newest_survey_rows,
              R.TIMELY_CARE: S.newest_care_rows}
    newest = {name: G.materialized(rows(raw[name], G.measure_ids(name)), f"newest-{name}")
              for name, rows in choose.items()}
    at = S.build_time()
    card = G.scorecard_of(S.type_hospital(hospitals, at),
                          S.readmission_projection(newest[R.READMISSIONS], at),
                          S.experience_projection(newest[R.PATIENT_SURVEY], at),
                          S.care_projection(newest[R.TIMELY_CARE], at))
    return lineage(card, figure_sources(hospitals, newest))
