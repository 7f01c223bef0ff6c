"""Measures compared across wordings and with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.plans import silver as S
from wardline.plans.reports import reported_values, value_statistics
from wardline.plans.silver_sql import ALL_CURATED_CTE
from wardline.sources import raw as R


def curated_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """The numeric values of all three curated measure tables."""
    cur = S.Curated(spark, source_dir)
    return reported_values(cur.readmissions(), cur.patient_experience(), cur.care())


# --- canonical names -----------------------------------------------------------------

def with_canonical_names(values: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Values with the name that the vocabulary gives their measure, and whether it has one.

    The wording decides, whatever its letter case, and the measure id only where the vocabulary does
    not know the wording. Each side of a join holds one row per wording or id, so no value counts
    twice.
    """
    first = F.min(F.struct("measure_name", "canonical_name"))["canonical_name"]
    by_wording = vocabulary.groupBy(F.lower("measure_name").alias("_wording")).agg(
        first.alias("_by_wording"))
    by_id = vocabulary.groupBy(F.col("measure_id").alias("_id")).agg(first.alias("_by_id"))
    named = values.join(by_wording, F.lower("wording") == F.col("_wording"), "left").join(
        by_id, F.col("measure_id") == F.col("_id"), "left")
    name = F.coalesce("_by_wording", "_by_id")
    return named.select(*values.columns, F.coalesce(name, "measure_id").alias("canonical_name"),
                        name.isNotNull().alias("mapped"))


def vocabulary_canonical_benchmarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """State benchmarks per canonical measure name, so that renamed measures stay together."""
    vocabulary = R.read_table(spark, source_dir, R.MEASURE_VOCABULARY)
    return with_canonical_names(curated_values(spark, source_dir), vocabulary).groupBy(
        "state", "domain", "canonical_name", "mapped").agg(*value_statistics())


# --- correlations ----------------------------------------------------------------------

def hospital_means(values: DataFrame) -> DataFrame:
    """One value per hospital and measure: the mean of its rows.

    Means are taken of decimals, so that equal values give equal means however many there are.
    """
    return values.groupBy("hospital_id", "domain", "measure_id").agg(
        F.avg(F.col("value").try_cast("decimal(28,10)")).cast("double").alias("value"))


def correlations(means: DataFrame) -> DataFrame:
    """How closely each two measures move together over the hospitals that report both.

    A hospital's row holds one value per measure, so the pairs made from it are bounded by the number
    of measures. They are summed up before any of them moves: a task passes on one row per pair of
    measures.
    """
    measure = F.struct("domain", "measure_id", "value")
    reported = means.where("value IS NOT NULL").groupBy("hospital_id").agg(
        F.array_sort(F.collect_list(measure)).alias("measures"))
    first = reported.select("measures", F.posexplode("measures").alias("place", "a"))
    pairs = first.select("a", F.explode(F.expr(
        "slice(measures, place + 2, size(measures))")).alias("b"))
    x, y = F.col("a.value"), F.col("b.value")
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return pairs.groupBy(
        F.col("a.domain").alias("domain_a"), F.col("a.measure_id").alias("measure_a"),
        F.col("b.domain").alias("domain_b"), F.col("b.measure_id").alias("measure_b"),
    ).agg(F.count("*").alias("n_hospitals"),
          F.when(varies, F.round(F.try_divide(
              F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)), 6)).alias("correlation"))


def measure_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of every two quality measures across hospitals."""
    return correlations(hospital_means(curated_values(spark, source_dir)))


# --- the same results in SQL (DuckDB dialect) --------------------------------------------

REPORTED_VALUES_CTE = ALL_CURATED_CTE + """,
reported AS (
  SELECT * FROM (
    SELECT state, 'readmission' AS domain, measure_id, hospital_id, measure_name AS wording,
           CAST(predicted_readmission_rate AS DOUBLE) AS value FROM silver_readmission_measure
    UNION ALL
    SELECT state, 'patient_experience', hcahps_measure_id, hospital_id, hcahps_question,
           CAST(top_box_percent AS DOUBLE) FROM silver_patient_experience
    UNION ALL
    SELECT state, 'timely_care', measure_id, hospital_id, measure_name,
           CASE WHEN regexp_matches(score, '^[+-]?[0-9]+(\\.[0-9]+)?$')
                THEN TRY_CAST(score AS DOUBLE) END FROM silver_care_measure
  ) WHERE state IS NOT NULL AND value IS NOT NULL
)"""

CANONICAL_BENCHMARKS_SQL = f"""WITH {REPORTED_VALUES_CTE},
named AS (
  SELECT r.*, coalesce(
    (SELECT arg_min(canonical_name, measure_name) FROM measure_vocabulary v
     WHERE lower(v.measure_name) = lower(r.wording)),
    (SELECT arg_min(canonical_name, measure_name) FROM measure_vocabulary v
     WHERE v.measure_id = r.measure_id)) AS name
  FROM reported r
)
SELECT state, domain, coalesce(name, measure_id) AS canonical_name, name IS NOT NULL AS mapped,
       count(DISTINCT hospital_id) AS n_hospitals, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value
FROM named GROUP BY ALL"""

MEASURE_CORRELATIONS_SQL = f"""WITH {REPORTED_VALUES_CTE},
means AS (
  SELECT hospital_id, domain, measure_id, round(avg(value), 12) AS value FROM reported GROUP BY ALL
)
SELECT a.domain AS domain_a, a.measure_id AS measure_a, b.domain AS domain_b,
       b.measure_id AS measure_b, count(*) AS n_hospitals,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN round(corr(a.value, b.value), 6) END AS correlation
FROM means a JOIN means b ON a.hospital_id = b.hospital_id
  AND (a.domain, a.measure_id) < (b.domain, b.measure_id)
GROUP BY ALL"""
