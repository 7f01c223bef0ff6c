"""Approximate statistics that stay cheap on huge, skewed groups.

None of these sorts or collects a whole group: distinct counts use
mergeable HyperLogLog sketches, quantiles use mergeable quantile
summaries, and percentiles rank against a per-group histogram. All of
them are partial aggregates combined on every partition before the
shuffle, so a group holding a third of all rows costs the same as any
other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import facility_key, plain_number
from wardline.operators.percentile import approx_value_ranks
from wardline.plans import gold as G
from wardline.plans import silver as S
from wardline.sources import raw as R

# HyperLogLog size: 2^14 registers gives about 0.8% relative standard error;
# small sets stay in the sketch's exact list mode.
HLL_LG_K = 14
# Quantile summary accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def peer_percentile_approx(card: DataFrame, group=G.PEER_GROUP, bucket_width: float | None = None
                           ) -> DataFrame:
    """Rating percentile per peer group from a (group, value) histogram.

    For a discrete metric such as the rating the histogram is exact, so the
    result equals the exact percentile; ``bucket_width`` bounds the
    histogram of a continuous metric at the cost of ranking within buckets.
    """
    ranked = approx_value_ranks(card, list(group), "overall_rating",
                                "overall_rating_pctile_approx", bucket_width)
    return ranked.select("hospital_id", "year", F.col("_group_rows").alias("peer_group_size"),
                         "overall_rating_pctile_approx")


def approx_peer_percentile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating percentiles within peer groups, without sorting any group."""
    return peer_percentile_approx(G.scorecard(spark, source_dir))


def facilities_by_state(raw: DataFrame) -> DataFrame:
    """Approximate distinct facilities and exact rows per normalised state."""
    rows = raw.select(F.upper(F.trim("state")).alias("state"),
                      facility_key("facility_id").alias("facility"))
    return rows.groupBy("state").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("facility", HLL_LG_K)).alias("facilities_approx"),
        F.count(F.lit(1)).alias("rows"))


def approx_hospitals_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct facilities per state in the raw timely-care extract."""
    return facilities_by_state(R.read_table(spark, source_dir, R.TIMELY_CARE)
                               .select("state", "facility_id"))


def score_quartiles(care: DataFrame) -> DataFrame:
    """Approximate quartiles of numeric care scores per (state, measure)."""
    vals = care.select("state", "measure_id", plain_number(F.col("score")).alias("value")) \
        .where(F.col("state").isNotNull() & F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return vals.groupBy("state", "measure_id").agg(F.count(F.lit(1)).alias("n_values"),
                                                   q.alias("q")) \
        .select("state", "measure_id", "n_values", F.col("q")[0].alias("p25"),
                F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def approx_measure_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of each numeric care measure score per state."""
    return score_quartiles(S.Curated(spark, source_dir).care())
