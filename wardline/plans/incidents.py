"""Incidents in the quality log: when a check began to fail, how badly, and when it recovered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.operators import quality as Q
from wardline.sources import raw as R

#: Gravest first.
SEVERITIES = (Q.HARD, Q.SOFT, Q.WARN)


def incidents(log: DataFrame) -> DataFrame:
    """One row per unbroken series of bad runs of one check.

    A run is bad if any of its rows for the check failed or warned. Runs that did not log the check
    neither end nor lengthen a series, and repeated log rows change nothing. The log is reduced to a
    row per check and run before its runs are put in order.
    """
    bad = F.col("result").isin(Q.FAIL, Q.WARNED)
    grade = F.array_position(F.array(*map(F.lit, SEVERITIES)), F.col("severity"))
    runs = log.groupBy("table", "check", "batch_id").agg(
        F.min("run_ts").alias("started_at"), F.max(bad).alias("is_bad"),
        F.min(F.when(bad, grade)).alias("grade"),
        F.max(F.when(bad, F.col("rows_failed"))).alias("rows_failed"))
    in_order = Window.partitionBy("table", "check").orderBy("batch_id")
    good = F.when(~F.col("is_bad"), F.col("started_at"))
    runs = runs.select("*", F.count(good).over(in_order).alias("good_runs_before"),
                       F.first(good, ignorenulls=True).over(
                           in_order.rowsBetween(1, Window.unboundedFollowing)).alias("recovered_at"))
    return runs.where("is_bad").groupBy("table", "check", "good_runs_before").agg(
        F.min("batch_id").alias("first_batch_id"), F.min("grade").alias("grade"),
        F.min_by("started_at", "batch_id").alias("started_at"),
        F.first("recovered_at").alias("recovered_at"), F.count("*").alias("bad_runs"),
        F.max("rows_failed").alias("max_rows_failed"),
    ).select("table", "check", "first_batch_id",
             F.get(F.array(*map(F.lit, SEVERITIES)), F.col("grade").cast("int") - 1)
             .alias("severity"),
             "started_at", "recovered_at", "bad_runs", "max_rows_failed")


def dq_incident_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents of every check in the quality log."""
    return incidents(R.read_table(spark, source_dir, R.QUALITY_LOG))


# An independent statement of the same, in DuckDB's dialect: each bad run belongs to the incident
# that begins with the first bad run after the last good one.
INCIDENTS_SQL = """
WITH runs AS (
  SELECT "table", "check", batch_id, min(run_ts) AS ran_at, bool_or(result <> 'pass') AS bad,
         max(CASE WHEN result <> 'pass' THEN rows_failed END) AS failed,
         min(CASE WHEN result = 'pass' THEN NULL WHEN severity = 'HARD' THEN 1
                  WHEN severity = 'SOFT' THEN 2 ELSE 3 END) AS grade
  FROM dq_run_summary GROUP BY ALL),
labelled AS (
  SELECT r.*, (SELECT min(f.batch_id) FROM runs f
               WHERE f."table" = r."table" AND f."check" = r."check" AND f.bad
                 AND f.batch_id > coalesce((SELECT max(g.batch_id) FROM runs g
                   WHERE g."table" = r."table" AND g."check" = r."check" AND NOT g.bad
                     AND g.batch_id < r.batch_id), '')) AS first_batch_id
  FROM runs r WHERE r.bad)
SELECT "table", "check", first_batch_id, ['HARD', 'SOFT', 'WARN'][min(grade)] AS severity,
       arg_min(ran_at, batch_id) AS started_at,
       (SELECT arg_min(g.ran_at, g.batch_id) FROM runs g WHERE g."table" = l."table"
          AND g."check" = l."check" AND NOT g.bad AND g.batch_id > l.first_batch_id) AS recovered_at,
       count(*) AS bad_runs, max(failed) AS max_rows_failed
FROM labelled l GROUP BY "table", "check", first_batch_id"""
