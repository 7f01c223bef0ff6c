"""Account for every landed raw row: kept, superseded by a newer one, or rejected and why."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.plans import silver as S
from wardline.plans import silver_sql
from wardline.session import fresh_dir
from wardline.sources import raw as R
from wardline.sources import tables

RAW_REJECTS = "raw_rejects"


def missing_key(source: str) -> Column:
    """Why a build drops a raw row: the first part of its key that is missing, else NULL."""
    return F.coalesce(*[
        F.when(part.isNull(), F.lit("no_" + name.removeprefix("hcahps_")))
        for name, part in S.raw_key(source).items()])


def chosen_fate(source: str) -> Column:
    """What becomes of the newest row of a key: hospitals without a state are not listed."""
    listed = F.lit("kept")
    return F.when(F.col("state").isNull(), "no_state").otherwise(listed) \
        if source == R.HOSPITAL else listed


def row_fates(raw: DataFrame, source: str) -> DataFrame:
    """Rows per batch and fate.

    Every row with a whole key first counts as superseded; the newest one of each key then moves to
    its own fate. So only counts and the newest rows are shuffled.
    """
    batch, one = F.col("_batch_id").alias("batch_id"), F.lit(1).alias("rows")
    landed = raw.select(batch, F.coalesce(missing_key(source), F.lit("superseded")).alias("fate"), one)
    chosen = S.newest_rows(raw, source).select(batch, chosen_fate(source).alias("fate"))
    moved = chosen.select("batch_id", F.explode(F.array(
        F.struct("fate", one), F.struct(F.lit("superseded").alias("fate"), F.lit(-1).alias("rows"))
    )).alias("move")).select("batch_id", "move.*")
    return landed.unionByName(moved).groupBy("batch_id", "fate").agg(
        F.sum("rows").alias("rows")).where("rows > 0").select(
        F.lit(source).alias("source"), "batch_id", "fate", "rows")


def rejected_rows(raw: DataFrame, source: str) -> DataFrame:
    """The raw rows that no build takes over, whole, with the reason."""
    columns = [F.lit(source).alias("source"), "fate", *raw.columns]
    rejects = raw.withColumn("fate", missing_key(source)).where("fate IS NOT NULL").select(*columns)
    if source != R.HOSPITAL:
        return rejects
    unlisted = S.newest_rows(raw, source).withColumn("fate", chosen_fate(source))
    return rejects.unionByName(unlisted.where("fate = 'no_state'").select(*columns))


def raw_row_accounting(spark: SparkSession, source_dir: str, warehouse: str | None = None
                       ) -> DataFrame:
    """Reconcile the raw tables with the curated ones, and write all rejected rows to a table."""
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    raw = {name: R.read_raw(spark, source_dir, name) for name in R.RAW_TABLES}
    rejects = [rejected_rows(df, name) for name, df in raw.items()]
    tables.replace(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rejects),
                   f"{warehouse}/{RAW_REJECTS}", partition_by=["source"])
    return reduce(DataFrame.unionByName, [row_fates(df, name) for name, df in raw.items()])


def _fates_sql(source: str, keyed: str, key: dict[str, str]) -> str:
    """Fates of one raw table in SQL: every row is ranked within its key."""
    parts = ", ".join(key)
    missing = " ".join(f"WHEN {column} IS NULL THEN '{fate}'" for column, fate in key.items())
    unlisted = "WHEN rn = 1 AND state IS NULL THEN 'no_state'" if source == R.HOSPITAL else ""
    return f"""SELECT '{source}' AS source, _batch_id AS batch_id,
  CASE {missing} {unlisted} WHEN rn = 1 THEN 'kept' ELSE 'superseded' END AS fate, count(*) AS rows
FROM (SELECT *, row_number() OVER (PARTITION BY {parts}
                                   ORDER BY {silver_sql._newest_order(source)}) AS rn FROM {keyed})
GROUP BY ALL"""


_MEASURE_KEY = {"hospital_id": "no_hospital_id", "measure_key": "no_measure_id"}

ROW_ACCOUNTING_SQL = f"WITH {silver_sql.ALL_CURATED_CTE} " + " UNION ALL ".join([
    _fates_sql(R.HOSPITAL, "hosp_keyed", {"hospital_id": "no_hospital_id"}),
    _fates_sql(R.READMISSIONS, "readm_keyed", _MEASURE_KEY | {"start_key": "no_start_date"}),
    _fates_sql(R.PATIENT_SURVEY, "survey_keyed", _MEASURE_KEY),
    _fates_sql(R.TIMELY_CARE, "care_keyed", _MEASURE_KEY)])
