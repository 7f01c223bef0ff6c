"""Withdraw a faulty landing, as if it had never happened.

The batch's raw rows are moved aside by renaming its folders, so nothing large is copied. The curated
tables are then built anew for the keys that the batch had rows of, from what else has landed. Each
step can be repeated after a stop: what was set aside tells which keys still need repair.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.plans import silver as S
from wardline.plans.gold import materialized
from wardline.sources import landing, tables
from wardline.sources import raw as R

WITHDRAWN = "withdrawn"
#: Per raw table: its curated table, that table's key, and how its newest raw rows are typed.
CURATED = {
    R.HOSPITAL: (S.SILVER_HOSPITAL, S.HOSPITAL_KEY, S.type_hospital),
    R.READMISSIONS: (S.SILVER_READMISSION, S.READMISSION_KEY, S.readmission_projection),
    R.PATIENT_SURVEY: (S.SILVER_EXPERIENCE, S.EXPERIENCE_KEY, S.experience_projection),
    R.TIMELY_CARE: (S.SILVER_CARE, S.CARE_KEY, S.care_projection),
}


def set_aside(spark: SparkSession, table_root: str, batch_id: str, aside_root: str) -> int:
    """Move a batch out of a landed raw table; returns how many landing days held it.

    A batch may land again after its withdrawal and be withdrawn once more, so each withdrawal has a
    folder of its own.
    """
    fs, _ = tables._fs(spark, table_root)
    withdrawal = f"_withdrawn={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    pattern = tables._jpath(spark, f"{table_root.rstrip('/')}/_batch_date=*/_batch_id=*")
    moved = 0
    for status in fs.globStatus(pattern) or []:
        folder = status.getPath()
        if unquote(folder.getName().partition("=")[2]) == batch_id:
            day = f"{aside_root.rstrip('/')}/{withdrawal}/{folder.getParent().getName()}"
            fs.mkdirs(tables._jpath(spark, day))
            tables._rename(spark, folder.toString(), f"{day}/{folder.getName()}")
            moved += 1
    return moved


def withdrawn_rows(spark: SparkSession, aside_root: str, source: str, batch_id: str) -> DataFrame:
    """The raw rows of a batch that were set aside, in this or an earlier run."""
    fs, folder = tables._fs(spark, aside_root)
    fs.mkdirs(folder)
    return landing.read_landed(spark, aside_root, R.SOURCE_COLUMNS[source]).where(
        F.col("_batch_id") == batch_id)


def rebuilt(current: DataFrame, withdrawn: DataFrame, remaining: DataFrame, source: str
            ) -> DataFrame:
    """The curated table with every key of the withdrawn rows built anew, measure rows without state."""
    _, names, typed = CURATED[source]
    key = S.raw_key(source)
    touched = withdrawn.select(*[key[n].alias(f"_touched_{n}") for n in names]).distinct()

    def is_touched(columns: dict[str, Column]) -> Column:
        return reduce(and_, [columns[n] == F.col(f"_touched_{n}") for n in names])

    rows = remaining.select(*R.SOURCE_COLUMNS[source], *R.AUDIT_COLUMNS).join(
        touched, is_touched(key), "left_semi")
    anew = typed(S.newest_rows(rows, source), S.build_time())
    kept = current.join(touched, is_touched({n: F.col(n) for n in names}), "left_anti")
    return kept.select(*anew.columns).unionByName(anew)


def changes(before: DataFrame, after: DataFrame, source: str, batch_id: str) -> DataFrame:
    """Keys whose row was replaced, removed or added."""
    table, names, _ = CURATED[source]
    old = before.select(*names, F.col("_batch_id").alias("was"))
    new = after.select(*names, F.col("_batch_id").alias("batch_id"))
    change = F.when(F.col("batch_id").isNull(), "removed").when(F.col("was").isNull(), "added") \
        .when(F.col("was") == batch_id, "replaced")
    measure = next((n for n in names if n.endswith("measure_id")), None)
    return old.join(new, list(names), "full_outer").select(
        F.lit(table).alias("table"), "hospital_id",
        (F.col(measure) if measure else F.lit(None).cast("string")).alias("measure_id"),
        (F.col("start_date") if "start_date" in names else F.lit(None).cast("date"))
        .alias("start_date"), change.alias("change"), "batch_id").where("change IS NOT NULL")


def withdraw_batch(spark: SparkSession, raw_root: str, warehouse: str, batch_id: str) -> DataFrame:
    """Set a batch aside and repair the four curated tables of a warehouse.

    ``raw_root`` holds the landed raw tables. Returns the curated keys that this run changed: after a
    stop, a repeated run lists only what was left to do, and withdrawing a batch again lists nothing.
    """
    for source in R.RAW_TABLES:
        set_aside(spark, f"{raw_root}/{source}", batch_id, f"{warehouse}/{WITHDRAWN}/{source}")
    hospitals, report = None, []
    for source in R.RAW_TABLES:  # hospitals come first, as measure rows take their states
        path = f"{warehouse}/{CURATED[source][0]}"
        current = tables.read(spark, path)
        rows = rebuilt(
            current, withdrawn_rows(spark, f"{warehouse}/{WITHDRAWN}/{source}", source, batch_id),
            landing.read_landed(spark, f"{raw_root}/{source}", R.SOURCE_COLUMNS[source]), source)
        if hospitals is not None:
            rows = S.attach_state(rows, hospitals, before="_ingest_ts")
        staged = tables.stage(rows.select(*current.columns), near=path)
        try:
            repaired = spark.read.schema(current.schema).parquet(staged)
            report.append(materialized(changes(current, repaired, source, batch_id), "withdrawal"))
            tables.replace_folder(spark, staged, path)
        finally:
            tables.discard(spark, staged)
        if source == R.HOSPITAL:
            hospitals = tables.read(spark, path, current.schema)
    return reduce(DataFrame.unionByName, report)
