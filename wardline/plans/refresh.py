"""The full refresh: curated tables, quality run, gate, then gold tables.

Every stage is idempotent: curated tables are upserted (re-applying the
same rows changes nothing), a quality run id is logged once, and gold
tables are replaced whole. A run stopped at any stage and started again
therefore ends with the same tables and statuses.
"""

from __future__ import annotations

import datetime as dt
import zlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import quality as Q
from wardline.operators.upsert import upsert_table
from wardline.plans import gold as G
from wardline.plans import quality_run as QR
from wardline.plans import silver as S
from wardline.session import fresh_dir

STAGES = ("silver_hospital", "silver_readmission_measure", "silver_patient_experience",
          "silver_care_measure", "quality", "gate", "gold_hospital_scorecard",
          "gold_peer_benchmarks")


def refresh(spark: SparkSession, source_dir: str, warehouse: str,
            as_of: dt.datetime = QR.DEFAULT_AS_OF, run_id: str | None = None) -> DataFrame:
    """Run every stage in order; one (stage, status, rows) row per stage."""
    run_id = run_id or default_run_id(S.Curated(spark, source_dir), as_of)
    stored = upsert_curated(spark, source_dir, warehouse)
    status = [(name, "done", table.count()) for name, table in stored.items()]
    logged = QR.run_quality(*stored.values(), f"{warehouse}/{S.R.QUALITY_LOG}",
                            f"{warehouse}/{QR.FAILED_ROWS}", run_id, as_of, enforce=False)
    status.append(("quality", "done", logged.count()))
    hard = Q.gate(logged).first()["hard_failures"]
    status.append(("gate", "proceed" if hard == 0 else "blocked", hard))
    if hard == 0:
        status += [(name, "done", table.count())
                   for name, table in write_gold(*stored.values(), warehouse).items()]
    else:
        status += [(G.GOLD_SCORECARD, "blocked", 0), (G.GOLD_BENCHMARKS, "blocked", 0)]
    return spark.createDataFrame(status, "stage string, status string, rows bigint")


def upsert_curated(spark: SparkSession, source_dir: str, warehouse: str) -> dict[str, DataFrame]:
    """Upsert all four curated tables of a warehouse from the raw tables, hospitals first."""
    cur = S.Curated(spark, source_dir)
    ign = ("_silver_ts",)

    def path(name: str) -> str:
        return f"{warehouse}/{name}"

    hospitals = upsert_table(cur.hospitals, path(S.SILVER_HOSPITAL), S.HOSPITAL_KEY, ign)
    # Later stages read the written tables, so they see exactly what was stored.
    b = cur.built_at
    jobs = [
        (S.SILVER_READMISSION, S.clean_readmissions(cur.raw(S.R.READMISSIONS), hospitals, b),
         S.READMISSION_KEY),
        (S.SILVER_EXPERIENCE, S.clean_patient_experience(cur.raw(S.R.PATIENT_SURVEY), hospitals, b),
         S.EXPERIENCE_KEY),
        (S.SILVER_CARE, S.clean_care(cur.raw(S.R.TIMELY_CARE), hospitals, b), S.CARE_KEY),
    ]
    # The three measure tables depend only on the hospital table: upsert them side by side.
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = {name: pool.submit(upsert_table, rows, path(name), keys, ign)
                   for name, rows, keys in jobs}
        return {S.SILVER_HOSPITAL: hospitals} | {name: f.result() for name, f in futures.items()}


def write_gold(hospitals: DataFrame, readm: DataFrame, experience: DataFrame, care: DataFrame,
               warehouse: str) -> dict[str, DataFrame]:
    """Overwrite the scorecard and the peer benchmarks, the latter from the stored scorecard."""
    card = G.write_by_state(G.scorecard_of(hospitals, readm, experience, care),
                            f"{warehouse}/{G.GOLD_SCORECARD}", G.SCORECARD_SCHEMA)
    bench = G.write_by_state(G.build_benchmarks(card), f"{warehouse}/{G.GOLD_BENCHMARKS}",
                             G.BENCHMARKS_SCHEMA)
    return {G.GOLD_SCORECARD: card, G.GOLD_BENCHMARKS: bench}


def default_run_id(cur: S.Curated, as_of: dt.datetime) -> str:
    """The run's time and a checksum of what has landed, so new landings make a new run."""
    landed = [cur.raw(name).agg(F.count("*"), F.max("_ingest_ts"), F.max("_batch_id")).first()
              for name in S.R.RAW_TABLES]
    stamp = as_of.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{zlib.crc32(repr(landed).encode()):08x}"


def full_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                 as_of: dt.datetime = QR.DEFAULT_AS_OF, run_id: str | None = None) -> DataFrame:
    """Rebuild curated tables, check them, and build gold tables unless a HARD check fails.

    ``run_id`` names the quality run in the log (default: :func:`default_run_id`).
    The gate always judges the tables as they are now.
    """
    return refresh(spark, source_dir, warehouse or fresh_dir(spark, "warehouse"), as_of, run_id)
