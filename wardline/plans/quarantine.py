"""Publish gold tables although some measure rows belong to no known hospital.

Such rows wait in a quarantine beside their table and return when their hospital appears. Rows are
written where they go before they are removed from where they were, and a key held in both places
counts once, so a run that stops between two writes loses nothing and can be repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import quality as Q
from wardline.operators.dedup import latest_per_key
from wardline.plans import gold as G
from wardline.plans import quality_run as QR
from wardline.plans import refresh
from wardline.plans import silver as S
from wardline.session import fresh_dir
from wardline.sources import tables
from wardline.sources import raw as R

QUARANTINE = "quarantine"
MEASURE_KEYS = {S.SILVER_READMISSION: S.READMISSION_KEY, S.SILVER_EXPERIENCE: S.EXPERIENCE_KEY,
                S.SILVER_CARE: S.CARE_KEY}


def settle(hospitals: DataFrame, path: str, aside_path: str, keys: Sequence[str]
           ) -> tuple[DataFrame, DataFrame]:
    """Move rows without a hospital out of a measure table, and those that now have one back in.

    Returns the table and its quarantine. Of two rows with one key the newest is kept. Nothing is
    written when every row is where it belongs.
    """
    spark = hospitals.sparkSession
    known = hospitals.select("hospital_id")
    table = tables.read(spark, path)
    schema = table.schema
    tables.recover(spark, aside_path)
    if not tables.exists(spark, aside_path):
        tables.replace(table.limit(0), aside_path)
    aside = tables.read(spark, aside_path, schema)
    orphans = table.join(known, "hospital_id", "left_anti").select(*table.columns)
    leaving = not orphans.isEmpty()
    returning = not aside.join(known, "hospital_id", "left_semi").isEmpty()
    order = ("_ingest_ts", "_batch_id")
    if leaving:
        tables.replace(latest_per_key(aside.unionByName(orphans), keys, order), aside_path)
        aside = tables.read(spark, aside_path, schema)
    if leaving or returning:
        rows = latest_per_key(table.unionByName(aside), keys, order) \
            .join(known, "hospital_id", "left_semi").drop("state")
        tables.replace(S.attach_state(rows, hospitals, "_ingest_ts").select(*table.columns), path)
    if returning:
        tables.replace(aside.join(known, "hospital_id", "left_anti").select(*table.columns),
                       aside_path)
    return tables.read(spark, path, schema), tables.read(spark, aside_path, schema)


def publish(spark: SparkSession, warehouse: str, as_of: dt.datetime = QR.DEFAULT_AS_OF,
            run_id: str = QR.DEFAULT_RUN_ID) -> DataFrame:
    """Set orphans of a warehouse aside, check what remains, and write gold if no HARD check fails.

    One row per measure and gold table: its rows, those in quarantine, and for gold tables whether
    this run wrote them. The check results are logged before the decision.
    """
    hospitals = tables.read(spark, f"{warehouse}/{S.SILVER_HOSPITAL}")
    settled = {name: settle(hospitals, f"{warehouse}/{name}", f"{warehouse}/{QUARANTINE}/{name}",
                            keys) for name, keys in MEASURE_KEYS.items()}
    curated = [hospitals, *(table for table, _ in settled.values())]
    logged = QR.run_quality(*curated, f"{warehouse}/{R.QUALITY_LOG}",
                            f"{warehouse}/{QR.FAILED_ROWS}", run_id, as_of, enforce=False)
    proceed = Q.gate(logged).first()["proceed"]
    if proceed:
        refresh.write_gold(*curated, warehouse)
    out = [(name, table.count(), aside.count(), None) for name, (table, aside) in settled.items()]
    for name in (G.GOLD_SCORECARD, G.GOLD_BENCHMARKS):
        path = f"{warehouse}/{name}"
        tables.recover(spark, path)
        rows = tables.read(spark, path).count() if tables.exists(spark, path) else 0
        out.append((name, rows, 0, proceed))
    return spark.createDataFrame(
        out, "table string, rows bigint, quarantined bigint, published boolean")


def orphan_quarantine_publish(spark: SparkSession, source_dir: str, warehouse: str | None = None
                              ) -> DataFrame:
    """Bring the curated tables up to date, then publish gold from the rows with a known hospital."""
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    refresh.upsert_curated(spark, source_dir, warehouse)
    return publish(spark, warehouse)
