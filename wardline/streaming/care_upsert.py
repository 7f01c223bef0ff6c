"""Keep the curated care table current from a stream of raw care rows.

Each micro-batch is reduced to its newest row per (hospital, measure) by
the curated build's full order, and merged into the table: an incoming
row replaces the stored one only when it is newer by that order, so rows
that arrive late never overwrite newer ones, and replaying a micro-batch
changes nothing. The order is stored with each row in ``_order``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline.plans import silver as S
from wardline.sources import tables

ORDER = "_order"


def reduce_batch(raw: DataFrame, hospitals: DataFrame, built_at: Column) -> DataFrame:
    """Typed newest care rows of one micro-batch, with state and their order."""
    newest = S.newest_care_rows(raw)
    typed = S.care_projection(newest.withColumn(ORDER, S.care_order(newest)), built_at, ORDER)
    return S.attach_state(typed, hospitals, before="_ingest_ts")


def merge_newer(target: DataFrame, incoming: DataFrame, keys=S.CARE_KEY) -> DataFrame:
    """Per key, the row with the greater ``_order`` of target and incoming."""
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols])
    i = incoming.select(*[F.col(c).alias(f"i_{c}") for c in cols])
    on = [F.col(f"t_{k}") == F.col(f"i_{k}") for k in keys]
    j = t.join(i, on, "full_outer")
    take = F.col(f"i_{keys[0]}").isNotNull() & (
        F.col(f"t_{keys[0]}").isNull() | (F.col(f"i_{ORDER}") > F.col(f"t_{ORDER}")))
    return j.select(*[F.when(take, F.col(f"i_{c}")).otherwise(F.col(f"t_{c}")).alias(c)
                      for c in cols])


BUCKET = "_bucket"
DEFAULT_BUCKETS = 64


def bucket_of(keys=S.CARE_KEY, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Hash bucket of a row's key; the table is laid out as one folder per bucket."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def apply_batch(raw: DataFrame, hospitals: DataFrame, table_path: str,
                buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge one micro-batch into the care table, rewriting only the buckets it touches.

    The touched bucket numbers (at most ``buckets`` of them) are the only
    values brought to the driver; only those bucket folders are read
    (partition pruning), merged and swapped in. Replaying a micro-batch
    gives the same table, so a run stopped between bucket swaps completes
    when the micro-batch is retried.
    """
    spark = raw.sparkSession
    incoming = reduce_batch(raw, hospitals, S.build_time()).withColumn(BUCKET, bucket_of(buckets=buckets))
    staged_path = tables.stage(incoming)
    try:
        staged = spark.read.schema(incoming.schema).parquet(staged_path)
        touched = sorted(r[0] for r in staged.select(BUCKET).distinct().collect())
        if not touched:
            return
        for bucket in touched:  # a swap that stopped half-way has left its old rows aside
            tables.recover(spark, f"{table_path.rstrip('/')}/{BUCKET}={bucket}")
        if tables.exists(spark, table_path):
            current = spark.read.schema(incoming.schema).parquet(table_path) \
                .where(F.col(BUCKET).isin(*touched))
            merged = merge_newer(current, staged)
        else:
            merged = staged
        tables.replace_partitions(merged, table_path, BUCKET, touched)
    finally:
        tables.discard(spark, staged_path)


def start_care_upsert(spark: SparkSession, stream: DataFrame, hospitals: DataFrame,
                      table_path: str, checkpoint: str, available_now: bool = True,
                      buckets: int = DEFAULT_BUCKETS) -> StreamingQuery:
    """Start upserting streamed raw care rows into the care table at ``table_path``."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, eid: apply_batch(df, hospitals, table_path, buckets)))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_care(spark: SparkSession, table_path: str) -> DataFrame:
    """The care table as the curated build defines it (order and bucket columns dropped)."""
    tables.recover_partitions(spark, table_path)
    return spark.read.parquet(table_path).drop(ORDER, BUCKET).select(*CARE_COLUMNS)


CARE_COLUMNS = ("hospital_id", "measure_id", "measure_name", "score", "sample", "footnote",
                "state", "_ingest_ts", "_batch_id", "_silver_ts")
