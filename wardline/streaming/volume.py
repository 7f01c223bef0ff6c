"""Flag landing batches whose row count jumps, as batches stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline.operators.quality import within_tolerance
from wardline.operators.upsert import upsert_table
from wardline.sources import tables

STATE_KEYS = ("source", "batch_id")


def batch_sizes(streams: dict[str, DataFrame]) -> DataFrame:
    """Running rows and first landing time per (source, batch) over the union of streams.

    A streaming aggregate: Spark keeps one state entry per (source, batch)
    in its state store and restores it from the checkpoint on restart.
    """
    parts = [df.select(F.lit(name).alias("source"), F.col("_batch_id").alias("batch_id"),
                       "_ingest_ts") for name, df in streams.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("source", "batch_id").agg(F.count(F.lit(1)).alias("rows"),
                                                  F.min("_ingest_ts").alias("first_ts"))


def start_volume_monitor(spark: SparkSession, streams: dict[str, DataFrame], state_path: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the per-batch sizes table current; each micro-batch upserts the updated batches."""
    def apply(updates: DataFrame, epoch_id: int) -> None:
        upsert_table(updates, state_path, STATE_KEYS)

    writer = (batch_sizes(streams).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(apply))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="30 seconds")
    return writer.start()


def volume_flags(sizes: DataFrame, tolerance: float = 0.10) -> DataFrame:
    """Per source and batch: previous batch's rows and pass/warn on a change above tolerance.

    Batches are ordered by first landing time, then batch id; the window
    runs over one row per batch.
    """
    w = Window.partitionBy("source").orderBy("first_ts", "batch_id")
    prev = F.lag("rows").over(w)
    within = within_tolerance(F.col("rows"), prev, tolerance)
    return sizes.select("source", "batch_id", "rows", prev.alias("previous_rows"),
                        F.when(prev.isNull() | within, "pass").otherwise("warn").alias("result"))


def read_flags(spark: SparkSession, state_path: str, tolerance: float = 0.10) -> DataFrame:
    return volume_flags(tables.read(spark, state_path), tolerance)
