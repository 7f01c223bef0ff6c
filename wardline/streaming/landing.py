"""Land raw extract files continuously, exactly once each."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline.sources import tables
from wardline.sources.landing import CSV_OPTIONS, text_schema

EPOCH = "_epoch"


def csv_stream(spark: SparkSession, incoming: str, columns: Sequence[str],
               max_files_per_trigger: int = 50) -> DataFrame:
    """New CSV files under ``incoming`` (one folder per batch id) as a stream of text rows.

    The schema is declared (all text), so nothing is inferred per file;
    headers are validated against it rather than trusted.
    """
    return (spark.readStream.options(**CSV_OPTIONS).option("enforceSchema", "false")
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .schema(text_schema(columns)).csv(incoming))


def stamp(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Audit columns: landing time, the file's path, and the batch id from its folder."""
    path = F.col("_metadata.file_path")
    return rows.select(*columns,
                       F.current_timestamp().alias("_ingest_ts"),
                       path.alias("_source_file"),
                       F.url_decode(F.regexp_extract(path, r"_batch_id=([^/]+)", 1)).alias("_batch_id"))


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The lasting id of the streaming query whose progress a checkpoint folder keeps."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def write_epoch(batch: DataFrame, epoch_id: int | str, table_root: str) -> None:
    """Write one micro-batch into its own epoch folder.

    Epoch ids must differ between the queries that land into one table.

    The rows are written to a hidden staging folder and renamed into place,
    so an epoch folder, once visible, is complete. A micro-batch replayed
    after a failure has the same epoch id and the same input files; finding
    its folder already there, it writes nothing.
    """
    spark = batch.sparkSession
    path = f"{table_root.rstrip('/')}/{EPOCH}={epoch_id}"
    if tables.exists(spark, path):
        return
    staging = tables._sibling(path, tables.STAGING, uuid.uuid4().hex[:12])
    batch.write.mode("errorifexists").parquet(staging)
    tables._rename(spark, staging, path)


def start_landing(spark: SparkSession, incoming: str, columns: Sequence[str], table_root: str,
                  checkpoint: str, available_now: bool = True,
                  max_files_per_trigger: int = 50) -> StreamingQuery:
    """Start landing the files that arrive under ``incoming`` into ``table_root``."""
    stamped = stamp(csv_stream(spark, incoming, columns, max_files_per_trigger), columns)
    writer = (stamped.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, eid: write_epoch(
                  df, f"{query_id(df.sparkSession, checkpoint)}-{eid}", table_root)))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_landed(spark: SparkSession, table_root: str) -> DataFrame:
    """A stream-landed raw table (epoch folders are an internal layout detail)."""
    df = spark.read.parquet(table_root)
    return df.drop(EPOCH)
