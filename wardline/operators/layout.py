"""File-layout jobs: clustering, compaction, Z-ordering and file statistics.

Parquet keeps min/max statistics per file, so rows that are written in
key order into files with non-overlapping key ranges let filters on those
keys skip whole files. Every rewrite here is staged and swapped in by
:mod:`wardline.sources.tables`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.session import staged_dir
from wardline.sources import tables


def cluster_keys(columns: Sequence[str]) -> list[str]:
    """Clustering keys for a curated table: state plus the entity id when present."""
    if "state" not in columns:
        return []
    for key in ("provider_id", "hospital_id"):
        if key in columns:
            return ["state", key]
    return ["state"]


def clustered(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Range-partition on ``keys`` and sort inside each partition.

    Range partitioning samples the keys to pick boundaries, so every output
    file covers a contiguous, non-overlapping key range; adaptive execution
    may merge neighbouring ranges, which keeps them contiguous.
    """
    if not keys:
        return df
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def clustered_write(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` clustered on :func:`cluster_keys` and return what reads back."""
    keys = cluster_keys(df.columns)
    tables.replace(clustered(df, keys), path)
    return tables.read(df.sparkSession, path, df.schema)


def with_positions(df: DataFrame, keys: Sequence[str | Column], folder: str,
                   position: str = "_position") -> DataFrame:
    """``df`` with each row's exact place, from 0, in the order of ``keys``.

    Rows are sorted by range and written to the new folder ``folder``; each
    range then starts where the rows of the ranges before it end. Only those
    row counts, one per range, meet in one task. The caller removes ``folder``
    when the result has been used.
    """
    spark = df.sparkSession
    # A monotonically increasing id is the partition's number above 33 bits that count its rows.
    ordered = clustered(df, keys).withColumn("_at", F.monotonically_increasing_id())
    schema = ordered.schema
    ordered.write.parquet(folder)
    rows = spark.read.schema(schema).parquet(folder).withColumn(
        "_range", F.shiftright("_at", 33))
    sizes = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n"))
                          .alias("_start"))
    place = F.col("_start") + F.col("_at") - F.shiftleft("_range", 33)
    return rows.join(F.broadcast(starts), "_range").select(*df.columns, place.alias(position))


def compact(spark: SparkSession, path: str, order: str, max_rows_per_file: int = 1_000_000,
            tie_breakers: Sequence[str] = ()) -> DataFrame | None:
    """Rewrite a table of many small files into few files ordered by ``order``.

    Rows are ordered by ``order``, then ``tie_breakers``, and every
    ``max_rows_per_file`` of them make one file, so there are exactly
    ``ceil(rows / max_rows_per_file)`` files. A missing table is skipped
    (returns None); other failures surface and the old files stay readable.
    """
    tables.recover(spark, path)
    if not tables.exists(spark, path):
        return None
    current = tables.read(spark, path)
    files = max(1, math.ceil(current.count() / max_rows_per_file))
    folder = staged_dir(spark, "order")
    try:
        placed = with_positions(current, [order, *tie_breakers], folder)
        file = F.floor(F.col("_position") / max_rows_per_file).cast("int")
        laid_out = placed.repartitionById(files, file).sortWithinPartitions("_position")
        tables.replace(laid_out.drop("_position"), path)
    finally:
        tables.discard(spark, folder)
    return tables.read(spark, path, current.schema)


def data_file_count(spark: SparkSession, path: str) -> int:
    fs, p = tables._fs(spark, path)
    count = 0
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            count += 1
    return count


# --- Z-order -------------------------------------------------------------------

def value_buckets(df: DataFrame, within: Sequence[str], column: str, bits: int, folder: str
                  ) -> DataFrame:
    """Distinct (``within``, ``column``) values of ``df`` with a bucket that rises with the value.

    The values of each group of ``within`` fall into ``2**bits`` buckets of
    equal size by their place in the column's own order, whatever its type
    and however long its values; NULL comes first.
    """
    values = with_positions(df.select(*within, column).distinct(), [*within, column], folder)
    groups = values.groupBy(*within).agg(F.min("_position").alias("_first"),
                                         F.count(F.lit(1)).alias("_n"))
    placed = _join_null_safe(values, groups, within)
    share = (F.col("_position") - F.col("_first")) * 2 ** bits / F.col("_n")
    return placed.select(*within, column, F.floor(share).alias("_bucket"))


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys``, where NULL equals NULL; the keys appear once."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    on = F.lit(True)
    for k in keys:
        on = on & F.col(k).eqNullSafe(F.col(f"_right_{k}"))
    return left.join(renamed, on).drop(*[f"_right_{k}" for k in keys])


def interleave_bits(a: Column, b: Column, bits: int) -> Column:
    """Morton (Z-order) code of two ``bits``-bit integers: a's bits on odd positions."""
    code = F.lit(0).cast("long")
    for i in range(bits):
        bit_a = F.bit_get(a.cast("long"), F.lit(i)).cast("long")
        bit_b = F.bit_get(b.cast("long"), F.lit(i)).cast("long")
        code = code.bitwiseOR(F.shiftleft(bit_a, 2 * i + 1)).bitwiseOR(F.shiftleft(bit_b, 2 * i))
    return code


def z_order(df: DataFrame, within: Sequence[str], columns: Sequence[str],
            folders: Sequence[str], bits: int = 8) -> DataFrame:
    """Add ``_z``: a Z-order code over two columns, per group of ``within``.

    The bits of the two columns' buckets (:func:`value_buckets`) are
    interleaved. Sorting by (within, _z) keeps rows close in both columns
    together. ``folders`` are two new folders for the ordered values.
    """
    coded = df
    for name, column, folder in zip(("_za", "_zb"), columns, folders, strict=True):
        buckets = value_buckets(df, within, column, bits, folder)
        coded = _join_null_safe(coded, buckets.withColumnRenamed("_bucket", name),
                                [*within, column])
    return coded.select(*df.columns, interleave_bits(F.col("_za"), F.col("_zb"), bits).alias("_z"))


def zorder_rewrite(spark: SparkSession, path: str, partition_by: str, columns: Sequence[str],
                   schema: T.StructType, max_rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite a table partitioned by ``partition_by`` co-located on ``columns`` (Z-order)."""
    current = tables.read(spark, path, schema)
    folders = [staged_dir(spark, "order") for _ in columns]
    try:
        coded = z_order(current, [partition_by], columns, folders)
        laid_out = (coded.repartitionByRange(partition_by, "_z")
                    .sortWithinPartitions(partition_by, "_z").drop("_z"))
        tables.replace(laid_out, path, partition_by=[partition_by],
                       max_records_per_file=max_rows_per_file)
    finally:
        for folder in folders:
            tables.discard(spark, folder)
    return tables.read(spark, path, schema).select(*schema.fieldNames())


def file_detail(spark: SparkSession, path: str, partition_by: str, schema: T.StructType
                ) -> DataFrame:
    """Files, bytes and rows per partition of a written table, from file metadata."""
    rows = tables.read(spark, path, schema).select(
        partition_by, F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("size"))
    per_file = rows.groupBy(partition_by, "file").agg(F.first("size").alias("size"),
                                                      F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy(partition_by).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"),
        F.sum("rows").alias("rows"))
