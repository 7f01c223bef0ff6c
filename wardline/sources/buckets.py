"""Tables laid out in hash buckets, so that a change rewrites only the buckets it touches.

A table is a folder per bucket, ``_bucket_of_<count>=<number>``. A change is written whole beside the
table and then renamed, which is the moment it counts. Its buckets are moved in after that; if this
stops half-way, the next reader or writer finishes it. One writer per table at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.sources import tables

#: Buckets of a new table. With terabytes in a table, choose one that keeps a bucket below a
#: few gigabytes; the number is part of the layout and cannot change later.
DEFAULT_BUCKETS = 64

WRITING, CHANGE = ".writing-", ".change-"
REPLACED = "replaced-"


def bucket_column(buckets: int = DEFAULT_BUCKETS) -> str:
    return f"_bucket_of_{buckets}"


def bucket_of(key: str, buckets: int = DEFAULT_BUCKETS) -> Column:
    """The bucket of a row, by the hash of its key column."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def finish_change(spark: SparkSession, path: str) -> None:
    """Move in the buckets of a change that counts but was stopped before all were in place."""
    for change in tables._siblings(spark, path, CHANGE):
        fs, folder = tables._fs(spark, change)
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if not name.startswith("_bucket_of_"):
                continue
            bucket = f"{path.rstrip('/')}/{name}"
            if tables.exists(spark, bucket):
                tables._rename(spark, bucket, f"{change}/{REPLACED}{name}")
            else:
                fs.mkdirs(tables._jpath(spark, path))
            tables._rename(spark, f"{change}/{name}", bucket)
        fs.delete(folder, True)


def replace_buckets(rows: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Make ``rows`` the whole content of every bucket that they have rows in, all at once.

    ``rows`` has the column of :func:`bucket_column`. It may read the table itself.
    """
    spark = rows.sparkSession
    finish_change(spark, path)
    column = bucket_column(buckets)
    others = [b for b in _bucket_names(spark, path) if not b.startswith(f"{column}=")]
    if others:
        raise ValueError(f"{path} is laid out in {others[0].split('=')[0]}, not {column}")
    token = uuid.uuid4().hex[:12]
    staging = tables._sibling(path, WRITING, token)
    rows.hint("rebalance", column).write.partitionBy(column).parquet(staging)
    tables._rename(spark, staging, tables._sibling(path, CHANGE, token))
    finish_change(spark, path)


def _bucket_names(spark: SparkSession, path: str) -> list[str]:
    fs, folder = tables._fs(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return [n for n in names if n.startswith("_bucket_of_")]


def read(spark: SparkSession, path: str, schema: T.StructType, buckets: int = DEFAULT_BUCKETS,
         only: Sequence[int] | None = None) -> DataFrame:
    """The table, or its buckets in ``only``, with the bucket column last; empty if there is none."""
    finish_change(spark, path)
    column = bucket_column(buckets)
    schema = T.StructType([*schema.fields, T.StructField(column, T.IntegerType())])
    if not _bucket_names(spark, path):
        return spark.createDataFrame([], schema)
    table = spark.read.schema(schema).parquet(path)
    return table if only is None else table.where(F.col(column).isin(*only))
