"""Embedding whitening: uncorrelated components of unit variance, exact where whole numbers allow.

Entries become whole numbers, x = floor(64 c) + 1000000, so that sums over any number of rows are
exact. The directions are fitted on every distinct vector: blocks of centred rows are reduced to
triangular factors by QR, those factors are stacked and reduced again, and the last one, no larger
than the vectors are wide, goes through the bidiagonal solver on the driver.

Rows whose vector is NULL, empty, or holds a NULL, NaN or infinite entry are left out, and so are
those whose length is not the most frequent one among distinct vectors (the greater of equally
frequent ones). Repeated rows each get their components but count once in the fit. A component
without any variance does not exist, so a table of equal vectors gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.batches import in_slices
from wardline.llm.bidiagonal import leading_directions
from wardline.sources import tables

#: Components to return.
COMPONENTS = 16
#: How entries become whole numbers. Beyond the limit they count as the limit.
SCALE, OFFSET, ENTRY_LIMIT = 64, 1_000_000, 2.0**52
#: Rows reduced at a time, and triangular factors stacked at a time.
BLOCK_ROWS, STACKED_FACTORS = 2_000, 32
LONG_MAX = 2**63 - 1


def whole_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """The usable rows, with `x` for the vector in whole numbers."""
    def whole(c: Column) -> Column:
        scaled = F.greatest(F.least(c.cast("double") * SCALE, F.lit(ENTRY_LIMIT)),
                            F.lit(-ENTRY_LIMIT))
        return F.floor(scaled) + OFFSET

    def unusable(c: Column) -> Column:
        d = c.cast("double")
        return d.isNull() | F.isnan(d) | (F.abs(d) == float("inf"))

    usable = (F.size(column) > 0) & ~F.exists(column, unusable)
    return vectors.where(usable).withColumn("x", F.transform(column, whole))


@dataclass(frozen=True)
class Whitening:
    """What was fitted: n vectors with sums S, directions over sqrt(e) as columns, shares of V."""

    n: int
    sums: list[int]
    weights: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x - S/n, without losing digits to the size of x."""
        return _centred(x, self.n, self.sums)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The exact sum of (n x - S)^2 for each row; None where a long cannot hold it."""
        near = [s // self.n for s in self.sums]
        rest = [s - self.n * m for s, m in zip(self.sums, near)]
        away = x - np.array(near)
        largest = int(np.abs(away).max(initial=0)) * self.n + self.n
        if largest**2 * len(near) <= LONG_MAX:
            return ((self.n * away - np.array(rest))**2).sum(1).tolist()
        exact = ((self.n * away.astype(object) - np.array(rest, object))**2).sum(1)
        return [int(v) if v <= LONG_MAX else None for v in exact]


def _centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    near = [s // n for s in sums]
    rest = np.array([(s - n * m) / n for s, m in zip(sums, near)])
    return (x - np.array(near)) - rest


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """The column x as matrices of a few thousand rows."""
    for batch in in_slices(batches, BLOCK_ROWS):
        yield batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Each value of `x` once, written down because the fit reads it several times."""
    distinct = vectors.select("x").distinct()
    return vectors.sparkSession.read.schema(distinct.schema).parquet(tables.stage(distinct))


def fit(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on distinct vectors of whole numbers; None without any."""
    widths = distinct.groupBy(F.size("x").alias("width")).count()
    common = widths.orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return None
    width, n = common
    rows = distinct.where(F.size("x") == width)
    places = rows.select(F.posexplode("x").alias("place", "value")).groupBy("place").agg(
        F.sum(F.col("value").cast("decimal(18,0)")).alias("total"))
    sums = [int(r["total"]) for r in places.orderBy("place").collect()]
    values, directions, total = leading_directions(_triangular_factor(rows, n, sums), components)
    share = values / total if total else values
    return Whitening(n, sums, directions / np.sqrt(values / n), share)


def _triangular_factor(rows: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """R of the QR factorisation of all centred rows, from the factors of their blocks."""
    width = len(sums)
    schema = "part int, factor array<double>"

    def reduce_blocks(blocks: Iterator[np.ndarray]) -> np.ndarray:
        r = np.zeros((width, width))
        for block in blocks:
            r = np.linalg.qr(np.vstack([r, block]), mode="r")
        return r

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = reduce_blocks(_centred(x, n, sums) for x in _blocks(batches, width))
        yield pa.RecordBatch.from_pylist([{"part": 0, "factor": r.ravel().tolist()}],
                                         pa.schema([("part", pa.int32()),
                                                    ("factor", pa.list_(pa.float64()))]))

    def again(table: pa.Table) -> pa.Table:
        factors = (np.array(f.as_py()).reshape(width, width) for f in table["factor"])
        r = reduce_blocks(factors)
        return table.slice(0, 1).set_column(1, table.schema.field("factor"),
                                            pa.array([r.ravel().tolist()], pa.list_(pa.float64())))

    parts = rows.rdd.getNumPartitions()
    factors = rows.mapInArrow(first, schema).withColumn("part", F.spark_partition_id())
    while parts > 1:
        factors = factors.withColumn("part", (F.col("part") / STACKED_FACTORS).cast("int")) \
            .groupBy("part").applyInArrow(again, schema)
        parts = -(-parts // STACKED_FACTORS)
    return np.array(factors.first()["factor"]).reshape(width, width)


def identity_error(distinct: DataFrame, fitted: Whitening) -> float:
    """Largest entry of the covariance of whitened distinct vectors minus the identity."""
    width, count = fitted.weights.shape

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, count))
        for x in _blocks(batches, width):
            y = fitted.centred(x) @ fitted.weights
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(range(count * count), pa.int32()),
                                          pa.array(total.ravel())], ["place", "product"])

    parts = distinct.where(F.size("x") == width).mapInArrow(products, "place int, product double")
    sums = parts.groupBy("place").agg(F.sum("product").alias("total"))
    expected = F.when(F.col("place") % (count + 1) == 0, 1.0).otherwise(0.0)
    return sums.agg(F.max(F.abs(F.col("total") / fitted.n - expected))).first()[0]


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """A row per usable row of `vectors` and component, numbered from 1 by falling variance.

    `whitened` is the centred vector along the component over the component's standard deviation;
    `explained` the component's share of all variance; `deviation` the exact sum of (n x - S)^2.
    """
    usable = whole_vectors(vectors.select(F.col(id_column), F.col(vector_column)), vector_column)
    id_type = vectors.schema[id_column].dataType.simpleString()
    schema = (f"{id_column} {id_type}, component int, n bigint, deviation bigint, whitened double, "
              "explained double, identity_error double")
    distinct = distinct_vectors(usable)
    fitted = fit(distinct, components)
    if fitted is None or not len(fitted.explained):
        return vectors.sparkSession.createDataFrame([], schema)
    width, count = fitted.weights.shape
    error = identity_error(distinct, fitted)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, BLOCK_ROWS):
            rows = batch.num_rows
            x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(rows, width)
            each = np.repeat(np.arange(rows), count)
            yield pa.RecordBatch.from_arrays([
                batch[id_column].take(pa.array(each)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * count, fitted.n)),
                pa.array(fitted.deviations(x), pa.int64()).take(pa.array(each)),
                pa.array((fitted.centred(x) @ fitted.weights).ravel()),
                pa.array(np.tile(fitted.explained, rows)),
                pa.array(np.full(rows * count, error)),
            ], [id_column, "component", "n", "deviation", "whitened", "explained",
                "identity_error"])

    return usable.where(F.size("x") == width).select(id_column, "x").mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whitened components of every embedding of a folder."""
    return whiten(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
