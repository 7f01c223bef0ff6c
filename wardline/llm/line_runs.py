"""Line deduplication with levelled sorted runs of line hashes.

Documents arrive in batches. The lines seen so far are kept as runs: tables of line hashes, each
sorted by hash. A new batch is merge-anti-joined with all runs, and the lines that are new become
a run of their own. When a level holds several runs, they are merged into one run of the next
level, so a batch never meets more than a few runs per level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.ranges import id_order
from wardline.session import staged_dir

#: Shorter lines stay wherever they stand; counted in code points, without outer white space.
SHORTEST_LINE = 10
#: Runs of one level that are merged into a run of the next.
RUNS_PER_LEVEL = 3
#: Batches that a whole corpus is processed in.
BATCHES = 4

_SPACE = b" \t\n\x0b\x0c\r"


class LineRuns:
    """The lines of all batches so far: for each line hash, the first document that holds it."""

    def __init__(self, spark: SparkSession, runs_per_level: int = RUNS_PER_LEVEL):
        self.spark, self.runs_per_level = spark, runs_per_level
        self.levels: list[list[str]] = []

    def all(self) -> DataFrame | None:
        """Rows (line, owner), one for each line hash."""
        paths = [path for level in self.levels for path in level]
        return self.spark.read.parquet(*paths) if paths else None

    def add(self, lines: DataFrame) -> None:
        """Add a batch of rows (line, owner); its owners are greater than all before it."""
        new = lines.groupBy("line").agg(F.min("owner").alias("owner"))
        known = self.all()
        if known is not None:
            new = new.join(known.select("line").hint("merge"), "line", "left_anti")
        self._put(new, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        path = staged_dir(self.spark, f"line-run-{level}")
        run.sortWithinPartitions("line").write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) >= self.runs_per_level:
            merged = self.spark.read.parquet(*self.levels[level])
            self.levels[level] = []
            self._put(merged.repartitionByRange("line"), level + 1)


def line_hash(line: bytes) -> bytes | None:
    """Hash of a line without outer white space and ASCII case; None for a short line."""
    key = line.strip(_SPACE).lower()
    if len(key) < SHORTEST_LINE or len(key.decode()) < SHORTEST_LINE:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def hashed_lines(docs: DataFrame) -> DataFrame:
    """Rows (line, owner): each line hash of each document, once."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, lines = [], []
            for owner, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = {line_hash(x) for x in (text or "").encode().split(b"\n")} - {None}
                owners += [owner] * len(found)
                lines += found
            yield pa.record_batch([pa.array(lines, pa.binary()), pa.array(owners, pa.int64())],
                                  names=["line", "owner"])

    return docs.select(id_order().alias("owner"), "text").mapInArrow(
        hashed, "line binary, owner bigint")


def remove_repeated_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """`docs` with each longer line kept in the first document that holds it, and there alone.

    The first is the one with the smallest `doc_id`; it keeps all its lines, and so do others of
    equal id. Rows without an id come after all others. Lines are compared without outer white
    space and ASCII case. A NULL text becomes one empty line. Adds `n_lines` and `n_dropped` and
    replaces `text`; columns of these names are replaced, all others stay.
    """
    spark = docs.sparkSession
    shares = F.array(*[F.lit(i / batches) for i in range(1, batches)])
    bounds = docs.agg(F.percentile_approx(F.col("doc_id").cast("bigint"), shares)).first()[0] \
        if batches > 1 else []
    bounds = sorted({*(bounds or [])})
    batch = sum((F.col("owner") > b).cast("int") for b in bounds) if bounds else F.lit(0)
    path = staged_dir(spark, "hashed-lines")
    hashed_lines(docs).withColumn("batch", batch).write.partitionBy("batch").parquet(path)
    lines = spark.read.schema("line binary, owner bigint, batch int").parquet(path)
    runs = LineRuns(spark)
    for number in range(len(bounds) + 1):
        runs.add(lines.where(F.col("batch") == number).drop("batch"))
    first = runs.all().withColumnRenamed("owner", "first")
    repeated = lines.join(first, "line").where(F.col("first") < F.col("owner")).groupBy(
        F.col("owner").alias("__owner")).agg(F.collect_set("line").alias("__dropped"))
    kept = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    joined = docs.withColumn("__owner", id_order()).join(repeated, "__owner", "left").select(
        "text", "__dropped", *kept)
    schema = docs.select(
        *kept, "text", F.lit(0).cast("bigint").alias("n_lines"),
        F.lit(0).cast("bigint").alias("n_dropped")).schema
    return joined.mapInArrow(_without_lines, schema).select(
        *[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the longer lines that an earlier document holds."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "n_lines", "n_dropped",
        F.sha2("text", 256).alias("kept_sha256"))


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, totals, drops = [], [], []
        for text, dropped in zip(
            batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True
        ):
            lines = (text or "").encode().split(b"\n")
            gone = {*(dropped or ())}
            kept = [x for x in lines if line_hash(x) not in gone] if gone else lines
            texts.append(b"\n".join(kept).decode())
            totals.append(len(lines))
            drops.append(len(lines) - len(kept))
        yield pa.record_batch(
            [*batch.columns[2:], pa.array(texts, pa.string()), pa.array(totals, pa.int64()),
             pa.array(drops, pa.int64())],
            names=[*batch.schema.names[2:], "text", "n_lines", "n_dropped"])
