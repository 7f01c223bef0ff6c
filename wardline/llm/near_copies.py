"""Near-duplicate documents with a MinHash LSH forest.

A document is the set of its word shingles. Several sorted orders (trees) arrange the documents
by different MinHash values; documents with a long common prefix in one of them are likely near
copies. How long the prefix must be adapts to each region: where many documents share one, it
grows. Within a region, signatures tell who may belong together; the groups that this gives are
then compared on their full sets. Regions and groups that outgrow a task are cut into cells that
still bring every two members together. Only links that join groups leave a task, never all pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.components import connected_components
from wardline.llm.repeats import mixed, window_keys
from wardline.llm.word_repeats import BlockWords
from wardline.session import staged_dir

SHINGLE_WORDS = 5
#: Documents are linked when the intersection of their sets is this percentage of the union.
LINK_PERCENT = 85
#: The least and greatest common prefix that makes a region.
LEAST_DEPTH, MOST_DEPTH = 3, 5
#: Two documents at the threshold share a prefix in one tree at least with this chance, and in a
#: single tree with this one.
FOUND, FOUND_IN_TREE = 0.9999, 0.4
#: Documents of a region above which its prefix grows.
REGION_DOCUMENTS = 500
#: Documents of a cell's half.
CELL_DOCUMENTS = 500
#: Rows of cells that are compared together, on average; this bounds the memory of a task.
TASK_ROWS = 10_000
#: Standard deviations under the threshold down to which a signature share makes a candidate.
CANDIDATE_DEVIATIONS = 4.25


class Forest:
    """Number and depth of the trees that find links of at least `percent`."""

    def __init__(self, percent: int):
        if not 0 < percent < 100:
            raise ValueError(f"a threshold lies between 0 and 100 percent, not at {percent}")
        self.percent, share = percent, percent / 100
        self.depth = max([1, *(d for d in range(1, MOST_DEPTH + 1) if share**d >= FOUND_IN_TREE)])
        self.trees = math.ceil(math.log(1 - FOUND) / math.log(1 - share**self.depth))
        self.values = self.trees * self.depth
        self.candidate_share = share - CANDIDATE_DEVIATIONS * math.sqrt(
            share * (1 - share) / self.values)


def shingle_sets(table: pa.Table) -> tuple[pa.Table, list[np.ndarray]]:
    """The rows in a fixed order, and the sorted distinct shingle keys of each text."""
    lowered = pa.array([None if t is None else t.encode().lower().decode()
                        for t in table["text"].to_pylist()], pa.string())
    words = BlockWords(table.set_column(table.schema.get_field_index("text"), "text", lowered))
    keys = {n: window_keys(words.keys, n) for n in range(1, SHINGLE_WORDS + 1)}
    sets = []
    for start, end in zip(words.first[:-1], words.first[1:], strict=True):
        size = min(SHINGLE_WORDS, end - start)
        sets.append(np.unique(keys[size][start:end - size + 1]) if size
                    else np.empty(0, np.uint64))
    return words.table, sets


def signature(keys: np.ndarray, values: int) -> np.ndarray:
    """The least hash of the set under each of `values` hash functions, as 32-bit numbers."""
    factors = mixed(np.arange(1, values + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(values, 2**32 - 1, np.uint32)
    for start in range(0, len(keys), 4096):
        part = keys[start:start + 4096, None] * factors
        least = np.minimum(least, (part >> np.uint64(32)).astype(np.uint32).min(axis=0))
    return least


def near_copies(docs: DataFrame, percent: int = LINK_PERCENT) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id, kept), one for each row of `docs`.

    Documents are linked when their sets have at least `percent` of their union in common.
    `component_id` is the smallest id that links lead to; `kept` marks the document that has it.
    Texts without words are linked with nothing, and so are rows without an id, whose
    component is NULL and which are kept. Rows of equal id count as one document.
    """
    spark, forest = docs.sparkSession, Forest(percent)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    path = staged_dir(spark, "signatures")
    docs.mapInArrow(lambda batches: _signed(batches, forest),
                    "doc_id bigint, n_shingles bigint, digest binary, signature binary").write.parquet(path)
    signed = spark.read.parquet(path)
    usable = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = usable.groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("signature").alias("signature"))
    path = staged_dir(spark, "shingle-sets")
    classes.write.parquet(path)
    classes = spark.read.parquet(path)
    # one id may stand for several texts, and one text for several ids
    named = usable.select("doc_id", "digest").distinct().join(
        classes.select("digest", "node"), "digest")
    links = named.select(F.col("doc_id").alias("a"), F.col("node").alias("b")).where("a != b")
    groups = connected_components(_linked(
        _regions(classes, forest), forest, "digest", "signature"))
    sets = docs.join(classes.select(F.col("node").alias("doc_id"), "digest").join(
        groups, F.col("digest") == F.col("node")).select("doc_id", "digest", "component"), "doc_id")
    sets = sets.mapInArrow(lambda batches: _with_sets(batches, forest),
                           "region binary, digest binary, signature binary, keys binary")
    close = _linked(sets, forest, "digest", "signature", "keys")
    nodes = classes.select("digest", "node")
    close = close.join(nodes.toDF("a", "x"), "a").join(nodes.toDF("b", "y"), "b").select(
        F.col("x").alias("a"), F.col("y").alias("b"))
    found = connected_components(close.unionByName(links)).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return signed.join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_copy_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def without_near_copies(docs: DataFrame, percent: int = LINK_PERCENT) -> DataFrame:
    """The documents that `near_copies` keeps: one of each group, and all without an id."""
    gone = near_copies(docs, percent).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def _signed(batches: Iterator[pa.RecordBatch], forest: Forest) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table, sets = shingle_sets(pa.Table.from_batches([batch]))
        yield pa.record_batch([
            table["doc_id"].combine_chunks(),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                     pa.binary()),
            pa.array([signature(s, forest.values).tobytes() for s in sets], pa.binary()),
        ], names=["doc_id", "n_shingles", "digest", "signature"])


def _with_sets(batches: Iterator[pa.RecordBatch], forest: Forest
               ) -> Iterator[pa.RecordBatch]:
    """Sets of the documents whose text still has the digest; ids may repeat with other texts."""
    for batch in batches:
        table, sets = shingle_sets(pa.Table.from_batches([batch]))
        rows = [(group, digest, signature(s, forest.values).tobytes(), s.tobytes())
                for group, digest, s in zip(table["component"].to_pylist(),
                                            table["digest"].to_pylist(), sets, strict=True)
                if hashlib.blake2b(s.tobytes(), digest_size=16).digest() == digest]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        yield pa.record_batch([pa.array(c, pa.binary()) for c in columns],
                              names=["region", "digest", "signature", "keys"])


def _regions(classes: DataFrame, forest: Forest) -> DataFrame:
    """Rows (region, digest, signature) for each region of each tree that has several members.

    A region is a prefix of MinHash values. It starts at LEAST_DEPTH and takes another value
    while it has too many members, up to the depth of the forest.
    """
    width, least_depth = 4 * forest.depth, min(LEAST_DEPTH, forest.depth)
    rows = classes.select("digest", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(forest.trees - 1)), lambda tree: F.struct(
            tree.alias("tree"),
            F.substr("signature", tree * width + 1, F.lit(width)).alias("order")))).alias("at"))
    rows, found = rows.select("digest", "at.tree", "at.order"), None
    for depth in range(least_depth, forest.depth + 1):
        region = F.concat(F.format_string("%04d", "tree").cast("binary"),
                          F.substring("order", 1, 4 * depth))
        rows = rows.withColumn("region", region)
        sizes = rows.groupBy("region").agg(F.count("*").alias("size")).where("size > 1")
        rows = rows.join(sizes, "region")
        if depth == least_depth:
            path = staged_dir(classes.sparkSession, "regions")
            rows.write.parquet(path)
            rows = classes.sparkSession.read.parquet(path)
        done = rows if depth == forest.depth else rows.where(F.col("size") <= REGION_DOCUMENTS)
        done = done.select("region", "digest")
        found = done if found is None else found.unionByName(done)
        rows = rows.where(F.col("size") > REGION_DOCUMENTS).drop("region", "size")
    return found.join(classes.select("digest", "signature"), "digest")


def _linked(members: DataFrame, forest: Forest, *columns: str) -> DataFrame:
    """Edges (a, b) between digests that connect all similar members of a region.

    With the column `keys`, similar means linked by the full sets; without, by signatures. A
    region of more than CELL_DOCUMENTS is cut into parts, and each two parts meet in a cell.
    """
    return _dealt(members, *columns).groupBy("task").applyInArrow(
        lambda table: _links_of_cells(table, forest), "a binary, b binary").distinct()


def _dealt(members: DataFrame, *columns: str) -> DataFrame:
    """The rows of all cells with the number of their task.

    Cells are dealt to tasks by their hash, many small ones together. There are as many tasks as
    the rows of the cells need, which grow with the square of a region's size.
    """
    spark = members.sparkSession
    path = staged_dir(spark, "region-sizes")
    members.groupBy("region").agg(F.count("*").alias("size")).withColumn(
        "parts", F.ceil(F.col("size") / CELL_DOCUMENTS).cast("int")).write.parquet(path)
    sizes = spark.read.parquet(path)
    total = sizes.agg(F.sum(F.col("size") * F.col("parts"))).first()[0] or 0
    count = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
                math.ceil(total / TASK_ROWS))
    rows = members.join(sizes, "region").withColumn(
        "part", F.pmod(F.xxhash64("digest"), F.col("parts")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cell = F.xxhash64("region", F.least("part", "other"), F.greatest("part", "other"))
    return rows.select(cell.alias("cell"), *columns).withColumn(
        "task", F.pmod("cell", F.lit(count)).cast("int"))


def _links_of_cells(table: pa.Table, forest: Forest) -> pa.Table:
    table = table.sort_by("cell")
    cells = table["cell"].to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(cells)) + 1), len(cells)]
    digests = table["digest"].to_pylist()
    signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(
        -1, forest.values).astype(np.uint8)
    sets = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()] \
        if "keys" in table.column_names else None
    edges = []
    for start, end in zip(cuts, cuts[1:], strict=False):
        edges += [(digests[start + i], digests[start + j]) for i, j in _spanning(
            signatures[start:end], sets and sets[start:end], forest)]
    a, b = zip(*edges, strict=True) if edges else ((), ())
    return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})


def _spanning(signatures: np.ndarray, sets: list[np.ndarray] | None, forest: Forest
              ) -> list[tuple[int, int]]:
    """Links that connect what all links among the rows connect; the others are redundant."""
    group = np.arange(len(signatures))
    links = []
    for i in range(len(signatures) - 1):
        share = (signatures[i + 1:] == signatures[i]).mean(axis=1)
        maybe = i + 1 + np.flatnonzero(share >= forest.candidate_share)
        for j in maybe[np.argsort(-share[maybe - i - 1], kind="stable")]:
            if group[i] != group[j] and (
                    sets is None or are_linked(sets[i], sets[j], forest.percent)):
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def are_linked(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have at least `percent` of their union in common."""
    small, large = sorted((len(one), len(other)))
    if 100 * small < percent * large:
        return False
    both = np.sort(np.concatenate([one, other]))
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (small + large - shared)
