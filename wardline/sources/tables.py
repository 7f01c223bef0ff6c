"""Parquet table writes that never leave a table half-replaced.

Spark refuses to overwrite a path it is reading in the same job, and an
overwrite that fails midway leaves the path without its old files. Every
replacing write here therefore writes the complete new version to a
staging folder beside the table and swaps it in with renames. The swap
assumes a single writer per table and is not atomic across the two
renames; :func:`recover` finishes or undoes an interrupted swap.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Staging and moved-aside versions are hidden siblings (leading dot), which
# Spark's file listing skips, so they never show up as data or partitions.
STAGING = ".staging-"
PREVIOUS = ".previous-"
# An append that stopped is no version of the table, so its rows have markers of their own: the
# second once they count, though files may still have to be moved in.
APPENDING, APPENDED = ".appending-", ".appended-"


def _sibling(path: str, marker: str, token: str) -> str:
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/.{name}{marker}{token}"


class SchemaMismatch(ValueError):
    """A batch does not fit the schema of the table it is appended to."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _jpath(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """A Spark-written folder whose job committed (it holds ``_SUCCESS``)."""
    fs, p = _fs(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


def _siblings(spark: SparkSession, path: str, marker: str) -> list[str]:
    fs, p = _fs(spark, path)
    parent = p.getParent()
    if not fs.exists(parent):
        return []
    prefix = "." + p.getName() + marker
    return sorted(s.getPath().toString() for s in fs.listStatus(parent)
                  if s.getPath().getName().startswith(prefix))


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, p = _fs(spark, src)
    if not fs.rename(p, _jpath(spark, dst)):
        raise OSError(f"could not rename {src} to {dst}")


def _delete(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def recover(spark: SparkSession, path: str) -> None:
    """Finish or undo a swap that stopped between its two renames, and finish stopped appends.

    If the table folder is missing, the staging folder of the same swap as
    the version moved aside is renamed in; without one, that version is put
    back. A table that never existed takes its newest committed staging folder.
    """
    for stopped in _siblings(spark, path, APPENDED):
        _move_files_into(spark, stopped, path)
    _recover_swap(spark, path)


def _recover_swap(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        return
    staged = [s for s in _siblings(spark, path, STAGING) if is_complete(spark, s)]
    previous = _siblings(spark, path, PREVIOUS)
    if previous:
        last = _newest(spark, previous)
        token = last.rpartition(PREVIOUS)[2]
        _rename(spark, next((s for s in staged if s.endswith(STAGING + token)), last), path)
    elif staged:
        _rename(spark, _newest(spark, staged), path)


def recover_partitions(spark: SparkSession, path: str) -> None:
    """Do the same for partition folders whose own swap stopped half-way."""
    fs, root = _fs(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    for name in names:
        if name.startswith(".") and PREVIOUS in name:
            recover(spark, f"{path.rstrip('/')}/{name[1:].partition(PREVIOUS)[0]}")


def _newest(spark: SparkSession, paths: list[str]) -> str:
    """The folder that was changed last."""
    def changed(path: str) -> tuple[int, str]:
        fs, p = _fs(spark, path)
        return fs.getFileStatus(p).getModificationTime(), path

    return max(paths, key=changed)


def replace(df: DataFrame, path: str, partition_by: Sequence[str] = (),
            max_records_per_file: int | None = None) -> None:
    """Write ``df`` as the new complete content of the table at ``path``.

    ``df`` may read the table itself: it is fully written to a staging
    folder first, then swapped in. A failure before the swap leaves the
    old version untouched.
    """
    spark = df.sparkSession
    recover(spark, path)
    token = uuid.uuid4().hex[:12]
    staging = _sibling(path, STAGING, token)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(staging)
    if exists(spark, path):
        previous = _sibling(path, PREVIOUS, token)
        _rename(spark, path, previous)
        _rename(spark, staging, path)
        # The version this run moved aside is dropped, as an overwrite would.
        _delete(spark, previous)
    else:
        _rename(spark, staging, path)


def stage(df: DataFrame, near: str | None = None) -> str:
    """Write ``df`` once to a new hidden staging folder and return its path.

    The folder sits beside ``near`` when given, else under the shared
    checkpoint folder. Reading the staged copy instead of ``df`` avoids
    recomputing its lineage for every later use.
    """
    from wardline.session import staged_dir
    token = uuid.uuid4().hex[:12]
    path = _sibling(near, ".incoming-", token) if near else staged_dir(df.sparkSession, "staged")
    df.write.mode("errorifexists").parquet(path)
    return path


def promote(spark: SparkSession, staged: str, path: str) -> None:
    """Make a committed staged folder the table at ``path`` (which must not exist)."""
    if exists(spark, path):
        raise FileExistsError(path)
    _rename(spark, staged, path)


def discard(spark: SparkSession, staged: str) -> None:
    """Remove a staging folder created by :func:`stage` in this run (if still there)."""
    if exists(spark, staged):
        _delete(spark, staged)


def replace_partitions(df: DataFrame, path: str, column: str, values: Sequence) -> None:
    """Replace partitions ``column=value`` of the table at ``path`` with ``df``'s rows.

    ``df`` holds the complete new content of exactly those partitions. It
    is staged once (partitioned by ``column``); then each partition folder
    is swapped in by renames, leaving all other partitions untouched. The
    swaps are not atomic as a group: a job that stops midway has replaced
    some partitions, and re-running it with the same input completes it.
    """
    spark = df.sparkSession
    token = uuid.uuid4().hex[:12]
    staging = _sibling(path, STAGING, token)
    df.write.mode("errorifexists").partitionBy(column).parquet(staging)
    fs, root = _fs(spark, path)
    fs.mkdirs(root)
    for v in values:
        name = f"{column}={v}"
        new = f"{staging}/{name}"
        if not exists(spark, new):
            continue
        replace_folder(spark, new, f"{path.rstrip('/')}/{name}")
    _delete(spark, staging)


def replace_folder(spark: SparkSession, new: str, path: str) -> None:
    """Swap the committed folder ``new`` in as ``path``, dropping the version moved aside."""
    if exists(spark, path):
        previous = _sibling(path, PREVIOUS, uuid.uuid4().hex[:12])
        _rename(spark, path, previous)
        _rename(spark, new, path)
        _delete(spark, previous)
    else:
        _rename(spark, new, path)


def read(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table written by this module, after recovering an interrupted swap."""
    recover(spark, path)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def roundtrip(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the table at ``path`` and return what reads back."""
    replace(df, path, partition_by)
    return read(df.sparkSession, path, df.schema if not partition_by else None)


def check_append_schema(table: T.StructType, batch: T.StructType) -> list[str]:
    """Problems that stop ``batch`` from being appended to ``table``.

    Columns match by name. A batch column absent from the table, or of a
    different type, is a problem; a table column absent from the batch is
    filled with NULL and is not.
    """
    by_name = {f.name: f.dataType for f in table.fields}
    problems = []
    for f in batch.fields:
        if f.name not in by_name:
            problems.append(f"extra column {f.name}")
        elif by_name[f.name] != f.dataType:
            problems.append(f"column {f.name} is {f.dataType.simpleString()}, "
                            f"table has {by_name[f.name].simpleString()}")
    return problems


def align_to_schema(batch: DataFrame, table: T.StructType) -> DataFrame:
    """``batch`` in the table's column order, with absent columns as typed NULLs."""
    from pyspark.sql import functions as F
    present = set(batch.columns)
    return batch.select(*[
        F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
        for f in table.fields
    ])


def _move_files_into(spark: SparkSession, staging: str, path: str) -> None:
    """Move the data files of a committed staging folder into the table folder."""
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, path)
    fs.mkdirs(dst)
    token = uuid.uuid4().hex[:8]
    for status in fs.listStatus(src):
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if not fs.rename(status.getPath(), _jpath(spark, f"{path.rstrip('/')}/{token}-{name}")):
            raise OSError(f"could not move {name} into {path}")
    fs.delete(src, True)


def _has_files(spark: SparkSession, path: str) -> bool:
    fs, folder = _fs(spark, path)
    return bool(fs.exists(folder)) and any(
        not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(folder))


def _fingerprint(rows: DataFrame) -> tuple[int, str]:
    """The number of rows, and a text that equal rows in any order share."""
    from pyspark.sql import functions as F
    mark = F.coalesce(F.sum(F.pmod(F.xxhash64(*rows.columns), F.lit(2**40))), F.lit(0))
    count, total = rows.agg(F.count(F.lit(1)), mark).first()
    return count, f".{count}.{total}"


def append(batch: DataFrame, path: str) -> int:
    """Append ``batch`` to the table at ``path``; return the rows appended.

    The batch is written beside the table and counts once it is renamed there. Its files are then
    moved into the table; if that stops, the next :func:`read` or write moves the rest, so no reader
    sees a part of an append. Repeating an append that stopped so late completes it and adds nothing.
    """
    spark = batch.sparkSession
    stopped = _siblings(spark, path, APPENDED)
    if stopped:
        rows, mark = _fingerprint(batch)
        recover(spark, path)
        if any(s.endswith(mark) for s in stopped):
            return rows
    staging = _sibling(path, APPENDING, uuid.uuid4().hex[:12])
    batch.write.mode("errorifexists").parquet(staging)
    rows, mark = _fingerprint(spark.read.schema(batch.schema).parquet(staging))
    appended = staging.replace(APPENDING, APPENDED) + mark
    _rename(spark, staging, appended)
    _move_files_into(spark, appended, path)
    return rows


def schema_checked_append(batch: DataFrame, path: str, table_schema: T.StructType | None = None
                          ) -> int:
    """Append ``batch`` to the table at ``path`` when its schema fits.

    Returns the number of rows appended. Raises :class:`SchemaMismatch`
    (writing nothing) when a column is extra or retyped. A missing table is
    created with the batch's schema.
    """
    spark = batch.sparkSession
    _recover_swap(spark, path)  # a stopped append is left for `append` to compare with
    if table_schema or _has_files(spark, path):
        schema = table_schema or spark.read.parquet(path).schema
        problems = check_append_schema(schema, batch.schema)
        if problems:
            raise SchemaMismatch("; ".join(problems))
        batch = align_to_schema(batch, schema)
    return append(batch, path)
