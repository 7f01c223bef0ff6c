"""Keyed upsert: matching rows replaced whole, new rows inserted, none deleted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.sources import tables


class InvalidUpsertSource(ValueError):
    """The upsert source has a NULL or repeated key."""


def bad_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values of ``source`` that are NULL in any part or occur more than once."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (source.groupBy(*keys).count()
            .where(any_null | (F.col("count") > 1)))


def validate_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`InvalidUpsertSource` when a key is NULL or repeated."""
    offending = bad_keys(source, keys).limit(5).collect()
    if offending:
        raise InvalidUpsertSource(f"upsert source has NULL or repeated keys, e.g. {offending}")


def merge(target: DataFrame, source: DataFrame, keys: Sequence[str],
          ignore: Sequence[str] = ()) -> DataFrame:
    """Target rows whose key is absent from ``source``, plus ``source``'s rows.

    A source row equal to its target row on every column except ``ignore``
    (such as a build timestamp) keeps the target's version, so applying the
    same source twice changes nothing. One full outer join on the keys;
    both sides are shuffled on the keys once.
    """
    keys = list(keys)
    cols = [c for c in target.columns]
    compared = [c for c in cols if c not in keys and c not in ignore]
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols], F.lit(True).alias("t_present"))
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in cols], F.lit(True).alias("s_present"))
    on = [F.col(f"t_{k}") == F.col(f"s_{k}") for k in keys]
    joined = t.join(s, on, "full_outer")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"t_{c}").eqNullSafe(F.col(f"s_{c}"))
    take_source = F.col("s_present").isNotNull() & (F.col("t_present").isNull() | ~same)
    return joined.select(*[
        F.when(take_source, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in cols
    ])


def check_same_schema(table, source, partition_by: Sequence[str] = ()) -> None:
    """An upsert replaces rows whole, so the source must have the table's columns and types."""
    problems = tables.check_append_schema(table, source)
    missing = {f.name for f in table.fields} - {f.name for f in source.fields}
    problems += [f"missing column {m}" for m in sorted(missing) if m not in partition_by]
    if problems:
        raise tables.SchemaMismatch("; ".join(problems))


def upsert_table(source: DataFrame, path: str, keys: Sequence[str],
                 ignore: Sequence[str] = (), partition_by: Sequence[str] = ()) -> DataFrame:
    """Upsert ``source`` into the Parquet table at ``path`` and return the table.

    The source is computed once and written to a staging folder beside the
    table; its keys are validated there (NULL or repeated keys reject the
    whole upsert, writing nothing to the table). A missing table is created
    by renaming the staged source into place; otherwise the merged version
    is staged and swapped in, so a failed run leaves the previous table
    readable.
    """
    spark = source.sparkSession
    schema = source.schema
    tables.recover(spark, path)
    incoming = tables.stage(source, near=path)
    try:
        staged = spark.read.schema(schema).parquet(incoming)
        validate_keys(staged, keys)
        if tables.exists(spark, path) or partition_by:
            if tables.exists(spark, path):
                target = tables.read(spark, path, None)
                check_same_schema(target.schema, schema, partition_by)
                merged = merge(target.select(*source.columns), staged, keys, ignore)
            else:
                merged = staged
            tables.replace(merged, path, partition_by)
        else:
            tables.promote(spark, incoming, path)
    finally:
        tables.discard(spark, incoming)
    out = tables.read(spark, path, schema if not partition_by else None)
    return out.select(*source.columns)
