"""Data-quality checks as DataFrame jobs.

A check result is one row: table, check, severity, result, rows_failed,
detail. Checks of one table that only need column statistics are fused
into a single aggregate; its one-row output is turned into one result row
per check, so a suite scans its table once (plus one aggregate for a key
check and one anti-join for a referential check). Results stay lazy
DataFrames; only the gate brings a single number to the driver.

Severities: HARD (blocks downstream builds), SOFT and WARN.
Results: pass, fail, warn.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.functions.columns import percent_text

HARD, SOFT, WARN = "HARD", "SOFT", "WARN"
PASS, FAIL, WARNED = "pass", "fail", "warn"

RESULT_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("check", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("result", T.StringType()),
    T.StructField("rows_failed", T.LongType()),
    T.StructField("detail", T.StringType()),
])
RESULT_COLUMNS = tuple(RESULT_SCHEMA.fieldNames())


class QualityGateBlocked(RuntimeError):
    """A HARD check failed; downstream builds must not run."""

    def __init__(self, hard_failures: int, results: DataFrame | None = None):
        super().__init__(f"{hard_failures} HARD quality check(s) failed")
        self.hard_failures = hard_failures
        self.results = results


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def _result(table: str, check, severity: str, result, rows_failed, detail) -> Column:
    lit = _lit
    return F.struct(F.lit(table).alias("table"), lit(check).alias("check"),
                    F.lit(severity).alias("severity"), lit(result).alias("result"),
                    lit(rows_failed).cast("long").alias("rows_failed"),
                    lit(detail).alias("detail"))


def limit_text(limit: float) -> str:
    """A rate limit as the check details print it: 0.15 -> 15.0%."""
    tenths = (Decimal(str(limit)) * 1000).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    return f"{int(tenths) // 10}.{int(tenths) % 10}%"


# --- column-statistics checks (fused) -----------------------------------------

@dataclass(frozen=True)
class NullRate:
    """SOFT: the share of NULLs in ``column`` is at most ``limit``."""
    column: str
    limit: float
    severity: str = SOFT

    def stats(self, i: int) -> list[Column]:
        return [F.count_if(F.col(self.column).isNull()).alias(f"s{i}_nulls")]

    def result(self, table: str, i: int) -> Column:
        nulls, rows = F.col(f"s{i}_nulls"), F.col("_rows")
        rate = percent_text(nulls, rows)
        bp = int((Decimal(str(self.limit)) * 10_000).quantize(Decimal(1), rounding=ROUND_HALF_UP))
        over = nulls * 10_000 > rows * bp
        outcome = F.when(rows == 0, WARNED).when(over, FAIL).otherwise(PASS)
        detail = (F.when(rows == 0, F.lit("empty table"))
                  .when(over, F.concat(F.lit("null rate "), rate,
                                       F.lit(f" > threshold {limit_text(self.limit)}")))
                  .otherwise(F.concat(F.lit("null rate "), rate)))
        return _result(table, f"null_rate({self.column})", self.severity, outcome, nulls, detail)


def _number_text(v) -> str:
    return str(int(v)) if float(v).is_integer() else str(v)


@dataclass(frozen=True)
class InRange:
    """SOFT: non-NULL values of ``column`` lie within [low, high]; NULLs pass."""
    column: str
    low: float
    high: float
    severity: str = SOFT

    def _bounds(self) -> tuple[str, str]:
        return _number_text(self.low), _number_text(self.high)

    def stats(self, i: int) -> list[Column]:
        c = F.col(self.column)
        return [F.count_if((c < self.low) | (c > self.high)).alias(f"s{i}_out")]

    def result(self, table: str, i: int) -> Column:
        lo, hi = self._bounds()
        bad = F.col(f"s{i}_out")
        return _result(table, f"range({self.column},{lo}..{hi})", self.severity,
                       F.when(bad > 0, FAIL).otherwise(PASS), bad,
                       F.when(bad > 0, F.concat(bad.cast("string"),
                                                F.lit(f" rows outside [{lo},{hi}]")))
                       .otherwise(F.lit("")))


@dataclass(frozen=True)
class Freshness:
    """WARN: the newest ``column`` timestamp is at most ``max_days`` whole days before as_of."""
    column: str
    max_days: int
    as_of: dt.datetime
    severity: str = WARN

    def stats(self, i: int) -> list[Column]:
        return [F.max(F.col(self.column)).alias(f"s{i}_newest")]

    def result(self, table: str, i: int) -> Column:
        newest = F.col(f"s{i}_newest")
        day = 86_400_000_000
        age = F.floor((F.unix_micros(F.lit(self.as_of).cast("timestamp"))
                       - F.unix_micros(newest)) / F.lit(day)).cast("long")
        stale = age > self.max_days
        outcome = F.when(newest.isNull() | stale, WARNED).otherwise(PASS)
        detail = (F.when(newest.isNull(), F.lit("no rows"))
                  .when(stale, F.concat(F.lit("newest row is "), age.cast("string"),
                                        F.lit(f"d old (> {self.max_days}d)")))
                  .otherwise(F.concat(age.cast("string"), F.lit("d old"))))
        return _result(table, f"freshness({self.column})", self.severity, outcome, 0, detail)


def column_checks(df: DataFrame, table: str, checks: Sequence) -> DataFrame:
    """Run statistics checks on ``df`` in one aggregate; one result row per check."""
    stats = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(checks):
        stats.extend(c.stats(i))
    row = df.agg(*stats)
    return row.select(F.inline(F.array(*[c.result(table, i) for i, c in enumerate(checks)])))


# --- key and referential checks -----------------------------------------------

def key_label(keys: Sequence[str]) -> str:
    return ",".join(keys)


def primary_key(df: DataFrame, table: str, keys: Sequence[str], severity: str = HARD
                ) -> DataFrame:
    """HARD: no key part is NULL, and no key value occurs twice.

    NULL keys fail first (counting rows) and skip the uniqueness test;
    otherwise the duplicated key values are counted (not their rows).
    One aggregate on the keys, pre-combined on every partition.
    """
    label = key_label(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    stats = per_key.agg(
        F.coalesce(F.sum(F.when(any_null, F.col("n"))), F.lit(0)).alias("null_rows"),
        F.count_if(~any_null & (F.col("n") > 1)).alias("dup_values"))
    nulls, dups = F.col("null_rows"), F.col("dup_values")
    res = _result(
        table,
        F.when(nulls > 0, F.lit(f"pk_not_null({label})"))
        .when(dups > 0, F.lit(f"pk_unique({label})")).otherwise(F.lit(f"pk({label})")),
        severity,
        F.when((nulls > 0) | (dups > 0), FAIL).otherwise(PASS),
        F.when(nulls > 0, nulls).when(dups > 0, dups).otherwise(0),
        F.when(nulls > 0, F.concat(nulls.cast("string"), F.lit(f" null values in PK {label}")))
        .when(dups > 0, F.concat(dups.cast("string"), F.lit(f" duplicate {label} values")))
        .otherwise(F.lit("")))
    return stats.select(F.inline(F.array(res)))


def referential(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                table: str, severity: str = HARD) -> DataFrame:
    """HARD: every child row's key exists in the parent; NULL child keys are orphans.

    Counts orphan rows (not ids) with a left anti-join against the parent's
    distinct keys; adaptive execution broadcasts the parent keys when small.
    """
    keys = parent.select(F.col(parent_key).alias("_pk")).distinct()
    orphans = child.join(keys, child[child_key] == keys["_pk"], "left_anti")
    stats = orphans.agg(F.count(F.lit(1)).alias("orphans"))
    bad = F.col("orphans")
    res = _result(table, f"fk({child_key})", severity,
                  F.when(bad > 0, FAIL).otherwise(PASS), bad,
                  F.when(bad > 0, F.concat(bad.cast("string"),
                                           F.lit(" rows reference missing parent")))
                  .otherwise(F.lit("")))
    return stats.select(F.inline(F.array(res)))


# --- volume ------------------------------------------------------------------------

def batch_volumes(raw: DataFrame, table: str) -> DataFrame:
    """Rows and first landing time per batch of one raw table."""
    return raw.groupBy("_batch_id").agg(F.count(F.lit(1)).alias("rows"),
                                        F.min("_ingest_ts").alias("first_ts")) \
        .select(F.lit(table).alias("table"), "_batch_id", "rows", "first_ts")


def within_tolerance(rows: Column, previous: Column, tolerance: float) -> Column:
    """|rows - previous| <= tolerance x previous, exactly, in whole basis points."""
    bp = int((Decimal(str(tolerance)) * 10_000).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return F.abs(rows - previous) * 10_000 <= previous * bp


def volume_changes(volumes: DataFrame, tolerance: float = 0.10) -> DataFrame:
    """Per table and batch: the previous batch's rows and pass/warn on the change.

    The window runs over per-batch counts (one row per batch), never over rows.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("table").orderBy("first_ts", "_batch_id")
    prev = F.lag("rows").over(w)
    within = within_tolerance(F.col("rows"), prev, tolerance)
    return volumes.select("table", "_batch_id", "rows", prev.alias("previous_rows"),
                          F.when(prev.isNull() | within, PASS).otherwise(WARNED).alias("result"))


def volume_check(raws: dict[str, DataFrame], tolerance: float = 0.10) -> DataFrame:
    """WARN per table and batch whose row count moves more than ``tolerance``."""
    vols = None
    for name, df in raws.items():
        v = batch_volumes(df, name)
        vols = v if vols is None else vols.unionByName(v)
    ch = volume_changes(vols, tolerance)
    return ch.select(
        "table", F.lit("volume(_batch_id)").alias("check"), F.lit(WARN).alias("severity"),
        F.col("_batch_id").alias("batch_id"), "result", F.lit(0).cast("long").alias("rows_failed"),
        F.when(F.col("result") == WARNED,
               F.format_string("%d rows vs %d in previous batch", "rows", "previous_rows"))
        .otherwise(F.lit("")).alias("detail"))


# --- gate ---------------------------------------------------------------------------

def gate(results: DataFrame) -> DataFrame:
    """One row: HARD failures and whether downstream builds may proceed."""
    hard = F.count_if((F.col("severity") == HARD) & (F.col("result") == FAIL))
    return results.agg(hard.alias("hard_failures")).select(
        "hard_failures", (F.col("hard_failures") == 0).alias("proceed"))


def enforce_gate(results: DataFrame) -> int:
    """Raise :class:`QualityGateBlocked` when a HARD check failed; else return 0."""
    hard = gate(results).first()["hard_failures"]
    if hard:
        raise QualityGateBlocked(hard, results)
    return 0
