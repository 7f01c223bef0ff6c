"""Percentiles within peer groups.

``100 x (r - 1) / (n - 1)`` where ``r`` is 1 plus the number of group rows
strictly ahead in the metric's order (ties share the lowest rank) and ``n``
the group size; 0 for a group of one. This is Spark's ``percent_rank``,
computed without sorting whole groups: rows are first counted per
(group, value) -- an aggregate that is combined on every partition before
the shuffle -- and only the distinct values of each group are ranked.
The number of distinct values of a metric is bounded by its domain (at
most six ratings, 10^5 values of a DECIMAL(5,2)), so even a group that
holds a third of all rows ranks in a small window. The ranks are joined
back on (group, value).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_ranks(df: DataFrame, group: Sequence[str], value: Column, ascending: bool = True,
                nulls: str = "last") -> DataFrame:
    """Per (group, value): the percentile, the group size and the rows ahead.

    ``nulls='last'`` ranks NULL after every value (so NULL rows share the
    highest rank); ``nulls='exclude'`` gives NULL rows a NULL percentile and
    ranks values among the non-NULL rows only.
    """
    counts = df.groupBy(*group, value.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    v = F.col("_v")
    order = v.asc_nulls_last() if ascending else v.desc_nulls_last()
    whole = Window.partitionBy(*group)
    ahead_w = whole.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ahead_rows = F.coalesce(F.sum("_c").over(ahead_w), F.lit(0))
    ahead = ahead_rows.cast("double")
    n = F.sum("_c").over(whole)
    if nulls == "last":
        denom = n
        pct = F.when(denom == 1, F.lit(0.0)).otherwise(100.0 * ahead / (denom - 1))
    elif nulls == "exclude":
        denom = F.sum(F.when(v.isNotNull(), F.col("_c"))).over(whole)
        pct = (F.when(v.isNull(), F.lit(None).cast("double"))
               .when(denom == 1, F.lit(0.0))
               .otherwise(100.0 * ahead / (denom - 1)))
    else:
        raise ValueError("nulls must be 'last' or 'exclude'")
    return counts.select(*group, "_v", pct.alias("_pct"), n.alias("_n"),
                         ahead_rows.alias("_ahead"))


def with_peer_percentile(df: DataFrame, group: Sequence[str], metric: str, out: str,
                         ascending: bool = True, nulls: str = "last",
                         size_col: str | None = None) -> DataFrame:
    """Add percentile column ``out`` of ``metric`` within ``group`` (and the group size)."""
    group = list(group)
    ranks = _renamed(value_ranks(df, group, F.col(metric), ascending, nulls), group)
    joined = df.join(ranks, _on_renamed(group, F.col(metric)), "left")
    cols = [*df.columns, F.col("_pct").alias(out)]
    if size_col:
        cols.append(F.col("_n").alias(size_col))
    return joined.select(*cols)


def with_peer_percentiles(df: DataFrame, group: Sequence[str],
                          metrics: Sequence[tuple[str, str, bool]], size_col: str | None = None
                          ) -> DataFrame:
    """Add several percentile columns, each ``(metric, out, ascending)``, and the group size.

    Each metric has a small table of ranks, with a row per group and distinct value, which is joined
    to the rows directly. ``df`` is read once more per metric, so it should be a materialised table
    rather than a long lineage.
    """
    group, columns, out = list(group), list(df.columns), df
    for metric, name, ascending in metrics:
        ranks = _renamed(value_ranks(df, group, F.col(metric), ascending), group)
        columns = [c for c in columns if c != size_col] + [F.col("_pct").alias(name)]
        columns += [F.col("_n").alias(size_col)] if size_col else []
        out = out.join(ranks, _on_renamed(group, F.col(metric)), "left").select(*columns)
        columns = out.columns
    return out


def _renamed(ranks: DataFrame, group: Sequence[str]) -> DataFrame:
    """The rank table with its group columns renamed, so joins back never self-join."""
    return ranks.select(*[F.col(g).alias(f"_g_{g}") for g in group],
                        *[c for c in ranks.columns if c not in group])


def _on_renamed(group: Sequence[str], value: Column) -> Column:
    cond = value.eqNullSafe(F.col("_v"))
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    return cond


def with_group_size(df: DataFrame, group: Sequence[str], size_col: str) -> DataFrame:
    """Add the number of rows of each row's group (NULL keys form groups)."""
    sizes = df.groupBy(*[F.col(g).alias(f"_g_{g}") for g in group]) \
        .agg(F.count(F.lit(1)).alias(size_col))
    cond = F.lit(True)
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    return df.join(sizes, cond, "left").select(*df.columns, size_col)


def approx_value_ranks(df: DataFrame, group: Sequence[str], metric: str, out: str,
                       bucket_width: float | None = None) -> DataFrame:
    """Percentile by a per-group histogram of the metric, without sorting rows.

    With ``bucket_width`` values are first snapped to buckets of that width,
    so a continuous metric ranks against a histogram whose size is bounded
    by its range over the width; rows in one bucket share a value. Without
    it the histogram is exact (suited to discrete metrics such as ratings).
    """
    value = F.col(metric)
    if bucket_width:
        value = F.floor(value / F.lit(bucket_width)) * F.lit(bucket_width)
    keyed = df.withColumn("_bucket", value)
    ranks = _renamed(value_ranks(keyed, list(group), F.col("_bucket"), True, "last"), group)
    joined = keyed.join(ranks, _on_renamed(group, F.col("_bucket")), "left")
    return joined.select(*df.columns, F.col("_pct").alias(out), F.col("_n").alias("_group_rows"))
