"""Keep the newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ends a packed text. Texts that hold it, or its escape, are escaped in a way that keeps their order.
END, ESCAPE = "\x00", "\x01"
PRESENT = "\x02"


def pack(names: Sequence[str]) -> Column:
    """Text columns as one text, which sorts as they do column by column with NULL lowest."""
    def packed(name: str) -> Column:
        escaped = F.replace(F.replace(F.col(name), F.lit(ESCAPE), F.lit(ESCAPE + "\x02")),
                            F.lit(END), F.lit(ESCAPE + "\x01"))
        return F.coalesce(F.concat(F.lit(PRESENT), escaped, F.lit(END)), F.lit(END))

    return F.concat(*[packed(n) for n in names])


def unpack(texts: Column, names: Sequence[str]) -> dict[str, Column]:
    """The columns of :func:`pack`, from its text split at every ``END``."""
    def unpacked(text: Column) -> Column:
        raw = F.replace(F.replace(F.substring(text, 2, 2**31 - 1), F.lit(ESCAPE + "\x01"), F.lit(END)),
                        F.lit(ESCAPE + "\x02"), F.lit(ESCAPE))
        return F.when(text != "", raw)

    return {n: unpacked(texts[i]) for i, n in enumerate(names)}


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that is greatest on ``order``, compared
    column by column with NULL lowest; all remaining columns break the
    remaining ties in their current order, so the choice never depends on
    input order (fully tied rows are identical).

    Expressed as ``row_number() == 1`` over a descending sort. Spark plans
    this as a per-partition group limit before the shuffle and a final one
    after it, so a key that holds a large share of all rows is cut to one
    row per input partition before it moves.

    The text columns that end the order are sorted and moved as one text:
    a row of many short texts takes more room for their places than for them.
    """
    keys, order = list(keys), list(order)
    order += [c for c in df.columns if c not in keys and c not in order]
    first = len(order)
    while first and df.schema[order[first - 1]].dataType == T.StringType():
        first -= 1
    head, texts = order[:first], order[first:]
    rows = df.select(*keys, *head, pack(texts).alias("_texts")) if texts else df
    w = Window.partitionBy(*keys).orderBy(
        *[F.col(c).desc_nulls_last() for c in head + ["_texts"] * bool(texts)])
    newest = rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
    if not texts:
        return newest
    columns = unpack(F.col("_texts"), texts)
    return newest.withColumn("_texts", F.split("_texts", END, -1)).select(
        *[columns[c].alias(c) if c in columns else F.col(c) for c in df.columns])
