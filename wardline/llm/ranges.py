"""Deal documents into blocks that follow the order of their ids."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_order(doc_id: str = "doc_id") -> Column:
    """What documents are ordered by: the id; rows without one come last, as equals."""
    return F.coalesce(F.col(doc_id).cast("bigint"), F.lit(2**63 - 1))


def with_id_block(docs: DataFrame, block_bytes: int, text: str = "text"
                  ) -> tuple[DataFrame, int, int]:
    """`docs` with a column `block` that rises with `doc_id`, the number of blocks, and the size of all texts.

    Equal ids share a block. A block holds about `block_bytes` of text, or less, so that there
    are at least as many blocks as shuffle partitions.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    count = max(math.ceil(size / block_bytes),
                int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    bounds = []
    if count > 1:
        shares = F.array(*[F.lit(i / count) for i in range(1, count)])
        bounds = docs.agg(
            F.percentile_approx(F.col("doc_id").cast("bigint"), shares, 20 * count)
        ).first()[0] or []
    if not bounds:
        return docs.withColumn("block", F.lit(0)), 1, size
    bounds = sorted({*bounds})
    order = id_order()
    block = F.size(F.filter(F.lit(bounds).cast("array<bigint>"), lambda bound: bound < order))
    return docs.withColumn("block", block), len(bounds) + 1, size
