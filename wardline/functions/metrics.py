"""Evaluation metrics computed as Spark aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def roc_auc(df: DataFrame, score: str, label: str) -> float:
    """Area under the ROC curve of ``score`` for boolean ``label`` (ties count half).

    Mann-Whitney form: scores are counted per (score, label) first, so the
    ranking window runs over distinct scores only.
    """
    counts = (df.where(F.col(label).isNotNull())
              .groupBy(score).agg(F.count_if(F.col(label)).alias("pos"),
                                  F.count_if(~F.col(label)).alias("neg")))
    w = Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("neg").over(w), F.lit(0))
    pairs = counts.select((F.col("pos") * (below + F.col("neg") / 2.0)).alias("wins"),
                          "pos", "neg")
    total = pairs.agg(F.sum("wins").alias("w"), F.sum("pos").alias("p"), F.sum("neg").alias("n")) \
        .first()
    if not total["p"] or not total["n"]:
        return float("nan")
    return float(total["w"]) / (total["p"] * total["n"])
