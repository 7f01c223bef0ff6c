"""Layout jobs on curated and gold tables: clustering, Z-order, file detail, compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import layout
from wardline.plans import gold as G
from wardline.plans import silver as S
from wardline.session import fresh_dir


def silver_clustered_layout(spark: SparkSession, source_dir: str, warehouse: str | None = None
                            ) -> DataFrame:
    """Write the curated hospital table clustered on (state, hospital_id); read it back."""
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    return layout.clustered_write(S.Curated(spark, source_dir).hospitals,
                                  f"{warehouse}/{S.SILVER_HOSPITAL}")


def gold_zorder_layout(spark: SparkSession, source_dir: str, warehouse: str | None = None
                       ) -> DataFrame:
    """Build the scorecard, then rewrite each state partition Z-ordered on (year, hospital_id)."""
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    path = f"{warehouse}/{G.GOLD_SCORECARD}"
    G.gold_scorecard_build(spark, source_dir, warehouse)
    return layout.zorder_rewrite(spark, path, "state", ["year", "hospital_id"], G.SCORECARD_SCHEMA)


def table_file_detail(spark: SparkSession, source_dir: str, warehouse: str | None = None
                      ) -> DataFrame:
    """Build the scorecard, then report files, bytes and rows per state partition."""
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    path = f"{warehouse}/{G.GOLD_SCORECARD}"
    G.gold_scorecard_build(spark, source_dir, warehouse)
    return layout.file_detail(spark, path, "state", G.SCORECARD_SCHEMA)


def compact_curated(spark: SparkSession, path: str, max_rows_per_file: int = 1_000_000
                    ) -> DataFrame | None:
    """Compact a curated table ordered by curation time (skips a missing table)."""
    return layout.compact(spark, path, "_silver_ts", max_rows_per_file,
                          tie_breakers=("hospital_id",))
