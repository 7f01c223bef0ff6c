"""The figures behind the dashboard, published as one table.

Viewers read this extract; only the job that writes it reads the stored gold tables, and neither
rebuilds them. New landings show up after the next gold build.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.operators.layout import with_positions
from wardline.plans import gold as G
from wardline.plans import reports
from wardline.session import fresh_dir, staged_dir
from wardline.sources import tables

DASHBOARD_EXTRACT = "dashboard_extract"


def ensure_gold(spark: SparkSession, source_dir: str, warehouse: str) -> None:
    """Build and store the gold tables that a warehouse lacks; stored ones stay as they are."""
    card_path, bench_path = f"{warehouse}/{G.GOLD_SCORECARD}", f"{warehouse}/{G.GOLD_BENCHMARKS}"
    for path in (card_path, bench_path):
        tables.recover(spark, path)
    if not tables.exists(spark, card_path):
        G.gold_scorecard_build(spark, source_dir, warehouse)
    if not tables.exists(spark, bench_path):
        card = tables.read(spark, card_path, G.SCORECARD_SCHEMA)
        G.write_by_state(G.build_benchmarks(card), bench_path, G.BENCHMARKS_SCHEMA)


def numbered(tile: DataFrame) -> DataFrame:
    """The rows of a summary tile with their places, from 1.

    For tiles of a few rows only, such as one per state: they are numbered in a single task.
    """
    placed = tile.withColumn("_at", F.monotonically_increasing_id())
    return placed.select("*", F.row_number().over(Window.orderBy("_at")).alias("position")).drop("_at")


def long_form(tile: str, rows: DataFrame) -> DataFrame:
    """One row per column of a tile's rows, text and numbers apart; NULL figures keep their row."""
    def entry(field: T.StructField) -> Column:
        is_text = isinstance(field.dataType, T.StringType)
        value = F.col(field.name)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            (value if is_text else F.lit(None)).cast("string").alias("text_value"),
            (F.lit(None) if is_text else value).cast("double").alias("number_value"))

    entries = F.array(*[entry(f) for f in rows.schema if f.name != "position"])
    return rows.select(F.lit(tile).alias("tile"), F.col("position").cast("int").alias("position"),
                       F.explode(entries).alias("entry")).select("tile", "position", "entry.*")


def tiles(card: DataFrame, bench: DataFrame) -> DataFrame:
    """All tiles in long form. The lookup lists every hospital, so it is numbered by range."""
    summaries = {
        "dash_hospital_count": reports.hospital_count(card),
        "dash_average_rating": reports.average_rating(card),
        "dash_state_ratings": reports.state_ratings(card),
        "dash_top_peers": reports.top_peers(bench),
        "dash_bottom_peers": reports.bottom_peers(bench),
        "dash_percentile_histogram": reports.percentile_histogram(bench),
        "dash_readmission_by_type": reports.readmission_by_type(card),
    }
    lookup = with_positions(reports.hospital_lookup(card, bench),
                            [F.asc("state"), *reports.lookup_order()],
                            staged_dir(card.sparkSession, "lookup"))
    lookup = lookup.withColumn("position", F.col("_position") + 1).drop("_position", "hospital_id")
    return reduce(DataFrame.unionByName, [long_form(name, numbered(tile))
                                          for name, tile in summaries.items()],
                  long_form("dash_state_lookup", lookup))


def dashboard_extract(spark: SparkSession, source_dir: str, warehouse: str | None = None
                      ) -> DataFrame:
    """Write the dashboard's figures from the stored gold tables, which are built if there are none."""
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    ensure_gold(spark, source_dir, warehouse)
    return tables.roundtrip(tiles(*reports.read_gold(spark, warehouse)),
                            f"{warehouse}/{DASHBOARD_EXTRACT}")
