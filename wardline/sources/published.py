"""Land CSV files under the headings that their publisher uses.

Headings become column names by one rule, so that letter case, punctuation and order do not matter. A
file whose headings cannot be told apart, or do not fit the table, is set aside whole with the reason,
and the others land.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardline.functions.naming import snake_case
from wardline.sources import landing

REPORT = "file string, status string, rows bigint, reason string"


def heading_fault(headings: Sequence[str], columns: Sequence[str]) -> str | None:
    """Why a file with these headings cannot land, or None if it can."""
    if not headings:
        return "no headings"
    names = [snake_case(h) for h in headings]
    repeated = [n for n, count in Counter(names).items() if count > 1]
    if repeated:
        clash = [h for h in headings if snake_case(h) == repeated[0]]
        return f"headings {' and '.join(map(repr, clash))} both become {repeated[0]}"
    unknown = sorted(set(names) - set(columns))
    return f"no column for {', '.join(unknown)}" if unknown else None


def land_published(spark: SparkSession, paths: Sequence[str], columns: Sequence[str],
                   table_root: str, batch_id: str, landed_at: dt.datetime) -> DataFrame:
    """Append files to a raw table as one batch; report each file as landed or set aside.

    Columns that a file lacks are NULL. Values are kept as written. A batch that the table already
    holds is skipped.
    """
    headings = landing.read_headers(spark, paths)
    faults = {path: heading_fault(headings[path], columns) for path in paths}
    good = [path for path in paths if faults[path] is None]
    landed = landing.has_batch(spark, table_root, batch_id)
    if good and not landed:
        landing.land_files(spark, good, columns, table_root, batch_id, landed_at, snake_case)
    counts = {}
    if good:
        rows = landing.read_landed(spark, table_root, columns)
        rows = rows.where(rows["_batch_id"] == batch_id).groupBy("_source_file").count()
        counts = {landing.plain_path(r[0]): r[1] for r in rows.collect()}
    status = "skipped" if landed else "landed"
    return spark.createDataFrame(
        [(path, "set aside", 0, fault) if fault else
         (path, status, 0 if landed else counts.get(landing.plain_path(path), 0), None)
         for path, fault in faults.items()], REPORT)
