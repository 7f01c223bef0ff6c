"""Writes that stop half-way and are repeated leave exactly the right rows."""

from __future__ import annotations

import json
import os

import pytest

from wardline.functions.columns import facility_key
from wardline.operators.percentile import with_peer_percentile
from wardline.plans import raw_reports
from wardline.sources import tables
from wardline.streaming import landing


def values(spark, path):
    return sorted(r[0] for r in tables.read(spark, path).collect())


def test_recover_takes_the_rows_of_the_interrupted_swap(spark, tmp_path):
    path = str(tmp_path / "t")
    new, old = tables._sibling(path, tables.STAGING, "aaa"), tables._sibling(
        path, tables.PREVIOUS, "aaa")
    leftover = tables._sibling(path, tables.STAGING, "zzz")
    for folder, value in ((leftover, 1), (old, 2), (new, 3)):
        spark.range(value, value + 1).write.parquet(folder)
    assert values(spark, path) == [3]


def test_a_stopped_first_append_is_not_taken_for_the_table(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(tables, "_move_files_into", stop)
        try:
            tables.schema_checked_append(spark.range(2), path)
        except OSError:
            pass
    tables.schema_checked_append(spark.range(2), path)
    assert values(spark, path) == [0, 1]


@pytest.mark.parametrize("stop_at", range(1, 6))
def test_an_append_appears_whole_and_once_wherever_it_stops(spark, tmp_path, monkeypatch, stop_at):
    path = str(tmp_path / "t")
    tables.schema_checked_append(spark.range(3), path)
    moves = []

    class Stopping:
        """The file system, which fails at one rename."""

        def __init__(self, fs):
            self.fs = fs

        def rename(self, *args):
            moves.append(args)
            if len(moves) == stop_at:
                raise OSError("stopped")
            return self.fs.rename(*args)

        def __getattr__(self, name):
            return getattr(self.fs, name)

    file_system = tables._fs
    batch = spark.range(10, 18, numPartitions=4)
    with monkeypatch.context() as patched:
        patched.setattr(tables, "_fs", lambda *a: (Stopping(file_system(*a)[0]), file_system(*a)[1]))
        with pytest.raises(OSError, match="stopped"):
            tables.schema_checked_append(batch, path)
    if stop_at % 2:
        assert values(spark, path) == [0, 1, 2, *(range(10, 18) if stop_at > 1 else ())]
    else:
        assert tables.schema_checked_append(batch, path) == 8
        assert values(spark, path) == [0, 1, 2, *range(10, 18)]


def test_two_landing_queries_keep_all_rows(spark, tmp_path):
    table = str(tmp_path / "landed")
    for name in ("one", "two"):
        folder = tmp_path / name / f"_batch_id={name}"
        os.makedirs(folder)
        (folder / "rows.csv").write_text(f"a\n{name}\n")
        landing.start_landing(spark, str(tmp_path / name), ["a"], table,
                              str(tmp_path / f"checkpoint-{name}")).awaitTermination()
        assert json.loads((tmp_path / f"checkpoint-{name}" / "metadata").read_text())["id"]
    assert sorted(r.a for r in landing.read_landed(spark, table).collect()) == ["one", "two"]


def test_wordings_that_differ_in_case_do_not_repeat_rows(spark):
    raw = spark.createDataFrame([("m1", "Wait Time"), ("m1", "Wait Time")],
                                "measure_id string, measure_name string")
    vocabulary = spark.createDataFrame(
        [("wait time", "m1", "second"), ("WAIT TIME", "m1", "first")],
        "measure_name string, measure_id string, canonical_name string")
    rows = raw_reports.vocabulary_map({"timely_care": raw}, vocabulary).collect()
    assert [(r.rows, r.canonical_name) for r in rows] == [(2, "first")]


def test_percentile_of_23_among_81_is_exact(spark):
    rows = spark.range(81).selectExpr("'g' AS g", "id AS v")
    got = with_peer_percentile(rows, ["g"], "v", "p").where("v = 23").first().p
    assert got == 28.75


def test_a_line_break_is_no_part_of_a_number(spark):
    frame = spark.createDataFrame([("5\n",), ("5",)], "id string")
    assert [r[0] for r in frame.select(facility_key("id")).collect()] == ["5\n", "000005"]
