"""Incremental merges of the measure tables equal full builds, also after stops."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.conftest import assert_same_rows, duck
from wardline.plans import measure_merge, silver_sql
from wardline.sources import buckets, tables
from wardline.sources import raw as R

UTC = dt.timezone.utc


def files_of(root: str) -> dict[str, float]:
    return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name))
            for folder, _, names in os.walk(root) for name in names}


@pytest.mark.parametrize("folder,cutoff", [
    ("sf001", dt.datetime(2022, 7, 1, tzinfo=UTC)), ("odd", dt.datetime(2022, 7, 1, tzinfo=UTC)),
    ("sf001", dt.datetime(2019, 1, 1, tzinfo=UTC)), ("sf001", dt.datetime(2024, 9, 1, tzinfo=UTC)),
    ("sf001", dt.datetime(2030, 1, 1, tzinfo=UTC))])
def test_merge_equals_full_builds(spark, request, folder, cutoff, workdir):
    src = request.getfixturevalue(folder)
    want = duck(src, silver_sql.CURATED_MEASURES_SQL)
    assert_same_rows(measure_merge.incremental_measure_merge(spark, src, cutoff, workdir), want)
    before = files_of(workdir)
    assert_same_rows(measure_merge.common_columns(
        measure_merge.merge_all(spark, src, workdir)), want)
    assert files_of(workdir) == before


@pytest.mark.parametrize("stop_at", [1, 2, 3, 4, 7])
def test_a_stop_at_any_rename_loses_no_rows(spark, sf001, workdir, monkeypatch, stop_at):
    table = measure_merge.MEASURE_TABLES[1]
    path = f"{workdir}/{table.name}"
    raw = R.read_raw(spark, sf001, table.source)
    hospitals = measure_merge.S.clean_hospitals(R.read_raw(spark, sf001, R.HOSPITAL)).persist()
    measure_merge.merge_landings(raw.where("_ingest_ts < '2023-01-01'"), hospitals, table, path, 4)
    calls, rename = [], tables._rename

    def stopping(*args):
        calls.append(args)
        if len(calls) == stop_at:
            raise OSError("stopped")
        rename(*args)

    with monkeypatch.context() as patched:
        patched.setattr(tables, "_rename", stopping)
        with pytest.raises(OSError, match="stopped"):
            measure_merge.merge_landings(raw, hospitals, table, path, 4)
    got = measure_merge.merge_landings(raw, hospitals, table, path, 4)
    assert_same_rows(got, duck(sf001, silver_sql.CURATED_PATIENT_EXPERIENCE_SQL),
                     [c for c in got.columns if c != "_silver_ts"])


def test_only_touched_buckets_are_written_and_the_time_filter_reaches_the_scan(
        spark, sf001, workdir, capfd):
    table = measure_merge.MEASURE_TABLES[0]
    path = f"{workdir}/{table.name}"
    raw = R.read_raw(spark, sf001, table.source)
    newest = raw.agg({"_ingest_ts": "max"}).first()[0]
    one = raw.where(raw["_ingest_ts"] == newest).select("facility_id").first()[0]
    hospitals = spark.createDataFrame([], "hospital_id string, state string")
    measure_merge.merge_landings(raw.where(raw["_ingest_ts"] < newest), hospitals, table, path)
    before = files_of(path)
    late = raw.where((raw["_ingest_ts"] < newest) | (raw["facility_id"] == one))
    measure_merge.merge_landings(late, hospitals, table, path)
    changed = {os.path.basename(os.path.dirname(f)) for f in set(files_of(path)) ^ set(before)}
    assert len(changed) == 1
    table.typed(raw.where(raw["_ingest_ts"] > newest), measure_merge.S.build_time()).explain()
    assert "GreaterThan(_ingest_ts" in capfd.readouterr().out


def test_states_of_older_rows_follow_the_hospital_table(spark, sf001, workdir):
    table = measure_merge.MEASURE_TABLES[2]
    raw, path = R.read_raw(spark, sf001, table.source), f"{workdir}/{table.name}"
    for state in ("TX", "VA", None):
        ids = spark.createDataFrame([("450001", state)], "hospital_id string, state string")
        hospital = raw.selectExpr("max(facility_id) AS hospital_id").crossJoin(ids.select("state"))
        got = measure_merge.merge_landings(raw, hospital, table, path)
        assert {r[0] for r in got.join(hospital.select("hospital_id"), "hospital_id")
                .select("state").collect()} == {state}


def test_another_number_of_buckets_is_refused(spark, workdir):
    rows = spark.range(9).selectExpr("id", "0 AS _bucket_of_4")
    buckets.replace_buckets(rows, f"{workdir}/t", 4)
    with pytest.raises(ValueError, match="_bucket_of_4"):
        buckets.replace_buckets(rows.withColumnRenamed("_bucket_of_4", "_bucket_of_8"),
                                f"{workdir}/t", 8)
