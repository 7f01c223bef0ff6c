"""Orphans are set aside and return; gold is published from the rest."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck
from wardline.operators import quality as Q
from wardline.plans import gold as G
from wardline.plans import gold_sql, quality_run, quality_sql, quarantine, silver_sql
from wardline.plans import silver as S
from wardline.sources import tables

BUILDS = {S.SILVER_READMISSION: silver_sql.CURATED_READMISSIONS_SQL,
          S.SILVER_EXPERIENCE: silver_sql.CURATED_PATIENT_EXPERIENCE_SQL,
          S.SILVER_CARE: silver_sql.CURATED_CARE_SQL}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_gold_is_published_without_orphans(spark, request, folder, workdir):
    src = request.getfixturevalue(folder)
    results = [{r["table"]: tuple(r)[1:] for r in
                quarantine.orphan_quarantine_publish(spark, src, workdir).collect()}
               for _ in range(2)]
    assert results[0] == results[1]
    for name, sql in BUILDS.items():
        want = duck(src, sql)
        known = {r["hospital_id"] for r in duck(src, silver_sql.CURATED_HOSPITALS_SQL)}
        orphans = [r for r in want if r["hospital_id"] not in known]
        assert results[0][name] == (len(want) - len(orphans), len(orphans), None) and orphans
        aside = tables.read(spark, f"{workdir}/{quarantine.QUARANTINE}/{name}")
        assert_same_rows(aside, orphans, [c for c in aside.columns if c != "_silver_ts"])
    for name, sql in ((G.GOLD_SCORECARD, gold_sql.SCORECARD_SQL),
                      (G.GOLD_BENCHMARKS, gold_sql.BENCHMARKS_SQL)):
        stored = tables.read(spark, f"{workdir}/{name}")
        assert_same_rows(stored, duck(src, sql), [c for c in stored.columns if c != "_gold_ts"])
        assert results[0][name] == (stored.count(), 0, True)


@pytest.fixture
def measure(spark, workdir):
    """A small measure table made up for the tests, and its quarantine."""
    rows = [(h, m, s, "b1") for h in ("1", "2", "3") for m, s in (("a", 1), ("b", 2))]
    df = spark.createDataFrame(rows, "hospital_id string, measure_id string, _ingest_ts int, "
                                     "_batch_id string").selectExpr(
        "hospital_id", "measure_id", "CAST(NULL AS string) AS state", "_ingest_ts", "_batch_id")
    tables.replace(df, f"{workdir}/measure")
    return f"{workdir}/measure", f"{workdir}/aside"


def known(spark, *ids):
    return spark.createDataFrame([(i, f"S{i}") for i in ids], "hospital_id string, state string")


def held(table, aside):
    return (sorted((r["hospital_id"], r["measure_id"], r["state"]) for r in table.collect()),
            sorted((r["hospital_id"], r["measure_id"]) for r in aside.collect()))


def everything(*ids):
    return ([(i, m, f"S{i}") for i in ids for m in "ab"],
            [(i, m) for i in "123" if i not in ids for m in "ab"])


def test_rows_return_with_their_hospital(spark, measure):
    for ids in ("1", "12", "3", "123", ""):
        got = quarantine.settle(known(spark, *ids), *measure, ("hospital_id", "measure_id"))
        assert held(*got) == everything(*ids)


@pytest.mark.parametrize("stop_at", range(1, 7))
def test_a_stopped_move_is_completed_when_repeated(spark, measure, monkeypatch, stop_at):
    keys = ("hospital_id", "measure_id")
    quarantine.settle(known(spark, "1"), *measure, keys)
    calls, replace = [], tables._rename

    def stopping(*args):
        calls.append(args)
        if len(calls) == stop_at:
            raise OSError("stopped")
        replace(*args)

    with monkeypatch.context() as patched:
        patched.setattr(tables, "_rename", stopping)
        with pytest.raises(OSError, match="stopped"):
            quarantine.settle(known(spark, "2", "3"), *measure, keys)
    assert held(*quarantine.settle(known(spark, "2", "3"), *measure, keys)) == everything("2", "3")


def test_a_blocked_run_leaves_gold_alone(spark, sf001, workdir):
    quarantine.orphan_quarantine_publish(spark, sf001, workdir)
    gold = f"{workdir}/{G.GOLD_SCORECARD}"
    before = sorted(tables.read(spark, gold).inputFiles())
    path = f"{workdir}/{S.SILVER_HOSPITAL}"
    hospitals = tables.read(spark, path)
    rows = hospitals.count()
    tables.replace(hospitals.unionByName(hospitals.limit(1)), path)  # now a key occurs twice
    got = {r["table"]: r for r in quarantine.publish(spark, workdir, run_id="later").collect()}
    assert got[G.GOLD_SCORECARD]["published"] is False
    assert got[G.GOLD_SCORECARD]["rows"] == rows
    assert sorted(tables.read(spark, gold).inputFiles()) == before


def test_a_repeated_run_on_changed_data_replaces_its_log_rows(spark, sf001, workdir):
    cur = S.Curated(spark, sf001).materialized()
    log, failed = f"{workdir}/log", f"{workdir}/failed"
    measures = cur.readmissions(), cur.patient_experience(), cur.care()
    quality_run.run_quality(cur.hospitals, *measures, log, failed, run_id="other", enforce=False)
    doubled = cur.hospitals.unionByName(cur.hospitals.limit(1))
    for hospitals in (cur.hospitals, doubled, cur.hospitals, doubled):
        with pytest.raises(Q.QualityGateBlocked):
            quality_run.run_quality(hospitals, *measures, log, failed)
    logged = tables.read(spark, log).where("batch_id != 'other'")
    assert logged.count() == 14 and tables.read(spark, log).count() == 28
    assert logged.where("check = 'pk_unique(hospital_id)' AND result = 'fail'").count() == 1
    listed = tables.read(spark, failed).where(f"table != '{S.SILVER_HOSPITAL}'")
    assert_same_rows(listed, duck(sf001, quality_sql.MEASURE_SOFT_FAILURES_SQL))
    cur.discard_copies()


def test_gate_job_raises_after_logging(spark, sf001, workdir):
    with pytest.raises(Q.QualityGateBlocked):
        quality_run.check_before_builds(spark, sf001, workdir)
    assert tables.read(spark, f"{workdir}/dq_run_summary").count() == 14
