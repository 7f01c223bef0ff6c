"""Quality checks against independent SQL, and hand-made edge rows."""

import datetime as dt

import pytest

from tests.conftest import assert_same_rows, duck
from wardline.operators import quality as Q
from wardline.plans import quality_run, quality_sql

CASES = [
    ("hospital_suite", quality_run.dq_hospital_suite, quality_sql.HOSPITAL_SUITE_SQL),
    ("measure_suites", quality_run.dq_measure_suites, quality_sql.MEASURE_SUITES_SQL),
    ("primary_key", quality_run.dq_primary_key, quality_sql.SURVEY_KEY_CHECK_SQL),
    ("null_rate", quality_run.dq_null_rate, quality_sql.READMISSION_NULL_RATE_SQL),
    ("range", quality_run.dq_range, quality_sql.RATING_RANGE_SQL),
    ("referential", quality_run.dq_referential, quality_sql.CARE_REFERENTIAL_SQL),
    ("freshness", quality_run.dq_freshness, quality_sql.HOSPITAL_FRESHNESS_SQL),
    ("volume", quality_run.dq_volume, quality_sql.BATCH_VOLUME_SQL),
    ("gate", quality_run.dq_gate, quality_sql.GATE_SQL),
    ("measure_soft_failures", quality_run.measure_soft_failures,
     quality_sql.MEASURE_SOFT_FAILURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_check_matches_sql(spark, request, folder, name, job, sql):
    src = request.getfixturevalue(folder)
    assert_same_rows(job(spark, src), duck(src, sql))


def test_failed_rows_match_sql(spark, odd, workdir):
    got = quality_run.dq_failed_rows(spark, odd, workdir)
    assert_same_rows(got, duck(odd, quality_sql.FAILED_HOSPITAL_ROWS_SQL))


def _one(df):
    r = df.first()
    return r["check"], r["result"], r["rows_failed"], r["detail"]


def test_key_check_edges(spark):
    df = spark.createDataFrame([(None,), (1,), (1,)], "k int")
    assert _one(Q.primary_key(df, "t", ["k"])) == ("pk_not_null(k)", "fail", 1, "1 null values in PK k")
    df = spark.createDataFrame([(1,), (1,), (1,), (2,)], "k int")
    assert _one(Q.primary_key(df, "t", ["k"])) == ("pk_unique(k)", "fail", 1, "1 duplicate k values")
    df = spark.createDataFrame([(1, "a"), (1, "b")], "k int, j string")
    assert _one(Q.primary_key(df, "t", ["k", "j"])) == ("pk(k,j)", "pass", 0, "")


def test_null_rate_and_range_edges(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "v int")
    assert _one(Q.column_checks(df, "t", [Q.NullRate("v", 0.25)])) == \
        ("null_rate(v)", "pass", 1, "null rate 25.0%")
    empty = spark.createDataFrame([], "v int")
    assert _one(Q.column_checks(empty, "t", [Q.NullRate("v", 0.25)])) == \
        ("null_rate(v)", "warn", 0, "empty table")
    df = spark.createDataFrame([(0,), (1,), (5,), (6,), (None,)], "v int")
    assert _one(Q.column_checks(df, "t", [Q.InRange("v", 1, 5)])) == \
        ("range(v,1..5)", "fail", 2, "2 rows outside [1,5]")


def test_referential_counts_orphan_rows(spark):
    parent = spark.createDataFrame([("1",)], "hospital_id string")
    child = spark.createDataFrame([("1",), ("2",), ("2",), (None,)], "hospital_id string")
    assert _one(Q.referential(child, parent, "hospital_id", "hospital_id", "t")) == \
        ("fk(hospital_id)", "fail", 3, "3 rows reference missing parent")


def test_freshness_counts_whole_days(spark):
    as_of = dt.datetime(2025, 1, 31, tzinfo=dt.timezone.utc)
    fresh = as_of - dt.timedelta(days=180, hours=23)
    stale = as_of - dt.timedelta(days=181)
    for ts, want in [(fresh, ("pass", "180d old")), (stale, ("warn", "newest row is 181d old (> 180d)"))]:
        df = spark.createDataFrame([(ts,)], "_ingest_ts timestamp")
        _, result, rows, detail = _one(Q.column_checks(df, "t", [Q.Freshness("_ingest_ts", 180, as_of)]))
        assert (result, detail) == want and rows == 0


def test_volume_tolerance(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [("b1", t0)] * 100 + [("b2", t0 + dt.timedelta(days=1))] * 110 \
        + [("b3", t0 + dt.timedelta(days=2))] * 122
    df = spark.createDataFrame(rows, "_batch_id string, _ingest_ts timestamp")
    got = {r["batch_id"]: r["result"] for r in Q.volume_check({"t": df}).collect()}
    assert got == {"b1": "pass", "b2": "pass", "b3": "warn"}


def test_null_rate_limit_is_exact(spark):
    # 38 NULLs of 150 rows is 25.33%, just above a 25% limit; 37 of 148 is exactly 25%.
    df = spark.createDataFrame([(None,)] * 38 + [(1,)] * 112, "v int")
    assert _one(Q.column_checks(df, "t", [Q.NullRate("v", 0.25)]))[1] == "fail"
    df = spark.createDataFrame([(None,)] * 37 + [(1,)] * 111, "v int")
    assert _one(Q.column_checks(df, "t", [Q.NullRate("v", 0.25)]))[1:3] == ("pass", 37)


def test_quality_run_persists_then_blocks_and_logs_once(spark, sf001, workdir):
    from wardline.plans import silver as S
    from wardline.sources import tables
    cur = S.Curated(spark, sf001)
    log, failed = f"{workdir}/log", f"{workdir}/failed"
    args = (cur.hospitals, cur.readmissions(), cur.patient_experience(), cur.care(), log, failed)
    for _ in range(2):
        with pytest.raises(Q.QualityGateBlocked) as blocked:
            quality_run.run_quality(*args)
        assert blocked.value.hard_failures > 0
    logged = tables.read(spark, log, quality_run.LOG_SCHEMA)
    assert logged.count() == 14
    assert logged.where("batch_id = '20250131T000000'").count() == 14
    assert tables.read(spark, failed).count() == len(duck(
        sf001, quality_sql.FAILED_HOSPITAL_ROWS_SQL)) + len(duck(
            sf001, quality_sql.MEASURE_SOFT_FAILURES_SQL))
    ok = quality_run.run_quality(*args, run_id="next", enforce=False)
    assert ok.count() == 14 and tables.read(spark, log).count() == 28
