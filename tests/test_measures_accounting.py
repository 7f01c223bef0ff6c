"""Measures across wordings and against each other, and the fate of every raw row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck
from wardline.plans import accounting, measures
from wardline.plans import silver as S
from wardline.sources import raw as R
from wardline.sources import tables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (measures.vocabulary_canonical_benchmarks, measures.CANONICAL_BENCHMARKS_SQL),
    (measures.measure_correlations, measures.MEASURE_CORRELATIONS_SQL),
    (accounting.raw_row_accounting, accounting.ROW_ACCOUNTING_SQL),
])
def test_jobs_equal_their_sql(spark, request, folder, job, sql):
    src = request.getfixturevalue(folder)
    assert_same_rows(job(spark, src), duck(src, sql))


def test_wording_comes_before_the_measure_id(spark):
    vocabulary = spark.createDataFrame(
        [("Wait", "M1", "wait"), ("wait", "M2", "later"), ("Stay", "M3", "stay"),
         ("Abide", "M3", "abide")], "measure_name string, measure_id string, canonical_name string")
    values = spark.createDataFrame(
        [("M3", "WAIT"), ("M3", "unknown"), ("M3", None), ("M9", "unknown")],
        "measure_id string, wording string")
    got = measures.with_canonical_names(values, vocabulary).collect()
    assert sorted(tuple(r)[1:] for r in got if r.wording) == [
        ("WAIT", "wait", True), ("unknown", "M9", False), ("unknown", "abide", True)]
    assert [r.canonical_name for r in got if not r.wording] == ["abide"]


def test_correlation_of_constant_and_shifted_measures(spark):
    rows = []
    for hospital in range(1, 7):
        rows += [(hospital, "a", 0.1)] * hospital  # the same value, reported ever more often
        rows += [(hospital, "b", hospital / 7), (hospital, "c", 1000.0 - hospital / 7)]
    values = spark.createDataFrame(rows, "hospital_id int, measure_id string, value double") \
        .withColumn("domain", F.lit("d"))
    got = {(r.measure_a, r.measure_b): (r.n_hospitals, r.correlation)
           for r in measures.correlations(measures.hospital_means(values)).collect()}
    assert got == {("a", "b"): (6, None), ("a", "c"): (6, None), ("b", "c"): (6, -1.0)}


def test_rows_add_up_and_rejects_are_written_whole(spark, odd, workdir):
    fates = accounting.raw_row_accounting(spark, odd, workdir).collect()
    rejects = tables.read(spark, f"{workdir}/{accounting.RAW_REJECTS}")
    rejected = {(r.source, r.fate): r["count"] for r in rejects.groupBy("source", "fate").count().collect()}
    by_fate: dict = {}
    for r in fates:
        by_fate[r.source, r.fate] = by_fate.get((r.source, r.fate), 0) + r.rows
    assert {k: n for k, n in by_fate.items() if k[1].startswith("no_")} == rejected
    assert set(R.SOURCE_COLUMNS[R.READMISSIONS] + R.AUDIT_COLUMNS) <= set(rejects.columns)
    cur = S.Curated(spark, odd)
    for source, table in ((R.HOSPITAL, cur.hospitals), (R.READMISSIONS, cur.readmissions()),
                          (R.PATIENT_SURVEY, cur.patient_experience()), (R.TIMELY_CARE, cur.care())):
        assert sum(n for (s, _), n in by_fate.items() if s == source) == R.read_raw(spark, odd, source).count()
        assert by_fate[source, "kept"] == table.count()
