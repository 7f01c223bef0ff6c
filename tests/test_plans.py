"""Physical plans: no Python UDFs, filters reach the Parquet scans, partitions are pruned."""

import datetime as dt

import pytest

from wardline.plans import gold, quality_run, raw_reports, reports
from wardline.sources import raw as R


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [gold.scorecard, gold.benchmarks, quality_run.dq_measure_suites,
                                 reports.state_measure_benchmarks, raw_reports.orphan_facility_report])
def test_no_python_udfs(spark, sf001, job):
    plan = executed(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_snapshot_pushes_time_filter_into_scan(spark, sf001):
    moment = dt.datetime(2022, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)
    df = raw_reports.snapshot_as_of(R.read_raw(spark, sf001, R.HOSPITAL), moment)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(_ingest_ts), LessThanOrEqual(_ingest_ts" in plan


def test_dashboard_lookup_prunes_state_partitions(spark, sf001, workdir):
    gold.gold_scorecard_build(spark, sf001, workdir)
    gold.gold_peer_benchmarks_build(spark, sf001, workdir)
    df = reports.dash_state_lookup(spark, sf001, "TX", workdir)
    plan = executed(df)
    assert plan.count("PartitionFilters: [isnotnull(state") >= 2
    assert df.collect() == reports.dash_state_lookup(spark, sf001, "TX").collect()
    for job in (reports.dash_state_ratings, reports.dash_top_peers, reports.dash_hospital_count):
        stored = job(spark, sf001, workdir)
        assert all(workdir in path for path in stored.inputFiles())
        assert stored.collect() == job(spark, sf001).collect()


def test_newest_row_limits_before_the_shuffle(spark, sf001):
    from wardline.plans import silver
    plan = executed(silver.Curated(spark, sf001).hospitals)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_volume_check_reads_only_two_columns(spark, sf001):
    plan = executed(quality_run.dq_volume(spark, sf001))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("ReadSchema: struct<_ingest_ts:timestamp,_batch_id:string>" in line
                           for line in schemas)


@pytest.mark.parametrize("job", [gold.heart_outcomes_in_state, reports.dash_readmission_by_type,
                                 reports.dash_state_ratings])
def test_reports_read_only_the_measures_they_show(spark, sf001, job):
    read = {f"{R.HOSPITAL}.parquet", f"{R.READMISSIONS}.parquet"}
    assert {path.rsplit("/", 1)[1] for path in job(spark, sf001).inputFiles()} == read


def test_null_rate_of_readmissions_reads_no_hospitals(spark, sf001):
    files = quality_run.dq_null_rate(spark, sf001).inputFiles()
    assert [path.rsplit("/", 1)[1] for path in files] == [f"{R.READMISSIONS}.parquet"]


def test_a_large_state_is_written_by_several_tasks(spark, workdir):
    from pyspark.sql import functions as F
    card = spark.range(0, 40_000, 1, 16).select(
        F.sha2(F.col("id").cast("string"), 256).alias("hospital_id"),
        F.when(F.col("id") % 10 == 0, "AK").otherwise("CA").alias("state"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "256k")
    try:
        out = gold.write_by_state(card, f"{workdir}/card", card.schema)
    finally:
        spark.conf.unset(size)
    assert out.count() == 40_000
    assert sum("state=CA" in f for f in out.inputFiles()) > 1
