"""Layout jobs keep every row and lay files out as promised; the refresh is re-runnable."""

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck
from wardline.plans import gold, gold_sql, maintenance, refresh, silver_sql


def _file_ranges(df, keys):
    per_file = df.groupBy(F.col("_metadata.file_path").alias("f")).agg(
        F.min(F.struct(*keys)).alias("lo"), F.max(F.struct(*keys)).alias("hi"))
    return sorted((tuple(r["lo"]), tuple(r["hi"]), r["f"]) for r in per_file.collect())


def test_clustered_layout_has_disjoint_sorted_files(spark, sf01, workdir):
    out = maintenance.silver_clustered_layout(spark, sf01, workdir)
    assert_same_rows(out, duck(sf01, silver_sql.CURATED_HOSPITALS_SQL),
                     [c for c in out.columns if c != "_silver_ts"])
    ranges = _file_ranges(out, ["state", "hospital_id"])
    for (lo_a, hi_a, _), (lo_b, _, _) in zip(ranges, ranges[1:]):
        assert hi_a < lo_b
    for _, _, f in ranges:
        rows = [(r["state"], r["hospital_id"]) for r in spark.read.parquet(f).collect()]
        assert rows == sorted(rows)


def test_zorder_keeps_rows_and_partitions(spark, sf01, workdir):
    out = maintenance.gold_zorder_layout(spark, sf01, workdir)
    cols = [c for c in out.columns if c != "_gold_ts"]
    assert_same_rows(out, duck(sf01, gold_sql.SCORECARD_SQL), cols)
    assert out.groupBy("hospital_id", "year").count().where("count > 1").count() == 0
    assert all("state=" in f for f in out.inputFiles())


def test_file_detail_counts_rows_per_state(spark, sf01, workdir):
    got = {r["state"]: r for r in maintenance.table_file_detail(spark, sf01, workdir).collect()}
    want = duck(sf01, f"WITH {gold_sql.SCORECARD_CTE} SELECT state, count(*) AS n FROM scorecard GROUP BY 1")
    assert {w["state"]: w["n"] for w in want} == {s: r["rows"] for s, r in got.items()}
    assert all(r["files"] >= 1 and r["bytes"] > 0 for r in got.values())


def test_full_refresh_stages_and_rerun(spark, sf001, workdir):
    first = [tuple(r) for r in refresh.full_refresh(spark, sf001, workdir).collect()]
    stages = [s for s, _, _ in first]
    assert stages == list(refresh.STAGES)
    status = {s: (st, n) for s, st, n in first}
    assert status["gate"][0] in ("proceed", "blocked")
    if status["gate"][0] == "blocked":
        assert status["gold_hospital_scorecard"] == ("blocked", 0)
    else:
        assert status["gold_hospital_scorecard"][0] == "done"
    snapshot = sorted(spark.read.parquet(f"{workdir}/silver_hospital").drop("_silver_ts").collect())
    again = [tuple(r) for r in refresh.full_refresh(spark, sf001, workdir).collect()]
    assert again == first
    assert sorted(spark.read.parquet(f"{workdir}/silver_hospital").drop("_silver_ts").collect()) == snapshot


def test_gold_build_writes_state_partitions(spark, sf001, workdir):
    out = gold.gold_scorecard_build(spark, sf001, workdir)
    assert out.count() == len(duck(sf001, gold_sql.SCORECARD_SQL))
    assert all("state=" in f for f in out.inputFiles())


def _without_orphans(spark, src, out):
    """Input for the test: the raw tables with measure rows of unknown hospitals removed."""
    from wardline.functions.columns import facility_key
    from wardline.plans import silver as S
    from wardline.sources import raw as R
    ids = S.clean_hospitals(R.read_raw(spark, src, R.HOSPITAL)).select("hospital_id")
    for t in (R.HOSPITAL, R.BED_COUNTS, R.MEASURE_VOCABULARY, R.QUALITY_LOG):
        R.read_table(spark, src, t).write.parquet(f"{out}/{t}.parquet")
    for t in R.MEASURE_TABLES:
        raw = R.read_table(spark, src, t)
        raw.join(ids, facility_key(raw["facility_id"]) == ids["hospital_id"], "left_semi") \
            .write.parquet(f"{out}/{t}.parquet")


def test_refresh_builds_gold_when_no_hard_check_fails(spark, sf001, workdir):
    clean = f"{workdir}/clean"
    _without_orphans(spark, sf001, clean)
    status = {s: (st, n) for s, st, n in refresh.full_refresh(spark, clean, f"{workdir}/wh").collect()}
    hospitals = status["silver_hospital"][1]
    assert status["gate"] == ("proceed", 0)
    assert status["gold_hospital_scorecard"] == ("done", hospitals)
    assert status["gold_peer_benchmarks"] == ("done", hospitals)
    gold_rows = sorted(spark.read.parquet(f"{workdir}/wh/gold_hospital_scorecard").collect())
    # The original tables keep their orphan rows, so this run is blocked ...
    blocked = {s: st for s, st, _ in
               refresh.full_refresh(spark, sf001, f"{workdir}/wh", run_id="second").collect()}
    assert blocked["gate"] == "blocked" and blocked["gold_hospital_scorecard"] == "blocked"
    # ... and the gold table written before stays as it was.
    assert sorted(spark.read.parquet(f"{workdir}/wh/gold_hospital_scorecard").collect()) == gold_rows


def test_compaction_skips_missing_table_and_orders_files(spark, workdir):
    from wardline.operators import layout
    from wardline.sources import tables
    assert layout.compact(spark, f"{workdir}/absent", "t") is None
    path = f"{workdir}/small"
    df = spark.range(0, 500).selectExpr("id", "cast(id % 7 as long) as t").repartition(25)
    tables.replace(df, path)
    out = layout.compact(spark, path, "t", max_rows_per_file=200, tie_breakers=("id",))
    assert sorted(r["id"] for r in out.collect()) == list(range(500))
    assert layout.data_file_count(spark, path) <= 500 // 200 + 2
    ranges = _file_ranges(out, ["t", "id"])
    for (_, hi_a, _), (lo_b, _, _) in zip(ranges, ranges[1:]):
        assert hi_a < lo_b


def test_compaction_fills_every_file_but_the_last(spark, workdir):
    from wardline.operators import layout
    from wardline.sources import tables
    path = f"{workdir}/even"
    tables.replace(spark.range(0, 200_500).selectExpr("id", "id % 3 as t").repartition(9), path)
    out = layout.compact(spark, path, "t", max_rows_per_file=10_000, tie_breakers=("id",))
    sizes = [r["count"] for r in out.groupBy(F.col("_metadata.file_path")).count().collect()]
    assert sorted(sizes) == [500] + [10_000] * 20


def test_zorder_buckets_follow_the_order_of_values(spark, workdir):
    from wardline.operators import layout
    ids = ["AB", "B", "same-long-start-1", "same-long-start-2", None, "A"]
    rows = [("x", year, i) for year in (9, 10, 2000, None) for i in ids] + [(None, 1, "A")]
    df = spark.createDataFrame(rows, "state string, year int, id string")

    def order(column):
        got = layout.value_buckets(df, ["state"], column, 8, f"{workdir}/{column}")
        return [r[column] for r in got.where("state = 'x'").orderBy("_bucket").collect()]

    assert order("id") == [None, "A", "AB", "B", "same-long-start-1", "same-long-start-2"]
    assert order("year") == [None, 9, 10, 2000]
    coded = layout.z_order(df, ["state"], ["year", "id"], [f"{workdir}/a", f"{workdir}/b"])
    assert sorted(map(str, coded.drop("_z").collect())) == sorted(map(str, df.collect()))
    assert coded.select("state", "_z").distinct().count() == len(rows)


def test_cluster_keys_fall_back():
    from wardline.operators.layout import cluster_keys
    assert cluster_keys(["state", "provider_id", "hospital_id"]) == ["state", "provider_id"]
    assert cluster_keys(["hospital_id", "state"]) == ["state", "hospital_id"]
    assert cluster_keys(["state", "x"]) == ["state"]
    assert cluster_keys(["hospital_id"]) == []
