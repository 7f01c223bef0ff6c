"""Operators on small hand-made rows, including odd values (all rows are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from wardline.functions.naming import snake_case
from wardline.operators.dedup import latest_per_key
from wardline.operators.percentile import with_peer_percentile
from wardline.operators.upsert import InvalidUpsertSource, upsert_table
from wardline.plans import silver as S
from wardline.sources import raw as R
from wardline.sources import tables

B1 = dt.datetime(2024, 1, 1)
B2 = dt.datetime(2024, 4, 1)


def _raw_hospitals(spark, rows):
    cols = R.SOURCE_COLUMNS[R.HOSPITAL]
    full = []
    for batch, ts, fid, state, emergency, rating in rows:
        values = {c: None for c in cols}
        values.update(facility_id=fid, facility_name=f"Name {fid}", state=state,
                      zip_code="501", emergency_services=emergency, hospital_overall_rating=rating)
        full.append((*[values[c] for c in cols], ts, f"/landing/{batch}.csv", batch))
    schema = T.StructType([*[T.StructField(c, T.StringType()) for c in cols],
                           T.StructField("_ingest_ts", T.TimestampType()),
                           T.StructField("_source_file", T.StringType()),
                           T.StructField("_batch_id", T.StringType())])
    return spark.createDataFrame(full, schema)


def test_hospital_cleaning_rules(spark):
    raw = _raw_hospitals(spark, [
        ("b1", B1, "010001", "al", "Yes", "3"),
        ("b2", B2, "010001", " al ", " yes", "4"),
        ("b1", B1, "01014F", "AL", "No", "Not Available"),
        ("b1", B1, "20002", "AK", None, None),
        ("b1", B1, "030003", "AZ", "Y", "n/a"),
        ("b1", B1, "040004", "AR", "Yes", "2"),
        ("b2", B2, "040004", None, "Yes", "2"),
        ("b1", B1, None, "VA", "Yes", "5"),
        ("b1", B1, "  ", "VA", "Yes", "5"),
        ("b1", B1, "050005", "CA", "YES", " 4"),
        ("b1", B1, "060006", "CO", "No ", "4.0"),
    ])
    got = {r["hospital_id"]: r for r in S.clean_hospitals(raw).collect()}
    assert set(got) == {"010001", "01014F", "020002", "030003", "050005", "060006"}
    r = got["010001"]
    assert (r["state"], r["has_emergency_services"], r["is_overall_rating_suppressed"],
            r["overall_rating"], r["_batch_id"]) == ("AL", True, False, 4, "b2")
    r = got["01014F"]
    assert (r["has_emergency_services"], r["is_overall_rating_suppressed"], r["overall_rating"]) == \
        (False, True, None)
    r = got["020002"]
    assert (r["has_emergency_services"], r["is_overall_rating_suppressed"], r["overall_rating"]) == \
        (None, None, None)
    assert got["030003"]["has_emergency_services"] is False
    assert got["030003"]["is_overall_rating_suppressed"] is False
    assert got["050005"]["overall_rating"] == 4 and got["060006"]["overall_rating"] is None
    assert got["010001"]["zip_code"] == "00501"


def test_newest_row_ignores_input_order(spark):
    rows = [("k", 1, "b"), ("k", 1, "a"), ("k", None, "z"), ("j", 2, None), ("j", 2, "x")]
    df = spark.createDataFrame(rows, "k string, o int, p string")
    want = sorted(latest_per_key(df, ["k"], ["o"]).collect())
    for perm in (rows[::-1], rows[2:] + rows[:2]):
        shuffled = spark.createDataFrame(perm, "k string, o int, p string").repartition(3)
        assert sorted(latest_per_key(shuffled, ["k"], ["o"]).collect()) == want
    assert want == [("j", 2, "x"), ("k", 1, "b")]


def test_newest_row_keeps_and_orders_any_text(spark):
    texts = [None, "", "\x00", "\x00a", "\x01", "\x01\x01", "\x01\x02", "\x02", "a", "a\x00", "a\x01", "ab", "é"]
    rows = [(f"{i}-{j}", 1, *pair) for i, a in enumerate(texts) for j, c in enumerate(texts)
            for pair in ((a, c), (c, a))]
    df = spark.createDataFrame(rows, "k string, o int, p string, q string")
    got = {r["k"]: (r["p"], r["q"]) for r in latest_per_key(df, ["k"], ["o"]).collect()}

    def place(row):
        return [(x is not None, (x or "").encode()) for x in row]

    assert got == {f"{i}-{j}": max((a, c), (c, a), key=place)
                   for i, a in enumerate(texts) for j, c in enumerate(texts)}


def test_newest_row_moves_its_texts_as_one(spark):
    df = spark.createDataFrame([("k", 1, "a", "b", "c")], "k string, o int, p string, q string, r string")
    plan = latest_per_key(df, ["k"], ["o"])._jdf.queryExecution().executedPlan()
    exchanged = plan.toString().partition("Exchange hashpartitioning")[2]
    assert "_texts" in exchanged.partition("Project")[0]


def test_header_names():
    assert snake_case("City/Town") == "city_town"
    assert snake_case("Score (%), Adj") == "score_%_adj"
    assert snake_case("A - B") == "a___b"


def test_upsert_replaces_inserts_and_never_deletes(spark, workdir):
    path = f"{workdir}/t"
    schema = "k int, v string"
    upsert_table(spark.createDataFrame([(1, "a"), (2, "b")], schema), path, ["k"])
    src = spark.createDataFrame([(2, "c"), (3, "d")], schema)
    once = sorted(upsert_table(src, path, ["k"]).collect())
    twice = sorted(upsert_table(src, path, ["k"]).collect())
    assert once == twice == [(1, "a"), (2, "c"), (3, "d")]
    with pytest.raises(InvalidUpsertSource):
        upsert_table(spark.createDataFrame([(4, "x"), (4, "y")], schema), path, ["k"])
    with pytest.raises(InvalidUpsertSource):
        upsert_table(spark.createDataFrame([(None, "x")], schema), path, ["k"])
    with pytest.raises(tables.SchemaMismatch):
        upsert_table(spark.createDataFrame([(5, 1)], "k int, v int"), path, ["k"])
    assert sorted(tables.read(spark, path).collect()) == once


def test_schema_checked_append_by_name(spark, workdir):
    path = f"{workdir}/t"
    tables.replace(spark.createDataFrame([("a1", "b1")], "a string, b string"), path)
    schema = tables.read(spark, path).schema
    assert tables.schema_checked_append(spark.createDataFrame([("b2", "a2")], "b string, a string"),
                                        path, schema) == 1
    assert tables.schema_checked_append(spark.createDataFrame([("a3",)], "a string"), path, schema) == 1
    for bad in [spark.createDataFrame([("a", "b", "c")], "a string, b string, c string"),
                spark.createDataFrame([(1, "b")], "a int, b string")]:
        with pytest.raises(tables.SchemaMismatch):
            tables.schema_checked_append(bad, path, schema)
    assert sorted(tables.read(spark, path, schema).collect()) == \
        [("a1", "b1"), ("a2", "b2"), ("a3", None)]
    fresh = f"{workdir}/fresh"
    assert tables.schema_checked_append(spark.createDataFrame([("x",)], "a string"), fresh) == 1
    assert tables.read(spark, fresh).collect() == [("x",)]


def test_interrupted_swap_is_recovered(spark, workdir):
    path = f"{workdir}/t"
    tables.replace(spark.createDataFrame([(1,)], "x int"), path)
    tables.replace(spark.createDataFrame([(2,)], "x int"), path)
    # Simulate a stop between the two renames: the table folder moved aside.
    tables._rename(spark, path, tables._sibling(path, tables.PREVIOUS, "stopped"))
    assert tables.read(spark, path).collect() == [(2,)]


@pytest.mark.parametrize("ratings,last,exclude", [
    ([1, 5, 5, None, None], [0, 25, 25, 75, 75], [0, 50, 50, None, None]),
    ([4], [0], [0]),
    ([3, 3, 3], [0, 0, 0], [0, 0, 0]),
])
def test_percentile_nulls_last_and_excluded(spark, ratings, last, exclude):
    df = spark.createDataFrame([(i, "G", r) for i, r in enumerate(ratings)], "id int, g string, r int")
    a = with_peer_percentile(df, ["g"], "r", "p", nulls="last", size_col="n").orderBy("id").collect()
    b = with_peer_percentile(df, ["g"], "r", "p", nulls="exclude").orderBy("id").collect()
    assert [x["p"] for x in a] == last
    assert [x["p"] for x in b] == exclude
    assert all(x["n"] == len(ratings) for x in a)


def test_percentile_groups_null_keys_together(spark):
    df = spark.createDataFrame([(1, None, 1), (2, None, 2), (3, "X", 5)], "id int, g string, r int")
    got = {r["id"]: (r["p"], r["n"]) for r in
           with_peer_percentile(df, ["g"], "r", "p", size_col="n").collect()}
    assert got == {1: (0.0, 2), 2: (100.0, 2), 3: (0.0, 1)}


def test_utc_dates_ignore_session_time_zone(spark):
    from wardline.functions.columns import utc_date
    ts = dt.datetime(2023, 12, 31, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = df.select(utc_date("t").alias("d")).first()["d"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == dt.date(2023, 12, 31)


def test_gold_freshness_counts_calendar_days(spark):
    from wardline.plans.reports import gold_freshness
    built = dt.datetime(2025, 1, 1, 23, 59, tzinfo=dt.timezone.utc)
    card = spark.createDataFrame([(built,)], "_gold_ts timestamp")
    for as_of, want in [(dt.datetime(2025, 1, 2, 0, 1, tzinfo=dt.timezone.utc), (1, False)),
                        (dt.datetime(2025, 2, 1, 0, 0, tzinfo=dt.timezone.utc), (31, True)),
                        (built, (0, False))]:
        r = gold_freshness(card, as_of).first()
        assert (r["days_since_last_gold_build"], r["is_stale"]) == want


def test_group_size_counts_null_keys_as_a_group(spark):
    from wardline.operators.percentile import with_group_size
    df = spark.createDataFrame([(1, None), (2, None), (3, "X")], "id int, g string")
    got = {r["id"]: r["n"] for r in with_group_size(df, ["g"], "n").collect()}
    assert got == {1: 2, 2: 2, 3: 1}


def test_release_staged_removes_only_recorded_folders(spark, workdir):
    from wardline.session import release_staged
    keep = f"{workdir}/keep"
    tables.replace(spark.createDataFrame([(1,)], "x int"), keep)
    staged = tables.stage(spark.createDataFrame([(2,)], "x int"))
    assert tables.exists(spark, staged)
    assert release_staged(spark) >= 1
    assert not tables.exists(spark, staged) and tables.exists(spark, keep)


def test_batch_diff_reports_added_removed_and_changed_columns(spark):
    from wardline.plans.raw_reports import batch_diff
    raw = _raw_hospitals(spark, [
        ("b1", B1, "010001", "AL", "Yes", "3"),
        ("b1", B1, "020002", "AK", "No", "4"),
        ("b1", B1, "030003", "AZ", "Yes", "5"),
        ("b2", B2, "010001", "al", "No", "2"),
        ("b2", B2, "030003", "AZ", "Yes", "5"),
        ("b2", B2, "040004", "AR", "Yes", "1"),
    ])
    got = {r["hospital_id"]: (r["change"], r["changed_columns"]) for r in batch_diff(raw, "b1", "b2").collect()}
    assert got == {
        "010001": ("changed", ["has_emergency_services", "overall_rating"]),
        "020002": ("removed", []),
        "040004": ("added", []),
    }
