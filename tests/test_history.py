"""Histories checked at every moment against builds of what had landed by then."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import defaultdict

import pytest

from tests.conftest import _norm, assert_same_rows, duck, rows_of, sort_key
from wardline.plans import gold as G
from wardline.plans import gold_sql, history, incidents, silver_sql
from wardline.sources import raw as R


def moments(src: str, table: str) -> list[dt.datetime]:
    found = duck(src, f"SELECT DISTINCT _ingest_ts AS t FROM {table} ORDER BY t")
    return [_norm(r["t"]) for r in found]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_valid_periods_give_the_curated_table_of_every_moment(spark, request, folder, workdir):
    src = request.getfixturevalue(folder)
    got = history.hospital_history_build(spark, src, workdir)
    columns = ["hospital_id", *history.DETAILS]
    rows = [(r[0], r[1], r[2], r[3:]) for r in rows_of(
        got, ["valid_from", "valid_to", "is_current", *columns])]
    for t in moments(src, "hospital_general"):
        valid = [r[3] for r in rows if r[0] <= t and (r[1] is None or t < r[1])]
        want = duck(src, silver_sql.CURATED_HOSPITALS_SQL, f"_ingest_ts <= TIMESTAMPTZ '{t}+00'")
        assert sorted(valid, key=sort_key) == sorted(
            (tuple(_norm(r[c]) for c in columns) for r in want), key=sort_key)
    assert all(current == (end is None) for _, end, current, _ in rows)
    by_hospital = defaultdict(list)
    for r in sorted(got.collect(), key=lambda r: (r["hospital_id"], r["version"])):
        by_hospital[r["hospital_id"]].append(r)
    for versions in by_hospital.values():
        assert [r["version"] for r in versions] == list(range(1, len(versions) + 1))
        for one, following in zip(versions, versions[1:]):
            assert one["valid_to"] <= following["valid_from"]
            assert one["valid_to"] < following["valid_from"] or one[5:] != following[5:]


def landings(spark, table: str, rows: list[dict]):
    """Raw rows made up for the tests; `day` is the landing day in January 2024."""
    columns = R.SOURCE_COLUMNS[table]
    made = [(*[r.get(c) for c in columns], dt.datetime(2024, 1, r["day"]), "f.csv", f"b{r['day']}")
            for r in rows]
    fields = ", ".join(f"{c} string" for c in columns)
    return spark.createDataFrame(
        made, f"{fields}, _ingest_ts timestamp, _source_file string, _batch_id string")


def test_returning_details_and_missing_states_open_new_periods(spark):
    steps = [(1, "Oak", "TX"), (2, "Oak", "tx "), (3, "Elm", "TX"), (4, "Oak", "TX"),
             (5, "Oak", None), (7, "Oak", "TX")]
    raw = landings(spark, R.HOSPITAL, [
        {"facility_id": "1", "facility_name": n, "state": s, "day": d} for d, n, s in steps])
    got = [(r["version"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day,
            r["hospital_name"]) for r in history.hospital_periods(raw).orderBy("version").collect()]
    assert got == [(1, 1, 3, "Oak"), (2, 3, 4, "Elm"), (3, 4, 5, "Oak"), (4, 7, None, "Oak")]


def test_restatements_are_counted(spark):
    rates = {"A": ["0.1", "0.10", "0.2", "0.1"], "B": ["0.1", None, "N/A", "0.1"],
             "C": ["0.3", "0.3"], "D": [None, "0.4"]}
    raw = landings(spark, R.READMISSIONS, [
        {"facility_id": f"00000{k}", "measure_id": "m", "start_date": "07/01/2020", "day": 1 + i,
         "predicted_readmission_rate": v} for k, vs in rates.items() for i, v in enumerate(vs)])
    twice = raw.unionByName(raw)
    got = {r["hospital_id"][-1]: (r["publications"], r["restatements"], r["first_rate"],
                                  r["latest_rate"], r["first_published"].day, r["last_restated"].day)
           for r in history.restatements(twice).collect()}
    tenth, four = decimal.Decimal("0.1000"), decimal.Decimal("0.4000")
    assert got == {"A": (4, 2, tenth, tenth, 1, 4), "B": (4, 2, tenth, tenth, 1, 4),
                   "D": (2, 1, None, four, 1, 2)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_restated_rates_equal_a_walk_through_all_builds(spark, request, folder):
    src = request.getfixturevalue(folder)
    seen = defaultdict(list)
    for t in moments(src, "readmissions"):
        for r in duck(src, silver_sql.CURATED_READMISSIONS_SQL, f"_ingest_ts = TIMESTAMPTZ '{t}+00'"):
            seen[r["hospital_id"], r["measure_id"], r["start_date"]].append(
                (t, r["predicted_readmission_rate"]))
    want = {}
    for key, steps in seen.items():
        changes = [b[0] for a, b in zip(steps, steps[1:]) if a[1] != b[1]]
        if changes:
            want[key] = (len(steps), len(changes), steps[0][1], steps[-1][1], steps[0][0],
                         changes[-1])
    got = {tuple(r)[:3]: tuple(_norm(v) if isinstance(v, dt.datetime) else v for v in tuple(r)[3:])
           for r in history.restated_readmission_rates(spark, src).collect()}
    assert got == want and want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_features_equal_the_scorecard_before_publication(spark, request, folder, workdir):
    src = request.getfixturevalue(folder)
    figures = ("overall_rating", *G.MEASURE_COLUMNS)
    got = rows_of(history.readmission_feature_history(spark, src, workdir),
                  ["published_at", "hospital_id", *figures])
    assert got
    for t in {r[0] for r in got}:
        card = {r["hospital_id"]: tuple(_norm(r[c]) for c in figures) for r in duck(
            src, gold_sql.SCORECARD_SQL, f"_ingest_ts < TIMESTAMPTZ '{t}+00'")}
        for r in got:
            if r[0] == t:
                assert r[2:] == pytest.approx(card.get(r[1], (None,) * len(figures)))


def test_first_results_ignore_later_corrections(spark, sf001):
    raw = landings(spark, R.READMISSIONS, [
        {"facility_id": "1", "measure_id": history.RESULT_MEASURE, "start_date": "2020-07-01",
         "day": day, "excess_readmission_ratio": ratio}
        for day, ratio in [(1, "N/A"), (2, "1.01"), (2, "0.9"), (3, "0.8")]])
    (row,) = history.first_results(raw).collect()
    assert (row["published_at"].day, str(row["excess_readmission_ratio"]),
            row["exceeds_expected"]) == (2, "1.0100", True)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_traced_values_give_every_figure(spark, request, folder):
    src = request.getfixturevalue(folder)
    got = history.scorecard_lineage(spark, src).collect()
    keys = [(r["hospital_id"], r["scorecard_column"], r["start_date"]) for r in got]
    assert len(set(keys)) == len(keys)
    scales = {m[0]: m[5] for m in G.MEASURES} | {"overall_rating": 0}
    values = defaultdict(list)
    for r in got:
        values[r["hospital_id"], r["scorecard_column"]].append(
            (decimal.Decimal(r["raw_value"].strip()), r["scorecard_value"]))
    figures = {(r["hospital_id"], c): float(r[c]) for r in duck(src, gold_sql.SCORECARD_SQL)
               for c in scales if r[c] is not None}
    assert set(values) == set(figures)
    for (hospital, column), pairs in values.items():
        mean = sum(v for v, _ in pairs) / len(pairs)
        rounded = mean.quantize(decimal.Decimal(1).scaleb(-scales[column]), decimal.ROUND_HALF_UP)
        assert float(rounded) == figures[hospital, column] == pairs[0][1]
    raw_rows = {(r["f"], r["b"], r["v"]) for r in duck(
        src, "SELECT _source_file AS f, _batch_id AS b, score AS v FROM timely_care")}
    traced = {(r["_source_file"], r["_batch_id"], r["raw_value"]) for r in got
              if r["scorecard_column"] in ("ed_wait_time_minutes", "sepsis_care_pct")}
    assert traced and traced <= raw_rows


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_incidents_match_sql(spark, request, folder):
    src = request.getfixturevalue(folder)
    assert_same_rows(incidents.dq_incident_history(spark, src), duck(src, incidents.INCIDENTS_SQL))


def test_incidents_of_a_log_with_gaps_and_repeated_rows(spark):
    # A log made up for the test: (run, check, severity, result, rows failed).
    log = [("1", "a", "SOFT", "pass", 0), ("2", "a", "SOFT", "fail", 5), ("2", "b", "HARD", "pass", 0),
           ("3", "b", "WARN", "warn", 0), ("4", "a", "HARD", "fail", 2), ("4", "a", "HARD", "pass", 9),
           ("5", "a", "SOFT", "pass", 0), ("6", "a", "WARN", "warn", 1)]
    df = spark.createDataFrame(
        [(run, dt.datetime(2024, 1, int(run)), "t", *rest, "") for run, *rest in log + log[1:4]],
        "batch_id string, run_ts timestamp, table string, check string, severity string, "
        "result string, rows_failed bigint, detail string")
    got = sorted((r["check"], r["first_batch_id"], r["severity"], r["started_at"].day,
                  r["recovered_at"] and r["recovered_at"].day, r["bad_runs"], r["max_rows_failed"])
                 for r in incidents.incidents(df).collect())
    assert got == [("a", "2", "HARD", 2, 5, 2, 5), ("a", "6", "WARN", 6, None, 1, 1),
                   ("b", "3", "WARN", 3, None, 1, 0)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_each_year_has_the_scorecard_of_its_own_landings(spark, request, folder, workdir):
    src = request.getfixturevalue(folder)
    got = {(r["hospital_id"], r["year"]): r for r in history.scorecard_by_year(
        spark, src, workdir).collect()}
    columns = ["hospital_id", "hospital_name", "state", "hospital_type", "overall_rating",
               *G.MEASURE_COLUMNS, "_source_batch_id"]
    years = {t.year for t in moments(src, "hospital_general")}
    want = {}
    for year in years:
        for r in duck(src, gold_sql.SCORECARD_SQL, f"year(timezone('UTC', _ingest_ts)) = {year}"):
            want[r["hospital_id"], year] = r
    assert got.keys() == want.keys() and len(years) > 1
    for (hospital, year), row in got.items():
        assert [_norm(row[c]) for c in columns] == [
            pytest.approx(v) if isinstance(v, float) else v
            for v in (_norm(want[hospital, year][c]) for c in columns)]
        before = want.get((hospital, year - 1), {})
        for column, change in (("overall_rating", "rating_change"),
                               ("readmission_rate_overall", "readmission_rate_change")):
            now, then = row[column], before.get(column)
            missing = now is None or then is None
            assert _norm(row[change]) == (None if missing else pytest.approx(float(now) - float(then)))
