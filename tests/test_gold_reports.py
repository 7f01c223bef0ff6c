"""Scorecard, benchmarks and reports against independent SQL at sf0.01 and on odd data."""

import pytest

from tests.conftest import assert_same_rows, duck
from wardline.plans import gold, gold_sql, reports, reports_sql

CASES = [
    ("scorecard", gold.scorecard, gold_sql.SCORECARD_SQL, False),
    ("benchmarks", gold.benchmarks, gold_sql.BENCHMARKS_SQL, False),
    ("hospital_count", reports.dash_hospital_count, reports_sql.HOSPITAL_COUNT_SQL, False),
    ("average_rating", reports.dash_average_rating, reports_sql.AVERAGE_RATING_SQL, False),
    ("state_ratings", reports.dash_state_ratings, reports_sql.STATE_RATINGS_SQL, True),
    ("top_peers", reports.dash_top_peers, reports_sql.TOP_PEERS_SQL, True),
    ("bottom_peers", reports.dash_bottom_peers, reports_sql.BOTTOM_PEERS_SQL, True),
    ("histogram", reports.dash_percentile_histogram, reports_sql.PERCENTILE_HISTOGRAM_SQL, True),
    ("readmission_by_type", reports.dash_readmission_by_type,
     reports_sql.READMISSION_BY_TYPE_SQL, True),
    ("state_lookup", reports.dash_state_lookup, reports_sql.STATE_LOOKUP_TX_SQL, True),
    ("state_summary", reports.state_summary, reports_sql.STATE_SUMMARY_SQL, True),
    ("peer_group_summary", reports.peer_group_summary, reports_sql.PEER_GROUP_SUMMARY_SQL, True),
    ("top_rated", reports.top_rated_in_state, reports_sql.TOP_RATED_VA_SQL, True),
    ("key_uniqueness", reports.key_uniqueness_profile, reports_sql.KEY_UNIQUENESS_SQL, False),
    ("coverage", reports.coverage_profile, reports_sql.COVERAGE_SQL, False),
    ("measure_benchmarks", reports.state_measure_benchmarks,
     reports_sql.STATE_MEASURE_BENCHMARKS_SQL, False),
    ("heart_outcomes", gold.heart_outcomes_in_state, reports_sql.HEART_OUTCOMES_VA_SQL, False),
    ("rated_only", gold.peer_rating_percentile_rated_only,
     reports_sql.RATED_ONLY_PERCENTILE_SQL, False),
    ("long", gold.peer_benchmarks_long, reports_sql.PEER_BENCHMARKS_LONG_SQL, False),
    ("latest_run", reports.dash_latest_dq_run, reports_sql.LATEST_QUALITY_RUN_SQL, False),
    ("recent_results", reports.dq_recent_results, reports_sql.RECENT_QUALITY_RESULTS_SQL, True),
    ("bed_bands", gold.bed_size_band, reports_sql.BED_SIZE_BANDS_SQL, False),
    ("by_size", gold.peer_percentile_by_size, reports_sql.PERCENTILE_BY_SIZE_SQL, False),
    ("trend_summary", gold.readmission_trend_summary, reports_sql.READMISSION_TREND_SUMMARY_SQL,
     False),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_trends_match_sql(spark, request, folder, workdir):
    src = request.getfixturevalue(folder)
    got = gold.readmission_trends_build(spark, src, workdir)
    assert_same_rows(got, duck(src, reports_sql.READMISSION_TRENDS_SQL))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, request, folder, name, job, sql, ordered):
    src = request.getfixturevalue(folder)
    got = job(spark, src)
    want = duck(src, sql)
    cols = [c for c in got.columns if c != "_gold_ts"]
    assert_same_rows(got, want, cols, ordered=ordered)
