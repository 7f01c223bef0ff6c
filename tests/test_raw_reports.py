"""Raw-table reports against independent SQL."""

import pytest

from tests.conftest import assert_same_rows, duck
from wardline.plans import raw_reports, raw_reports_sql

CASES = [
    ("batch_row_counts", raw_reports.batch_row_counts, raw_reports_sql.BATCH_ROW_COUNTS_SQL, False),
    ("ingest_summary", raw_reports.ingest_summary, raw_reports_sql.INGEST_SUMMARY_SQL, True),
    ("batch_history", raw_reports.raw_batch_history, raw_reports_sql.HOSPITAL_BATCH_HISTORY_SQL,
     False),
    ("orphans", raw_reports.orphan_facility_report, raw_reports_sql.ORPHAN_FACILITIES_SQL, False),
    ("vocabulary", raw_reports.measure_vocabulary_map, raw_reports_sql.VOCABULARY_MAP_SQL, False),
    ("snapshot", raw_reports.hospital_snapshot_as_of, raw_reports_sql.SNAPSHOT_2022_SQL, False),
    ("batch_diff", raw_reports.hospital_batch_diff, raw_reports_sql.HOSPITAL_BATCH_DIFF_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, request, folder, name, job, sql, ordered):
    src = request.getfixturevalue(folder)
    assert_same_rows(job(spark, src), duck(src, sql), ordered=ordered)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_incremental_merge_matches_sql(spark, request, folder, workdir):
    src = request.getfixturevalue(folder)
    got = raw_reports.incremental_silver_merge(spark, src, warehouse=workdir)
    cols = [c for c in got.columns if c != "_silver_ts"]
    want = duck(src, raw_reports_sql.INCREMENTAL_MERGE_SQL)
    assert_same_rows(got, want, cols)
    # A second merge with the same input changes nothing.
    again = raw_reports.incremental_merge(
        raw_reports.R.read_raw(spark, src, raw_reports.R.HOSPITAL), f"{workdir}/silver_hospital")
    assert_same_rows(again, want, cols)
