"""Curated builds against independent SQL, at sf0.01 and on the odd data."""

import pytest

from tests.conftest import assert_same_rows, duck
from wardline.plans import silver, silver_sql
from wardline.sources import raw as R


def without_build_time(df):
    return [c for c in df.columns if c != "_silver_ts"]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_curated_hospitals_match_sql(spark, request, folder):
    src = request.getfixturevalue(folder)
    got = silver.clean_hospitals(R.read_raw(spark, src, R.HOSPITAL))
    assert_same_rows(got, duck(src, silver_sql.CURATED_HOSPITALS_SQL), without_build_time(got))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_curated_measures_match_sql(spark, request, folder):
    src = request.getfixturevalue(folder)
    cur = silver.Curated(spark, src)
    for df, sql in [(cur.readmissions(), silver_sql.CURATED_READMISSIONS_SQL),
                    (cur.patient_experience(), silver_sql.CURATED_PATIENT_EXPERIENCE_SQL),
                    (cur.care(), silver_sql.CURATED_CARE_SQL)]:
        assert_same_rows(df, duck(src, sql), without_build_time(df))
