"""Approximate queries checked against exact answers within their error bounds."""

import pytest

from tests.conftest import duck
from wardline.plans import approx, gold_sql, silver_sql
from wardline.functions.columns import PLAIN_DECIMAL


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_peer_percentile_within_one_point(spark, request, folder):
    src = request.getfixturevalue(folder)
    got = {(r["hospital_id"], r["year"]): r for r in approx.approx_peer_percentile(spark, src).collect()}
    exact = duck(src, gold_sql.BENCHMARKS_SQL)
    assert len(got) == len(exact)
    for e in exact:
        g = got[(e["hospital_id"], e["year"])]
        assert abs(g["overall_rating_pctile_approx"] - e["overall_rating_pctile"]) <= 1.0
        assert g["peer_group_size"] == e["peer_group_size"]


@pytest.mark.parametrize("folder", ["sf01", "sf1", "odd"])
def test_distinct_facilities_within_five_percent(spark, request, folder):
    sf01 = request.getfixturevalue(folder)
    got = {r["state"]: r for r in approx.approx_hospitals_by_state(spark, sf01).collect()}
    key = silver_sql._key("facility_id")
    exact = duck(sf01, f"""SELECT upper(trim(state)) AS state, count(DISTINCT {key}) AS n,
                           count(*) AS rows FROM timely_care GROUP BY 1""")
    assert len(got) == len(exact)
    for e in exact:
        g = got[e["state"]]
        assert g["rows"] == e["rows"]
        if e["n"] < 100:
            assert g["facilities_approx"] == e["n"]
        else:
            assert abs(g["facilities_approx"] - e["n"]) <= 0.05 * e["n"]


def test_quartiles_within_rank_error(spark, sf01):
    got = {(r["state"], r["measure_id"]): r for r in approx.approx_measure_quantiles(spark, sf01).collect()}
    sql = f"""WITH {silver_sql.ALL_CURATED_CTE}
      SELECT state, measure_id, list_sort(list(CAST(score AS DOUBLE))) AS vals
      FROM silver_care_measure
      WHERE state IS NOT NULL AND regexp_matches(score, '{PLAIN_DECIMAL}')
      GROUP BY state, measure_id"""
    exact = duck(sf01, sql)
    assert len(got) == len(exact)
    for e in exact:
        vals, g = e["vals"], got[(e["state"], e["measure_id"])]
        n = len(vals)
        assert g["n_values"] == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            ranks = [i + 1 for i, v in enumerate(vals) if v == g[name]]
            assert ranks, f"{name} is not a value of the group"
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)
        assert g["p25"] <= g["p50"] <= g["p75"]
