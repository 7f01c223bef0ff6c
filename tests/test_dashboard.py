"""The dashboard extract against the SQL of each tile."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tests.conftest import _norm, duck
from wardline.plans import dashboard, reports_sql

TILES = {
    "dash_hospital_count": reports_sql.HOSPITAL_COUNT_SQL,
    "dash_average_rating": reports_sql.AVERAGE_RATING_SQL,
    "dash_state_ratings": reports_sql.STATE_RATINGS_SQL,
    "dash_top_peers": reports_sql.TOP_PEERS_SQL,
    "dash_bottom_peers": reports_sql.BOTTOM_PEERS_SQL,
    "dash_percentile_histogram": reports_sql.PERCENTILE_HISTOGRAM_SQL,
    "dash_readmission_by_type": reports_sql.READMISSION_BY_TYPE_SQL,
}


def tile_rows(extract) -> dict[str, list[dict]]:
    """Per tile, its rows in order, put together again from their columns."""
    rows: dict = defaultdict(lambda: defaultdict(dict))
    for r in extract.collect():
        assert r.text_value is None or r.number_value is None
        assert r.column_name not in rows[r.tile][r.position]
        value = r.number_value if r.text_value is None else r.text_value
        rows[r.tile][r.position][r.column_name] = value
    assert all(sorted(t) == list(range(1, len(t) + 1)) for t in rows.values())
    return {name: [t[i] for i in sorted(t)] for name, t in rows.items()}


def expected(rows: list[dict]) -> list[dict]:
    return [{c: v if v is None or isinstance(v, str) else pytest.approx(float(v))
             for c, v in ((c, _norm(v)) for c, v in r.items())} for r in rows]


def test_tiles_equal_their_sql_and_wait_for_the_next_build(spark, sf001, sf01, workdir):
    got = tile_rows(dashboard.dashboard_extract(spark, sf01, workdir))
    for tile, sql in TILES.items():
        assert got[tile] == expected(duck(sf01, sql)), tile
    lookup = got["dash_state_lookup"]
    assert [r for r in lookup if r["state"] == "TX"] == expected(
        duck(sf01, reports_sql.STATE_LOOKUP_TX_SQL))
    assert [r["state"] for r in lookup] == sorted(r["state"] for r in lookup)
    assert len(lookup) == duck(sf01, reports_sql.COVERAGE_SQL)[0]["hospitals"]
    # Other raw tables change nothing while gold is stored.
    assert tile_rows(dashboard.dashboard_extract(spark, sf001, workdir)) == got
