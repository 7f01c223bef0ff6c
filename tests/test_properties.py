"""Property tests: percentiles and newest-row selection against brute force in Python."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wardline.operators.dedup import latest_per_key
from wardline.operators.percentile import with_peer_percentile, with_peer_percentiles

ROWS = st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.one_of(st.none(), st.integers(0, 6))),
                min_size=1, max_size=40)
SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_percentile(rows, ascending=True):
    out = []
    for g, v in rows:
        peers = [w for h, w in rows if h == g]
        def ahead(w):
            if v is None:
                return w is not None
            if w is None:
                return False
            return w < v if ascending else w > v
        r = 1 + sum(ahead(w) for w in peers)
        n = len(peers)
        out.append(0.0 if n == 1 else 100.0 * (r - 1) / (n - 1))
    return out


@SETTINGS
@given(ROWS)
def test_percentile_matches_brute_force(spark, rows):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id int, g string, v int")
    got = with_peer_percentile(df, ["g"], "v", "p", size_col="n").orderBy("id").collect()
    want = brute_percentile(rows)
    assert [round(r["p"], 9) for r in got] == [round(w, 9) for w in want]
    assert all(0.0 <= r["p"] <= 100.0 for r in got)
    both = with_peer_percentiles(df, ["g"], [("v", "up", True), ("v", "down", False)]) \
        .orderBy("id").collect()
    assert [round(r["up"], 9) for r in both] == [round(w, 9) for w in want]
    assert [round(r["down"], 9) for r in both] == [round(w, 9) for w in brute_percentile(rows, False)]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2"]), st.one_of(st.none(), st.integers(0, 3)),
                          st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))),
                min_size=1, max_size=30))
def test_newest_row_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, o int, p string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["o"]).collect())

    def rank(row):
        return tuple((x is not None, x if x is not None else 0) for x in row[1:])

    want = sorted(max((r for r in rows if r[0] == k), key=rank) for k in {r[0] for r in rows})
    assert got == want
