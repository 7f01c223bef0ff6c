"""Near copies against a comparison of all pairs, on rows made up for the test."""

from __future__ import annotations

import random
import re

import pytest

import corpus_pipeline
from wardline.llm import near_copies
from wardline.llm.components import connected_components


def made_up_rows():
    """A hub with many lightly and heavily edited copies, pairs, exact copies and odd rows."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 8))) for _ in range(900)]

    def edited(words, edits):
        words = list(words)
        for _ in range(edits):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        return " ".join(words)

    hub = rng.choices(vocabulary, k=150)
    texts = [edited(hub, rng.choice([0, 1, 2, 3, 5, 9])) for _ in range(150)]
    for _ in range(60):
        base = rng.choices(vocabulary, k=rng.randint(6, 300))
        texts += [" ".join(base).upper(), edited(base, rng.choice([0, 1, 3, 30]))]
    texts += ["two words", "two  WORDS\n", "two", None, "", " \n", None]
    rng.shuffle(texts)
    rows = [(i * 5 + 3, t) for i, t in enumerate(texts)]
    return [*rows, rows[0], (rows[1][0], rows[40][1]), (None, " ".join(hub))]


@pytest.mark.parametrize("limit, percent", [(500, 85), (20, 85), (500, 80), (20, 80)])
def test_components_match_all_pairs(spark, monkeypatch, limit, percent):
    monkeypatch.setattr(near_copies, "CELL_DOCUMENTS", limit)
    monkeypatch.setattr(near_copies, "REGION_DOCUMENTS", limit)
    rows = made_up_rows()
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
        size = min(5, len(words))
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
                    if words else set())
    root = {i: i for i, _ in rows if i is not None}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for n, (i, _) in enumerate(rows):
        for m, (j, _) in enumerate(rows[:n]):
            shared = len(sets[n] & sets[m])
            if None not in (i, j) and shared and 100 * shared >= percent * len(sets[n] | sets[m]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    expected = sorted(str((i, len(s), None if i is None else find(i), i is None or find(i) == i))
                      for (i, _), s in zip(rows, sets, strict=True))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = near_copies.near_copies(docs, percent).collect()
    assert sorted(str(tuple(r)) for r in got) == expected


def test_corpus_keeps_one_of_two_documents_at_four_fifths(spark):
    words = [f"w{i}" for i in range(104)]
    edited = [*words[:50], "other", *words[51:96]]
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in (words, edited)]
    assert 0.8 <= len(sets[0] & sets[1]) / len(sets[0] | sets[1]) < 0.85
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))],
                                 "doc_id bigint, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()] == [1]
    assert near_copies.without_near_copies(docs).count() == 2


def test_tasks_stay_small_when_a_region_is_large(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "CELL_DOCUMENTS", 10)
    monkeypatch.setattr(near_copies, "TASK_ROWS", 200)
    members = spark.range(600).selectExpr("binary('r') AS region", "binary(string(id)) AS digest")
    tasks = near_copies._dealt(members, "digest").groupBy("task").count().collect()
    assert sum(t["count"] for t in tasks) == 600 * 60
    assert max(t["count"] for t in tasks) <= 4 * 200


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 99), (99, 98), (7, 7)]
    got = connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(41)} | {
        98: 98, 99: 98, 100: 98}


def test_no_documents(spark):
    assert near_copies.near_copies(
        spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
