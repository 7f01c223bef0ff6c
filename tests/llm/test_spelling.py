"""Spelling variants, against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from wardline.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def all_pairs(counts: dict[str, int]) -> dict[str, list[str]]:
    return {w: [o for o in counts if abs(len(w) - len(o)) < 2 and one_edit(w, o)] for w in counts}


def all_edits(counts: dict[str, int]) -> dict[str, list[str]]:
    """The same by writing out every word one edit away, for many short words."""
    letters = sorted({c for w in counts for c in w})
    near = {}
    for w in counts:
        cuts = [(w[:i], w[i:]) for i in range(len(w) + 1)]
        edits = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
        edits |= {a + c + b[1:] for a, b in cuts if b for c in letters}
        near[w] = [o for o in edits - {w} if o in counts]
    return near


def expected_forms(counts: dict[str, int], neighbours=all_pairs) -> dict[str, tuple]:
    near = neighbours(counts)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None
    out = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return out


def forms_of(df) -> dict[str, tuple]:
    rows = df.collect()
    assert len({r["word"] for r in rows}) == len(rows)
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}


def test_forms_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abcdéÿ", k=rng.randint(7, 9))) for _ in range(150)}
    for word in list(words):
        for _ in range(4):
            i = rng.randrange(len(word))
            words.add(rng.choice([word[:i] + word[i + 1:] + "a", word[:i] + "b" + word[i:],
                                  word[:i] + "é" + word[i + 1:], word + "ÿ"]))
    long = "ab" * 20_000
    words |= {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", long, long + "c", long[1:], long[:-1] + "x"}
    counts = {w: rng.choice([2, 3, 20, 20, 30, 400, 5000]) for w in words}
    df = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    want = expected_forms(counts)
    assert any(form and root != form for form, root, *_ in want.values())
    for symbols in (2, spelling.SYMBOLS):
        assert forms_of(spelling.spelling_forms(df, symbols=symbols)) == want


def test_chains_lead_to_their_last_form(spark):
    counts = {"a" * 7 + "b" * i: 2 * 10**i for i in range(8)}
    df = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    assert {root for _, root, *_ in forms_of(spelling.spelling_forms(df)).values()} == \
        {"a" * 7 + "b" * 7}


def expected_counts(rows) -> dict[str, int]:
    counts = Counter()
    lower = str.maketrans(spelling.UPPER, spelling.LOWER)
    for doc_id, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = run.translate(lower)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if h % 31 == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            counts[word] += len(word) >= 7
    return {w: n for w, n in counts.items() if n >= 2}


def test_words_of_documents(spark, docs, rows):
    want = expected_counts(rows)
    got = {r["word"]: r["n"] for r in spelling.word_counts(docs, slips=True).collect()}
    assert got == want and len(want) > 20
    plain = spelling.word_counts(docs.withColumns({"word": F.lit(1), "n": F.lit("x")}))
    assert plain.agg(F.sum("n")).first()[0] >= sum(want.values())
    assert forms_of(spelling.spelling_forms(spelling.word_counts(docs, slips=True))) == \
        expected_forms(want)


def test_given_documents(spark, sf001, workdir):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    got = forms_of(spelling.document_spellings(spark, sf001))
    assert got == expected_forms(expected_counts(rows), all_edits)


def test_no_documents(spark, docs):
    assert forms_of(spelling.spelling_forms(spelling.word_counts(docs.limit(0)))) == {}
