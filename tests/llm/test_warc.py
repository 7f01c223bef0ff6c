"""Archives read by an independent gzip reader, and histories against a plain sort."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import hashlib
import random

import pytest

from wardline.llm import warc

ARCHIVED = dt.datetime(2024, 5, 6, 7, 8, 9, tzinfo=dt.timezone.utc)
SCHEMA = "page_id bigint, url string, html string, digest string, salt int"


def expected(rows) -> list[tuple]:
    """What each record should say, for rows (page_id, url, html)."""
    first = {}
    for page, _, html in rows:
        if len((html or "").encode()) >= 100:
            first.setdefault(html, []).append(page)
    out = []
    for page, _, html in rows:
        ids = [p for p in first.get(html, []) if p is not None]
        original = min(ids) if ids and page != min(ids) else None
        payload = (html or "").encode()
        out.append((page, len(payload), hashlib.sha256(payload).hexdigest(),
                    "response" if original is None else "revisit", original))
    return sorted(out, key=repr)


def facts(rows) -> list[tuple]:
    return sorted(((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"],
                    r["refers_to"]) for r in rows), key=repr)


def made_up_pages() -> list[tuple]:
    rng = random.Random(5)
    texts = [f"<p>{i} é漢 " + "x" * rng.choice([10, 80, 200]) + "\r\n\r\nWARC/1.1\r\n\0" * (i % 3)
             for i in range(25)] + [None, "", "a" * 100, "é" * 50, "b" * 99]
    urls = ["http://www.b.example/", "https://a.example:8080/x?b=2&a=1#top", "no url", None, "",
            "http://[broken", "http://c.example/ spaced\r\nInjected: header"]
    rows = [(i, rng.choice(urls), rng.choice(texts)) for i in range(400)]
    return [*rows, rows[0], rows[0], (-5, urls[0], texts[2]), (2**63 - 1, urls[0], texts[2]),
            (None, urls[0], texts[2]), (None, None, None)]


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    rows = made_up_pages()
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(5)
    folder = str(tmp_path_factory.mktemp("archives") / "new")
    warc.write_archives(df, folder, ARCHIVED, archive_bytes=5_000)
    return rows, folder


def test_archives_hold_whole_records(archived):
    rows, folder = archived
    files = glob.glob(f"{folder}/*/part-*")
    assert len(files) > 5
    payloads = []
    for file in files:
        data = gzip.open(file).read()
        while data:
            head, _, data = data.partition(b"\r\n\r\n")
            assert head.startswith(b"WARC/1.1\r\nWARC-Type: re") and b"\r\nInjected" not in head
            size = int(head.rpartition(b"Content-Length: ")[2])
            if b"WARC-Type: response" in head:
                payloads.append(data[:size].partition(b"\r\n\r\n")[2])
            assert data[size:size + 4] == b"\r\n\r\n"
            data = data[size + 4:]
    wanted = {e[0]: e for e in expected(rows)}
    assert len(payloads) == sum(e[3] == "response" for e in expected(rows))
    assert {hashlib.sha256(p).hexdigest() for p in payloads} == {e[2] for e in wanted.values()}


@pytest.mark.parametrize("range_captures", [8, 40, 10**6])
def test_history_is_complete_and_in_order(spark, archived, range_captures):
    rows, folder = archived
    got = [r.asDict() for r in warc.merged_history(warc.index_runs(spark, folder), range_captures)
           .orderBy("key_range", "place").collect()]
    assert facts(got) == expected(rows)
    keys = [warc.sort_key(r) for r in got]
    assert keys == sorted(keys)
    assert (len({r["key_range"] for r in got}) > 5) == (range_captures < 100)
    one = got[100]
    with open(one["archive"].removeprefix("file:"), "rb") as file:
        file.seek(one["offset"])
        record = warc.capture_of(gzip.decompress(file.read(one["length"])))
    assert record["page_id"] == one["page_id"] and record["captured_at"] == "2024-05-06T07:08:09Z"


def test_first_copies_are_the_same_when_joined_by_key(spark):
    df = spark.createDataFrame([(*r, "", 1) for r in made_up_pages()], SCHEMA)
    sent, joined = (sorted(map(repr, warc.with_first_copies(df, limit).collect()))
                    for limit in (10**6, 0))
    assert sent == joined


def test_records_above_16_megabytes(spark, workdir):
    rows = [(1, "http://a.example/", "ab" * 9_000_000), (2, "http://a.example/", "small")]
    df = spark.createDataFrame([(*r, "", 1) for r in rows], SCHEMA).coalesce(1)
    warc.write_archives(df, f"{workdir}/new", ARCHIVED)
    assert facts(warc.merged_history(warc.index_runs(spark, f"{workdir}/new")).collect()) == \
        expected(rows)


def test_damaged_archives_are_errors():
    page = {"page_id": 1, "url": "u", "payload": b"text", "refers_to": None,
            "digest": hashlib.sha256(b"text").hexdigest()}
    record = warc.record_of(page, "2024-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        warc.capture_of(record.replace(b"text\r", b"tent\r"))
    with pytest.raises(ValueError):
        list(warc.members_of(gzip.compress(record)[:-9]))


@pytest.mark.parametrize("count", range(1, 10))
def test_loser_tree_merges_any_number_of_runs(count):
    rng = random.Random(count)
    runs = [sorted(({"url_key": rng.choice("abc"), "captured_at": "", "page_id": rng.choice(
        [None, *range(9)])} for _ in range(rng.randint(0, 12))), key=warc.sort_key)
        for _ in range(count)]
    assert list(map(warc.sort_key, warc.LoserTree(runs))) == \
        sorted(warc.sort_key(c) for run in runs for c in run)


def test_given_pages(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/pages.parquet").collect()
    got = warc.archived_pages(spark, sf001)
    assert facts(got.collect()) == expected([(r["page_id"], r["url"], r["html"]) for r in rows])


def test_no_pages(spark, workdir):
    warc.write_archives(spark.createDataFrame([], SCHEMA), f"{workdir}/new", ARCHIVED)
    assert warc.merged_history(warc.index_runs(spark, f"{workdir}/new")).collect() == []
