"""Web archives: write pages as WARC records, and merge the archives' indexes into one history.

Archives are gzip members, one per record, as crawlers write them. A page whose payload an earlier
page holds already becomes a revisit that points to it. Reading an archive gives a run of captures
sorted by URL key, time and page. Samples of the runs cut the keys into ranges, and each range is
merged from the parts that the runs have there, with a loser tree; ranges in order are the capture
history of everything archived.

A NULL or empty html is an empty payload, and a NULL url has the empty key. Rows that repeat a page
id get a record each. A NULL page_id counts as later than any other.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import string
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.batches import in_slices
from wardline.session import staged_dir
from wardline.sources import tables

#: Shorter payloads are archived each time.
MIN_REVISIT_BYTES = 100
#: Compressed size from which a task begins a new archive. Reading holds a few archives in memory.
ARCHIVE_BYTES = 32_000_000
#: Captures that one task merges, about.
RANGE_CAPTURES = 200_000
#: Repeated payloads that are sent to every task, at some 50 bytes each; more are joined by key,
#: with the pages of one payload dealt over several tasks.
BROADCAST_DIGESTS, SALTS = 200_000, 32

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("url_key string, captured_at string, page_id bigint, record_type string, "
           "refers_to bigint, payload_bytes bigint, payload_digest string, archive string, "
           "offset bigint, length bigint")
COLUMNS = [field.split()[0] for field in CAPTURE.split(", ")]


# --- writing ---------------------------------------------------------------------

def with_first_copies(pages: DataFrame, broadcast_limit: int = BROADCAST_DIGESTS) -> DataFrame:
    """Pages with their payload, its SHA-256 in `digest` and, for revisits, the page in `refers_to`."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary")
                         .alias("payload")).withColumn("digest", F.sha2("payload", 256))
    copies = pages.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    first = pages.sparkSession.read.parquet(tables.stage(copies.select("digest", "first")))
    if first.count() <= broadcast_limit:
        joined = pages.join(F.broadcast(first), "digest", "left")
    else:
        salts = F.sequence(F.lit(0), F.lit(SALTS - 1))
        joined = pages.withColumn("salt", F.pmod(F.hash("page_id"), F.lit(SALTS))).join(
            first.withColumn("salt", F.explode(salts)), ["digest", "salt"], "left")
    later = F.coalesce(F.col("page_id") > F.col("first"), F.col("first").isNotNull())
    return joined.select("page_id", "url", "payload", "digest", F.when(later, F.col("first"))
                         .alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, archived_at: dt.datetime,
                   archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write every page of (page_id, url, html) as a record of the archives in a new folder.

    Spark's text writer stores and commits the files, so a lost task leaves nothing behind. It ends
    each row with a separator: that is the last byte of a gzip member, which is zero for records
    below 16 MB; longer ones are followed by an empty member.
    """
    date = archived_at.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, size = 0, 0
        for batch in in_slices(batches):
            members, archives = [], []
            for page in batch.to_pylist():
                member = _compressed(record_of(page, date))
                if size and size + len(member) > archive_bytes:
                    archive, size = archive + 1, 0
                size += len(member)
                members.append(member[:-1])
                archives.append(archive)
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary()),
                                              pa.array(archives, pa.int32())], ["member", "archive"])

    rows = with_first_copies(pages).mapInArrow(records, "member binary, archive int")
    rows.select(F.col("member").cast("string"), "archive").write.partitionBy("archive") \
        .option("lineSep", "\0").option("compression", "none").text(folder)


def _compressed(record: bytes) -> bytes:
    member = zlib.compress(record, 6, wbits=31)
    return member if member[-1] == 0 else member + zlib.compress(b"", wbits=31)


def record_of(page: dict, date: str) -> bytes:
    """The WARC record of one page: a response, or a revisit if `refers_to` is set."""
    payload, original = page["payload"], page["refers_to"]
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<{record_id(page['page_id'])}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{record_id(original)}>"}
        payload = b""
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"WARC/1.1\r\n%sContent-Length: %d\r\n\r\n%s%s\r\n\r\n" % (
        head.encode(), len(http) + len(payload), http, payload)


def record_id(page_id: int | None) -> str:
    """A version 8 UUID that holds the page id; without one, a random version 4 UUID."""
    if page_id is None:
        return uuid.uuid4().urn
    high, low = divmod(page_id % 2**64, 2**62)
    return uuid.UUID(int=(0x8000 | high) << 64 | 0b10 << 62 | low).urn


def page_of(urn: str | None) -> int | None:
    """The page id in a record id made by `record_id`."""
    record = uuid.UUID(urn.strip("<>")) if urn else None
    if record is None or record.version != 8:
        return None
    page = (record.int >> 64 & 3) << 62 | record.int & (2**62 - 1)
    return page - 2**64 if page >= 2**63 else page


# --- reading ---------------------------------------------------------------------

def url_key(url: str) -> str:
    """Sort key that puts the pages of a site together: reversed host, path, ordered parameters."""
    try:
        parts = urlsplit(url.strip().lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:  # not a URL
        return url.lower()
    query = "&".join(sorted(parts.query.split("&")))
    return (",".join(reversed(host.split("."))) + ")" + (parts.path or "/")
            + (f"?{query}" if query else "")) if host else url.lower()


def members_of(archive: bytes, piece: int = 65_536) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each gzip member that is not empty."""
    view, start = memoryview(archive), 0
    while start < len(view):
        gunzip, content, end = zlib.decompressobj(wbits=31), io.BytesIO(), start
        while not gunzip.eof:
            if end >= len(view):
                raise ValueError(f"the archive ends inside the record at {start}")
            content.write(gunzip.decompress(view[end:end + piece]))
            end = min(end + piece, len(view))
        end -= len(gunzip.unused_data)
        if content.tell():
            yield start, end - start, content.getvalue()
        start = end


def capture_of(record: bytes) -> dict:
    """The index entry of one record; a payload that does not fit its digest is an error."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    size = int(http.rpartition(b"Content-Length: ")[2])
    if fields["WARC-Type"] == "response" and (
            len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    return {"url_key": url_key(fields.get("WARC-Target-URI", "")),
            "captured_at": fields["WARC-Date"], "page_id": page_of(fields["WARC-Record-ID"]),
            "record_type": fields["WARC-Type"], "refers_to": page_of(fields.get("WARC-Refers-To")),
            "payload_bytes": size, "payload_digest": digest}


def sort_key(capture: dict) -> tuple:
    page = capture["page_id"]
    return capture["url_key"], capture["captured_at"], page is None, page or 0


def index_runs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per archive: its name and its captures in order."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, rows=1):
            name, archive = batch["path"][0].as_py(), batch["content"][0].as_buffer()
            run = sorted(({**capture_of(record), "archive": name, "offset": start, "length": length}
                          for start, length, record in members_of(archive)), key=sort_key)
            yield pa.RecordBatch.from_arrays([batch["path"], pa.array([run], RUN)],
                                             ["run", "captures"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", "content").mapInArrow(
        scan, f"run string, captures array<struct<{CAPTURE.replace(' ', ':').replace(',:', ',')}>>")


RUN = pa.list_(pa.struct([(name, pa.string() if "string" in field else pa.int64())
                          for name, field in zip(COLUMNS, CAPTURE.split(", "))]))


# --- merging ---------------------------------------------------------------------

class LoserTree:
    """The smallest item of several sorted lists at a time, in one comparison per level."""

    def __init__(self, runs: list[list[dict]]):
        self.items = [iter(run) for run in runs]
        self.heads = [self._next(i) for i in range(len(runs))]
        self.losers = [0] * len(runs)
        self.winner = self._play(1)

    def _next(self, run: int) -> tuple:
        item = next(self.items[run], None)
        return (True,) if item is None else (False, sort_key(item), run, item)

    def _play(self, node: int) -> int:
        """The winning run below a node; losers stay at the nodes where they lost."""
        if node >= len(self.heads):
            return node - len(self.heads)
        a, b = self._play(2 * node), self._play(2 * node + 1)
        self.losers[node] = b if self.heads[a] <= self.heads[b] else a
        return a if self.losers[node] == b else b

    def __iter__(self) -> Iterator[dict]:
        while not self.heads[self.winner][0]:
            run = self.winner
            yield self.heads[run][3]
            self.heads[run] = self._next(run)
            node = (run + len(self.heads)) // 2
            while node:
                if self.heads[self.losers[node]] < self.heads[run]:
                    run, self.losers[node] = self.losers[node], run
                node //= 2
            self.winner = run


def merged_history(runs: DataFrame, range_captures: int = RANGE_CAPTURES) -> DataFrame:
    """All captures of the runs; (`key_range`, `place`) is their order by URL key, time and page.

    The driver sees one key for every eighth of a range. A range takes a row from each run with
    captures in it, so there are never more such rows than captures.
    """
    spark = runs.sparkSession
    runs = spark.read.schema(runs.schema).parquet(tables.stage(runs))
    total = runs.agg(F.sum(F.size("captures"))).first()[0] or 0
    step = max(1, range_captures // 8)
    phase = F.pmod(F.hash("run"), F.lit(step))
    sample = F.filter("captures", lambda c, i: (i + phase) % step == 0)
    keys = sorted(sort_key(r["c"].asDict()) for r in runs.select(F.explode(sample).alias("c"))
                  .select(F.struct("c.url_key", "c.captured_at", "c.page_id").alias("c"))
                  .toLocalIterator()) if total > range_captures else []
    bounds = keys[8::8]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, rows=1):
            run = batch["captures"][0].as_py()
            parts, start = [], 0
            while start < len(run):
                key_range = bisect_right(bounds, sort_key(run[start]))
                end = len(run) if key_range == len(bounds) else bisect_left(
                    run, bounds[key_range], start, key=sort_key)
                parts.append((key_range, run[start:end]))
                start = end
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[0] for p in parts], pa.int32()), pa.array([p[1] for p in parts], RUN)],
                ["key_range", "captures"])

    def merge(table: pa.Table) -> pa.Table:
        merged = pa.array(LoserTree(table["captures"].to_pylist()), RUN.value_type)
        return pa.table([pa.repeat(table["key_range"][0], len(merged)),
                         pa.array(range(1, len(merged) + 1), pa.int64()), *merged.flatten()],
                        ["key_range", "place", *COLUMNS])

    captures = runs.schema["captures"].dataType.simpleString()
    return runs.select("captures").mapInArrow(cut, f"key_range int, captures {captures}").groupBy(
        "key_range").applyInArrow(merge, f"key_range int, place bigint, {CAPTURE}")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages of a folder and return the capture history read from the archives."""
    folder = staged_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), folder,
                   dt.datetime.now(dt.timezone.utc))
    return merged_history(index_runs(spark, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key",
        "captured_at", "key_range", "place", "archive", "offset", "length")
