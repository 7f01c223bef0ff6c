"""Byte-level BPE: encode texts to token ids and decode ids back to text.

A text is cut at added tokens, then into pretokens. The symbols of a pretoken form a doubly
linked list; a priority queue holds the adjacent pairs by merge rank and position. Popping the
lowest rank joins a pair and queues its two new neighbours; entries whose symbols have changed
since they were queued are stale and skipped. Decoding concatenates vocabulary strings.

Merged pretokens are kept for the texts that follow, in a table that replaces the one before it when
full; words still in use move over. A table holds no more than its limit or the distinct pretokens
of one text, and results do not depend on it.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import itertools
import json
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.llm.batches import in_slices

#: How a byte-level tokenizer splits text into pretokens.
PRETOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Merged pretokens in a table, and the longest pretoken worth keeping.
KEPT_PRETOKENS, KEPT_LENGTH = 200_000, 64


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take letters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class BytePairCodec:
    """Encoder and decoder of one vocabulary, given the text of its JSON file."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        letters = byte_letters()
        byte_of = {letter: b for b, letter in letters.items()}
        vocab = spec["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.joined = [vocab[a + b] for a, b in pairs]
        self.byte_ids = [vocab[letters[b]] for b in range(256)]
        self.strings = {i: bytes(byte_of[c] for c in token) for token, i in vocab.items()}
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self.strings |= {i: content.encode() for content, i in self.added.items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = (
            regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")")
            if self.added else None
        )
        self.pretokens = regex.compile(PRETOKENS)
        self.kept: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.id_texts = {i: str(i) for i in self.strings}

    def merge(self, data: bytes) -> tuple[int, ...]:
        """Token ids of one pretoken."""
        ranks, joined = self.ranks, self.joined
        symbols: list[int | None] = [self.byte_ids[b] for b in data]
        count = len(symbols)
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        # The rank of each symbol with the one after it; a queue entry is rank * count + position.
        pair_ranks = [*map(ranks.get, zip(symbols, symbols[1:])), None]
        queue = [rank * count + i for i, rank in enumerate(pair_ranks) if rank is not None]
        heapq.heapify(queue)
        while queue:
            rank, left = divmod(heapq.heappop(queue), count)
            if pair_ranks[left] != rank:
                continue  # stale: one of the two symbols has been merged since
            right = after[left]
            symbols[left], symbols[right], pair_ranks[right] = joined[rank], None, None
            after[left] = after[right]
            if after[left] < count:
                before[after[left]] = left
            for i in (before[left], left):
                if i >= 0:
                    follower = symbols[after[i]] if after[i] < count else None
                    pair_ranks[i] = rank = ranks.get((symbols[i], follower))
                    if rank is not None:
                        heapq.heappush(queue, rank * count + i)
        return tuple(s for s in symbols if s is not None)

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        parts = self.added_pattern.split(text) if self.added_pattern else [text]
        for part in parts:
            if part in self.added:
                ids.append(self.added[part])
            else:
                ids += self.encode_pretokens(self.pretokens.findall(part))
        return ids

    def encode_pretokens(self, words: list[str]) -> list[int]:
        """Token ids of consecutive pretokens; each distinct one is merged at most once."""
        new = set(words).difference(self.kept)
        if len(self.kept) + len(new) > KEPT_PRETOKENS:
            self.older, self.kept = self.kept, {}
            new = set(words)
        for word in new:
            self.kept[word] = self.older.get(word) or self.merge(word.encode())
        ids = list(itertools.chain.from_iterable(map(self.kept.__getitem__, words)))
        for word in new:
            if len(word) > KEPT_LENGTH:
                del self.kept[word]
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def shared_codec(vocabulary_json: str) -> BytePairCodec:
    """One codec for all tasks of a Python worker, so that merged pretokens stay known."""
    return BytePairCodec(vocabulary_json)


def read_vocabulary(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Text of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)) as file:
        return file.read()


def encode_column(
    docs: DataFrame, vocabulary_json: str, text: str = "text", ids: str = "token_ids"
) -> DataFrame:
    """`docs` with the token ids of `text` as an array column `ids` (a NULL text: no ids)."""
    return _apply(docs, vocabulary_json, text, ids, "array<int>", pa.list_(pa.int32()), _encoded)


def decode_column(
    docs: DataFrame, vocabulary_json: str, ids: str = "token_ids", text: str = "decoded"
) -> DataFrame:
    """`docs` with the text that the array column `ids` stands for (NULL ids: empty text)."""
    return _apply(docs, vocabulary_json, ids, text, "string", pa.string(), _decoded)


def round_trip_columns(
    docs: DataFrame, vocabulary_json: str, text: str = "text", ids: str = "token_ids",
    decoded: str = "decoded",
) -> DataFrame:
    """`docs` with the token ids of `text` and the text that these decode to.

    Both come from one pass, so the ids need not travel to a second Python process. A NULL text
    has no ids and decodes to an empty text; columns of the same names are replaced.
    """
    codec = docs.sparkSession.sparkContext.broadcast(vocabulary_json)
    kept = [c for c in docs.columns if c not in (ids, decoded)]

    def converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_codec(codec.value)
        for batch in in_slices(batches):
            tokens = [bpe.encode(t or "") for t in batch.column(0).to_pylist()]
            yield pa.record_batch(
                [*batch.columns[1:], pa.array(tokens, pa.list_(pa.int32())),
                 pa.array([bpe.decode(t) for t in tokens], pa.string())],
                names=[*kept, ids, decoded],
            )

    schema = docs.select(*kept).schema.add(ids, T.ArrayType(T.IntegerType())).add(decoded, "string")
    return docs.select(F.col(f"`{text}`").alias("__source"), *kept).mapInArrow(converted, schema)


def token_digests(docs: DataFrame, vocabulary_json: str) -> DataFrame:
    """Per document: token count and SHA-256 of its ids and of the text decoded from them.

    The ids exist only inside the task, so a corpus is checked for exact round trips without
    storing its tokens. A NULL text counts as empty.
    """
    codec = docs.sparkSession.sparkContext.broadcast(vocabulary_json)
    fields = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_codec(codec.value)
        for batch in in_slices(batches):
            rows = []
            for doc_id, text in zip(
                batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True
            ):
                ids = bpe.encode(text or "")
                rows.append((
                    doc_id, len(ids),
                    hashlib.sha256(",".join(map(bpe.id_texts.__getitem__, ids)).encode()).hexdigest(),
                    hashlib.sha256(bpe.decode(ids).encode()).hexdigest(),
                ))
            columns = list(zip(*rows, strict=True))
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(
                    columns, (pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True
                )],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(digests, fields)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip digests of every document in the byte-level 50k vocabulary."""
    return token_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_vocabulary())


def _encoded(codec: BytePairCodec, value: str | None) -> list[int]:
    return codec.encode(value or "")


def _decoded(codec: BytePairCodec, value: list[int] | None) -> str:
    return codec.decode(value or [])


def _apply(docs, vocabulary_json, source, target, spark_type, arrow_type, convert) -> DataFrame:
    """`docs` with column `target` made from `source`; a column of that name is replaced."""
    codec = docs.sparkSession.sparkContext.broadcast(vocabulary_json)
    kept = [c for c in docs.columns if c != target]

    def converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_codec(codec.value)
        for batch in in_slices(batches):
            made = pa.array([convert(bpe, v) for v in batch.column(0).to_pylist()], arrow_type)
            yield pa.record_batch([*batch.columns[1:], made], names=[*kept, target])

    out = docs.select(*kept, F.lit(None).cast(spark_type).alias(target)).schema
    return docs.select(F.col(f"`{source}`").alias("__source"), *kept).mapInArrow(converted, out)
