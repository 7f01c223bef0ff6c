"""Remove long byte strings that an earlier document holds, with a difference cover sample.

Whole copies of an earlier text are set aside first. All other suffixes of a corpus are still too
many to sort at once. A difference cover picks about a fifth of
the positions so that any two suffixes have sampled positions at an equal distance below the
period. The sampled suffixes are ranked first, by the keys of their leading bytes; one whose rank
nobody shares rules out the long matches around it. Long matches are settled by the sample
alone, since a sampled string that reaches a period further than needed decides for every
suffix up to the next sampled one. Only the suffixes left, near the ends of matches, go to the
suffix buckets, which are sorted one at a time in bounded memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.repeats import (
    BlockedDocuments,
    cover,
    held_before,
    id_ranks,
    is_member,
    joined_texts,
    pack_mask,
    repeated,
    span_keys,
    unpack_mask,
    window_keys,
    within,
)

#: Bytes of a repeated string.
STRING_BYTES = 50
#: A difference cover: every distance modulo PERIOD lies between two of these residues.
PERIOD, RESIDUES = 31, (1, 5, 11, 24, 25, 27)


class BlockBytes:
    """The texts of a block, one after the other, with the sampled positions."""

    def __init__(self, table: pa.Table):
        self.table, self.data, self.starts = joined_texts(table)
        self.sampled = np.zeros(len(self.data), bool)
        for residue in RESIDUES:
            self.sampled[residue::PERIOD] = True

    def windows(self, length: int, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the chosen windows of a length that stay in one text, and their keys."""
        keys = window_keys(self.data, length)
        at = np.flatnonzero(chosen[:len(keys)] & within(self.starts[1:], length + 1, len(keys)))
        return at, keys[at]

    def whole(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and keys of the texts that are at least so long."""
        ends = self.starts[1:] - 1
        at = np.flatnonzero(ends - self.starts[:-1] >= length)
        return at, span_keys(self.data, self.starts[at], ends[at])

    def owners(self, at: np.ndarray) -> np.ndarray:
        return id_ranks(self.table)[np.searchsorted(self.starts, at, "right") - 1]

    def mask(self, at: np.ndarray) -> np.ndarray:
        marked = np.zeros(len(self.data), bool)
        marked[at] = True
        return marked


def remove_repeated_strings(docs: DataFrame, length: int = STRING_BYTES) -> DataFrame:
    """Each document without the bytes of any `length`-byte string of an earlier document.

    Earlier means a smaller `doc_id`; documents of equal id, or without one, leave each other
    alone. Strings are judged on the texts as given and never reach over the end of a text. A
    NULL text is empty. `length` is at least 40. Returns per row of `docs`: doc_id, n_bytes,
    n_removed, n_spans (removed runs), the removed runs as `spans` and the rest as binary `kept`.
    """
    if length < PERIOD + 9:
        raise ValueError(f"strings of {length} bytes are too short for a period of {PERIOD}")
    blocked = BlockedDocuments(docs)
    rough = blocked.candidate_bits
    copies = blocked.answer(
        blocked.send(lambda table: (BlockBytes(table).whole(length)[1], None)), earlier=True)
    ranks = blocked.answer(
        blocked.send_again(copies, lambda *block: _sample(*block, length, rough)), earlier=False)
    reaching = blocked.answer(
        blocked.send_again(ranks, lambda *block: _reaching(*block, length, rough)), earlier=True)
    suffixes = blocked.answer(
        blocked.send_again(reaching, lambda *block: _suffixes(*block, length)), earlier=True)
    return blocked.finish(
        suffixes, lambda *block: _kept(*block, length),
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
        "spans array<struct<start: bigint, end: bigint>>, kept binary",
    )


def deduplicated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the strings of fifty bytes removed that an earlier one holds."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def _sample(table: pa.Table, earlier: np.ndarray, _: None, length: int, rough: np.uint64):
    """Ranks of the sampled suffixes: keys of as many bytes as a match is sure to share.

    The note marks the suffixes of texts that copy an earlier one.
    """
    texts = BlockBytes(table)
    at, keys = texts.whole(length)
    copies = at[is_member(keys, earlier) | held_before(keys, id_ranks(texts.table)[at])]
    decided, other = np.zeros(len(texts.data), bool), texts.sampled
    for start, end in zip(texts.starts[copies], texts.starts[copies + 1], strict=True):
        decided[start:end - length] = True
        other[start:end] = False
    return texts.windows(length - PERIOD + 1, other)[1] & rough, pack_mask(decided)


def _reaching(table: pa.Table, shared: np.ndarray, note: bytes, length: int, rough: np.uint64):
    """Keys of the sampled strings that decide for all suffixes up to the next sampled one.

    The note holds two masks: the suffixes with a shared rank within a period, and those that
    are decided, by a copy or by an earlier document of the block.
    """
    texts = BlockBytes(table)
    copied = unpack_mask(note, len(texts.data))
    at, keys = texts.windows(length - PERIOD + 1, texts.sampled & ~copied)
    keys &= rough
    ranked = texts.mask(at[is_member(keys, np.union1d(shared, repeated(keys)))])
    near = cover(ranked[::-1], PERIOD)[:len(ranked)][::-1]
    ranked[:-PERIOD] &= ranked[PERIOD:]
    at, keys = texts.windows(length + PERIOD - 1, ranked)
    before = at[held_before(keys, texts.owners(at))]
    decided = copied | cover(texts.mask(before), PERIOD)[:len(ranked)]
    return keys, pack_mask(np.concatenate([near, decided]))


def _suffixes(table: pa.Table, earlier: np.ndarray, note: bytes, length: int):
    """Keys of the suffixes that may match and that no sampled string has decided."""
    texts = BlockBytes(table)
    near, decided = unpack_mask(note, 2 * len(texts.data)).reshape(2, -1)
    at, keys = texts.windows(length + PERIOD - 1, texts.sampled & near)
    decided = decided | cover(texts.mask(at[is_member(keys, earlier)]), PERIOD)[:len(near)]
    at, keys = texts.windows(length, near)
    before = texts.mask(at[held_before(keys, texts.owners(at))])
    return keys[~decided[at]], pack_mask(decided | before)


def _kept(table: pa.Table, earlier: np.ndarray, note: bytes | None, length: int) -> pa.Table:
    texts = BlockBytes(table)
    at, keys = texts.windows(length, np.ones(len(texts.data), bool))
    found = texts.mask(at[is_member(keys, earlier)])
    if note is not None:
        found |= unpack_mask(note, len(found))
    removed = cover(found, length)[:len(found)]
    edges = np.flatnonzero(np.diff(removed, prepend=False, append=False))
    opened, closed = edges[::2], edges[1::2]
    first = np.searchsorted(opened, texts.starts)
    own = np.repeat(texts.starts[:-1], np.diff(first))
    kept = ~removed
    kept[texts.starts[1:] - 1] = False  # the space after each text
    cuts = np.concatenate([[0], np.cumsum(kept)])[texts.starts]
    data = texts.data[kept].tobytes()
    sizes = np.diff(texts.starts) - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(opened - own, pa.int64()), pa.array(closed - own, pa.int64())],
        names=["start", "end"])
    return pa.table({
        "doc_id": texts.table["doc_id"],
        "n_bytes": pa.array(sizes, pa.int64()),
        "n_removed": pa.array(sizes - np.diff(cuts), pa.int64()),
        "n_spans": pa.array(np.diff(first), pa.int64()),
        "spans": pa.ListArray.from_arrays(pa.array(first, pa.int32()), spans),
        "kept": pa.array([data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()),
    })
