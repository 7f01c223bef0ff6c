"""Remove long word sequences that an earlier document holds, by doubling window lengths.

Short windows are compared first. Only where windows repeat side by side are they joined to one
of twice the length and compared again, until the wanted length is reached or none is left. So
the long keys, which cost most, are sent for candidates alone.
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

#: Words of a repeated sequence.
SEQUENCE_WORDS = 13
#: No level compares windows shorter than this; shorter ones repeat by chance.
SHORTEST = 6

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class BlockWords:
    """The words of a block of documents: spans between white space, with their keys."""

    def __init__(self, table: pa.Table):
        self.table, self.data, self.text_starts = joined_texts(table)
        edges = np.flatnonzero(np.diff(~_SPACE[self.data], prepend=False, append=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.keys = span_keys(self.data, self.starts, self.ends)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of all windows of so many words, and which of them stay in one document."""
        keys = window_keys(self.keys, length)
        return keys, within(self.first[1:], length, len(keys))

    def owners(self) -> np.ndarray:
        return np.repeat(id_ranks(self.table), np.diff(self.first))


def level_lengths(length: int) -> list[int]:
    """Window lengths up to `length`, each at most twice the one before."""
    lengths = [length]
    while (half := -(-lengths[0] // 2)) >= SHORTEST:
        lengths.insert(0, half)
    return lengths


def remove_repeated_sequences(docs: DataFrame, length: int = SEQUENCE_WORDS) -> DataFrame:
    """Each document without the words of any `length`-word sequence of an earlier document.

    Earlier means a smaller `doc_id`; documents of equal id, or without one, leave each other
    alone. Sequences are judged on the texts as given. Words are what white space separates, and
    a NULL text has none. Returns per row of `docs`: doc_id, n_words, n_removed, and the kept
    words joined by single spaces as `kept`.
    """
    blocked = BlockedDocuments(docs)
    lengths = level_lengths(length)
    rough = blocked.candidate_bits
    messages = blocked.send(lambda table: _shortest(table, lengths[0], len(lengths) == 1, rough))
    for shorter, longer in zip(lengths, lengths[1:], strict=False):
        answers = blocked.answer(messages, earlier=False)
        messages = blocked.send_again(answers, _doubler(
            shorter, longer, longer == length, rough))
    return blocked.finish(
        blocked.answer(messages, earlier=True), lambda *block: _kept(*block, length),
        "doc_id bigint, n_words bigint, n_removed bigint, kept string",
    )


def deduplicated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with sequences of thirteen words removed that an earlier one holds."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeated_sequences(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def _shortest(table: pa.Table, length: int, last: bool, rough: np.uint64
              ) -> tuple[np.ndarray, bytes | None]:
    words = BlockWords(table)
    keys, inside = words.windows(length)
    if last:
        return keys[inside], _first_come(words, keys, inside)
    return keys[inside] & rough, None


def _doubler(shorter: int, longer: int, last: bool, rough: np.uint64):
    """Keys of the longer windows whose first and last shorter window both repeat."""
    def doubled(table: pa.Table, shared: np.ndarray, note: bytes | None):
        words = BlockWords(table)
        keys, inside = words.windows(shorter)
        keys &= rough
        again = inside & is_member(keys, np.union1d(shared, repeated(keys[inside])))
        keys, inside = words.windows(longer)
        inside &= again[:len(keys)] & again[longer - shorter:][:len(keys)]
        if last:
            return keys[inside], _first_come(words, keys, inside)
        return keys[inside] & rough, None

    return doubled


def _first_come(words: BlockWords, keys: np.ndarray, chosen: np.ndarray) -> bytes:
    """A note of the windows that an earlier document of the same block holds."""
    at = np.flatnonzero(chosen)
    found = np.zeros(len(keys), bool)
    found[at[held_before(keys[at], words.owners()[at])]] = True
    return pack_mask(found)


def _kept(table: pa.Table, earlier: np.ndarray, note: bytes | None, length: int) -> pa.Table:
    words = BlockWords(table)
    keys, inside = words.windows(length)
    found = inside & is_member(keys, earlier)
    if note is not None:
        found |= unpack_mask(note, len(found))
    removed = np.zeros(len(words.starts), bool)
    if len(found):
        removed = cover(found, length)
    kept = ~removed
    # each kept word with one space after it, then cut into documents
    change = np.zeros(len(words.data) + 1, np.int8)
    change[words.starts[kept]] = 1
    change[words.ends[kept] + 1] -= 1
    chosen = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    data = words.data.copy()
    data[words.ends] = 0x20
    cuts = np.concatenate([[0], np.cumsum(chosen)])[words.text_starts]
    data = data[chosen].tobytes()
    n_kept = np.concatenate([[0], np.cumsum(kept)])[words.first]
    n_words = np.diff(words.first)
    return pa.table({
        "doc_id": words.table["doc_id"],
        "n_words": pa.array(n_words, pa.int64()),
        "n_removed": pa.array(n_words - np.diff(n_kept), pa.int64()),
        "kept": pa.array([data[a:max(a, b - 1)].decode() for a, b in zip(
            cuts, cuts[1:], strict=False)], pa.string()),
    })
