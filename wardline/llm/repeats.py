"""Find window contents that occur in more than one document, without a row for each window.

Documents are dealt into blocks by ranges of their id. A block hashes its windows with numpy and
sends the distinct 64-bit keys, sorted and packed, to buckets of the key space; a row holds all
keys of one block for one bucket. A bucket merges what it gets and answers each block with the
keys that other blocks hold too, or that an earlier block holds. However often a passage
repeats, a block sends its key once, so no bucket outgrows the others. Within a block,
:func:`held_before` settles which document comes first.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.ranges import with_id_block

#: Text of a block; a task needs some thirty times as much memory while it hashes one.
BLOCK_BYTES = 8 << 20
#: Key bits of a search for candidates beyond those that number the bytes of the corpus. One in
#: some ten thousand keys is then a candidate by chance; exact matches use all 64 bits.
SPARE_BITS = 13

_CHUNK = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MESSAGE = "block int, bucket int, keys binary, note binary"
_ARROW_MESSAGE = pa.schema([
    ("block", pa.int32()), ("bucket", pa.int32()), ("keys", pa.binary()), ("note", pa.binary()),
])


class BlockedDocuments:
    """`doc_id` and `text` of documents with the number of their block.

    Blocks follow the order of ids, and equal ids share a block. Rows without an id come last.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        self.rows, count, size = with_id_block(docs, block_bytes)
        self.candidate_bits = np.uint64(2**64 - 2**max(0, 64 - SPARE_BITS - size.bit_length()))
        self.bits = max(1, (count - 1).bit_length())

    def send(self, keys_of: Callable[[pa.Table], tuple[np.ndarray, bytes | None]]) -> DataFrame:
        """Messages with the keys that `keys_of` finds in each block."""
        bits = self.bits

        def sent(table: pa.Table) -> pa.Table:
            return _messages(table["block"][0].as_py(), *keys_of(table), bits)

        return self.rows.groupBy("block").applyInArrow(sent, _MESSAGE)

    def send_again(self, answers: DataFrame, keys_of) -> DataFrame:
        """Like `send`, for a function that also gets the answers to an earlier message."""
        bits = self.bits

        def sent(table: pa.Table, answer: pa.Table) -> pa.Table:
            if not table.num_rows:
                return _ARROW_MESSAGE.empty_table()
            return _messages(table["block"][0].as_py(), *keys_of(table, *_read(answer)), bits)

        return self._with(answers).applyInArrow(sent, _MESSAGE)

    def finish(self, answers: DataFrame, result_of, schema: str) -> DataFrame:
        """The table that `result_of` makes of each block and the answers to its last message."""
        def finished(table: pa.Table, answer: pa.Table) -> pa.Table:
            return result_of(table, *_read(answer))

        return self._with(answers).applyInArrow(finished, schema)

    def _with(self, answers: DataFrame):
        return self.rows.groupBy("block").cogroup(answers.groupBy("block"))

    def answer(self, messages: DataFrame, earlier: bool) -> DataFrame:
        """For each block, its keys that another block holds; with `earlier`, one before it."""
        bits = self.bits

        def answered(table: pa.Table) -> pa.Table:
            bucket = table["bucket"][0].as_py()
            parts, rows = [], []
            for block, keys, note in zip(*(table[c].to_pylist() for c in (
                    "block", "keys", "note")), strict=True):
                if note is not None:
                    rows.append((block, None, note))
                if keys:
                    # the bucket's number stands in the leading bits; the block takes their place
                    parts.append((unpack_keys(keys) << np.uint64(bits)) | np.uint64(block))
            if parts:
                held = np.sort(np.concatenate(parts))
                same = np.zeros(len(held) + 1, bool)
                same[1:-1] = held[1:] >> np.uint64(bits) == held[:-1] >> np.uint64(bits)
                held = held[same[:-1] if earlier else same[:-1] | same[1:]]
                block = (held & np.uint64((1 << bits) - 1)).astype(np.uint32)
                keys = held >> np.uint64(bits) | np.uint64(bucket << (64 - bits))
                order = np.argsort(block, kind="stable")
                block, keys = block[order], keys[order]
                cuts = np.flatnonzero(np.diff(block)) + 1
                rows += [(int(block[a]), pack_keys(keys[a:b]), None) for a, b in zip(
                    [0, *cuts], [*cuts, len(keys)], strict=True) if b > a]
            return _rows(rows)

        return messages.groupBy("bucket").applyInArrow(
            answered, "block int, keys binary, note binary")


def window_keys(values: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit key for the window of `length` values that starts at each position."""
    count = max(0, len(values) - length + 1)
    out = np.empty(count, np.uint64)
    powers, inverses = _powers(_CHUNK + length)
    for start in range(0, count, _CHUNK):
        end = min(count, start + _CHUNK)
        part = values[start:end + length - 1]
        part = _byte_values()[part] if part.dtype == np.uint8 else part
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * powers[:len(part)], out=sums[1:])
        out[start:end] = mixed((sums[length:] - sums[:-length]) * inverses[:end - start])
    return out


def span_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key for each span of bytes; spans are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _CHUNK, "right")))
        low, high = int(starts[first]), int(ends[last - 1])
        powers, inverses = _powers(high - low)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_byte_values()[data[low:high]] * powers[:high - low], out=sums[1:])
        a, b = starts[first:last] - low, ends[first:last] - low
        out[first:last] = mixed((sums[b] - sums[a]) * inverses[a] + (b - a).astype(np.uint64))
        first = last
    return out


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits; one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def within(bounds: np.ndarray, length: int, count: int) -> np.ndarray:
    """Which of `count` windows of a length stay inside one document; `bounds` are document ends."""
    inside = np.ones(max(0, count), bool)
    for end in bounds:
        inside[max(0, end - length + 1):end] = False
    return inside


def is_member(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which keys stand in the sorted array `wanted`."""
    found = np.zeros(len(keys), bool)
    if len(wanted) and len(keys):
        table = np.zeros(1 << 22, bool)
        table[wanted >> np.uint64(42)] = True
        maybe = np.flatnonzero(table[keys >> np.uint64(42)])
        at = np.minimum(np.searchsorted(wanted, keys[maybe]), len(wanted) - 1)
        found[maybe[wanted[at] == keys[maybe]]] = True
    return found


def repeated(keys: np.ndarray) -> np.ndarray:
    """The keys that stand in `keys` more than once, sorted, each once."""
    keys = np.sort(keys)
    return np.unique(keys[1:][keys[1:] == keys[:-1]])


def held_before(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which entries have a key that an entry of a smaller owner has too; owners ascend."""
    order = np.argsort(keys, kind="stable")
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    first = owner[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
    before = np.zeros(len(keys), bool)
    before[order] = owner > first
    return before


def cover(starts: np.ndarray, length: int) -> np.ndarray:
    """Which positions the windows cover whose starts are marked in a mask."""
    change = np.zeros(len(starts) + length, np.int32)
    change[:len(starts)] += starts
    change[length:] -= starts
    return np.cumsum(change)[:-1] > 0


def pack_mask(mask: np.ndarray) -> bytes:
    """A mask as the distances between its changes, which compress well."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return np.diff(edges, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_mask(data: bytes, size: int) -> np.ndarray:
    gaps = np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
    change = np.zeros(size + 1, np.int8)
    change[np.cumsum(gaps, dtype=np.int64)] = 1
    return np.bitwise_xor.accumulate(change)[:size].astype(bool)


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as the bytes of their distances, all first bytes first; this compresses well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_keys(data: bytes) -> np.ndarray:
    gaps = np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()
    return np.cumsum(gaps, dtype=np.uint64)


def joined_texts(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The rows by id and text, their texts with a space after each, and where each text starts.

    The order is the same whenever a block is read. A NULL text counts as empty; NULL ids come
    last and count as equal. The array of starts ends with the size of the whole.
    """
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    texts = [(t or "").encode() for t in table["text"].to_pylist()]
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return table, np.frombuffer(b" ".join([*texts, b""]), np.uint8), starts


def id_ranks(table: pa.Table) -> np.ndarray:
    """A number for each row of a table sorted by id: equal for equal ids, else ascending."""
    ids = table["doc_id"].to_pylist()
    return np.cumsum([0, *(a != b for a, b in zip(ids[1:], ids, strict=False))])[:len(ids)]


@functools.lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _power_tables(1 << max(19, (size - 1).bit_length()))


@functools.lru_cache(maxsize=2)
def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base modulo 2 ** 64, and of its inverse, from the zeroth on."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    tables = []
    for base in (_BASE, inverse):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table, dtype=np.uint64))
    return tables[0], tables[1]


def _messages(block: int, keys: np.ndarray, note: bytes | None, bits: int) -> pa.Table:
    keys = np.sort(keys)
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    cuts = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    parts = [(i, pack_keys(keys[a:b])) for i, (a, b) in enumerate(zip(
        [0, *cuts], [*cuts, len(keys)], strict=True)) if b > a]
    rows = [(block, i, part, None) for i, part in parts]
    if note is not None:
        rows.append((block, block % (1 << bits), None, note))
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, _ARROW_MESSAGE, strict=True)],
                    schema=_ARROW_MESSAGE)


def _rows(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [[]] * 3
    types = (pa.int32(), pa.binary(), pa.binary())
    return pa.table({name: pa.array(c, t) for name, c, t in zip(
        ("block", "keys", "note"), columns, types, strict=True)})


def _read(answer: pa.Table) -> tuple[np.ndarray, bytes | None]:
    """All keys that the buckets answered to a block, sorted, and the block's own note."""
    keys = [unpack_keys(k) for k in answer["keys"].to_pylist() if k]
    notes = [n for n in answer["note"].to_pylist() if n is not None]
    return (np.sort(np.concatenate(keys)) if keys else np.empty(0, np.uint64),
            notes[0] if notes else None)
