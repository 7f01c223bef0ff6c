"""Repeated byte strings and word sequences against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from wardline.llm import repeats
from wardline.llm.byte_repeats import PERIOD, RESIDUES, remove_repeated_strings
from wardline.llm.word_repeats import level_lengths, remove_repeated_sequences


def made_up_rows(seed: int, pieces: int = 40) -> list[tuple]:
    """Texts that share passages of many lengths, next to odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdé ", k=rng.randint(1, 7))) for _ in range(300)]
    shared = [" ".join(rng.choices(words, k=rng.randint(5, 90))) for _ in range(pieces)]
    rows = []
    for i in range(120):
        parts = [rng.choice(shared) if rng.random() < 0.5 else
                 " ".join(rng.choices(words, k=rng.randint(1, 60)))
                 for _ in range(rng.randint(1, 5))]
        rows.append((i * 3 - 50, "\n".join(parts)))
    copy = rows[7][1]
    return [*rows, (900, copy), (901, copy[3:-2]), (901, copy), (902, None), (903, ""),
            (904, " \t\n"), (None, copy), (None, copy), (905, "x" * 400), (906, "x" * 300),
            (907, "one"), (908, "\x00\x1f" * 60), (909, "\x00\x1f" * 50)]


def removed_windows(sequences: dict, length: int) -> dict:
    """For each row, which elements a window covers that a smaller id holds."""
    last = float("inf")
    first: dict = {}
    for (_, doc_id), items in sequences.items():
        for i in range(len(items) - length + 1):
            key = tuple(items[i:i + length])
            first[key] = min(first.get(key, last), last if doc_id is None else doc_id)
    out = {}
    for (row, doc_id), items in sequences.items():
        gone = [False] * len(items)
        for i in range(len(items) - length + 1):
            if first[tuple(items[i:i + length])] < (last if doc_id is None else doc_id):
                gone[i:i + length] = [True] * length
        out[row, doc_id] = gone
    return out


def test_every_distance_lies_between_two_residues():
    assert {(a - b) % PERIOD for a in RESIDUES for b in RESIDUES} == set(range(PERIOD))


def test_levels_double_up_to_the_wanted_length():
    assert level_lengths(13) == [7, 13]
    assert level_lengths(50) == [7, 13, 25, 50]
    assert level_lengths(4) == [4]


@pytest.mark.parametrize("partitions", [1, 9])
@pytest.mark.parametrize("length", [5, 13, 30])
def test_sequences_match_brute_force(spark, partitions, length):
    rows = made_up_rows(length)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        docs = spark.createDataFrame(rows, "doc_id bigint, text string")
        got = sorted(map(str, (tuple(r) for r in remove_repeated_sequences(docs, length)
                               .collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    words = {(n, i): re.findall(r"[^\x20\x09-\x0D]+", t or "") for n, (i, t) in enumerate(rows)}
    gone = removed_windows(words, length)
    expected = sorted(str((i, len(w), sum(gone[n, i]), " ".join(
        x for x, g in zip(w, gone[n, i], strict=True) if not g))) for (n, i), w in words.items())
    assert got == expected


@pytest.mark.parametrize("partitions", [1, 9])
def test_strings_match_brute_force(spark, partitions):
    rows = made_up_rows(partitions)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        docs = spark.createDataFrame(rows, "doc_id bigint, text string")
        got = sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, len(r.spans),
                      bytes(r.kept)) for r in remove_repeated_strings(docs).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    texts = {(n, i): (t or "").encode() for n, (i, t) in enumerate(rows)}
    gone = removed_windows(texts, 50)
    expected = []
    for (n, i), data in texts.items():
        flags = gone[n, i]
        runs = sum(f and not p for f, p in zip(flags, [False, *flags], strict=False))
        expected.append((str(i), len(data), sum(flags), runs, runs, bytes(
            b for b, g in zip(data, flags, strict=True) if not g)))
    assert got == sorted(expected)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert remove_repeated_sequences(empty).count() == 0
    assert remove_repeated_strings(empty).count() == 0


def test_packed_keys_and_masks_come_back():
    import numpy as np

    keys = np.array([0, 1, 5, 2**63, 2**64 - 1], np.uint64)
    assert (repeats.unpack_keys(repeats.pack_keys(keys)) == keys).all()
    for mask in ([], [True], [False, True, True, False, True]):
        packed = repeats.pack_mask(np.array(mask, bool))
        assert repeats.unpack_mask(packed, len(mask)).tolist() == mask
