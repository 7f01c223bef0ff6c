"""Rows made up for the tests of corpus operators; none of it is real text or a real secret."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def invented_texts(seed: int, count: int = 80) -> list[str]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéßñAB", k=rng.randint(1, 8))) for _ in range(400)]
    shared = [" ".join(rng.choices(words, k=rng.randint(3, 40))) for _ in range(20)]
    texts = []
    for _ in range(count):
        parts = [rng.choice(shared) if rng.random() < 0.3 else
                 " ".join(rng.choices(words, k=rng.randint(1, 50))) + rng.choice(".!, ")
                 for _ in range(rng.randint(1, 6))]
        texts.append(rng.choice(["\n", " ", "\n\n"]).join(parts))
    return texts


ODD_TEXTS = [None, "", " \t\r\n", "\n\n\n", "one", "İ ſ K 漢字 🙂🙂 é é", "\x00\x01 \x7f", "a" * 5000,
             "<|endoftext|> x<|endoftext|>"]


@pytest.fixture(scope="session")
def rows():
    texts = [*invented_texts(3), *ODD_TEXTS]
    made = [(i * 7 % 1000, t, "en", None, None if t is None else len(t))
            for i, t in enumerate(texts)]
    return [*made, made[5], made[5], (made[6][0], "same id, other text", None, None, 1),
            (None, texts[2], None, "s", 3), (None, None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)
