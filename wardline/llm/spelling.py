"""Spelling variants: group words that differ by one letter under their far more common form.

Words are reduced to a small alphabet by hashing each letter to one of a few symbols. Two words one
edit apart stay at most one edit apart when reduced, so the reduced words at most one edit from a
word's own, which are few and can all be written out, lead to every possible neighbour. Joining them
with the reduced vocabulary gives candidates, and the original strings decide.

Reduced words appear as 64-bit polynomial hashes, from which the hash of an edited word follows
without writing it out, so that very long words cost memory in proportion to their length. Equal
hashes of different reduced words only add candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.batches import in_slices
from wardline.sources import tables

LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Shortest words to compare, and how often a word must occur to count as one.
MIN_LETTERS, MIN_COUNT = 7, 2
#: A word is a variant of a near word that occurs at least this many times as often.
FORM_FACTOR = 10

#: Symbols of the reduced alphabet. More symbols mean more keys per word and fewer candidates.
SYMBOLS = 8
#: Bits of the map of reduced words that tasks use to leave out keys no word has (16 MB).
MAP_BITS = 27
#: Letters whose edits are written out at a time.
EDITED_LETTERS = 50_000

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


# --- reduced words ---------------------------------------------------------------

def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _symbols(words: list[str], symbols: int) -> np.ndarray:
    """The reduced letters, from 1 on, of words of one length: a row per word."""
    codes = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    return (codes % symbols + 1).astype(np.uint64).reshape(len(words), -1)


def reduced_keys(words: list[str], symbols: int = SYMBOLS) -> np.ndarray:
    """The hash of each reduced word, for words of one length."""
    reduced = _symbols(words, symbols)
    return (reduced * _powers(BASE, reduced.shape[1])).sum(1, dtype=np.uint64)


def edited_keys(words: list[str], symbols: int = SYMBOLS) -> Iterator[np.ndarray]:
    """Hashes of all reduced words at most one edit from each word's own, for words of one length.

    Gives several arrays with a row per word; keys may repeat.
    """
    reduced = _symbols(words, symbols)
    length = reduced.shape[1]
    power = _powers(BASE, length + 1)
    terms = reduced * power[:length]
    before = np.concatenate([np.zeros((len(words), 1), np.uint64),
                             np.cumsum(terms, 1, dtype=np.uint64)], 1)
    whole = before[:, -1:]
    yield whole
    each = np.arange(1, symbols + 1, dtype=np.uint64)
    step = max(1, EDITED_LETTERS // len(words))
    for start in range(0, length + 1, step):
        here = slice(start, min(start + step, length + 1))
        new = power[here, None] * each
        inserted = before[:, here] + (whole - before[:, here]) * np.uint64(BASE)
        yield (inserted[:, :, None] + new).reshape(len(words), -1)
        here = slice(start, min(start + step, length))
        rest = whole - before[:, here] - terms[:, here]
        yield before[:, here] + rest * np.uint64(INVERSE)
        yield ((before[:, here] + rest)[:, :, None] + new[:rest.shape[1]]).reshape(len(words), -1)


def _by_length(words: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Positions and words of each length, few enough at a time to write out their edits."""
    groups: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        groups.setdefault(len(word), []).append(i)
    for length, places in groups.items():
        step = max(1, EDITED_LETTERS // length)
        for start in range(0, len(places), step):
            part = places[start:start + step]
            yield part, [words[i] for i in part]


def with_reduced_keys(vocabulary: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """The vocabulary with the hash of each reduced word in the column `reduced`."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, rows=10_000):
            words = batch["word"].to_pylist()
            keys = np.zeros(len(words), np.uint64)
            for places, part in _by_length(words):
                keys[places] = reduced_keys(part, symbols)
            yield pa.RecordBatch.from_arrays(
                [batch["word"], batch["n"], pa.array(keys.view(np.int64))], ["word", "n", "reduced"])

    return vocabulary.select("word", "n").mapInArrow(add, "word string, n bigint, reduced bigint")


# --- near words ------------------------------------------------------------------

def _key_map(reduced: DataFrame) -> np.ndarray:
    """A map with a set bit for each reduced word; its size does not depend on their number."""
    place = F.shiftrightunsigned("reduced", 64 - MAP_BITS) + 1  # the bitmap functions count from 1
    parts = reduced.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toLocalIterator()
    full = np.zeros((2**MAP_BITS // 2**15, 2**15 // 8), np.uint8)
    for part in parts:
        full[part["part"] - 1] = np.frombuffer(part["bits"], np.uint8)
    full = full.reshape(-1)
    return full


def near_words(vocabulary: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """Pairs (word, n, other, other_n) of words that differ by exactly one edit, both ways round.

    `vocabulary` has distinct words of letters up to U+00FF in `word`, and their counts in `n`.
    """
    spark = vocabulary.sparkSession
    reduced = with_reduced_keys(vocabulary, symbols)
    reduced = spark.read.schema(reduced.schema).parquet(tables.stage(reduced))
    known = spark.sparkContext.broadcast(_key_map(reduced))

    def write_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = known.value
        shift = np.uint64(64 - MAP_BITS)
        for batch in in_slices(batches, rows=10_000):
            for places, part in _by_length(batch["word"].to_pylist()):
                found = []
                for keys in edited_keys(part, symbols):
                    place = keys >> shift
                    row, column = np.nonzero(bits[place >> np.uint64(3)]
                                             >> (place & np.uint64(7)).astype(np.uint8) & 1)
                    found.append(np.stack([np.asarray(places, np.uint64)[row], keys[row, column]]))
                row, keys = np.unique(np.concatenate(found, 1), axis=1)
                row = pa.array(row.astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch["word"].take(row), batch["n"].take(row), pa.array(keys.view(np.int64))],
                    ["word", "n", "reduced"])

    probes = reduced.mapInArrow(write_out, "word string, n bigint, reduced bigint")
    others = reduced.select(F.col("word").alias("other"), F.col("n").alias("other_n"), "reduced")
    candidates = probes.join(others, "reduced").drop("reduced")
    return candidates.mapInArrow(_verified, candidates.schema)


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates whose original strings are one edit apart, in time linear in their length."""
    for batch in in_slices(batches, rows=10_000):
        yield batch.filter(pa.array(
            map(one_edit_apart, batch["word"].to_pylist(), batch["other"].to_pylist()), pa.bool_()))


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) > len(a) + 1:
        return False
    same = 0
    for x, y in zip(a, b):
        if x != y:
            break
        same += 1
    return b[same + 1:] == (a[same + 1:] if len(a) == len(b) else a[same:])


# --- forms -----------------------------------------------------------------------

def spelling_forms(vocabulary: DataFrame, factor: int = FORM_FACTOR, symbols: int = SYMBOLS
                   ) -> DataFrame:
    """Each word with its form, and the root that following the forms leads to.

    The form is the near word with the largest count (of equal counts the first in code-point order)
    if it occurs at least `factor` times as often as the word. Returns word, form, root, n, n_near
    and form_n; a word without a form is its own root.
    """
    spark = vocabulary.sparkSession
    vocabulary = spark.read.schema(vocabulary.schema).parquet(tables.stage(vocabulary))
    near = near_words(vocabulary, symbols).groupBy("word").agg(
        F.count("*").alias("n_near"),
        F.min(F.struct((-F.col("other_n")).alias("minus"), F.col("other"))).alias("best"))
    is_form = -F.col("best.minus") >= F.col("n") * factor
    words = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.other")).alias("form"),
        F.when(is_form, -F.col("best.minus")).alias("form_n"))
    words = spark.read.schema(words.schema).parquet(tables.stage(words))
    roots = _follow(words.where("form IS NOT NULL").select("word", F.col("form").alias("root")),
                    words.agg(F.max("n")).first()[0] or 1, factor)
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _follow(links: DataFrame, largest: int, factor: int) -> DataFrame:
    """Links (word, root) led to the end of their chains.

    Counts grow by the factor with each link, which bounds the length of a chain; each step doubles
    the distance that a link spans.
    """
    longest = math.log(largest) / math.log(factor) + 1
    for _ in range(math.ceil(math.log2(longest))):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = links.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"))
    return links


# --- words of documents ----------------------------------------------------------

def _with_rare_slips(word: Column, doc_id: Column) -> Column:
    """The word, or one time in 31 the word without one letter, as its hash with doc_id decides."""
    h = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), word)
                .cast("binary"))
    place = (h % F.length(word)).cast("int")
    slipped = F.concat(F.substring(word, F.lit(1), place),
                       F.substring(word, place + 2, F.length(word)))
    return F.when(h % 31 == 0, slipped).otherwise(word)


def word_counts(docs: DataFrame, slips: bool = False) -> DataFrame:
    """Words of at least `MIN_LETTERS` letters that occur at least `MIN_COUNT` times, with counts.

    A word is an unbroken run of letters with A-Z in lower case. With `slips`, one occurrence in 31
    loses a letter, which gives any corpus misspellings whose right form is known. Texts that are
    NULL or empty have no words; repeated rows count each time; a NULL doc_id counts as empty text.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{MIN_LETTERS},}}"), F.lit(0))
    words = docs.select("doc_id", F.explode(runs).alias("run")).select(
        "doc_id", F.translate("run", UPPER, LOWER).alias("word"))
    if slips:
        words = words.select(_with_rare_slips(F.col("word"), F.col("doc_id")).alias("word"))
    return (words.where(F.length("word") >= MIN_LETTERS).groupBy("word")
            .agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT))


def document_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forms of all words in the documents of a folder, with misspellings sown among them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return spelling_forms(word_counts(docs, slips=True))
