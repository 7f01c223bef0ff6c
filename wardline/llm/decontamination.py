"""Benchmark decontamination by winnowing.

Of the k-grams in each window of a text, winnowing keeps the one with the smallest hash. Two
texts that share a passage as long as the window then share a fingerprint, so a join of the
fingerprints finds every document that may hold a benchmark passage. The hits are extended to
whole windows, compared word by word. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wardline.llm.expressions import let

#: Words of a benchmark window; a shorter item is one window.
WINDOW_WORDS = 13
#: Words of the k-grams; there are WINDOW_WORDS - GRAM_WORDS + 1 = 6 of them in a window.
GRAM_WORDS = 8
#: What parts words, after A-Z are lower-cased: all ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: A document is contaminated when at least one in so many of its words is hit.
HIT_SHARE = 20
#: Benchmark fingerprints or windows up to this number are broadcast; more are shuffled.
BROADCAST_ROWS = 200_000


def words(text: Column) -> Column:
    """Words of a text in ASCII lower case; a NULL text has none."""
    text = F.coalesce(text, F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, lower))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def fingerprints(words: Column, lengths: list[int]) -> Column:
    """The distinct fingerprints of an array of words.

    For WINDOW_WORDS among the `lengths` these are the winnowed k-grams. Shorter windows cannot
    be winnowed, so all their hashes are kept; only lengths that the benchmark has are asked for.
    """
    def short(grams: dict[int, Column], length: int) -> Column:
        half = max(width for width in grams if width <= length)
        whole = grams[half] if half == length else _pairs(grams[half], length - half, F.xxhash64)
        return _but_last(whole, length - 1)

    def winnowed(grams: Column) -> Column:
        return let(_but_last(grams, GRAM_WORDS - 1), lambda g: let(_pairs(g, 1, F.least), lambda m2: let(
            _pairs(m2, 2, F.least), lambda m4: _but_last(
                _pairs(m4, 2, F.least), WINDOW_WORDS - GRAM_WORDS))))

    def prints(grams: dict[int, Column]) -> Column:
        return F.array_distinct(F.concat(*[
            winnowed(grams[GRAM_WORDS]) if n == WINDOW_WORDS else short(grams, n)
            for n in lengths]))

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda g1: let(
        _pairs(g1, 1, F.xxhash64), lambda g2: let(_pairs(g2, 2, F.xxhash64), lambda g4: let(
            _pairs(g4, 4, F.xxhash64), lambda g8: prints({1: g1, 2: g2, 4: g4, 8: g8})))))


def contaminated_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` with n_words, n_hit (words inside a benchmark window) and the item_ids held.

    `benchmark` has item_id and text; items without words have no window. Rows are told apart by
    id and text, so repeated rows get equal results and a NULL id is a value like others. Columns
    of the three names are replaced and all others stay.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(
        F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    # at most WINDOW_WORDS different numbers
    lengths = sorted(r[0] for r in items.select(length).distinct().collect())
    kept = [c for c in docs.columns if c not in ("n_words", "n_hit", "item_ids")]
    rows = docs.select(*kept).withColumns({
        "__id": F.col("doc_id"), "__text": F.xxhash64("text"),
        "n_words": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")})
    if not lengths:
        return rows.withColumns({"n_hit": F.lit(0).cast("bigint"), "item_ids": F.array().cast(
            ArrayType(benchmark.schema["item_id"].dataType))}).drop("__id", "__text")
    windows = items.select("item_id", F.explode(_windows("words", lengths, length)).alias(
        "window")).groupBy("window").agg(F.collect_set("item_id").alias("items"))
    prints = items.select(
        F.explode(fingerprints(F.col("words"), lengths)).alias("print")).distinct()
    texts = docs.select(F.col("doc_id").alias("__id"), F.xxhash64("text").alias("__text"), "text")
    suspects = texts.select("__id", "__text", F.explode(
        fingerprints(words(F.col("text")), lengths)).alias("print"))
    suspects = suspects.join(_small(prints), "print", "left_semi").select(
        F.col("__id").alias("__s_id"), F.col("__text").alias("__s_text")).distinct()
    same = F.col("__id").eqNullSafe(F.col("__s_id")) & (F.col("__text") == F.col("__s_text"))
    found = texts.dropDuplicates(["__id", "__text"]).join(suspects, same, "left_semi").select(
        "__id", "__text", words(F.col("text")).alias("words"))
    hits = found.select("__id", "__text", F.explode(F.arrays_zip(
        _windows("words", lengths).alias("window"), _places("words", lengths).alias("place"))
    ).alias("at")).select("__id", "__text", "at.window", "at.place").join(
        _small(windows), "window").groupBy("__id", "__text").agg(
        F.sort_array(F.collect_list("place")).alias("places"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("item_ids"))
    hits = hits.select(F.col("__id").alias("__s_id"), F.col("__text").alias("__s_text"),
                       _covered(F.col("places")).alias("n_hit"), "item_ids")
    return rows.join(hits, same, "left").withColumns({
        "n_hit": F.coalesce("n_hit", F.lit(0).cast("bigint")),
        "item_ids": F.coalesce("item_ids", F.array().cast(hits.schema["item_ids"].dataType)),
    }).drop("__id", "__text", "__s_id", "__s_text")


def is_contaminated() -> Column:
    """Whether the hit words are a large enough part of a row of `contaminated_spans`."""
    return (F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, how many of its words stand in benchmark passages, and in whose."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    ids = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return contaminated_spans(docs, benchmark).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "n_words", "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))


def _pairs(values: Column, distance: int, combine) -> Column:
    """Each value of an array combined with the one so far behind it, if there is one."""
    return F.transform(values, lambda x, i: combine(x, F.get(values, i + distance)))


def _but_last(values: Column, count: int) -> Column:
    """All values but the last `count`, which do not stand for whole windows."""
    return F.slice(values, 1, F.greatest(F.size(values) - count, F.lit(0)))


def _windows(column: str, lengths: list[int], own: Column | None = None) -> Column:
    """All windows of the lengths as text, or those of the one length `own`."""
    def of(length: Column) -> Column:
        return F.transform(_starts(column, length), lambda i: F.array_join(
            F.slice(column, i, length), " "))

    return of(own) if own is not None else F.concat(*[of(F.lit(n)) for n in lengths])


def _places(column: str, lengths: list[int]) -> Column:
    """First word and length of the windows that `_windows` returns."""
    def of(length: int) -> Column:
        return F.transform(_starts(column, F.lit(length)), lambda i: F.struct(
            i.alias("start"), F.lit(length).alias("length")))

    return F.concat(*map(of, lengths))


def _starts(column: str, length: Column) -> Column:
    last = F.size(column) - length + 1
    return F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def _covered(places: Column) -> Column:
    """How many words the sorted windows cover; overlapping windows extend each other."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("words"))

    def add(state: Column, place: Column) -> Column:
        end = F.greatest(state["end"], place["start"] + place["length"])
        return F.struct(end.alias("end"), (state["words"] + end - F.greatest(
            state["end"], place["start"])).cast("bigint").alias("words"))

    return F.aggregate(places, start, add, lambda s: s["words"])


def _small(table: DataFrame) -> DataFrame:
    """The table, marked for broadcast if its rows are few enough to be sent everywhere."""
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS \
        else table
