"""Find secrets: known patterns, and strings whose characters look random.

The entropy search slides a window over each long string of key-like characters and updates the
Shannon entropy from the counts of the character that enters and the one that leaves. How much
entropy is suspicious depends on the character class. Strings on the allow-list are skipped.
All of it is SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.expressions import let

#: An assignment of a value to a name that promises a secret; letters in either case.
ASSIGNMENT = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
#: The known patterns: kind, expression, group that counts, and its least length.
PATTERNS = (
    ("assign", ASSIGNMENT, 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
ENTROPY = "entropy"
#: Characters in a sliding window.
WINDOW = 20
#: Strings that the entropy search looks at: long enough, with a digit and a letter.
CANDIDATE = (
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
)
#: Bits per character from which a window is suspicious: hexadecimal, one letter case, both.
CLASS_BITS = ((r"^[0-9a-fA-F]+$", 3.0), (r"^([^a-z]+|[^A-Z]+)$", 3.5), (r"", 3.7))
#: Harmless strings: UUIDs, dates with times, paths of words, and placeholders.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[0-9]{4}-?[0-9]{2}-?[0-9]{2}[T_-]?[0-9-]*Z?$",
    r"^/?([A-Za-z_-]++/)++[A-Za-z0-9_-]{0,15}$",
    r"(?i)example|placeholder|changeme",
)


def find_secrets(docs: DataFrame, text: str = "text", allowed: tuple[str, ...] = ALLOWED
                 ) -> DataFrame:
    """`docs` with a column `secrets`: array of (start, rank, kind, end), by start and kind.

    Positions count code points and `end` is exclusive; `rank` numbers the kinds. Matches of one
    pattern do not overlap. Entropy spans inside a pattern's span are left out. A NULL text
    counts as empty and has no secrets.
    """
    source = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    known = F.concat(*[
        _matches(source, rank, *pattern) for rank, pattern in enumerate(PATTERNS)])
    rank = len(PATTERNS)
    random = F.transform(
        F.filter(_matches(source, rank, ENTROPY, CANDIDATE, 0, WINDOW), lambda m: ~_any(
            m["value"].rlike(pattern) for pattern in allowed)),
        lambda m: F.struct(m["start"].alias("start"), suspicious(m["value"]).alias("hot")))
    random = F.transform(F.filter(random, lambda m: m["hot"].isNotNull()), lambda m: _span(
        m["start"] + m["hot"]["first"], rank, ENTROPY, m["start"] + m["hot"]["end"]))
    with_known = docs.withColumn("__known", F.transform(known, lambda m: _span(
        m["start"], m["rank"], m["kind"], m["end"]))).withColumn("__random", random)
    found = F.concat("__known", F.filter("__random", lambda r: ~F.exists(
        "__known", lambda k: (k["start"] <= r["start"]) & (k["end"] >= r["end"]))))
    return with_known.withColumn("secrets", F.array_sort(found)).drop("__known", "__random")


def suspicious(value: Column) -> Column:
    """From the first to the last window of `value` with too much entropy, or NULL.

    The entropy of a window of n characters is log2(n) less the mean of log2 of the count of each
    character. The state keeps the window and the sum of count * log2(count), which changes by two
    counts a step, so the time is linear in the length of the string.
    """
    limit = F.lit(0.0)
    for pattern, bits in reversed(CLASS_BITS):
        limit = F.when(value.rlike(pattern), F.lit(bits)).otherwise(limit)

    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def count_in(window: Column, letter: Column) -> Column:
        return F.length(window) - F.length(F.replace(window, letter, F.lit("")))

    def step(state: Column, entering: Column) -> Column:
        before, i = state["window"], state["letters"]
        full = i >= WINDOW
        leaving = F.substring(before, 1, 1)
        there = count_in(before, entering) - F.when(full & (entering == leaving), 1).otherwise(0)
        total = (state["sum"] + let(there, lambda n: weight(n + 1) - weight(n))
                 + F.when(full, let(count_in(before, leaving), lambda n: weight(n - 1) - weight(n)))
                 .otherwise(0.0))

        def after(total: Column) -> Column:
            hot = (i >= WINDOW - 1) & (F.log2(F.lit(float(WINDOW))) - total / WINDOW
                                       >= state["limit"])
            return F.struct(
                total.alias("sum"),
                F.concat(F.when(full, F.substring(before, 2, WINDOW)).otherwise(before), entering)
                .alias("window"), (i + 1).alias("letters"), state["limit"].alias("limit"),
                F.when(hot, F.coalesce(state["first"], i + 1 - WINDOW)).otherwise(state["first"])
                .alias("first"),
                F.when(hot, i + 1).otherwise(state["end"]).alias("end"))

        return let(total, after)

    start = F.struct(F.lit(0.0).alias("sum"), F.lit("").alias("window"), F.lit(0).alias("letters"),
                     limit.alias("limit"), F.lit(None).cast("int").alias("first"),
                     F.lit(None).cast("int").alias("end"))
    return F.aggregate(F.split(value, ""), start, step, lambda s: F.when(s["end"].isNotNull(), s))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known kinds and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs)
    base = F.filter("secrets", lambda s: s["kind"] != ENTROPY)
    counts = [_count(kind).alias(f"n_{kind}") for kind, *_ in PATTERNS]
    return found.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), *counts,
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")


def _span(start: Column, rank: int | Column, kind: str | Column, end: Column) -> Column:
    rank, kind = (F.lit(x) if not isinstance(x, Column) else x for x in (rank, kind))
    return F.struct(start.alias("start"), rank.alias("rank"), kind.alias("kind"),
                    end.alias("end"))


def _any(conditions) -> Column:
    found = F.lit(False)
    for condition in conditions:
        found = found | condition
    return found


def _matches(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches of a pattern, from left to right, whose group is long enough.

    The text between the matches gives their positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    empty = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,value:string>>")

    def placed(parts: Column) -> Column:
        def add(state: Column, part: Column) -> Column:
            start = state["at"] + F.length(part["between"])
            end = start + F.length(part["match"])
            match = F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                end.alias("end"), part["counted"].alias("value"))
            return F.struct(end.alias("at"), F.when(
                F.length(part["counted"]) >= least, F.concat(state["found"], F.array(match))
            ).otherwise(state["found"]).alias("found"))

        start = F.struct(F.lit(0).alias("at"), empty.alias("found"))
        return F.aggregate(parts, start, add, lambda s: s["found"])

    parts = F.arrays_zip(
        F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("between"),
        found.alias("match"), counted.alias("counted"))
    return F.when(text.rlike(_long_enough(pattern, group, least)), placed(parts)).otherwise(empty)


def _long_enough(pattern: str, group: int, least: int) -> str:
    """A pattern that every text with a long enough match contains, to skip the others."""
    return pattern if group or "{" in pattern else f"{pattern[:-1]}{{{max(1, least - 4)},}}"
