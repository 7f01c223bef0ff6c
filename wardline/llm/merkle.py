"""Document fingerprints: a Merkle tree over sections, paragraphs and sentences.

Blank lines part sections, line breaks part paragraphs, and full stops part sentences, the leaves.
Longer sentences are cut into several leaves at places that their words choose, so that an edit
leaves the others whole. Each node hashes its children, so equal roots mean equal texts. Where
roots differ, the branches that differ show where a text was edited, and the share of equal leaves
how much of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.expressions import let
from wardline.llm.ranges import id_order, with_id_block

#: Hexadecimal digits of a leaf in a fingerprint; nodes are hashed from whole leaves.
LEAF_DIGITS = 10
#: Characters of a leaf at most, and the number of words of which one ends a leaf in a longer text.
LEAF_CHARACTERS, LEAF_WORDS = 400, 16
#: Text of a block of neighbouring documents.
BLOCK_BYTES = 16 << 20


def hash_tree(text: Column) -> Column:
    """The hashes of all nodes: a root, its sections, their paragraphs, and the leaves of these.

    A NULL text counts as empty.
    """
    def node(children: Column, hashes: Column, name: str) -> Column:
        return F.struct(F.md5(F.array_join(hashes, "")).alias("hash"), children.alias(name))

    def parent(children: Column, name: str) -> Column:
        return let(children, lambda c: node(c, F.transform(c, lambda x: x["hash"]), name))

    return parent(F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), lambda section: parent(
        F.transform(F.split(section, "\n"), lambda paragraph: let(
            _leaves(paragraph), lambda leaves: node(leaves, leaves, "leaves"))),
        "paragraphs")), "sections")


def _leaves(paragraph: Column) -> Column:
    """Hashes of the sentences of a paragraph, or of their pieces where they are long."""
    def pieces(sentence: Column) -> Column:
        # a paragraph holds no line break, so one can mark the cuts
        words = F.transform(F.split(sentence, "(?<=[^a-zA-Z0-9])"), lambda word: F.when(
            F.crc32(word.cast("binary")) % LEAF_WORDS == 0, F.concat(word, F.lit("\n"))
        ).otherwise(word))
        cut = F.regexp_extract_all(F.array_join(words, ""), F.lit(
            f"[^\n]{{1,{LEAF_CHARACTERS}}}"), F.lit(0))
        # the mark tells a piece from a sentence of the same words
        return F.transform(cut, lambda piece, i: F.md5(F.when(
            i > 0, F.concat(F.lit("\n"), piece)).otherwise(piece)))

    return F.flatten(F.transform(F.split(paragraph, "(?<=[.!?]) "), lambda sentence: F.when(
        F.length(sentence) > LEAF_CHARACTERS, pieces(sentence)).otherwise(
        F.array(F.md5(sentence)))))


def fingerprint(text: Column) -> Column:
    """The root's hash, a colon, and the leaves: ``/`` parts sections and ``-`` paragraphs.

    A NULL text counts as empty.
    """
    return let(hash_tree(text), lambda tree: F.concat(tree["hash"], F.lit(":"), F.array_join(
        F.transform(tree["sections"], lambda s: F.array_join(
            F.transform(s["paragraphs"], lambda p: F.array_join(
                F.transform(p["leaves"], lambda leaf: F.substring(leaf, 1, LEAF_DIGITS)), " ")),
            "-")), "/")))


def changed_parts(pairs: DataFrame, old: str, new: str) -> DataFrame:
    """Where the trees in the columns `old` and `new` differ, one row for each changed leaf.

    Has the other columns of `pairs`, the positions `section`, `paragraph` and `leaf`, counted
    from 1, and `change`: changed, added or removed. Positions are those in the new text, and
    for removed parts those in the old one. Only branches whose hashes differ are entered; equal
    ones before and after a change are matched, so that an insertion does not mark what follows.
    """
    kept = [c for c in pairs.columns if c not in (old, new)]
    rows = pairs.select(*kept, F.col(old).alias("__old"), F.col(new).alias("__new")).where(
        ~F.col("__old.hash").eqNullSafe(F.col("__new.hash")))
    positions: list[str] = []
    for children, name in (("sections", "section"), ("paragraphs", "paragraph"),
                           ("leaves", "leaf")):
        rows = rows.select(*kept, *positions, F.explode(_differing(
            F.col(f"__old.{children}"), F.col(f"__new.{children}"), children == "leaves")
        ).alias("__at")).select(
            *kept, *positions, F.col("__at.position").alias(name),
            F.col("__at.old").alias("__old"), F.col("__at.new").alias("__new"))
        positions.append(name)
    return rows.select(*kept, *positions, F.when(F.col("__old").isNull(), "added").when(
        F.col("__new").isNull(), "removed").otherwise("changed").alias("change"))


def _differing(old: Column, new: Column, leaves: bool) -> Column:
    """Pairs of children between the equal ones at the start and at the end, with positions."""
    def hashes(nodes: Column) -> Column:
        found = nodes if leaves else F.transform(nodes, lambda n: n["hash"])
        return F.coalesce(found, F.array().cast("array<string>"))

    def equal_start(one: Column, other: Column) -> Column:
        first = F.array_position(F.zip_with(one, other, lambda a, b: ~a.eqNullSafe(b)), True)
        return F.when(first > 0, first - 1).otherwise(F.size(one)).cast("int")

    def pairs(h: Column) -> Column:
        start = equal_start(h["old"], h["new"])
        end = F.least(equal_start(F.reverse(h["old"]), F.reverse(h["new"])),
                      F.least(F.size(h["old"]), F.size(h["new"])) - start)
        return let(F.struct(
            start.alias("start"), (F.size(h["old"]) - end).alias("old"),
            (F.size(h["new"]) - end).alias("new")), lambda at: F.when(
            F.greatest(at["old"], at["new"]) > at["start"], F.transform(
                F.sequence(at["start"] + 1, F.greatest(at["old"], at["new"])),
                lambda i: F.struct(
                    i.alias("position"),
                    F.when(i <= at["old"], F.get(old, i - 1)).alias("old"),
                    F.when(i <= at["new"], F.get(new, i - 1)).alias("new")))))

    return let(F.struct(hashes(old).alias("old"), hashes(new).alias("new")), pairs)


def likeness(one: Column, other: Column) -> Column:
    """From 0 to 1: the share of distinct leaves that two fingerprints have in common."""
    def leaves(print_: Column) -> Column:
        return F.array_distinct(F.split(F.substring_index(print_, ":", -1), "[ /-]"))

    def root(print_: Column) -> Column:
        return F.substring_index(print_, ":", 1)

    shared = let(F.struct(leaves(one).alias("a"), leaves(other).alias("b")), lambda p: 2.0 * F.size(
        F.array_intersect(p["a"], p["b"])) / (F.size(p["a"]) + F.size(p["b"])))
    return F.when(root(one) == root(other), 1.0).otherwise(shared)


def with_next_document(docs: DataFrame) -> DataFrame:
    """`doc_id` and `text` with the text of the document before it by id as `next_text`.

    The document of smallest id is followed by that of the greatest. Rows without an id count as
    greatest, and rows of equal id follow each other by text. Documents are dealt into blocks of
    neighbours; a copy of each block's first row also ends the block before it.
    """
    docs = docs.select("doc_id", "text")
    rows = with_id_block(docs, BLOCK_BYTES)[0].select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), "block",
        id_order().alias("__order"), F.lit(False).alias("__copy"))
    heads = rows.groupBy("block").agg(F.max(F.struct("__order", "text")).alias("head"))
    # one row for each block, so this window stays small
    down = Window.orderBy(F.desc("block"))
    blocks = heads.select("block").withColumns({
        "above": F.lag("block").over(down),
        "lowest": F.min("block").over(down.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)),
    })
    copies = heads.join(blocks, "block").select(
        F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"),
        F.col("head.text").alias("text"),
        F.coalesce("above", "lowest").alias("block"),
        F.lit(-2**63).alias("__order"), F.lit(True).alias("__copy"))
    order = Window.partitionBy("block").orderBy("__copy", F.desc("__order"), F.desc("text"))
    return rows.unionByName(copies).withColumn(
        "next_text", F.lead("text").over(order)).where(~F.col("__copy")).select(
        "doc_id", "text", "next_text")


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document before and after its last third is overwritten.

    The new ending comes from the next document. Shows that a fingerprint stays close to that of
    an edited text and far from that of another document.
    """
    docs = with_next_document(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = docs.withColumn("n_chars", F.length("text").cast("bigint")).withColumn(
        "edited", F.concat(F.substring("text", 1, F.col("n_chars").cast("int") - third),
                           F.substring("next_text", 1, third)))
    prints = edited.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("fingerprint"),
        fingerprint(F.col("edited")).alias("edited_fingerprint"),
        fingerprint(F.col("next_text")).alias("__next"))
    return prints.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "n_chars", "edited_sha256", "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("__next")).alias("near_next"))
