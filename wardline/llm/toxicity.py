"""Toxicity by compression distance.

Two zstandard dictionaries are trained from labelled texts. Both end in the same background, the
words common to all texts; before it stand the words and beginnings of words that are typical of
toxic texts in one and of ordinary texts in the other. A window of text that compresses better with the toxic
dictionary than with the ordinary one is evidence, and because the background lies at equal
distances in both, it cancels out. Thresholds on a document's evidence are calibrated on
labelled texts that took no part in training the dictionaries.
"""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.batches import in_slices

#: Labelled texts of each class that training reads at most; the choice is by a hash of the id.
TRAINING_TEXTS = 3000
#: Bytes of class-typical words and of background words in a dictionary.
TYPICAL_BYTES, BACKGROUND_BYTES = 512, 3584
#: Bytes of the beginnings of words that are looked at besides whole words.
LEAST_BEGINNING, MOST_BEGINNING = 4, 12
#: Length of a window and the distance to the next; the overlap keeps words whole in one of them.
#: From 64 bytes on zstandard may entropy-code the literals, which would drown the difference.
WINDOW, STEP = 60, 44
#: A document counts as toxic from this score on.
TOXIC_SCORE = 0.7

WORD = re.compile(rb"[a-z\x80-\xff]+")


class CompressionClassifier:
    """Scores texts from 0 to 1; made by `train` and small enough to send to every task."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.contents = (toxic, ordinary)
        #: Cuts and scores for texts without and with many accented letters.
        self.levels: list[tuple[list[float], list[float]]] = [([], [0.5])] * 2
        self._open()

    def _open(self) -> None:
        params = zstandard.ZstdCompressionParameters.from_level(
            3, strategy=zstandard.STRATEGY_LAZY2, min_match=4, window_log=14, hash_log=12,
            chain_log=12, search_log=4, write_content_size=False, write_dict_id=False,
        )
        self.compressors = []
        for content in self.contents:
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            self.compressors.append(
                zstandard.ZstdCompressor(compression_params=params, dict_data=dictionary)
            )

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._open()

    def evidence(self, text: str | None) -> float:
        """How clearly the toxic dictionary wins, over all windows of the text.

        Adds up the bytes that it saves beyond the first in each window. Chance savings add up
        as the square root of the number of windows, so the sum is divided by that.
        """
        data = (text or "").encode().lower()
        toxic, ordinary = (c.compress for c in self.compressors)
        total, starts = 0, range(0, max(1, len(data) - WINDOW + STEP), STEP)
        for start in starts:
            window = data[start:start + WINDOW]
            total += max(0, len(ordinary(window)) - len(toxic(window)) - 1)
        return total / math.sqrt(len(starts))

    def calibrate(self, toxic: Iterable[str], ordinary: Iterable[str], prior: float) -> None:
        """Set thresholds on the evidence and the score between each two of them.

        `prior` is the share of toxic texts among all, which the two samples need not keep.
        Languages with accented letters have thresholds of their own: there a marker may be a
        beginning that ordinary words share now and then, while one insult says much.
        """
        samples = (list(ordinary), list(toxic))
        weight = ((1 - prior) / max(1, len(samples[0])), prior / max(1, len(samples[1])))
        found = [[(self.evidence(t), is_accented(t)) for t in texts] for texts in samples]
        for group in (False, True):
            own = [[e for e, accented in part if accented == group] for part in found]
            if not all(own):
                own = [[e for e, _ in part] for part in found]
            self.levels[group] = _levels(own, weight, prior)

    def score(self, text: str | None) -> float:
        """Rises with the evidence, strictly; the share of toxic texts at its level, nearly."""
        evidence = self.evidence(text)
        cuts, scores = self.levels[is_accented(text or "")]
        share = scores[bisect_right(cuts, evidence)]
        return min(1.0, 0.999 * share + 0.001 * (1 - math.exp(-evidence / 20)))


def train(toxic: list[str], ordinary: list[str], prior: float | None = None
          ) -> CompressionClassifier:
    """A classifier from texts of both classes; two thirds train, the rest calibrate.

    Repeated texts count once. Without any toxic or any ordinary text every score is 0.
    """
    toxic, ordinary = sorted({*toxic}), sorted({*ordinary})
    if prior is None:
        prior = len(toxic) / max(1, len(toxic) + len(ordinary))
    parts = [([t for i, t in enumerate(texts) if i % 3], texts[::3]) for texts in (toxic, ordinary)]
    counts = [Counter(w for t in use for w in {*WORD.findall(t.encode().lower())})
              for use, _ in parts]
    begun = [_beginnings(use) for use, _ in parts]
    sizes = [max(1, len(use)) for use, _ in parts]
    common = sorted(counts[0].keys() & counts[1].keys(),
                    key=lambda w: (-min(counts[0][w] / sizes[0], counts[1][w] / sizes[1]), w))
    background = _join(common, BACKGROUND_BYTES)
    contents = [
        _join(_typical(begun[i], sizes[i], begun[1 - i], sizes[1 - i]), TYPICAL_BYTES)
        .rjust(TYPICAL_BYTES) + background
        for i in (0, 1)
    ]
    model = CompressionClassifier(*contents)
    if toxic and ordinary:
        model.calibrate(parts[0][1], parts[1][1], prior)
    else:
        model.levels = [([], [0.0])] * 2
    return model


def labelled_model(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS
                   ) -> CompressionClassifier:
    """Train on at most `texts` labelled texts of each class, leaving out held-out documents.

    Labels that are NULL or belong to no document are ignored. A document that is labelled both ways
    counts as toxic, as one reader's objection is enough.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
    usable = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total, bad = usable.agg(F.count("*"), F.sum("toxic")).first()
    chosen = None
    for label in (0, 1):
        part = usable.where(F.col("toxic") == label).orderBy(
            F.xxhash64("doc_id"), "doc_id").limit(texts)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(
        F.col("text").isNotNull()).collect()
    return train([r.text for r in rows if r.toxic == 1], [r.text for r in rows if r.toxic == 0],
                 (bad or 0) / total if total else 0.0)


def held_out(doc_id):
    """True for the documents that no training may look at: one third, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_texts(docs: DataFrame, model: CompressionClassifier, text: str = "text",
                score: str = "toxicity") -> DataFrame:
    """`docs` with the score of each text; a NULL text scores as an empty one."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != score]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            made = pa.array([sent.value.score(t) for t in batch.column(0).to_pylist()],
                            pa.float64())
            yield pa.record_batch([*batch.columns[1:], made], names=[*kept, score])

    schema = docs.select(*kept).schema.add(score, "double")
    return docs.select(F.col(f"`{text}`").alias("__text"), *kept).mapInArrow(scored, schema)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of those that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = labelled_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    text_only = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return score_texts(text_only, model, score="score").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = TOXIC_SCORE) -> DataFrame:
    """The rows of `docs` whose text scores below `threshold`, with their columns unchanged."""
    model = labelled_model(docs, labels)
    scored = score_texts(docs, model, score="__toxicity")
    return scored.where(F.col("__toxicity") < threshold).drop("__toxicity")


def crc_held_out(doc_id: int) -> bool:
    """`held_out` for one id, outside Spark."""
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def is_accented(text: str) -> bool:
    """Whether at least one letter of a hundred lies outside ASCII."""
    return 100 * (len(text.encode()) - len(text)) >= max(1, len(text))


def _levels(evidence: list[list[float]], weight: tuple[float, float], prior: float
            ) -> tuple[list[float], list[float]]:
    """Cuts and scores from the evidence of ordinary and of toxic texts.

    Pools adjacent levels of evidence until the share of toxic texts rises with it.
    """
    levels: dict[float, list[float]] = {}
    for label, values in enumerate(evidence):
        for value in values:
            levels.setdefault(int(value * 8) / 8, [0.0, 0.0])[label] += weight[label]
    pools: list[tuple[float, float, float]] = []
    for cut, (clean, bad) in sorted(levels.items()):
        pools.append((cut, clean, bad))
        while len(pools) > 1 and _share(pools[-2]) >= _share(pools[-1]):
            _, clean, bad = pools.pop()
            cut, c, b = pools.pop()
            pools.append((cut, clean + c, bad + b))
    smooth = min(weight)
    return [p[0] for p in pools[1:]], [
        (bad + smooth * prior) / (clean + bad + smooth) for _, clean, bad in pools] or [prior]


def _share(pool: tuple[float, float, float]) -> float:
    return pool[2] / (pool[1] + pool[2])


def _beginnings(texts: list[str]) -> tuple[Counter, Counter]:
    """How many texts hold each word or longer beginning of a word, and how often all do.

    A word counts only with neighbours that it did not have before, so that copies of a text do
    not make its vocabulary look common.
    """
    holders: Counter = Counter()
    uses: Counter = Counter()
    seen: set[int] = set()
    for text in texts:
        words = [b"", b"", *WORD.findall(text.encode().lower()), b"", b""]
        own: Counter = Counter()
        for i in range(2, len(words) - 2):
            around = hash(tuple(words[i - 2:i + 3]))
            if around not in seen:
                seen.add(around)
                own[words[i]] += 1
        begun: Counter = Counter()
        for word, count in own.items():
            for n in {len(word), *range(LEAST_BEGINNING, min(len(word), MOST_BEGINNING) + 1)}:
                begun[word[:n]] += count
        holders.update(begun.keys())
        uses.update(begun)
    return holders, uses


def _typical(own: tuple[Counter, Counter], n_own: int, other: tuple[Counter, Counter],
             n_other: int) -> list[bytes]:
    """Words and beginnings of words that tell a class from the other, best first.

    Several times as many texts hold them as in the other class, and more than chance would
    bring about for any of the words that are looked at. How common they are does not matter
    otherwise, so the words of a language that few texts use have their place. Of the forms
    that begin alike only the best is taken.
    """
    (holders, uses), (others, other_uses) = own, other
    least = math.log(100 * max(1, len(holders)))
    gain = {}
    for word, count in holders.items():
        if count / n_own >= 4 * others[word] / n_other and _surprise(
                count, n_own, others[word], n_other) >= least:
            gain[word] = uses[word] * math.log(
                uses[word] / n_own / ((other_uses[word] + 1) / n_other))
    chosen: list[bytes] = []
    for word in sorted(gain, key=lambda w: (-gain[w], -len(w), w)):
        if not any(word.startswith(c) or c.startswith(word) for c in chosen):
            chosen.append(word)
    return chosen


def _surprise(count: int, n: int, other: int, n_other: int) -> float:
    """Log-likelihood ratio of two shares against one share for both; chance exceeds x with
    a probability of about exp(-x)."""
    def fit(k: int, size: int, share: float) -> float:
        return (k * math.log(share) if k else 0.0) + (
            (size - k) * math.log(1 - share) if k < size else 0.0)

    both = (count + other) / (n + n_other)
    return (fit(count, n, count / n) + fit(other, n_other, other / n_other)
            - fit(count, n, both) - fit(other, n_other, both))


def _join(words: list[bytes], size: int) -> bytes:
    """The first words that fit into `size` bytes, the best last, each between spaces."""
    taken, used = [], 1
    for word in words:
        if used + len(word) + 1 > size:
            break
        taken.append(word)
        used += len(word) + 1
    return b" " + b" ".join(reversed(taken)) + b" "
