"""Toxicity of texts by their nearest labelled examples.

Texts are vectors of TF-IDF weights over a vocabulary: the words that toxic examples hold
clearly more often than others. A text's nearest examples by exact cosine vote on it, each with
its squared cosine; a small further vote goes to the rate among examples without any such
word. Leave-one-out votes of examples with known labels turn votes into probabilities.

The examples are held in an inverted index whose postings are divided into ranges of
examples. The largest weight of each word in each range bounds the cosine of all examples
there, so ranges are read from the most promising on until none can hold a nearer one.

Labels are read for a sample of about ``EXAMPLES`` labelled documents, which bounds the index;
document frequencies come from all documents. A score depends on the text alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotsense.llm.word_counts import count_words, word_lists
from ballotsense.session import run_dir
from ballotsense.sources.tables import read_table

EXAMPLES = 20_000
VOCABULARY = 4096
#: Standard deviations by which a word's toxic examples must exceed what its frequency leads to expect.
CLEARLY = 4.0
#: How much larger the toxic share among its examples must be than among all.
TELLING = 2.0
NEAREST = 16
RANGE = 64
#: Ranges read before the others are compared with what was found.
FIRST = 4
#: Weight of the rate among examples without known words; a cosine of 1 weighs 1.
BACKGROUND = 0.5
CALIBRATED_ON = 2000
MEMO = 100_000


class Examples:
    """Labelled examples as an inverted index with block maxima, and how to vote with them."""

    def __init__(self, ids: np.ndarray, toxic: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], idf: np.ndarray):
        """``vectors``: (words, counts) of each example."""
        self.idf = idf
        plain = np.array([len(w) == 0 for w, _ in vectors], bool)
        self.background = (toxic[plain].sum() + 0.5) / (plain.sum() + 1)
        weighed = [self.weights(w, c) for w, c in vectors]
        # Examples with the same heaviest word stand together, which keeps the bounds tight.
        order = sorted(np.flatnonzero(~plain).tolist(), key=lambda i: (vectors[i][0][np.argmax(weighed[i])], ids[i]))
        self.ids, self.toxic = ids[order], toxic[order]
        self.ranges = -(-len(order) // RANGE)
        sizes = [len(vectors[i][0]) for i in order]
        example = np.repeat(np.arange(len(order)), sizes)
        word = np.concatenate([vectors[i][0] for i in order] or [np.empty(0, np.int64)]).astype(np.int64)
        value = np.concatenate([weighed[i] for i in order] or [np.empty(0)])
        by_word = np.lexsort((example, word))
        self.example, self.value = example[by_word], value[by_word]
        cell = word * self.ranges + example // RANGE
        self.starts = np.searchsorted(cell[by_word], np.arange(len(idf) * self.ranges + 1))
        self.highest = np.zeros(len(idf) * self.ranges)
        np.maximum.at(self.highest, cell, value)
        self.highest = self.highest.reshape(len(idf), self.ranges)
        self.memo: dict = {}
        self.slope, self.shift = 1.0, 0.0
        self._calibrate([(vectors[i], at) for at, i in enumerate(order)], int(plain.sum()), int(toxic[plain].sum()))

    def weights(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """TF-IDF weights scaled to length 1."""
        v = (1 + np.log(counts)) * self.idf[words]
        return v / max(np.sqrt((v * v).sum()), 1e-300)

    def read(self, words: np.ndarray, weights: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the examples in ``ranges`` that share a word."""
        cells = words[:, None] * self.ranges + ranges
        starts = self.starts[cells].ravel()
        sizes = self.starts[cells + 1].ravel() - starts
        postings = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        at = np.repeat(np.tile(np.arange(len(ranges)) * RANGE, len(words)), sizes) + self.example[postings] % RANGE
        found = np.bincount(at, self.value[postings] * np.repeat(np.repeat(weights, len(ranges)), sizes))
        hit = np.flatnonzero(found)
        return ranges[hit // RANGE] * RANGE + hit % RANGE, found[hit]

    def nearest(self, words: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` nearest examples that share a word; ties go to the first places."""
        if not self.ranges:
            return np.empty(0, np.int64), np.empty(0)
        weights = self.weights(words, counts)
        bounds = weights @ self.highest[words] * (1 + 1e-9)
        order = np.argsort(-bounds, kind="stable")
        order = order[bounds[order] > 0]
        places, cosines = self.read(words, weights, order[:FIRST])
        if len(cosines) >= k:
            least = np.partition(cosines, -k)[-k]
            order = order[: FIRST + np.count_nonzero(bounds[order[FIRST:]] >= least)]
        if len(order) > FIRST:
            more = self.read(words, weights, order[FIRST:])
            places, cosines = np.append(places, more[0]), np.append(cosines, more[1])
            if len(cosines) > k:  # keeps all ties with the last
                near = cosines >= np.partition(cosines, -k)[-k]
                places, cosines = places[near], cosines[near]
        best = np.lexsort((places, -cosines))[:k]
        return places[best], cosines[best]

    def vote(self, places: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic votes as log odds."""
        share = cosines**2
        toxic = (BACKGROUND * self.background + (share * self.toxic[places]).sum()) / (BACKGROUND + share.sum())
        return float(np.log(toxic / (1 - toxic)))

    def _calibrate(self, known: list, plain: int, plain_toxic: int) -> None:
        """Fit slope and shift of the log odds to examples judged without themselves."""
        if not known:
            return
        step = -(-len(known) // CALIBRATED_ON)
        votes, labels = [], []
        for (words, counts), at in known[::step]:
            places, cosines = self.nearest(words, counts, NEAREST + 1)
            others = places != at
            votes.append(self.vote(places[others][:NEAREST], cosines[others][:NEAREST]))
            labels.append(self.toxic[at])
        # Examples without known words all have the same vote.
        x = np.append(votes, [np.log(self.background / (1 - self.background))] * 2)
        y = np.append(labels, [1.0, 0.0])
        weight = np.append(np.ones(len(votes)), [plain_toxic / step, (plain - plain_toxic) / step])
        line = np.array([1.0, 0.0])
        z = np.stack([x, np.ones(len(x))], axis=1)
        for _ in range(20):  # Newton steps, held near a slope of 1 and no shift
            p = 1 / (1 + np.exp(-np.clip(z @ line, -30, 30)))
            gradient = z.T @ (weight * (p - y)) + (line - [1.0, 0.0])
            line = line - np.linalg.solve((z * (weight * p * (1 - p))[:, None]).T @ z + np.eye(2), gradient)
        if np.isfinite(line).all() and line[0] > 0:
            self.slope, self.shift = map(float, line)

    def judge(self, words: np.ndarray, counts: np.ndarray) -> tuple[float, list[dict]]:
        """Probability that a text with these words is toxic, and the examples that speak for it."""
        key = (words.tobytes(), counts.tobytes())
        if key not in self.memo:
            if len(self.memo) >= MEMO:
                self.memo.clear()
            places, cosines = self.nearest(words, counts, NEAREST)
            odds = self.slope * self.vote(places, cosines) + self.shift
            self.memo[key] = (float(1 / (1 + np.exp(-np.clip(odds, -30, 30)))), [
                {"doc_id": int(self.ids[p]), "cosine": float(c), "toxic": bool(self.toxic[p])} for p, c in zip(places, cosines)])
        return self.memo[key]


def telling_words(sample: DataFrame) -> list[bytes]:
    """Up to ``VOCABULARY`` words that tell the toxic rows of (text, toxic) apart, the clearest first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, toxic = Counter(), Counter()
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = {w for some in word_lists(text) for w in some}
                held.update(words)
                if label:
                    toxic.update(words)
            yield pa.RecordBatch.from_arrays(
                [pa.array(held, pa.binary()), pa.array(held.values(), pa.int64()), pa.array([toxic[w] for w in held], pa.int64())],
                ["word", "held", "toxic"])

    rows, toxic = sample.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic:
        return []
    expected = F.col("held") * (toxic / rows)
    excess = (F.col("toxic") - expected) / F.sqrt(expected * (1 - F.col("held") / rows) + 1e-9)
    words = (sample.select("text", "toxic").mapInArrow(run, "word binary, held long, toxic long")
             .groupBy("word").agg(F.sum("held").alias("held"), F.sum("toxic").alias("toxic"))
             .where("toxic >= 3").withColumn("excess", excess)
             .where((F.col("excess") > CLEARLY) & (F.col("toxic") > TELLING * expected)))
    return [bytes(r["word"]) for r in words.orderBy(F.desc("excess"), "word").limit(VOCABULARY).collect()]


def score_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score, evidence) of every row of ``docs`` (doc_id, text).

    ``labels`` has doc_id and toxic (0 or 1; rows with null do not count, of repeated ones
    the highest does). ``score`` is the probability of label 1. ``evidence`` lists the nearest
    examples with their cosines and labels; texts without telling words, empty and null ones
    included, have none and get the rate of examples like them. Without any label all
    scores are 0.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = EXAMPLES / max(EXAMPLES, known.count())
    # About ``EXAMPLES`` ids, whatever the size of the table.
    chosen = F.broadcast(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))))
    texts = docs.select("doc_id", F.lower("text").alias("text"))
    sample_path, path = run_dir(spark, "toxicity_examples"), run_dir(spark, "toxicity_words")
    texts.join(chosen, "doc_id").dropDuplicates(["doc_id"]).write.parquet(sample_path)
    sample = spark.read.parquet(sample_path)
    vocabulary = telling_words(sample)
    count_words(spark, texts, {w: i for i, w in enumerate(vocabulary)}).write.parquet(path)
    stored = spark.read.parquet(path)

    holding = np.zeros(len(vocabulary))
    for word, n in stored.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        holding[word] = n
    idf = np.log((stored.count() + 1) / (holding + 1)) + 1e-6
    examples = count_words(spark, sample, {w: i for i, w in enumerate(vocabulary)}).join(
        chosen, "doc_id").select("doc_id", "toxic", "words", "counts").toArrow().sort_by("doc_id")
    vectors = vectors_of(*(examples.column(c).combine_chunks() for c in ("words", "counts")))
    model = spark.sparkContext.broadcast(Examples(
        examples.column("doc_id").to_numpy(), examples.column("toxic").to_numpy().astype(float), vectors, idf) if vectors else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = [model.value.judge(*v) if model.value else (0.0, []) for v in vectors_of(batch.column("words"), batch.column("counts"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([s for s, _ in judged], pa.float64()), pa.array([e for _, e in judged], EVIDENCE)],
                ["doc_id", "score", "evidence"])

    return stored.mapInArrow(run, "doc_id long, score double, evidence array<struct<doc_id:long,cosine:double,toxic:boolean>>")


EVIDENCE = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.bool_())]))


def vectors_of(words: pa.ListArray, counts: pa.ListArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(words, counts) of each row; word numbers ascend, so that equal texts are judged alike."""
    if not len(words):
        return []
    sizes = words.value_lengths().to_numpy()
    word, count = words.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy()
    order, ends = np.lexsort((word, np.repeat(np.arange(len(sizes)), sizes))), np.cumsum(sizes)[:-1]
    return list(zip(np.split(word[order], ends), np.split(count[order], ends)))


def held_out() -> F.Column:
    """Documents kept apart for measuring accuracy: a fifth of them, by checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from labels of those not held out."""
    labels = read_table(spark, folder, "labels").where(~held_out())
    return score_toxicity(spark, read_table(spark, folder, "documents"), labels).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
