"""Documents that match a set of search texts best, by weighted words.

A word's weight falls with the number of documents that hold it; its effect in a document
grows with its count there, less so in longer documents. All scores are whole numbers:

* ``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` for a word in ``df`` of ``N`` documents;
* ``m = 75 + (25 * n * N) div L`` for a document of ``n`` words out of ``L`` in all;
* score: the sum of ``w * ((10**9 * tf) div (1000 * tf + 12 * m))`` over the search text's
  words, each as often as it stands there.

The counts of the searched words are stored once. Every task then works through its
documents one word of a search text at a time, the rarest first. A document gets an
accumulator when a word finds it. Once the words that are left cannot lift a new document to
the score of the k-th best so far, no more accumulators are made; those that exist are
still brought to their exact score. So the most frequent words, which nearly all documents
hold, touch only few of them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotsense.llm.word_counts import count_words, word_lists
from ballotsense.session import run_dir
from ballotsense.sources.tables import read_table

BEST = 20
#: Search texts are handled in blocks of about this many characters, which bounds what is sent to the tasks.
BLOCK_CHARS = 4_000_000


class Postings:
    """The documents of one batch by word, with each word's effect in them."""

    def __init__(self, batch: pa.RecordBatch, n_words: int, documents: int, total: int):
        words, counts = batch.column("words"), batch.column("counts")
        length = batch.column("n_words").to_numpy()
        self.ids = batch.column("doc_id").to_numpy()
        m = 75 + 25 * length * documents // total
        document = np.repeat(np.arange(len(self.ids)), words.value_lengths().to_numpy())
        tf, word = counts.flatten().to_numpy(), words.flatten().to_numpy()
        order = np.argsort(word, kind="stable")
        self.documents = document[order]
        self.effects = (10**9 * tf // (1000 * tf + 12 * m[document]))[order]
        self.starts = np.searchsorted(word[order], np.arange(n_words + 1))
        self.highest = np.zeros(n_words, np.int64)
        held = np.flatnonzero(np.diff(self.starts))
        if len(held):
            self.highest[held] = np.maximum.reduceat(self.effects, self.starts[held])

    def scores(self, words: np.ndarray, weights: np.ndarray, reached: int, k: int) -> np.ndarray:
        """Score of every document; one that cannot be among the ``k`` best may have less.

        ``words`` begin with the rarest. ``reached``: a score that ``k`` other documents have.
        """
        found = np.zeros(len(self.ids), np.int64)
        bounds = weights * self.highest[words]
        left = np.cumsum(bounds[::-1])[::-1]
        growing = True
        for word, weight, rest in zip(words, weights, left):
            low, high = self.starts[word], self.starts[word + 1]
            if growing and rest < max(reached, found.max()):
                kth = np.partition(found, -k)[-k] if len(found) >= k else 0
                growing = rest >= max(reached, kth)
            documents, effects = self.documents[low:high], self.effects[low:high]
            if not growing:
                open_ones = found[documents] > 0
                documents, effects = documents[open_ones], effects[open_ones]
            found[documents] += weight * effects
        return found


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def rank_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents with a score above 0 for every item.

    ``docs`` has doc_id and text, ``items`` item_id and text. Equal scores rank by doc_id.
    Texts without a word, null ones included, match nothing and do not count as documents.
    A repeated row of ``docs`` is a document of its own; of items with one id, the text
    that sorts first counts. Documents without id are left out.
    """
    docs = docs.where("doc_id IS NOT NULL")
    items = items.groupBy("item_id").agg(F.min("text").alias("text")).where("text IS NOT NULL")
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    hits = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        texts = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        hits = hits.union(_search_block(spark, docs, {r["item_id"]: r["text"] for r in texts}, k))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _search_block(spark: SparkSession, docs: DataFrame, texts: dict[int, str], k: int) -> DataFrame:
    """Each task's best documents for the search texts of one block."""
    wanted = {i: Counter(w for some in word_lists(t) for w in some) for i, t in texts.items()}
    numbers = {w: n for n, w in enumerate(sorted(set().union(*wanted.values())))}
    path = run_dir(spark, "searched_words")
    count_words(spark, docs, numbers).where("n_words > 0").write.parquet(path)
    stored = spark.read.parquet(path)
    documents, total = stored.agg(F.count("*"), F.sum("n_words")).first()
    holding = np.zeros(len(numbers), np.int64)
    # One row per searched word.
    for word, n in stored.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        holding[word] = n
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    searches = []
    for item, counts in wanted.items():
        words = np.array([numbers[w] for w in counts], np.int64)
        order = np.lexsort((words, holding[words]))
        searches.append((item, words[order], (weight[words] * np.array(list(counts.values()), np.int64))[order]))
    shared = spark.sparkContext.broadcast(searches)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.int64)
        best = [(none, none)] * len(shared.value)
        for batch in batches:
            if not batch.num_rows:
                continue
            postings = Postings(batch, len(holding), documents, total)
            for at, (_, words, weights) in enumerate(shared.value):
                ids, scores = best[at]
                reached = int(scores[-1]) if len(scores) == k else 1
                found = postings.scores(words, weights, reached, k)
                good = np.flatnonzero(found >= reached)
                if len(good):
                    best[at] = best_of(np.append(ids, postings.ids[good]), np.append(scores, found[good]), k)
        for (item, _, _), (ids, scores) in zip(shared.value, best):
            yield pa.RecordBatch.from_arrays(
                [pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    return stored.mapInArrow(run, "item_id long, doc_id long, score long")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark text best, to find where it has leaked into them."""
    return rank_documents(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
