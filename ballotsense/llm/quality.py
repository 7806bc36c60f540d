"""Text quality from weak labels.

Simple heuristic labellers each vote good, bad or nothing on a document. No true labels
are needed: expectation-maximisation over the votes of all documents estimates how often
each labeller is right, and so how probably each combination of votes means a good text.
These posteriors train a linear scorer over hashed trigrams, which then judges every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotsense.llm.hashed_ngrams import BUCKETS, collect_features, fit_margin, hashed_sample, score
from ballotsense.session import run_dir
from ballotsense.sources.tables import read_table

SAMPLE = 2400
GOOD, BAD, NONE = 1, 0, 2
FALSE_ALARMS = 0.02
KINDS = ("upper", "lower", "digit", "mark", "symbol", "space", "line")
#: (labeller, measure, vote, from, up to): it votes where the measure lies in the range.
LABELLERS = (
    ("symbols", "symbol", BAD, 0.04, 1.0),
    ("symbols_after_words", "odd_ends", BAD, 0.2, 1.0),
    ("capitals", "capital", BAD, 0.4, 1.0),
    ("marks", "mark", BAD, 0.12, 1.0),
    ("digits", "digit", BAD, 0.25, 1.0),
    ("no_sentences", "words_per_stop", BAD, 60.0, np.inf),
    ("repeated_words", "repeated", BAD, 0.6, 1.0),
    ("repeated_phrases", "looped", BAD, 0.4, 1.0),
    ("plain_words", "lower", GOOD, 0.85, 1.0),
    ("sentences", "words_per_stop", GOOD, 1.0, 40.0),
)


def byte_kinds() -> np.ndarray:
    """Kind of each byte; those of letters beyond ASCII count as lower case."""
    kind = np.full(256, KINDS.index("lower"), np.uint8)
    kind[33:127] = KINDS.index("symbol")
    for chars, name in ((b".,;:!?'\"()-", "mark"), (bytes(range(48, 58)), "digit"), (bytes(range(65, 91)), "upper"),
                        (bytes(range(97, 123)), "lower"), (b" \t\r\x0b\x0c", "space"), (b"\n", "line")):
        kind[list(chars)] = KINDS.index(name)
    return kind


BYTE_KINDS = byte_kinds()
SYMBOL, SPACE = KINDS.index("symbol"), KINDS.index("space")
STOPS = tuple(b".!?")


def votes(text: str) -> int:
    """All labellers' votes on a text as one number, two bits each. A text without letters is bad."""
    data = text.encode()
    counts, stops, odd_ends = np.zeros(len(KINDS), np.int64), 0, 0
    for low in range(0, len(data), 1 << 20):
        part = np.frombuffer(data[low : low + (1 << 20)], np.uint8)
        kinds = BYTE_KINDS[part]
        counts += np.bincount(kinds, minlength=len(KINDS))
        stops += sum(int((part == s).sum()) for s in STOPS)
        odd_ends += int(((kinds[:-1] == SYMBOL) & (kinds[1:] >= SPACE)).sum())
    n = dict(zip(KINDS, counts.tolist()))
    letters = n["upper"] + n["lower"]
    solid = max(1, len(data) - n["space"] - n["line"])
    words = n["space"] + n["line"] + 1
    phrases = re.split(r"[.!?\n]+", text)
    # A few digits or marks mean nothing in a short text.
    measures = {
        "symbol": n["symbol"] / solid, "digit": (n["digit"] - 40) / solid, "mark": (n["mark"] - 8) / solid,
        "lower": n["lower"] / solid, "capital": n["upper"] / max(1, letters), "odd_ends": odd_ends / words,
        "words_per_stop": words / max(1, stops), "repeated": 1 - len(set(text.split())) / words if words >= 50 else 0.0,
        "looped": 1 - len(set(phrases)) / len(phrases),
    }
    code = 0
    for i, (_, measure, vote, low, high) in enumerate(LABELLERS):
        cast = (vote if low <= measures[measure] <= high else NONE) if letters else BAD
        code |= cast << 2 * i
    return code


def unpack_votes(codes: np.ndarray) -> np.ndarray:
    return codes[:, None] >> 2 * np.arange(len(LABELLERS)) & 3


def estimate(codes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of a good text for each combination of votes.

    Expectation-maximisation of each labeller's rate of votes among good and among bad
    texts, which says how accurate its votes are. Two things are known beforehand and keep
    the classes apart: a labeller blames at most ``FALSE_ALARMS`` of the good texts, and
    good texts are the majority.
    """
    voted = unpack_votes(codes) != NONE
    blames = np.array([vote == BAD for _, _, vote, _, _ in LABELLERS])
    rate = np.array([np.where(blames, 0.3, 0.5), np.where(blames, FALSE_ALARMS / 2, 0.95)])
    share = 0.8
    for _ in range(rounds):
        bad, good = (np.where(voted, np.log(r), np.log(1 - r)).sum(axis=1) for r in rate)
        posterior = 1 / (1 + np.exp(np.clip(bad - good + np.log((1 - share) / share), -50, 50)))
        share = np.clip((counts * posterior).sum() / counts.sum(), 0.5, 0.99)
        for y, mass in enumerate((counts * (1 - posterior), counts * posterior)):
            # Ten imagined texts keep the rates of rare votes away from 0 and 1.
            rate[y] = ((mass[:, None] * voted).sum(axis=0) + 10 * rate[y]) / (mass.sum() + 10)
        rate = np.clip(rate, 0.001, 0.999)
        rate[1, blames] = np.minimum(rate[1, blames], FALSE_ALARMS)
    return posterior


def _voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = [votes(t or "") for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(codes, pa.int64())], ["doc_id", "votes"])


def vote_features(text: str) -> np.ndarray:
    return (unpack_votes(np.array([votes(text)]))[0] != NONE).astype(np.float64) / len(LABELLERS)


class QualityModel:
    """Linear scorer over the shares of hashed trigrams and the labellers' votes."""

    def __init__(self, x: np.ndarray, posterior: np.ndarray):
        y = np.where(posterior > 0.5, 1, -1).astype(np.float32)
        weights, bias = fit_margin(x, y, weight=np.abs(2 * posterior - 1))
        self.trigrams, self.votes, self.bias = weights[None, :BUCKETS], weights[BUCKETS:], np.array([bias])

    def score(self, text: str) -> float:
        """How surely the text is good, 0 to 1. Text without letters scores 0."""
        if not any(map(str.isalpha, text)):
            return 0.0
        margin = float(score(text.encode(), self.trigrams, self.bias)[0]) + vote_features(text) @ self.votes
        return float(1 / (1 + np.exp(-np.clip(3 * margin, -50, 50))))


def fit_quality(spark: SparkSession, docs: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """The scorer, learned from ``docs`` without labels; None if there are no documents.

    Votes are counted over all documents. Up to ``sample`` of them, half with each leaning
    of the votes and drawn by a hash of their ids, train the scorer.
    """
    path = run_dir(spark, "quality_votes")
    docs.select("doc_id", "text").mapInArrow(_voted, "doc_id long, votes long").write.parquet(path)
    voted = spark.read.parquet(path)
    found = voted.groupBy("votes").count().toPandas()  # a row per combination of votes
    if found.empty:
        return None
    codes = found["votes"].to_numpy(np.int64)
    posterior = estimate(codes, found["count"].to_numpy(np.float64))
    table = spark.createDataFrame([(int(c), float(p)) for c, p in zip(codes, posterior)], "votes long, label double")
    leaning = voted.join(F.broadcast(table), "votes").select("doc_id", "label", (F.col("label") > 0.5).alias("good"))
    chosen = hashed_sample(leaning, "good", sample // 2).drop("good")
    picked = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    labels, x = collect_features(picked.select("label", "text"), "double", vote_features)
    return QualityModel(x, labels.astype(np.float64))


def score_quality(spark: SparkSession, docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """(doc_id, score, keep) of every row: ``keep`` where the score is at least one half.

    Null and empty texts score 0.
    """
    shared = spark.sparkContext.broadcast(model)  # one weight vector

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([shared.value.score(t or "") for t in batch.column("text").to_pylist()], np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array(scores >= 0.5)], ["doc_id", "score", "keep"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, keep boolean")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, by a scorer learned from the same documents without labels."""
    docs = read_table(spark, folder, "documents")
    return score_quality(spark, docs, fit_quality(spark, docs))
