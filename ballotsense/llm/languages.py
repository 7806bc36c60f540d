"""Language identification in two steps: the family first, then the language within it.

Linear support vector machines over hashed byte trigrams separate every two families, and
every two languages of one family. The models learn from a bounded sample of labelled
documents (``SAMPLE`` rows over all languages, drawn by a hash of their ids); predictions
read the whole text and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotsense.llm.hashed_ngrams import BUCKETS, collect_features, fit_margin, hashed_sample, score
from ballotsense.sources.tables import read_table

SAMPLE = 2400
UNKNOWN = "und"
#: Families of closely related languages (ISO 639-1); any other language stands alone.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no sv".split(),
    "romance": "ca es fr gl it oc pt ro".split(),
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "turkic": "az kk ky tr tt uz".split(),
    "indic": "bn gu hi mr ne pa ur".split(),
}


def family(lang: str) -> str:
    return next((f for f, members in FAMILIES.items() if lang in members), lang)


class Duels:
    """One linear model for every two of some classes."""

    def __init__(self, classes: list[str], x: np.ndarray, labels: np.ndarray):
        self.classes, self.pairs = classes, list(combinations(range(len(classes)), 2))
        fitted = []
        for a, b in self.pairs:
            rows = (labels == classes[a]) | (labels == classes[b])
            fitted.append(fit_margin(x[rows], np.where(labels[rows] == classes[a], 1.0, -1.0).astype(np.float32)))
        self.weights = np.array([w for w, _ in fitted], np.float32).reshape(-1, BUCKETS)
        self.bias = np.array([b for _, b in fitted])

    def winner(self, text: bytes) -> tuple[str, float]:
        """The class with the most wins, and how surely it beats its closest rival (0 to 1)."""
        if not self.pairs:
            return self.classes[0], 1.0
        chance = 1 / (1 + np.exp(-np.clip(4 * score(text, self.weights, self.bias), -50, 50)))
        beats = np.ones((len(self.classes), len(self.classes)))
        for (a, b), p in zip(self.pairs, chance):
            beats[a, b], beats[b, a] = p, 1 - p
        best = int(np.lexsort((beats.sum(axis=1), (beats > 0.5).sum(axis=1)))[-1])
        return self.classes[best], float(beats[best].min())


class LanguageModel:
    def __init__(self, langs: np.ndarray, x: np.ndarray):
        families = np.array([family(v) for v in langs])
        self.top = Duels(sorted(set(families)), x, families)
        self.within = {f: Duels(sorted(set(langs[families == f])), x[families == f], langs[families == f])
                       for f in self.top.classes}

    def predict(self, text: str) -> tuple[str, float]:
        if not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        data = text.lower().encode()
        group, sure = self.top.winner(data)
        lang, surer = self.within[group].winner(data)
        return lang, sure * surer


def fit_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Learn from (doc_id, text, lang); rows without text or language are left out.

    Every language gives up to an equal share of ``sample`` rows. None without any row.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    known = rows.agg(F.count_distinct("lang")).first()[0]
    if not known:
        return None
    chosen = hashed_sample(rows.select("doc_id", "lang"), "lang", max(1, sample // known)).select("doc_id")
    # At most ``sample`` ids.
    picked = rows.join(F.broadcast(chosen), "doc_id", "left_semi")
    langs, x = collect_features(picked.select(F.col("lang").alias("label"), F.lower("text").alias("text")), "string")
    return LanguageModel(langs.astype(str), x)


def predict_languages(spark: SparkSession, docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``.

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no letter, and
    everywhere if there was nothing to learn from.
    """
    shared = spark.sparkContext.broadcast(model)  # a few weight vectors per language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t or "") if shared.value else (UNKNOWN, 0.0)
                     for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([v for v, _ in found], pa.string()),
                 pa.array([s for _, s in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out() -> F.Column:
    """Documents kept apart for measuring accuracy: a third of them, by checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of all documents, learned from those not held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.select("doc_id", "text", "lang").where(~held_out()))
    return predict_languages(spark, docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
