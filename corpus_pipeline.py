"""From raw documents to packed training sequences.

``STAGES`` run in order. Each takes (spark, docs, folder), where ``docs`` is what the stage
before it kept, and decides on all of it. Between stages the documents are written to the
shared working folder, so that a lost executor costs at most one stage. Every stage but the
last returns the columns of the documents table; other columns are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotsense.llm import languages, line_dedup, packing, quality, similar_documents
from ballotsense.session import run_dir
from ballotsense.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Below this score a text is hardly in any language that the model knows.
SURE_LANGUAGE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents in a language that occurs among the labelled ones; ``lang`` stays as it was.

    If no document is labelled, every text with a letter stays.
    """
    model = languages.fit_languages(docs)
    if model is None:
        return docs.select(*COLUMNS).where(F.col("text").rlike(r"\p{L}"))
    found = languages.predict_languages(spark, docs, model).where(
        (F.col("lang_pred") != languages.UNKNOWN) & (F.col("score") >= SURE_LANGUAGE))
    return docs.select(*COLUMNS).join(found, "doc_id", "left_semi")


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that the quality scorer, fitted on the same documents, finds good."""
    scored = quality.score_quality(spark, docs, quality.fit_quality(spark, docs))
    return docs.select(*COLUMNS).join(scored.where("keep"), "doc_id", "left_semi")


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops lines that an earlier document has; ``n_chars`` counts what is left of the text."""
    return (line_dedup.dedup_lines(spark, docs, "lang", "source")
            .withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of similar ones, as one row."""
    first = similar_documents.similar_classes(spark, docs).where("doc_id = class_id")
    return docs.select(*COLUMNS).join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents' pieces in training sequences."""
    return packing.pack_documents(spark, docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("lines", unrepeated_lines),
    ("near_duplicates", one_of_each_group),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; the result of the last one."""
    docs, path = read_table(spark, folder, "documents"), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return STAGES[-1][1](spark, docs, folder)
