"""Removal of lines that repeat across documents.

A line's key is the line without white space at its ends and with A-Z in lower case. Keys
of at least ``SHORTEST`` characters that occur in more than one document stay only in the
document with the smallest id. Shorter lines always stay.

Keys travel as 128-bit hashes, never as text. They are range-partitioned by hash, then
document, so that a line found everywhere spreads over many tasks, and sorted by document
and position within. Each task reduces a key to its first document; those partial firsts
then meet, one row per key and task. What comes back is a bitmap of kept lines per
document, made of 64-bit words; a missing word has no kept line.

Null and empty texts are one empty line. If a document's row is repeated, each of its rows
keeps the same lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotsense.session import run_dir
from ballotsense.sources.tables import read_table

SHORTEST = 10
WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: Column | str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE))


def line_bitmaps(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, kept): per document a map from word number to the bits of 64 lines.

    Only lines that take part in the comparison have bits. A document all of whose such
    lines are dropped has no row.
    """
    path = run_dir(spark, "line_hashes")
    key = F.translate(trimmed(F.col("line")), UPPER, LOWER)
    (docs.select("doc_id", F.posexplode(lines_of(F.col("text"))).alias("at", "line"))
     .where(F.length(trimmed(F.col("line"))) >= SHORTEST)
     .select(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"), "doc_id", "at")
     .write.parquet(path))
    in_document = (spark.read.parquet(path)
                   .repartitionByRange("h1", "h2", "doc_id").sortWithinPartitions("h1", "h2", "doc_id", "at")
                   .groupBy("h1", "h2", "doc_id").agg(F.collect_list("at").alias("at")))
    first = in_document.groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "at")).alias("first"))
    return (first.select("first.doc_id", F.explode("first.at").alias("at")).repartition("doc_id")
            .groupBy("doc_id", F.expr("at div 64").cast("int").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, at % 64)")).alias("bits"))
            .groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("kept")))


def kept_lines(text: Column, kept: Column) -> Column:
    """The lines of ``text`` that stay, given its bitmap (null: no compared line stays)."""
    lines = lines_of(text)
    words = F.transform(F.sequence(F.lit(0), F.floor((F.size(lines) - 1) / 64).cast("int")),
                        lambda w: F.coalesce(kept[w], F.lit(0).cast("long")))
    # A one-element array binds lines and words, so that they are computed once per text.
    bound = F.array(F.struct(lines.alias("lines"), words.alias("words")))
    return F.get(F.transform(bound, lambda x: F.filter(x["lines"], lambda line, i: (
        F.length(trimmed(line)) < SHORTEST) | (F.getbit(F.get(x["words"], F.floor(i / 64).cast("int")), i % 64) == 1))), F.lit(0))


def dedup_lines(spark: SparkSession, docs: DataFrame, *others: str) -> DataFrame:
    """(doc_id, others, text, n_lines, n_dropped): every text reduced to the lines that stay.

    ``others`` are columns of ``docs`` that come along.
    """
    texts = docs.select("doc_id", "text", *others)
    kept = texts.join(line_bitmaps(spark, texts), "doc_id", "left").select(
        "doc_id", *others, F.size(lines_of(F.col("text"))).cast("long").alias("n_lines"), kept_lines(F.col("text"), F.col("kept")).alias("lines"))
    return kept.select("doc_id", *others, F.array_join("lines", "\n").alias("text"), "n_lines",
                       (F.col("n_lines") - F.size("lines")).alias("n_dropped"))


def deduplicated_line_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a digest of the remaining text of all documents."""
    return dedup_lines(spark, read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
