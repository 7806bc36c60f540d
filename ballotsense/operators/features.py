"""Featurising documents: word tokens, stems, presence sets, term counts and hashing."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from ..functions.udfs import stem_tokens
from .ranking import top_k_per_group

NUM_HASH_BUCKETS = 1 << 18


def word_tokens(docs: DataFrame, allow_digits: bool = False, in_col: str = "text",
                out_col: str = "tokens") -> DataFrame:
    """Letter-led pieces, punctuation-trimmed, runs collapsed; order and repeats kept."""
    return docs.withColumn(out_col, T.word_tokens(F.col(in_col), allow_digits))


def stems_without_stop_words(tokens, stop_words: list[str]):
    """Lower-case, Porter-stem, then drop stems that are stop words."""
    stems = stem_tokens(F.transform(tokens, F.lower))
    if not stop_words:
        return stems
    return F.filter(stems, lambda s: ~s.isin(stop_words))


def featurize(docs: DataFrame, stop_words: list[str], allow_digits: bool = False,
              in_col: str = "text") -> DataFrame:
    """Add ``terms``: the document's stemmed, stop-word-free tokens in order."""
    toks = T.word_tokens(F.col(in_col), allow_digits)
    return docs.withColumn("terms", stems_without_stop_words(toks, stop_words))


def presence_features(docs: DataFrame) -> DataFrame:
    """Add ``features`` (distinct sorted terms) and ``n_features``."""
    feats = F.array_sort(F.array_distinct(F.col("terms")))
    return docs.withColumn("features", feats).withColumn(
        "n_features", F.size("features").cast("int"))


def distinct_stems(token_docs: DataFrame) -> DataFrame:
    """Every distinct lower-cased token with its Porter stem and document count."""
    per_doc = token_docs.select(
        "line_id", F.explode(F.array_distinct(F.transform("tokens", F.lower))).alias("term"))
    counts = per_doc.groupBy("term").agg(F.count("*").alias("documents"))
    return counts.select("term", F.get(stem_tokens(F.array("term")), 0).alias("stem"),
                         "documents")


def term_frequencies(docs: DataFrame) -> DataFrame:
    """Per (document, term): occurrences and first 0-based position."""
    return (docs.select("line_id", F.posexplode("terms").alias("pos", "term"))
            .groupBy("line_id", "term")
            .agg(F.count("*").alias("count"), F.min("pos").cast("int").alias("first_pos")))


def top_terms(freqs: DataFrame, n: int = 10000) -> DataFrame:
    """Each document's ``n`` most frequent terms (ties by first position)."""
    ranked = top_k_per_group(freqs, ["line_id"], [F.col("count").desc(), F.col("first_pos")], n)
    return ranked.select("line_id", "term", "count", F.col("rank").cast("int"))


def split_words(docs: DataFrame, in_col: str = "text", out_col: str = "words") -> DataFrame:
    """Lower-case and split at every single white-space character (Spark's Tokenizer)."""
    return Tokenizer(inputCol=in_col, outputCol=out_col).transform(docs)


def with_bucket_counts(docs: DataFrame, words_col: str = "words",
                       num_buckets: int = NUM_HASH_BUCKETS) -> DataFrame:
    """Add ``bc``: sorted hashed buckets of the words and their counts."""
    hashed = HashingTF(numFeatures=num_buckets, inputCol=words_col, outputCol="_tf").transform(docs)
    vector = F.unwrap_udt("_tf")
    return hashed.withColumn("bc", F.struct(
        vector["indices"].alias("buckets"), vector["values"].cast("array<bigint>").alias("counts"))).drop("_tf")


def hashed_term_counts(docs: DataFrame, words_col: str = "words",
                       num_buckets: int = NUM_HASH_BUCKETS) -> DataFrame:
    """One row per (line_id, bucket) with the number of words hashed there."""
    counted = with_bucket_counts(docs.select("line_id", words_col), words_col, num_buckets)
    return counted.select("line_id", F.explode(F.arrays_zip(
        F.col("bc.buckets").alias("bucket"), F.col("bc.counts").alias("count"))).alias("e")
    ).select("line_id", F.col("e.bucket").alias("bucket"), F.col("e.count").alias("count"))


def tf_idf_weights(counts: DataFrame, n_docs: int, min_doc_freq: int = 3) -> DataFrame:
    """Document frequency and IDF ln((N + 1) / (df + 1)) per bucket; 0 below the minimum."""
    df = counts.filter(F.col("count") > 0).groupBy("bucket").agg(
        F.count("*").alias("doc_freq"))
    idf = F.when(F.col("doc_freq") >= min_doc_freq,
                 F.log((F.lit(n_docs) + 1.0) / (F.col("doc_freq") + 1.0))).otherwise(0.0)
    return df.select("bucket", "doc_freq", idf.alias("idf"))
