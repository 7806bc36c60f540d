"""Cleaning of labelled texts: language, stop words, noise, content words, lemmas.

Word lists (stop words) are small reference tables; they are read once with a size
check and inlined as literal sets. The lexicon can be large, so content-word filtering
and lemmatising join the words to it (broadcast when its size allows, else a shuffle
join) and regroup by document position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as T

MAX_INLINE_WORDS = 100_000
CONTENT_TAGS = ["NOUN", "VERB", "ADJ"]
BROADCAST_LEXICON_ROWS = 2_000_000


def stop_lists(stop_words: DataFrame) -> dict[str, list[str]]:
    """Distinct lower-cased stop words per language."""
    rows = (stop_words.select(F.lower("word").alias("word"), "lang").distinct()
            .limit(MAX_INLINE_WORDS + 1).collect())
    if len(rows) > MAX_INLINE_WORDS:
        raise ValueError("stop-word table too large to inline")
    lists: dict[str, set[str]] = {}
    for r in rows:
        lists.setdefault(r.lang, set()).add(r.word)
    return {lang: sorted(words) for lang, words in lists.items()}


def _hits(tokens, words: list[str]):
    """Number of tokens found in ``words`` (repeats counted)."""
    return F.size(F.filter(tokens, lambda t: t.isin(words)))


def detect_language(docs: DataFrame, lists: dict[str, list[str]]) -> DataFrame:
    """Add ``lang`` (most stop-word hits, ties to the greatest code, else 'und') and
    ``hits``."""
    toks = T.letter_runs(F.col("text"))
    scores = [F.struct(_hits(toks, words).alias("hits"), F.lit(lang).alias("lang"))
              for lang, words in sorted(lists.items())]
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return docs.withColumn("_best", best).select(
        "*",
        F.when(F.col("_best.hits") > 0, F.col("_best.lang")).otherwise("und").alias("lang"),
        F.when(F.col("_best.hits") > 0, F.col("_best.hits")).otherwise(0).cast("int")
        .alias("hits"),
    ).drop("_best")


def remove_stop_words(docs: DataFrame, words: list[str], in_col: str = "text",
                      out_col: str = "stop_text") -> DataFrame:
    """Drop pieces whose lower-cased form is a stop word; keep order and spelling."""
    pieces = T.split_on_whitespace_runs(F.col(in_col))
    kept = F.filter(pieces, lambda p: ~F.lower(p).isin(words)) if words else pieces
    return docs.withColumn(out_col, T.join_words(kept))


def remove_noise(docs: DataFrame, in_col: str = "stop_text",
                 out_col: str = "feat_text") -> DataFrame:
    return docs.withColumn(out_col, T.strip_noise(F.col(in_col)))


def lexicon_entries(lexicon: DataFrame) -> DataFrame:
    """Per word: whether it is a content word, and its smallest lemma."""
    return lexicon.groupBy("word").agg(
        F.max(F.col("pos").isin(CONTENT_TAGS)).alias("content"),
        F.min("lemma").alias("lemma"))


def content_words_and_lemmas(docs: DataFrame, lexicon: DataFrame, key: str = "line_id",
                             in_col: str = "feat_text") -> DataFrame:
    """Add ``tagged_text`` (content and unknown words) and ``lemm_text`` (their lemmas).

    Words are exploded with their position, joined to the lexicon and regrouped by
    document, so documents keep every other column untouched.
    """
    entries = lexicon_entries(lexicon)
    if lexicon.count() <= BROADCAST_LEXICON_ROWS:
        entries = F.broadcast(entries)
    words = (docs.select(key, F.posexplode(T.split_on_whitespace_runs(F.col(in_col)))
                         .alias("pos", "word"))
             .join(entries, "word", "left")
             .filter(F.coalesce("content", F.lit(True))))
    regrouped = words.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("pos", "word", "lemma"))).alias("w"))
    joined = docs.join(regrouped, key, "left")
    kept = F.coalesce(F.col("w"), F.array())
    return joined.withColumn(
        "tagged_text", T.join_words(F.transform(kept, lambda s: s["word"]))
    ).withColumn(
        "lemm_text",
        T.join_words(F.transform(kept, lambda s: F.coalesce(s["lemma"], s["word"]))),
    ).drop("w")


def is_blank(col) -> F.Column:
    return F.coalesce(col.rlike(r"^\s*$"), F.lit(True))


def clean_texts(docs: DataFrame, lists: dict[str, list[str]], lexicon: DataFrame,
                keep_lang: str = "en") -> DataFrame:
    """The full chain: language, stop words, noise, content words, lemmas, non-blank.

    The input's ``text`` becomes ``raw_text``; ``text`` holds the cleaned words.
    """
    d = detect_language(docs, lists).filter(F.col("lang") == keep_lang)
    d = remove_stop_words(d, lists.get("en", []))
    d = remove_noise(d)
    d = content_words_and_lemmas(d, lexicon)
    return (d.withColumn("is_blank", is_blank(F.col("lemm_text")))
            .filter(~F.col("is_blank"))
            .withColumnRenamed("text", "raw_text")
            .withColumnRenamed("lemm_text", "text"))
