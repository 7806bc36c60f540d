"""Jobs over the labelled shards and the class corpus: parsing, cleaning, features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators import cleaning, corpus, features
from ..sources.tables import read_table


def _lines(spark, folder):
    return read_table(spark, folder, "labelled_lines")


def labelled_docs(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.read_labelled_shards(_lines(spark, folder))


def stop_lists(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    return cleaning.stop_lists(read_table(spark, folder, "stop_words"))


def english_stop_words(spark: SparkSession, folder: str) -> list[str]:
    return stop_lists(spark, folder).get("en", [])


def parse_labelled_shards(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Valid labelled lines as typed rows; rejected ones go to ``out/quarantine`` with shard and reason."""
    corpus.rejected_labelled_lines(_lines(spark, folder)).write.parquet(f"{out}/quarantine")
    return labelled_docs(spark, folder)


def read_labelled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Valid labelled lines as typed rows, with the quarantine in a new folder."""
    return parse_labelled_shards(spark, folder, session.run_dir(spark, "labelled_shards"))


def shard_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and rejected lines per shard and reason."""
    return corpus.shard_validation_report(_lines(spark, folder))


def detect_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language guess per labelled line."""
    return cleaning.detect_language(labelled_docs(spark, folder),
                                    stop_lists(spark, folder)).select("line_id", "lang", "hits")


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled texts without English stop words."""
    return cleaning.remove_stop_words(labelled_docs(spark, folder),
                                      english_stop_words(spark, folder)).select(
        "line_id", "stop_text")


def remove_noise(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled texts lower-cased, without links, mentions, non-letters, short words."""
    return cleaning.remove_noise(labelled_docs(spark, folder), in_col="text").select(
        "line_id", "feat_text")


def _content(spark, folder):
    docs = cleaning.remove_noise(labelled_docs(spark, folder), in_col="text").select(
        "line_id", "feat_text")
    return cleaning.content_words_and_lemmas(docs, read_table(spark, folder, "lexicon"))


def keep_content_words(spark: SparkSession, folder: str) -> DataFrame:
    """Nouns, verbs, adjectives and unknown words of each noise-free text."""
    return _content(spark, folder).select("line_id", "tagged_text")


def lemmatize_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Content words replaced by their lexicon lemma."""
    return _content(spark, folder).select("line_id", "lemm_text")


def dedup_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """One labelled document per (text, label)."""
    return corpus.dedup_corpus(labelled_docs(spark, folder))


def conflicting_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Texts labelled more than one way."""
    return corpus.conflicting_labels(labelled_docs(spark, folder))


def split_words(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased labelled texts split at each white-space character."""
    return features.split_words(labelled_docs(spark, folder)).select("line_id", "label", "words")


def hashed_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed word counts per labelled document."""
    return features.hashed_term_counts(features.split_words(labelled_docs(spark, folder)))


def tf_idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """IDF of every hashed bucket (minimum document frequency 3)."""
    docs = features.split_words(labelled_docs(spark, folder))
    return features.tf_idf_weights(features.hashed_term_counts(docs), docs.count(), 3)


def split_per_class(spark: SparkSession, folder: str) -> DataFrame:
    """60/40 split within each label of the de-duplicated corpus (seed 7)."""
    d = corpus.dedup_corpus(labelled_docs(spark, folder)).filter(F.col("label").isin(0.0, 1.0))
    return corpus.split_per_class(d, 0.6, 7)


def class_docs(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.read_class_corpus(read_table(spark, folder, "polarity_lines"))


def read_class_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Positive and negative class lines as one labelled corpus."""
    return class_docs(spark, folder)


def collapse_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every class-corpus line with character runs collapsed."""
    from ..functions.text import collapse_runs

    return read_table(spark, folder, "polarity_lines").select(
        "line_id", collapse_runs(F.col("value")).alias("collapsed"))


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Word tokens of each class-corpus document."""
    return features.word_tokens(class_docs(spark, folder)).select("line_id", "label", "tokens")


def stem_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Porter stem of every distinct lower-cased token."""
    return features.distinct_stems(features.word_tokens(class_docs(spark, folder)))


def featurized_docs(spark: SparkSession, folder: str) -> DataFrame:
    return features.featurize(class_docs(spark, folder), english_stop_words(spark, folder))


def featurize_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Stemmed, stop-word-free term list per class-corpus document."""
    return featurized_docs(spark, folder).select("line_id", "label", "terms")


def presence_docs(spark: SparkSession, folder: str) -> DataFrame:
    return features.presence_features(featurized_docs(spark, folder)).select(
        "line_id", "label", "features", "n_features")


def presence_features(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sorted terms per class-corpus document."""
    return presence_docs(spark, folder)


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Term counts within each class-corpus document."""
    return features.term_frequencies(featurized_docs(spark, folder))


def top_terms_per_doc(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's 10,000 most frequent terms."""
    return features.top_terms(features.term_frequencies(featurized_docs(spark, folder)), 10000)


def split_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 80/20 split of the class corpus (seed 7)."""
    return corpus.split_exact(presence_docs(spark, folder), 0.8, 7)


def export_rows(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.class_corpus_rows(read_table(spark, folder, "rated_texts"))


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the input tables (registered as views under their names) that
# compute the same rows as the jobs above; the test suite compares the two.

_VALID_LABELLED_LINES_SQL = r"""
WITH parts AS (
    SELECT line_id, shard, value, string_split(value, chr(9)) AS f
    FROM labelled_lines
), classified AS (
    SELECT *, regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS label_text,
           CASE WHEN len(f) <> 3 THEN 'fields'
                WHEN NOT regexp_matches(regexp_replace(f[3], '^\s+|\s+$', '', 'g'),
                                        '^[+-]?[0-9]+(\.[0-9]*)?$') THEN 'label'
                ELSE 'ok' END AS reason
    FROM parts
)"""

SHARD_VALIDATION_REPORT_SQL = _VALID_LABELLED_LINES_SQL + r"""
SELECT shard, reason, count(*) AS lines FROM classified GROUP BY shard, reason
"""

LABELLED_ROWS_SQL = _VALID_LABELLED_LINES_SQL + r"""
SELECT line_id, shard, f[1] AS text, f[2] AS id, CAST(label_text AS DOUBLE) AS label
FROM classified WHERE reason = 'ok'
"""

DEDUP_CORPUS_SQL = "WITH docs AS (" + LABELLED_ROWS_SQL + r"""),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY text, label ORDER BY id, line_id) AS rn,
           count(*) OVER (PARTITION BY text, label) AS copies
    FROM docs
)
SELECT text, label, id, line_id, copies FROM ranked WHERE rn = 1
"""

CONFLICTING_LABELS_SQL = "WITH docs AS (" + LABELLED_ROWS_SQL + r""")
SELECT text, list_sort(list(DISTINCT label)) AS labels, count(*) AS lines,
       count(DISTINCT shard) AS shards
FROM docs GROUP BY text HAVING count(DISTINCT label) >= 2
"""

CLASS_CORPUS_SQL = r"""
SELECT line_id, text, CASE WHEN polarity = 'pos' THEN 1.0 ELSE 0.0 END AS label
FROM (SELECT line_id, polarity, regexp_replace(value, '\r$', '') AS text FROM polarity_lines)
WHERE polarity IN ('pos', 'neg') AND NOT regexp_matches(text, '^\s*$')
"""

COLLAPSED_LINES_SQL = r"""
SELECT line_id,
       array_to_string(list_filter(string_split(value, ''),
                                   lambda c, i: i = 1 OR c <> string_split(value, '')[i - 1]), '')
       AS collapsed
FROM polarity_lines
"""

NOISE_FREE_TEXT_SQL = "WITH docs AS (" + LABELLED_ROWS_SQL + r""")
SELECT line_id,
       array_to_string(list_filter(regexp_split_to_array(trim(regexp_replace(regexp_replace(
           regexp_replace(regexp_replace(lower(text), 'https?://\S*', '', 'g'),
                          '@[a-z0-9_]+', '', 'g'),
           '\P{L}', ' ', 'g'), '\s+', ' ', 'g')), ' '), lambda w: length(w) > 1), ' ')
       AS feat_text
FROM docs
"""

LANGUAGE_GUESS_SQL = "WITH docs AS (" + LABELLED_ROWS_SQL + r"""),
words AS (SELECT DISTINCT lower(word) AS word, lang FROM stop_words),
tokens AS (
    SELECT line_id, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS token FROM docs
),
hits AS (
    SELECT t.line_id, w.lang, count(*) AS hits
    FROM tokens t JOIN words w ON t.token = w.word GROUP BY t.line_id, w.lang
),
best AS (
    SELECT line_id, lang, hits,
           row_number() OVER (PARTITION BY line_id ORDER BY hits DESC, lang DESC) AS rn
    FROM hits
)
SELECT d.line_id, coalesce(b.lang, 'und') AS lang, CAST(coalesce(b.hits, 0) AS INTEGER) AS hits
FROM docs d LEFT JOIN best b ON d.line_id = b.line_id AND b.rn = 1
"""

STOP_FREE_TEXT_SQL = "WITH docs AS (" + LABELLED_ROWS_SQL + r"""),
stop AS (SELECT DISTINCT lower(word) AS word FROM stop_words WHERE lang = 'en'),
pieces AS (
    SELECT d.line_id, p.piece, p.pos
    FROM docs d, unnest(regexp_split_to_array(d.text, '\s+')) WITH ORDINALITY AS p(piece, pos)
    WHERE p.piece <> ''
),
kept AS (SELECT * FROM pieces WHERE lower(piece) NOT IN (SELECT word FROM stop))
SELECT d.line_id, coalesce(string_agg(k.piece, ' ' ORDER BY k.pos), '') AS stop_text
FROM docs d LEFT JOIN kept k ON d.line_id = k.line_id
GROUP BY d.line_id
"""

_CONTENT_WORDS_SQL = "WITH noise AS (" + NOISE_FREE_TEXT_SQL + r"""),
lex AS (
    SELECT word, bool_or(pos IN ('NOUN', 'VERB', 'ADJ')) AS content, min(lemma) AS lemma
    FROM lexicon GROUP BY word
),
words AS (
    SELECT n.line_id, w.word, w.pos
    FROM noise n, unnest(string_split(n.feat_text, ' ')) WITH ORDINALITY AS w(word, pos)
    WHERE w.word <> ''
),
kept AS (
    SELECT words.*, lex.lemma FROM words LEFT JOIN lex ON words.word = lex.word
    WHERE coalesce(lex.content, true)
)"""

CONTENT_WORDS_SQL = _CONTENT_WORDS_SQL + r"""
SELECT n.line_id, coalesce(string_agg(k.word, ' ' ORDER BY k.pos), '') AS tagged_text
FROM noise n LEFT JOIN kept k ON n.line_id = k.line_id GROUP BY n.line_id
"""

LEMMA_TEXT_SQL = _CONTENT_WORDS_SQL + r"""
SELECT n.line_id, coalesce(string_agg(coalesce(k.lemma, k.word), ' ' ORDER BY k.pos), '')
       AS lemm_text
FROM noise n LEFT JOIN kept k ON n.line_id = k.line_id GROUP BY n.line_id
"""

SPLIT_WORDS_SQL = "WITH docs AS (" + LABELLED_ROWS_SQL + r"""),
stripped AS (
    SELECT line_id, label, text,
           regexp_replace(lower(text), '[ \t\n\r\f\x0B]+$', '') AS body
    FROM docs
)
SELECT line_id, label,
       CASE WHEN text = '' THEN ['']
            WHEN body = '' THEN CAST([] AS VARCHAR[])
            ELSE regexp_split_to_array(body, '[ \t\n\r\f\x0B]') END AS words
FROM stripped
"""
