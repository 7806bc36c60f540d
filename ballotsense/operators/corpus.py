"""Labelled text corpora: parsing shards, validation, de-duplication and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .ranking import global_rank

# A label is a finite decimal: optional sign, digits, optional point and digits.
LABEL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?$"


def _strip_ws(col):
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def classify_labelled_lines(lines: DataFrame) -> DataFrame:
    """Split each line on tabs and give a reason: 'ok', 'fields' or 'label'."""
    fields = F.split(F.col("value"), "\t", -1)
    label_text = _strip_ws(F.get(fields, 2))
    reason = (F.when(F.size(fields) != 3, F.lit("fields"))
              .when(~label_text.rlike(LABEL_PATTERN), F.lit("label"))
              .otherwise(F.lit("ok")))
    return lines.select("line_id", "shard", "value", fields.alias("fields"),
                        reason.alias("reason"), label_text.alias("label_text"))


def read_labelled_shards(lines: DataFrame) -> DataFrame:
    """Valid lines as (line_id, shard, text, id, label)."""
    c = classify_labelled_lines(lines).filter(F.col("reason") == "ok")
    return c.select("line_id", "shard", F.get("fields", 0).alias("text"),
                    F.get("fields", 1).alias("id"),
                    F.col("label_text").cast("double").alias("label"))


def rejected_labelled_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: rejected lines with shard and reason."""
    return (classify_labelled_lines(lines).filter(F.col("reason") != "ok")
            .select("line_id", "shard", "reason", "value"))


def write_cleaned(cleaned: DataFrame, path: str) -> None:
    """Cleaned rows as tab-separated lines of text, id and label, without quoting."""
    cleaned.select(F.concat_ws("\t", F.regexp_replace("text", "[\t\r\n]", " "), "id", F.col("label").cast("string"))
                   .alias("value")).write.mode("overwrite").text(path)


def reload_cleaned(spark: SparkSession, path: str) -> DataFrame:
    """(text, id, label) from files that :func:`write_cleaned` wrote; nothing is cleaned again."""
    fields = F.split("value", "\t", -1)
    return (spark.read.option("lineSep", "\n").text(path).where(F.size(fields) == 3)
            .select(fields[0].alias("text"), fields[1].alias("id"), fields[2].cast("double").alias("label")))


def shard_validation_report(lines: DataFrame) -> DataFrame:
    """Lines per (shard, reason)."""
    return (classify_labelled_lines(lines).groupBy("shard", "reason")
            .agg(F.count("*").alias("lines")))


def dedup_corpus(docs: DataFrame) -> DataFrame:
    """One row per (text, label): smallest id (string order), then smallest line_id."""
    return (docs.groupBy("text", "label")
            .agg(F.min(F.struct("id", "line_id")).alias("k"), F.count("*").alias("copies"))
            .select("text", "label", F.col("k.id").alias("id"),
                    F.col("k.line_id").alias("line_id"), "copies"))


def conflicting_labels(docs: DataFrame) -> DataFrame:
    """Texts found under more than one label."""
    return (docs.groupBy("text")
            .agg(F.array_sort(F.collect_set("label")).alias("labels"),
                 F.count("*").alias("lines"), F.countDistinct("shard").alias("shards"))
            .filter(F.size("labels") >= 2))


def read_class_corpus(lines: DataFrame) -> DataFrame:
    """Class-file lines as documents: one trailing CR removed, blank lines dropped."""
    text = F.regexp_replace(F.col("value"), r"\r\z", "")
    return (lines.select("line_id", text.alias("text"),
                         F.when(F.col("polarity") == "pos", 1.0)
                         .when(F.col("polarity") == "neg", 0.0).alias("label"))
            .filter(~F.col("text").rlike(r"^\s*$") & F.col("label").isNotNull()))


def class_corpus_rows(rated: DataFrame) -> DataFrame:
    """Rated rows split by class: item_id, polarity, text with line breaks as spaces."""
    return (rated.filter(F.col("sentiment").isin(0, 1) & F.col("sentiment_text").isNotNull())
            .select("item_id",
                    F.when(F.col("sentiment") == 1, "pos").otherwise("neg").alias("polarity"),
                    F.regexp_replace("sentiment_text", "\r\n|\r|\n", " ").alias("text")))


def rated_rows_left_out(rated: DataFrame) -> DataFrame:
    """Rated rows not exported, with the reason."""
    reason = (F.when(~F.coalesce(F.col("sentiment").isin(0, 1), F.lit(False)),
                     F.lit("sentiment"))
              .when(F.col("sentiment_text").isNull(), F.lit("null text")))
    return (rated.select("item_id", reason.alias("reason")).filter(F.col("reason").isNotNull())
            .groupBy("reason").count())


def unit_hash(seed: int, *cols) -> F.Column:
    """A reproducible uniform value in [0, 1) from a seeded 64-bit hash of ``cols``."""
    scale = 1 << 52
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(scale)) / F.lit(float(scale))


def split_per_class(docs: DataFrame, train_share: float = 0.6, seed: int = 7) -> DataFrame:
    """Bernoulli split per row from a seeded hash of its line_id; exact in expectation
    within every label and independent of partitioning."""
    return docs.select("line_id", "label",
                       F.when(unit_hash(seed, F.col("line_id")) < train_share, "train")
                       .otherwise("test").alias("part"))


def split_exact(docs: DataFrame, train_share: float = 0.8, seed: int = 7) -> DataFrame:
    """Exactly floor(share * N) rows in 'train': the first ones in seeded-hash order."""
    n = docs.count()
    n_train = int(train_share * n)
    keyed = docs.select("line_id", "label",
                        F.xxhash64(F.lit(seed), F.col("line_id")).alias("_h"))
    ranked = global_rank(keyed, "_h", rank_col="_pos", tie_breaker="line_id")
    return ranked.select("line_id", "label",
                         F.when(F.col("_pos") <= n_train, "train").otherwise("test")
                         .alias("part"))
