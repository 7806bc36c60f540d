"""Readers for the raw file formats: shard files, class files and landed JSON lines.

Each reader returns the same columns as the corresponding table, so every job runs on
files as well as on tables. Lines are split on line feeds only (a carriage return inside
a line stays part of it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .feed import FEED_SCHEMA


def _file_name() -> F.Column:
    """Base name of the source file; the metadata name is URL-encoded (spaces as %20)."""
    return F.url_decode(F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*)$", 1))


def _lines_with_ids(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """(line_id, file, value): one row per line, equal lines of one file included.

    An id depends on the file, the line and the number of equal lines before it, and so
    neither on how the file is split nor on when it is read. Equal lines are counted before
    they are told apart, so a line that fills much of a file is no burden to one task.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("path"), _file_name().alias("file"), "value")
    copies = lines.groupBy("path", "file", "value").count()
    return (copies.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "count")))
            .select(F.xxhash64("path", "value", "copy").alias("line_id"), "file", "value"))


def read_labelled_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Labelled shard files as (line_id, shard, value): one row per line.

    Every line has its own ``line_id``; the shard is the file's base name (spaces kept).
    """
    return _lines_with_ids(spark, paths).withColumnRenamed("file", "shard")


def read_class_files(spark: SparkSession, positive: list[str] | str,
                     negative: list[str] | str) -> DataFrame:
    """Positive and negative class files as (line_id, polarity, value)."""
    def one(paths, polarity):
        return _lines_with_ids(spark, paths).select("line_id", F.lit(polarity).alias("polarity"), "value")

    return one(positive, "pos").unionByName(one(negative, "neg"))


def read_rated_csv(spark: SparkSession, path: str) -> DataFrame:
    """A rated sentiment CSV with a header (ItemID, Sentiment, SentimentSource,
    SentimentText), as the ``rated_texts`` columns; quoted fields may span lines."""
    df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
          .csv(path))
    cols = {c.lower(): c for c in df.columns}
    return df.select(
        F.col(cols.get("itemid", "ItemID")).try_cast("bigint").alias("item_id"),
        F.col(cols.get("sentiment", "Sentiment")).try_cast("int").alias("sentiment"),
        F.col(cols.get("sentimentsource", "SentimentSource")).alias("sentiment_source"),
        F.col(cols.get("sentimenttext", "SentimentText")).alias("sentiment_text"))


def read_landing_text(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON-lines files as feed lines (batch)."""
    return _landing_columns(spark.read.option("lineSep", "\n").text(path))


def read_landing_text_stream(spark: SparkSession, path: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed JSON-lines files as a stream of feed lines, picking up new files."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _landing_columns(reader.text(path))


def _landing_columns(df: DataFrame) -> DataFrame:
    """(line_id, received_at, source_file, raw): the landing time is the file's
    modification time; a line landed twice in one file is a verbatim copy with the same id."""
    out = df.select(
        F.xxhash64(F.col("_metadata.file_path"), F.col("value")).alias("line_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("value").alias("raw"))
    return out.select(*[c.split()[0] for c in FEED_SCHEMA.split(", ")])
