"""Verdict files: one folder per target, fully quoted CSV with a header, one record per
text. Quotes inside fields are doubled; line breaks inside quoted fields are allowed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERDICT_SCHEMA = "line_id bigint, text string, sentiment string, confidence double"


def write_verdicts(verdicts: DataFrame, path: str) -> None:
    """Write (target, line_id, text, sentiment, confidence) rows, partitioned by target."""
    (verdicts.select("target", "line_id", "text", "sentiment", "confidence")
     .write.mode("overwrite").partitionBy("target")
     .option("quoteAll", True).option("escape", '"').option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Read verdict files back; an empty quoted text reads back as an empty string."""
    back = (spark.read.option("header", True).option("escape", '"')
            .option("multiLine", True).schema(VERDICT_SCHEMA + ", target string").csv(path))
    return back.select("target", "line_id", F.coalesce("text", F.lit("")).alias("text"),
                       "sentiment", "confidence")
