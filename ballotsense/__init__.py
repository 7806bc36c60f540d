"""ballotsense: sentiment analysis of collected social posts, built on Spark.

The package turns a landed message feed, labelled text shards and class corpora into
typed tables, cleans and featurises text, trains and compares classifiers, and labels
posts by a majority vote of five models. Every job takes and returns DataFrames.

Sub-packages:

* ``sources``    readers and parsers for the raw inputs (feed lines, shards, pages).
* ``functions``  column expressions and small per-value helpers (stemmer, hashing).
* ``operators``  DataFrame-to-DataFrame building blocks.
* ``plans``      end-to-end jobs that read a folder of tables and return a result.
* ``streaming``  Structured Streaming versions of the collecting and scoring jobs.
"""

__all__ = ["session"]
