"""Fingerprints of documents as multisets of paragraphs.

Every paragraph (line) is hashed to a wide vector, and a document's fingerprint is the sum
of its paragraphs' vectors, each component modulo 2**32. So the order of paragraphs does
not matter, and inserting or deleting one adds or subtracts its fingerprint (:func:`added`,
:func:`removed`). The vector has

* one component that counts runs of five words. A run starts at each word that four others
  follow, so that an inserted word changes only the runs around it; a shorter paragraph is
  one run;
* ``LANES`` components in which every run counts 1 or 0 by a bit of its hash. Centred on
  their expected value, those of two documents correlate as much as the documents share
  runs, which gives their likeness from 0 to 1;
* ``DIGEST`` components hashed from the whole paragraph, which tell documents apart.

Null text is an empty document, which has one empty paragraph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotsense.llm.ordered import key_ranges
from ballotsense.sources.tables import read_table

WORDS = 5
DIGEST = 8
LANES = 128
MODULUS = 1 << 32


def fingerprints(texts: DataFrame, *keys: str) -> DataFrame:
    """(keys, fingerprint) of the rows of (keys, text); rows with equal keys are one document.

    To get the fingerprint of a paragraph, pass it as a text.
    """
    words = F.split("paragraph", " ")
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - (WORDS - 1), F.lit(1))),
                       lambda i: F.xxhash64(F.slice("words", i, WORDS)))
    hashes = [F.xxhash64(F.lit(k), "paragraph").alias(f"p{k}") for k in range(DIGEST // 2)]
    rows = (texts.select(*keys, F.explode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("paragraph"))
            .select(*keys, *hashes, words.alias("words"))
            .select(*keys, *(f"p{k}" for k in range(DIGEST // 2)), F.posexplode(runs).alias("at", "a"))
            .withColumn("b", F.xxhash64("a")))
    # Two components share one sum: 32 bits apart, they cannot run into each other.
    sums = [f"sum(shiftrightunsigned({h}, {i}) & {(1 << 32) + 1}L) AS {h}{i}" for h in "ab" for i in range(LANES // 4)]
    digest = [f"sum(if(at = 0, {half(f'p{k}', high)}, 0L)) AS d{k}{high}" for k in range(DIGEST // 2) for high in (0, 1)]
    lanes = [half(f"{h}{i}", high) for h in "ab" for i in range(LANES // 4) for high in (0, 1)]
    parts = [f"d{k}{high} % {MODULUS}L" for k in range(DIGEST // 2) for high in (0, 1)]
    return rows.groupBy(*keys).agg(F.count("*").alias("runs"), *map(F.expr, sums + digest)).select(
        *keys, F.expr(f"array(runs % {MODULUS}L, {', '.join(lanes + parts)})").alias("fingerprint"))


def half(x: str, high: int) -> str:
    """SQL for the upper or lower 32 bits of a long, as a number from 0."""
    return f"shiftrightunsigned({x}, 32)" if high else f"({x} & {MODULUS - 1}L)"


def added(document: Column, paragraph: Column) -> Column:
    """Fingerprint of the document with the paragraph (or several) inserted anywhere."""
    return F.zip_with(document, paragraph, lambda x, y: (x + y) % MODULUS)


def removed(document: Column, paragraph: Column) -> Column:
    """Fingerprint of the document without one copy of the paragraph."""
    return F.zip_with(document, paragraph, lambda x, y: F.pmod(x - y, F.lit(MODULUS)))


def as_text(fingerprint: Column) -> Column:
    """All components as text: base64 of unsigned 32-bit numbers, the highest byte first."""
    return F.base64(F.unhex(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 8, "0")), "")))


def from_text(text: Column) -> Column:
    """The fingerprint that :func:`as_text` wrote."""
    digits = F.array(F.hex(F.unbase64(text)))  # a lambda's argument is computed once
    return F.get(F.transform(digits, lambda d: F.transform(
        F.sequence(F.lit(0), F.lit(LANES + DIGEST)), lambda i: F.conv(F.substring(d, 8 * i + 1, F.lit(8)), 16, 10).cast("long"))), F.lit(0))


def centred_product(a: Column, n_a: Column, b: Column, n_b: Column) -> Column:
    """Sum over all lanes of both deviations from half the number of runs, times four."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (2.0 * x - n_a) * (2.0 * y - n_b)), F.lit(0.0), lambda s, x: s + x)


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common runs of words, from two fingerprints alone."""
    (a, n_a), (b, n_b) = ((F.slice(f, 2, LANES), F.get(f, F.lit(0))) for f in (one, other))
    norm = F.sqrt(centred_product(a, n_a, a, n_a) * centred_product(b, n_b, b, n_b))
    value = F.when(norm > 0, centred_product(a, n_a, b, n_b) / norm).otherwise(F.lit(0.0))
    return F.when((n_a == n_b) & (a == b), F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), value)))


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint of every document and of an edited form, with their likeness.

    The edited text gives its last quarter of characters for as many (or all) from the
    beginning of the document with the next greater ``doc_id``; after the last comes the first.
    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited
    and near_next (likeness to the next document).

    Texts move once, into ranges of ids; what follows stays within them. If an id is
    repeated, its text that sorts first counts and gives one row. Rows without id are left out.
    """
    texts = key_ranges(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id")
    order = Window.partitionBy("part").orderBy("borrowed", "doc_id", "text")
    here = F.struct("borrowed", "doc_id")
    once = texts.withColumn("before", F.lag(here).over(order)).where(~F.col("before").eqNullSafe(here)).drop("before")
    quarter = F.expr("length(text) div 4").cast("int")
    edited = (once.withColumn("following", F.lead("text").over(order)).withColumn("quarter", quarter)
              .withColumn("edited", F.concat(F.expr("left(text, length(text) - quarter)"), F.expr("left(following, quarter)"))))
    facts = edited.select("part", "borrowed", "doc_id", F.length("text").cast("long").alias("n_chars"),
                          F.unhex(F.sha2(F.col("edited").cast("binary"), 256)).alias("sha"), "text", "edited")
    # A borrowed row is only compared with, so it has no edited form.
    versions = facts.select("part", "borrowed", "doc_id", "n_chars", "sha", F.posexplode(
        F.when(F.col("borrowed"), F.array("text")).otherwise(F.array("text", "edited"))).alias("version", "text"))
    found = fingerprints(versions, "part", "borrowed", "doc_id", "n_chars", "sha", "version")
    # Each document's row is followed by its edited form, then by the next document.
    rows = Window.partitionBy("part").orderBy("borrowed", "doc_id", "version")
    own, new, following = (F.col(c) for c in ("own", "new", "following"))
    return (found.withColumnRenamed("fingerprint", "own")
            .withColumn("new", F.lead("own", 1).over(rows)).withColumn("following", F.lead("own", 2).over(rows))
            .where("version = 0 AND NOT borrowed")
            .select("doc_id", "n_chars", F.lower(F.hex("sha")).alias("edited_sha256"), as_text(own).alias("fingerprint"),
                    as_text(new).alias("edited_fingerprint"), likeness(own, new).alias("near_edited"),
                    likeness(own, following).alias("near_next")))


def edited_document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of an edited form of each, with their likeness."""
    return compare_edited(read_table(spark, folder, "documents"))
