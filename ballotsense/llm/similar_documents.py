"""Documents whose sets of five-word runs overlap by at least 80% (Jaccard).

Documents with the same words are copies and are compared only once. Each remaining
document gets MinHash values, which label its way down ``TREES`` prefix trees. Documents
that share a prefix of some depth in any tree are compared exactly. The search starts with
long prefixes. From the similarities of the links found, it estimates the share of links
that such prefixes find; while that is below ``RECALL``, prefixes become shorter by one and
only pairs that are new are compared.

Groups under one prefix are cut into blocks, and pairs of blocks are compared in tasks of
bounded size. A task returns one row per document (its number of links and a
representative of those it is tied to), never single pairs.

Words are runs of characters between white space, in lower case. A text of fewer than five
words is one run. Null counts as empty; texts without words are copies of each other. Rows
that repeat a ``doc_id`` are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotsense.llm.components import components
from ballotsense.session import run_dir
from ballotsense.sources.tables import read_table

WORDS, SIMILAR = 5, 0.8
TREES, DEPTH, RECALL = 16, 5, 0.999
BLOCK = 300
MIX = np.uint64(0x9E3779B97F4A7C15)


def word_runs(text: str) -> np.ndarray:
    """Distinct 64-bit hashes of all runs of ``WORDS`` words."""
    words = text.lower().split()
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = np.zeros(max(1, len(h) - WORDS + 1) if len(h) else 0, np.uint64)
    for k in range(min(WORDS, len(h))):
        runs = (runs ^ h[k : k + len(runs)]) * MIX
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def label_parameters() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(7)
    draw = rng.integers(0, 1 << 63, (2, TREES * DEPTH), np.uint64)
    return draw[0] * np.uint64(2) + np.uint64(1), draw[1]


def labels(runs: np.ndarray, parameters: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """MinHash values (upper 32 bits) that label a document's way down all trees."""
    factor, offset = parameters
    least = np.full(len(factor), ~np.uint64(0))
    for low in range(0, len(runs), 1024):
        part = runs[low : low + 1024]
        np.minimum(least, (part[:, None] * factor + offset).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype("<u4")


def prefixes(found: np.ndarray, depth: int) -> np.ndarray:
    """One hash per document and tree of the first ``depth`` labels. ``found``: documents by labels."""
    tree = found.reshape(len(found), TREES, DEPTH)
    out = np.zeros((len(found), TREES), np.uint64)
    for k in range(depth):
        out = (out ^ tree[:, :, k]) * MIX
        out ^= out >> np.uint64(31)
    return out


def chance(similarity: np.ndarray, depth: int) -> np.ndarray:
    """Probability that two documents share a prefix of ``depth`` in any tree."""
    return 1 - (1 - similarity**depth) ** TREES


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parameters = label_parameters()
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        same = [xxhash.xxh3_128_digest(" ".join(t.lower().split())) for t in texts]
        found = [labels(word_runs(t), parameters).tobytes() for t in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(same, pa.binary()), pa.array(found, pa.binary())], ["doc_id", "same", "labels"])


def _with_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = [word_runs(t or "").tobytes() for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs, pa.binary())], ["doc_id", "runs"])


def _prefixed(depth: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.frombuffer(b"".join(batch.column("labels").to_pylist()), "<u4").reshape(batch.num_rows, -1)
            keys = prefixes(found, depth).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(list(keys), pa.list_(pa.int64()))], ["doc_id", "keys"])
    return run


def overlaps(runs: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each set in turn: the size of its intersection with every set."""
    owner = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
    values, value = np.unique(np.concatenate(runs), return_inverse=True)
    order = np.argsort(value, kind="stable")
    owner, sizes = owner[order], np.bincount(value, minlength=len(values))
    begins = np.cumsum(sizes) - sizes
    low = 0
    for r in runs:
        own = value[low : low + len(r)]
        low += len(r)
        n = sizes[own]
        at = np.repeat(begins[own] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        yield np.bincount(owner[at], minlength=len(runs))


def compared(depth: int, last_depth: int):
    """Compares the documents of one task; see :func:`_compare`."""
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        tree, across = key[0].as_py(), key[2].as_py() != key[3].as_py()
        ids, copies = table.column("doc_id").to_numpy(), table.column("copies").to_numpy()
        block = table.column("block").to_numpy()
        runs = [np.frombuffer(x, np.uint64) for x in table.column("runs").to_pylist()]
        found = np.frombuffer(b"".join(table.column("labels").to_pylist()), "<u4").reshape(len(ids), -1)
        now, earlier = prefixes(found, depth)[:, :tree], prefixes(found, last_depth) if last_depth else None
        size = np.array([len(r) for r in runs])
        links, expected, root = np.zeros(len(ids), np.int64), np.zeros(len(ids)), np.arange(len(ids))
        for i, shared in enumerate(overlaps(runs)):
            similarity = shared / np.maximum(1, size[i] + size - shared)
            near = np.flatnonzero(similarity >= SIMILAR)
            near = near[near != i]
            if across:
                near = near[block[near] != block[i]]
            # A pair counts in the first tree and round where it meets.
            near = near[~(now[near] == now[i]).any(axis=1)]
            if earlier is not None:
                near = near[~(earlier[near] == earlier[i]).any(axis=1)]
            links[i] = copies[near].sum()
            expected[i] = (copies[near] / chance(similarity[near], depth)).sum()
            if len(near):
                tied = np.unique(root[np.append(near, i)])
                if len(tied) > 1:
                    root[np.isin(root, tied)] = tied[0]
        hit = links > 0
        smallest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(smallest, root, ids)
        return pa.table({"doc_id": ids[hit], "links": links[hit], "expected": expected[hit], "tied_to": smallest[root][hit]})
    return run


def _compare(docs: DataFrame, single: DataFrame, depth: int, last_depth: int) -> DataFrame:
    """(doc_id, links, expected, tied_to) from all pairs that first meet at ``depth``.

    Groups with the same members in several trees are compared in the first of them.
    """
    keys = (single.select("doc_id", "labels").mapInArrow(_prefixed(depth), "doc_id long, keys array<long>")
            .select("doc_id", F.posexplode("keys").alias("tree", "prefix")))
    member = F.xxhash64("doc_id")
    groups = (keys.groupBy("tree", "prefix").agg(
        F.count("*").alias("n"), F.bit_xor(member).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "doc_id")).alias("y"))
        .where("n > 1").groupBy("n", "x", "y").agg(F.min(F.struct("tree", "prefix")).alias("g")).select("g.*", "n"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(
        F.least("block", o).alias("first"), F.greatest("block", o).alias("second")))
    tasks = (keys.join(groups, ["tree", "prefix"]).withColumn("blocks", blocks)
             .withColumn("block", F.pmod(member, F.col("blocks")).cast("int"))
             .select("doc_id", "tree", "prefix", "block", F.explode(others).alias("o"))
             .select("doc_id", "tree", "prefix", "block", "o.first", "o.second"))
    wanted = docs.select("doc_id", "text").join(tasks.select("doc_id").distinct(), "doc_id", "left_semi")
    runs = wanted.mapInArrow(_with_runs, "doc_id long, runs binary").join(single, "doc_id").dropDuplicates(["doc_id"])
    return (tasks.join(runs, "doc_id").groupBy("tree", "prefix", "first", "second")
            .applyInArrow(compared(depth, last_depth), "doc_id long, links long, expected double, tied_to long"))


def similar_classes(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, n_links) of every document, once each.

    ``class_id`` is the smallest id of all documents tied to this one through links;
    ``n_links`` counts the other documents that are similar to it, copies included.
    """
    path = run_dir(spark, "similar_documents")
    (docs.select("doc_id", "text").mapInArrow(_labelled, "doc_id long, same binary, labels binary")
     .dropDuplicates(["doc_id"]).write.parquet(f"{path}/labels"))
    labelled = spark.read.parquet(f"{path}/labels")
    classes = labelled.groupBy("same").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    (labelled.select("doc_id", "labels").join(classes.select(F.col("first_id").alias("doc_id"), "copies"), "doc_id")
     .write.parquet(f"{path}/single"))
    single = spark.read.parquet(f"{path}/single")
    found, depth, last_depth = None, DEPTH, 0
    while True:
        _compare(docs, single, depth, last_depth).write.parquet(f"{path}/links/depth={depth}")
        found = spark.read.schema("doc_id long, links long, expected double, tied_to long").parquet(f"{path}/links")
        # Links found at greater depth would have been found at this one too.
        links, expected = found.where(F.col("links") > 0).agg(F.sum("links"), F.sum("expected")).first()
        if depth == 1 or not links or links >= RECALL * expected:
            break
        depth, last_depth = depth - 1, depth
    tied = components(spark, found.select(F.col("doc_id").alias("a"), F.col("tied_to").alias("b")))
    links = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    named = (classes.join(tied.withColumnRenamed("node", "first_id"), "first_id", "left")
             .join(links.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
             .select("same", F.coalesce("component", "first_id").alias("class_id"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return labelled.select("doc_id", "same").join(named, "same").select("doc_id", "class_id", "n_links")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of similar documents of all documents."""
    return similar_classes(spark, read_table(spark, folder, "documents"))
