"""Clusters of vectors around centroids, with every vector split into blocks of columns.

A task holds one block of columns of some vectors and only needs the same columns of the
centroids, so neither has to fit a task whole. One round of Lloyd's method:

* every task computes the partial squared distances of its columns to all centroids;
* partial distances of the same vectors are added up, and the smallest gives the cluster;
* the clusters go back to the column blocks, each of which averages its own columns.

Components and centroids are whole numbers (averages are rounded down), so results do not
depend on the order of additions. They are exact while squared distances stay below 2**63.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotsense.session import run_dir
from ballotsense.sources.tables import read_table

#: Columns in a block, and vectors that travel together.
COLUMNS, VECTORS = 32, 4096


def whole(data: pa.Scalar, width: int) -> np.ndarray:
    return np.frombuffer(data.as_buffer(), np.int64).reshape(-1, width)


def _cut(columns: int, vectors: int):
    """Rows (vec_id, v) as column blocks of up to ``vectors`` vectors; block 0 also carries the ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = 0
        for batch in batches:
            for low in range(0, batch.num_rows, vectors):
                part = batch.slice(low, vectors)
                ids = part.column("vec_id").to_numpy().tobytes()
                x = part.column("v").flatten().to_numpy().reshape(part.num_rows, -1)
                tile = TaskContext.get().partitionId() << 32 | made
                made += 1
                for block, first in enumerate(range(0, x.shape[1], columns)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([tile]), pa.array([block], pa.int32()), pa.array([None if block else ids], pa.binary()),
                         pa.array([np.ascontiguousarray(x[:, first : first + columns]).tobytes()], pa.binary())],
                        ["tile", "block", "ids", "x"])
    return run


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows of ``x`` to all of ``centres``."""
    largest = max(np.abs(x).max(initial=0), np.abs(centres).max(initial=0))
    # Products of doubles are exact, and much faster, below 2**53.
    kind = np.float64 if 4.0 * x.shape[1] * float(largest) ** 2 < 2**53 else np.int64
    x, centres = x.astype(kind), centres.astype(kind)
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ centres.T) + (centres * centres).sum(axis=1)).astype(np.int64)


def _partial(centres: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile, block, x in zip(*(batch.column(c) for c in ("tile", "block", "x"))):
                own = centres[:, COLUMNS * block.as_py() :][:, :COLUMNS]
                found = squared_distances(whole(x, own.shape[1]), own)
                yield pa.RecordBatch.from_arrays([pa.array([tile.as_py()]), pa.array([found.tobytes()], pa.binary())], ["tile", "d"])
    return run


def _nearest(k: int):
    """Adds up the rows of each tile, which follow each other, and picks the nearest centroids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, total = None, np.empty((0, k), np.int64)

        def row() -> pa.RecordBatch:
            cluster = total.argmin(axis=1)  # the first of equal ones
            least = total[np.arange(len(total)), cluster]
            return pa.RecordBatch.from_arrays(
                [pa.array([tile]), pa.array([cluster.astype(np.int32).tobytes()], pa.binary()), pa.array([least.tobytes()], pa.binary())],
                ["tile", "clusters", "distances"])

        for batch in batches:
            for at, d in zip(batch.column("tile").to_pylist(), batch.column("d")):
                if at != tile:
                    if tile is not None:
                        yield row()
                    tile, total = at, np.zeros_like(whole(d, k))
                total = total + whole(d, k)
        if tile is not None:
            yield row()
    return run


def _sums(k: int, width: int):
    """Sum of every column by cluster over all rows of a task: (cluster, column, total, n)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        sizes: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, x, clusters in zip(batch.column("block").to_pylist(), batch.column("x"), batch.column("clusters")):
                cluster = np.frombuffer(clusters.as_buffer(), np.int32)
                x = whole(x, min(COLUMNS, width - COLUMNS * block))
                if block not in totals:
                    totals[block], sizes[block] = np.zeros((k, x.shape[1]), np.int64), np.zeros(k, np.int64)
                np.add.at(totals[block], cluster, x)
                sizes[block] += np.bincount(cluster, minlength=k)
        for block, total in totals.items():
            cluster, column = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cluster), pa.array(column + COLUMNS * block), pa.array(total.ravel()), pa.array(sizes[block][cluster])],
                ["cluster", "column", "total", "n"])
    return run


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, clusters, distances in zip(*(batch.column(c) for c in ("ids", "clusters", "distances"))):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(ids.as_buffer(), np.int64)), pa.array(np.frombuffer(clusters.as_buffer(), np.int32)),
                 pa.array(np.frombuffer(distances.as_buffer(), np.int64))], ["vec_id", "cluster", "distance"])


def cluster_vectors(spark: SparkSession, vectors: DataFrame, k: int, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """((vec_id, cluster, distance), centroids) after ``rounds`` rounds and a last assignment.

    ``vectors`` has vec_id, v (array of longs, all of one length, no nulls) and start; the
    ``k`` vectors with the smallest start are the first centroids, in that order (all
    vectors, if there are fewer). Ties go to the smaller centroid, and a centroid without
    vectors stays. A repeated row is a vector of its own. Centroids, ``k`` times the
    vectors' length, are kept on the driver.
    """
    first = vectors.orderBy("start", "vec_id").select("v").limit(k).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), np.empty((0, 0), np.int64)
    centres = np.array([r["v"] for r in first], np.int64)
    k, width = centres.shape
    path = run_dir(spark, "vector_blocks")
    vectors.select("vec_id", "v").mapInArrow(_cut(COLUMNS, VECTORS), "tile long, block int, ids binary, x binary").write.parquet(path)
    stored = spark.read.parquet(path)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Kept in place by block and tile, so that in each round only distances and clusters move.
    blocks = stored.select("tile", "block", "x").repartition(parts, "block", "tile").persist()
    every_block = F.explode(F.sequence(F.lit(0), F.lit(-(-width // COLUMNS) - 1)))

    def assigned() -> DataFrame:
        return (blocks.select("tile", "block", "x").mapInArrow(_partial(centres), "tile long, d binary")
                .repartition("tile").sortWithinPartitions("tile")
                .mapInArrow(_nearest(k), "tile long, clusters binary, distances binary"))

    for _ in range(rounds):
        clusters = assigned().select("tile", "clusters", every_block.alias("block"))
        sums = (blocks.join(clusters, ["block", "tile"]).select("block", "x", "clusters")
                .mapInArrow(_sums(k, width), "cluster long, column long, total long, n long")
                .groupBy("cluster", "column").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0")
                .select("cluster", "column", F.expr("(total - pmod(total, n)) div n").alias("mean")).toArrow())
        centres = centres.copy()
        centres[sums.column("cluster").to_numpy(), sums.column("column").to_numpy()] = sums.column("mean").to_numpy()

    out = run_dir(spark, "vector_clusters")
    (stored.where("block = 0").select("tile", "ids").join(assigned(), "tile").select("ids", "clusters", "distances")
     .mapInArrow(_rows, "vec_id long, cluster int, distance long").write.parquet(out))
    blocks.unpersist()
    return spark.read.parquet(out), centres


def embedding_clusters(spark: SparkSession, folder: str, k: int = 40, rounds: int = 5, width: int = 64) -> DataFrame:
    """Cluster of every embedding of ``width`` finite components, with the cluster's and the total inertia.

    Components count in steps of 1/256. The first centroids are drawn by a hash of the ids.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    vectors = read_table(spark, folder, "embeddings").where((F.size("embedding") == width) & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("v"),
        F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")).cast("binary"), 256).alias("start"))
    found, centres = cluster_vectors(spark, vectors, k, rounds)
    digests = spark.createDataFrame(
        [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centres.tolist())],
        "cluster int, centroid_sha256 string")
    sizes = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sizes.agg(F.sum("cluster_inertia").alias("inertia"))
    # One row per centroid.
    facts = sizes.join(digests, "cluster").join(F.broadcast(total))
    return found.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
