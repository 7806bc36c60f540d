"""Exact search for the vectors with the largest inner product.

Vectors are divided into shards of bounded size, queries into blocks. Every shard builds a
ball tree. A query's product with any vector of a ball is at most its product with the
centre plus its own length times the radius, so whole balls are passed over once they
cannot reach the query's k best so far. A first search of each block in one shard gives a
score that all its other searches start from.

Components are compared as integers (see :func:`whole_components`). Vectors that are null or
hold a null or non-finite component take no part; neither do vectors whose size differs
from the query's. Ties go to the smaller id. Results are exact while inner products stay
below 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotsense.session import run_dir
from ballotsense.sources.tables import read_table

BEST = 5
SHARD = 16_384
BLOCK = 1024
LEAF = 256


def whole_components(vector: Column | str, scale: int = 256) -> Column:
    """floor(scale * x) of each component x, as doubles; null where x is null, infinite or NaN."""
    # floor returns a long, which would turn infinity and NaN into ordinary numbers.
    return F.transform(vector, lambda x: F.when(
        F.abs(x.cast("double")) < float("inf"), F.floor(x.cast("double") * scale).cast("double")))


class BallTree:
    """Vectors in the order of a tree of balls; nodes are slices of that order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.vectors = ids[order], vectors[order]
        self.nodes: list[tuple] = []
        self._build(0, len(ids))

    def _build(self, low: int, high: int) -> int:
        part = self.vectors[low:high]
        centre = part.mean(axis=0)
        radius = float(np.sqrt(((part - centre) ** 2).sum(axis=1).max()))
        node, children = len(self.nodes), ()
        self.nodes.append(())
        if high - low > LEAF:
            # Split at the median along the line through two far points; equal vectors split by id.
            a = part[np.argmax(((part - centre) ** 2).sum(axis=1))]
            b = part[np.argmax(((part - a) ** 2).sum(axis=1))]
            order = np.argsort(part @ (b - a), kind="stable") + low
            self.ids[low:high], self.vectors[low:high] = self.ids[order], self.vectors[order]
            middle = (low + high) // 2
            children = (self._build(low, middle), self._build(middle, high))
        self.nodes[node] = (centre, radius * (1 + 1e-9) + 1e-6, low, high, int(self.ids[low:high].min()), children)
        return node

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of each query's ``k`` best vectors but itself; places left free have id -1.

        ``floor``: a score that at least ``k`` vectors elsewhere reach; lower ones do not count.
        """
        scores = np.full((len(queries), k), -np.inf)
        found = np.full((len(queries), k), -1, np.int64)
        length = np.sqrt((queries**2).sum(axis=1)) * (1 + 1e-9)

        def bound(node: int, rows: np.ndarray) -> np.ndarray:
            centre, radius = self.nodes[node][:2]
            top = queries[rows] @ centre
            return top + length[rows] * radius + 1e-9 * np.abs(top)

        def visit(node: int, rows: np.ndarray, most: np.ndarray) -> None:
            least, last = scores[rows, -1], found[rows, -1]
            smallest = self.nodes[node][4]
            better = (most > least) | (most == least) & (smallest < last)
            rows = rows[better & (most >= floor[rows])]
            if not len(rows):
                return
            _, _, low, high, _, children = self.nodes[node]
            if children:
                # The child that promises more goes first and raises the bar for the other.
                tops = [bound(c, rows) for c in children]
                for c in np.argsort([-t.mean() for t in tops]):
                    visit(children[c], rows, tops[c])
                return
            ids = np.broadcast_to(self.ids[low:high], (len(rows), high - low))
            products = queries[rows] @ self.vectors[low:high].T
            products[ids == query_ids[rows, None]] = -np.inf
            products = np.hstack([scores[rows], products])
            ids = np.where(products == -np.inf, -1, np.hstack([found[rows], ids]))
            best = np.lexsort((ids, -products), axis=1)[:, :k]
            scores[rows], found[rows] = np.take_along_axis(products, best, 1), np.take_along_axis(ids, best, 1)

        everything = np.arange(len(queries))
        visit(0, everything, bound(0, everything))
        return scores, found


def _searched(k: int):
    def matrix(data: pa.Scalar, rows: int) -> np.ndarray:
        return np.frombuffer(data.as_buffer(), np.float64).reshape(rows, -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = None
        for batch in batches:
            for ids, vectors, floors in zip(*(batch.column(c) for c in ("ids", "vectors", "floors"))):
                ids = np.frombuffer(ids.as_buffer(), np.int64)
                if not floors.is_valid:  # a shard, followed by the queries that visit it
                    tree = BallTree(ids, matrix(vectors, len(ids)))
                    continue
                query_ids, floor = ids, np.frombuffer(floors.as_buffer(), np.float64)
                scores, found = tree.search(query_ids, matrix(vectors, len(query_ids)), floor, k)
                hit = found >= 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, hit.sum(axis=1))), pa.array(found[hit]), pa.array(scores[hit])],
                    ["query_id", "vec_id", "score"])
    return run


def _bundled(names: tuple[str, str, str], floors: bool):
    """Rows (group, vec_id, vector[, floor]) that follow each other in one group become one row of matrices."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, parts = None, []

        def bundle() -> pa.RecordBatch:
            columns = [np.concatenate(c).tobytes() for c in zip(*parts)]
            return pa.RecordBatch.from_arrays(
                [pa.array([group], pa.int64()), *(pa.array([c], pa.binary()) for c in columns)],
                [*names, *["floors"] * floors])

        for batch in batches:
            groups = batch.column("part").to_numpy()
            size = len(batch.column("v").flatten()) // max(1, len(groups))
            vectors = batch.column("v").flatten().to_numpy().reshape(len(groups), size)
            for rows in np.split(np.arange(len(groups)), np.flatnonzero(np.diff(groups)) + 1):
                if not len(rows):
                    continue
                if parts and groups[rows[0]] != group:
                    yield bundle()
                    parts = []
                group = int(groups[rows[0]])
                columns = [batch.column("vec_id").to_numpy()[rows], vectors[rows].ravel()]
                if floors:
                    columns.append(batch.column("floor").to_numpy()[rows])
                parts.append(columns)
        if parts:
            yield bundle()
    return run


def top_products(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = BEST) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other vectors of every query.

    ``vectors`` has vec_id and v (array of whole numbers as doubles). Queries are the rows
    where ``is_query`` holds. If an id is repeated, its smallest vector counts.
    """
    path = run_dir(spark, "vectors")
    numbers = "abs(x) < double('Infinity')"  # neither infinite nor NaN
    (vectors.select("vec_id", "v", is_query.alias("is_query"))
     .where(f"vec_id IS NOT NULL AND v IS NOT NULL AND size(v) > 0 AND forall(v, x -> x IS NOT NULL AND {numbers})")
     .groupBy("vec_id").agg(F.min("v").alias("v"), F.max("is_query").alias("is_query"))
     .withColumn("width", F.size("v")).write.parquet(path))
    stored = spark.read.parquet(path)
    widths = {r["width"]: (r["n"], r["q"]) for r in stored.groupBy("width").agg(
        F.count("*").alias("n"), F.count_if("is_query").alias("q")).collect()}
    results = [_search_width(spark, stored.where(F.col("width") == w), n, q, k) for w, (n, q) in sorted(widths.items()) if q]
    if not results:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    hits = results[0]
    for more in results[1:]:
        hits = hits.union(more)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score")))


def _search_width(spark: SparkSession, stored: DataFrame, n: int, n_queries: int, k: int) -> DataFrame:
    """Hits of every query in every shard, for vectors of one width."""
    shards, blocks = -(-n // SHARD), -(-n_queries // BLOCK)
    spread = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts))
    grouped = lambda df: df.repartition("part").sortWithinPartitions("part", "vec_id")
    shard = (grouped(stored.select(spread(shards).alias("part"), "vec_id", "v"))
             .mapInArrow(_bundled(("shard", "ids", "vectors"), False), "shard long, ids binary, vectors binary")
             .selectExpr("shard", "-1L AS block", "ids", "vectors", "binary(null) AS floors"))
    queries = stored.where("is_query").select(spread(blocks).alias("part"), "vec_id", "v")
    block = "block long, ids binary, vectors binary, floors binary"
    hits = "query_id long, vec_id long, score double"

    def search(queries: DataFrame, where: Column) -> DataFrame:
        blocks_of = grouped(queries).mapInArrow(_bundled(("block", "ids", "vectors"), True), block)
        # Every shard travels once, ahead of all blocks of queries that visit it.
        met = (shard.unionByName(blocks_of.withColumn("shard", where)).repartition("shard")
               .sortWithinPartitions("shard", "block"))
        return met.mapInArrow(_searched(k), hits)

    start = queries.withColumn("floor", F.lit(float("-inf")))
    first = search(start, F.pmod(F.col("block"), F.lit(shards)))
    if shards == 1:
        return first
    path = run_dir(spark, "first_hits")
    first.write.parquet(path)
    floors = spark.read.parquet(path).groupBy("query_id").agg(F.min("score").alias("worst"), F.count("*").alias("n"))
    # A query with fewer than k hits so far has no floor yet.
    known = (queries.join(floors.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
             .withColumn("floor", F.when(F.col("n") >= k, F.col("worst")).otherwise(F.lit(float("-inf")))))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    return search(known.select("part", "vec_id", "v", "floor"), others)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth id."""
    rows = read_table(spark, folder, "embeddings")
    return top_products(spark, rows.select("vec_id", whole_components("embedding").alias("v")), F.col("vec_id") % 50 == 0)
