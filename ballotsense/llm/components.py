"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotsense.session import run_dir


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b); a component is its smallest node.

    Alternates two steps that tie each node's neighbours to the smallest of them: first its
    larger neighbours, then the smaller ones. Chains shrink to stars in about log(n) rounds.
    Every round is written, so that no lineage builds up.
    """
    def written(df: DataFrame) -> DataFrame:
        path = run_dir(spark, "components")
        df.write.parquet(path)
        return spark.read.parquet(path)

    def tied(pairs: DataFrame, larger: bool) -> DataFrame:
        """``pairs`` (u, v) by u: ties each v to the smallest of u and its neighbours."""
        least = pairs.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
        joined = pairs.join(least, "u")
        if larger:
            return joined.where("v > u").select(F.col("v").alias("a"), F.col("least").alias("b"))
        own = least.select(F.col("u").alias("a"), F.col("least").alias("b"))
        return joined.select(F.col("v").alias("a"), F.col("least").alias("b")).union(own)

    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = written(edges.where("a <> b").select(high, low).distinct())
    before = None
    while True:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
        stars = tied(both, larger=True).where("a <> b").distinct()
        edges = written(tied(stars.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")), larger=False)
                        .where("a <> b").distinct())
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b")).distinct()
