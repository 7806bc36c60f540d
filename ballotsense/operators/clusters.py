"""Topics of short texts by k-means on their TF-IDF vectors."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir
from .features import NUM_HASH_BUCKETS, split_words

#: k-means ends when no text changes its cluster; this many passes are far more than it takes.
MOST_PASSES = 500
#: Starts to try until every cluster has a text.
STARTS = 5


def weighted_buckets_only(weighed: DataFrame, idf: np.ndarray) -> DataFrame:
    """(id, weighed) with only the buckets whose weight is not 0, renumbered in their order.

    Distances stay the same, but cluster centres, which every pass of k-means sends around as
    dense vectors, are only as long as the vocabulary.
    """
    used = np.flatnonzero(idf)
    size = max(len(used), 1)

    @F.udf(VectorUDT())
    def narrow(v):
        kept = idf[v.indices] != 0
        return SparseVector(size, np.searchsorted(used, v.indices[kept]), v.values[kept])

    return weighed.select("id", narrow("weighed").alias("weighed"))


def topic_clusters(posts: DataFrame, k: int = 10, min_doc_freq: int = 3) -> DataFrame:
    """(id, cluster, distance) of every row of (id, text).

    Texts become unit vectors of hashed word counts times inverse document frequency, and
    k-means runs until the clusters settle. ``distance`` is to the mean vector of the texts
    in the cluster. Null texts and those whose words are all too rare have null in both.
    """
    spark = posts.sparkSession
    path = run_dir(spark, "topic_clusters")
    words = split_words(posts.where("text IS NOT NULL"))
    counts = HashingTF(numFeatures=NUM_HASH_BUCKETS, inputCol="words", outputCol="counts").transform(words).select("id", "counts")
    counts.write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    if counts.isEmpty():
        return posts.select("id", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance"))
    idf = IDF(inputCol="counts", outputCol="weighed", minDocFreq=min_doc_freq).fit(counts)
    weighed = weighted_buckets_only(idf.transform(counts), idf.idf.toArray())
    unit = Normalizer(inputCol="weighed", outputCol="features").transform(weighed).select("id", "features")
    vectors = unit.where(F.exists(F.unwrap_udt("features")["values"], lambda x: x > 0)).persist()
    distinct = vectors.select(F.unwrap_udt("features").alias("v")).distinct().limit(k).count()
    if not distinct:
        vectors.unpersist()
        return posts.select("id", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance"))

    for seed in range(STARTS):
        model = KMeans(k=distinct, maxIter=MOST_PASSES, tol=0.0, seed=seed, predictionCol="cluster").fit(vectors)
        if min(model.summary.clusterSizes) > 0 and len(model.summary.clusterSizes) == distinct:
            break
    model.transform(vectors).select("id", "features", "cluster").write.parquet(f"{path}/clusters")
    vectors.unpersist()
    found = spark.read.parquet(f"{path}/clusters")

    # Mean vectors have at most k times the number of buckets components.
    v = F.unwrap_udt("features")
    parts = found.select("id", "cluster", F.explode(F.arrays_zip(v["indices"].alias("bucket"), v["values"].alias("x"))).alias("e")).select(
        "id", "cluster", "e.bucket", "e.x")
    sizes = found.groupBy("cluster").agg(F.count("*").alias("size"))
    means = (parts.groupBy("cluster", "bucket").agg(F.sum("x").alias("total")).join(F.broadcast(sizes), "cluster")
             .select("cluster", "bucket", (F.col("total") / F.col("size")).alias("mean")))
    lengths = means.groupBy("cluster").agg(F.sum(F.col("mean") * F.col("mean")).alias("length"))
    products = parts.join(means, ["cluster", "bucket"]).groupBy("id", "cluster").agg(
        F.sum(F.col("x") * F.col("mean")).alias("product"), F.sum(F.col("x") * F.col("x")).alias("own"))
    distance = F.sqrt(F.greatest(F.lit(0.0), F.col("own") - 2 * F.col("product") + F.col("length")))
    near = products.join(F.broadcast(lengths), "cluster").select("id", "cluster", distance.alias("distance"))
    return posts.select("id").join(near, "id", "left")
