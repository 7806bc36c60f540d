"""Exact ranking without funnelling rows through a single task.

``top_k_per_group`` relies on Spark's window group limit: a ``row_number() <= k`` filter
over a partitioned window is planned with a partial limit before the shuffle, so a hot
group sends at most ``k`` rows per map partition.

``global_rank`` numbers every row of a DataFrame by a numeric key. A plain window with
no partition would put all rows in one task; instead rows are cut into key ranges at
approximate quantiles, ranked within each range in parallel, and shifted by the sizes
of the earlier ranges.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_dir

DEFAULT_RANGES = 256


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must be a total order)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def global_rank(df: DataFrame, key: str, descending: bool = False,
                rank_col: str = "rank", ranges: int = DEFAULT_RANGES,
                tie_breaker: str | None = None) -> DataFrame:
    """Add a 1-based dense position (bigint) of every row ordered by numeric ``key``.

    ``tie_breaker`` (a column name) orders rows with equal keys; together they must
    form a total order. The result is exact; quantiles only decide how work is split.
    The per-range row counts (at most ``ranges`` numbers) are read back once and turned
    into a literal array of offsets, indexed by range. The rows are stored first, since
    quantiles, counts and ranks each read them.
    """
    path = run_dir(df.sparkSession, "global_rank")
    df.write.parquet(path)
    df = df.sparkSession.read.schema(df.schema).parquet(path)
    probs = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(df.select(F.col(key).cast("double").alias("k"))
                      .approxQuantile("k", probs, 0.001)))
    splits = [float("-inf")] + cuts + [float("inf")]
    keyed = df.withColumn("_rk", F.col(key).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_rk", outputCol="_range",
                          handleInvalid="keep").transform(keyed)
    n_ranges = len(splits)  # buckets 0 .. len(splits) - 2, plus one for invalid values
    range_id = F.col("_range").cast("int")
    if descending:
        range_id = F.lit(n_ranges - 1) - range_id
    bucketed = bucketed.withColumn("_range", range_id)
    sizes = dict(bucketed.groupBy("_range").count().collect())
    offsets, running = [], 0
    for r in range(n_ranges):
        offsets.append(running)
        running += sizes.get(r, 0)
    order = [F.col(key).desc() if descending else F.col(key).asc()]
    if tie_breaker:
        order.append(F.col(tie_breaker).desc() if descending else F.col(tie_breaker).asc())
    local = Window.partitionBy("_range").orderBy(*order)
    offset = F.get(F.array(*[F.lit(o) for o in offsets]), F.col("_range"))
    return (bucketed
            .withColumn(rank_col, F.row_number().over(local) + offset.cast("bigint"))
            .drop("_rk", "_range"))
