"""Work along the order of a key without bringing the table into one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ranges per shuffle partition, so that partitions holding several ranges even out.
RANGES = 4


def key_ranges(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` cut into ranges of ``key`` (a whole number): adds ``part`` and ``borrowed``.

    Rows of one part lie in one partition. The first key of each part comes a second time, as a
    borrowed row, with the part before it, and that of the first part with the last one. So,
    ordered by (borrowed, key), every row's successor stands in its own part. Rows without
    key are left out.
    """
    spark = rows.sparkSession
    rows = rows.where(F.col(key).isNotNull())
    n = RANGES * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = rows.select(F.col(key), F.col(key).cast("double").alias("range_key"))
    cuts = sorted(set(keys.approxQuantile("range_key", [i / n for i in range(1, n)], 0.25 / n))) or [0.0]
    ranges = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="range_key", outputCol="part")
    # One number per range.
    firsts = sorted((r["part"], r["first"]) for r in ranges.transform(keys).groupBy("part").agg(F.min(key).alias("first")).collect())
    lent = [(first, int(before)) for (_, first), (before, _) in zip(firsts, firsts[-1:] + firsts)]
    lent = spark.createDataFrame(lent, "lent_key long, to int")
    own = F.struct(F.col("part").cast("int").alias("part"), F.lit(False).alias("borrowed"))
    other = F.when(F.col("to").isNotNull(), F.struct(F.col("to").alias("part"), F.lit(True).alias("borrowed")))
    return (ranges.transform(rows.withColumn("range_key", F.col(key).cast("double")))
            .join(F.broadcast(lent), F.col(key) == F.col("lent_key"), "left")
            .select(*rows.columns, F.inline(F.array_compact(F.array(own, other))))
            .repartition("part"))
