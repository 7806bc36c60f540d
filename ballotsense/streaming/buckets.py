"""A stored table in hash buckets, where a merge rewrites only the buckets it changes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .landing import read_table_if_exists


class BucketedTable:
    """Rows keyed by a whole number, stored as ``rows/version=<v>/bucket=<b>``.

    A merge writes new copies of the changed buckets under its own version and then lists
    them, so a merge that failed halfway is not seen and can run again under the same
    version. Each bucket is read from the newest version that lists it; older copies can be
    deleted by whoever keeps the storage.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schema: str, buckets: int = 64):
        self.spark, self.path, self.key, self.schema, self.buckets = spark, path, key, schema, buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def versions(self, before: int | None = None) -> dict[int, int]:
        """Newest version of every bucket (one number per bucket), of those below ``before``."""
        listed = read_table_if_exists(self.spark, f"{self.path}/versions", "bucket int, version bigint")
        if listed is None:
            return {}
        if before is not None:
            listed = listed.where(F.col("version") < before)
        return {r["bucket"]: r["version"] for r in listed.groupBy("bucket").agg(F.max("version").alias("version")).collect()}

    def read(self, only: list[int] | None = None, before: int | None = None) -> DataFrame:
        """The stored rows, of some buckets or all, as they were before version ``before``."""
        held: dict[int, list[int]] = {}
        for bucket, version in self.versions(before).items():
            if only is None or bucket in only:
                held.setdefault(version, []).append(bucket)
        rows = read_table_if_exists(self.spark, f"{self.path}/rows", f"{self.schema}, version bigint, bucket int")
        if rows is None or not held:
            return self.spark.createDataFrame([], self.schema)
        wanted = F.lit(False)
        for version, buckets in held.items():
            wanted = wanted | (F.col("version") == version) & F.col("bucket").isin(buckets)
        return rows.where(wanted).drop("version", "bucket")

    def merge(self, keys: DataFrame, version: int, merged: Callable[[DataFrame], DataFrame]) -> list[int]:
        """Rewrite the buckets that hold ``keys``, and return their numbers.

        ``merged`` takes the stored rows of these buckets and returns all that shall be in
        them, with the same columns.
        """
        changed = [r["bucket"] for r in keys.select(self.bucket().alias("bucket")).distinct().collect()]
        if changed:
            rows = merged(self.read(changed, version)).withColumn("bucket", self.bucket())
            (rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket")
             .parquet(f"{self.path}/rows/version={version}"))
            self.spark.createDataFrame([(b,) for b in changed], "bucket int").coalesce(1).write.mode("overwrite").parquet(
                f"{self.path}/versions/version={version}")
        return changed
