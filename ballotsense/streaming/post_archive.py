"""The stored archive of posts, kept current by merges that may come in any order.

Posts come from the feed and from result pages of read calls. Of several copies of one post
the feed's wins, else that of the page fetched last. A deleted post leaves the archive and never
returns, even if it arrives after its deletion. So merging the same rows again, or in
another order, gives the same archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import posts as P
from ..sources import feed
from ..sources.pages import fetched_posts
from .buckets import BucketedTable
from .jobs import Landing
from .landing import run_available

#: What decides between copies of one post, the first field most.
RANK = ["from_feed", "fetched_at", "page_id", "before_others"]
#: Versions from one feed batch to the next, which leaves room for merges of pages between them.
BETWEEN_BATCHES = 1_000_000
ROWS = ("id bigint, created_at timestamp, author_id bigint, lang string, text string, from_feed boolean, "
        "fetched_at timestamp, page_id bigint, before_others int")


class PostArchive:
    """Posts and the ids of deleted ones, in buckets of the post id under ``path``."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path = spark, path
        self.posts = BucketedTable(spark, f"{path}/posts", "id", ROWS, buckets)
        self.deleted = BucketedTable(spark, f"{path}/deleted", "id", "id bigint", buckets)

    def read(self) -> DataFrame:
        return self.posts.read().drop("fetched_at", "page_id", "before_others")

    def next_version(self) -> int:
        return 1 + max([-1, *self.posts.versions().values(), *self.deleted.versions().values()])

    def staged(self, rows: DataFrame, name: str, version: int) -> DataFrame:
        """``rows``, written once, so that deciding on buckets and writing them do not compute them anew."""
        path = f"{self.path}/changes/{name}/version={version}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def merge(self, posts: DataFrame, deletions: DataFrame, version: int | None = None) -> list[int]:
        """Merge ``posts`` (columns of ``ROWS``) and ``deletions`` (id); returns the buckets of posts rewritten.

        Only buckets with a new or better copy of a post, or with a post that a deletion
        names, are written. A merge that failed is repeated under its ``version``.
        """
        version = self.next_version() if version is None else version
        news = self.staged(deletions.where("id IS NOT NULL").select("id").distinct()
                           .join(self.deleted.read(before=version), "id", "left_anti"), "deleted", version)
        self.deleted.merge(news, version, lambda stored: stored.union(news))

        stored = self.posts.read(before=version)
        known = stored.select("id", F.struct(*RANK).alias("known"))
        better = self.staged(newest_copies(posts.where("id IS NOT NULL")).join(self.deleted.read(), "id", "left_anti")
                             .join(known, "id", "left").where(F.col("known").isNull() | (F.struct(*RANK) > F.col("known")))
                             .drop("known"), "posts", version)
        gone = stored.select("id").join(news, "id", "left_semi")
        return self.posts.merge(better.select("id").union(gone), version, lambda stored: newest_copies(
            stored.join(news, "id", "left_anti").unionByName(better)))


def newest_copies(posts: DataFrame) -> DataFrame:
    """One row per post id, the copy that :data:`RANK` puts first."""
    columns = [c.split()[0] for c in ROWS.split(", ")]
    rest = [c for c in columns if c != "id"]
    return (posts.groupBy("id").agg(F.max_by(F.struct(*rest), F.struct(*RANK)).alias("p"))
            .select("id", "p.*").select(*columns))


def feed_rows(posts: DataFrame) -> DataFrame:
    """Posts of the feed as archive rows."""
    return posts.select("id", "created_at", "author_id", "lang", "text", F.lit(True).alias("from_feed"),
                        F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(None).cast("bigint").alias("page_id"),
                        F.lit(None).cast("int").alias("before_others"))


def page_rows(pages: DataFrame) -> DataFrame:
    """Posts of result pages as archive rows; of one page's copies the first counts."""
    return fetched_posts(pages).select("id", "created_at", "author_id", "lang", "text", F.lit(False).alias("from_feed"),
                                       "fetched_at", "page_id", (-F.col("position")).alias("before_others"))


def archive_feed(spark: SparkSession, landing: Landing, out: str) -> PostArchive:
    """Merge the posts and deletions of all landing files not merged before into the archive in ``out``."""
    archive = PostArchive(spark, f"{out}/archive")

    def sink(batch, batch_id):
        routed = P.message_lines(batch)
        posts = feed.parse_posts(routed.where("kind = 'status'"))
        deletions = feed.parse_notices(routed.where("kind = 'delete'")).select(F.col("status_id").alias("id"))
        archive.merge(feed_rows(P.dedup_posts(posts)), deletions, batch_id * BETWEEN_BATCHES)

    run_available(landing.stream(spark).writeStream.foreachBatch(sink), f"{out}/_checkpoints/archive")
    return archive
