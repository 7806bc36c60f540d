"""Typed archive tables built from the landed feed: posts, users, places, notices.

All functions take DataFrames and return DataFrames. De-duplication happens by key with
aggregate functions (``min_by``/``max_by``), which combine partially before the shuffle,
so a very active author or a hot place does not pile into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import feed

POST_COLUMNS = [
    "id", "created_at", "text", "author_id", "author_screen_name", "lang", "filter_level",
    "in_reply_to_status_id", "retweeted_id", "source", "source_url", "lon", "lat",
    "place_id", "hashtags",
]


def message_lines(feed_lines: DataFrame) -> DataFrame:
    """Kept landing lines with their routed kind (a narrow step: no shuffle).

    A line landed twice appears twice here. Later steps de-duplicate small projections
    (line ids with kinds, parsed posts by id, parsed notices) instead of shuffling the raw
    text of every line.
    """
    return feed.route_messages(feed.keep_message_lines(feed_lines))


def line_kinds(feed_lines: DataFrame) -> DataFrame:
    """One row per kept landing line id with its kind."""
    return message_lines(feed_lines).select("line_id", "kind").distinct()


def status_rows(feed_lines: DataFrame) -> DataFrame:
    """Parsed status messages, one row per landing line (ids may repeat)."""
    routed = message_lines(feed_lines).filter(F.col("kind") == "status")
    return feed.parse_posts(routed)


def dedup_posts(parsed: DataFrame) -> DataFrame:
    """One row per post id; redeliveries are identical, the earliest line is kept."""
    payload = [c for c in parsed.columns if c not in ("id",)]
    return (
        parsed.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min_by(F.struct(*payload), F.col("line_id")).alias("p"))
        .select("id", "p.*")
    )


def full_posts(feed_lines: DataFrame) -> DataFrame:
    """Distinct posts with the parsed author and place structs kept alongside."""
    return dedup_posts(status_rows(feed_lines))


def posts_table(feed_lines: DataFrame) -> DataFrame:
    """The typed posts table: one row per post id."""
    return full_posts(feed_lines).select(*POST_COLUMNS)


def unreadable_ids(parsed: DataFrame) -> DataFrame:
    """Parsed status lines whose id is not an integer: the quarantine of ``posts_table``."""
    return parsed.filter(F.col("id").isNull()).select(
        "line_id", F.lit("status id is not an integer").alias("reason"))


def users_table(posts: DataFrame) -> DataFrame:
    """Newest profile of every author, keyed by user id.

    ``posts`` must carry the ``author`` struct (see :func:`full_posts`). The newest
    profile is the one on the post with the greatest ``created_at``, ties by post id.
    Merging per-batch results with :func:`merge_users` gives the same table.
    """
    ordered = F.struct(F.col("created_at"), F.col("id"))
    return (
        posts.filter(F.col("author.user_id").isNotNull())
        .groupBy(F.col("author.user_id").alias("user_id"))
        .agg(
            F.max_by(F.struct("author", F.col("created_at").alias("profile_at"),
                              F.col("id").alias("post_id")), ordered).alias("newest"),
            F.count("*").alias("posts"),
        )
        .select(
            "user_id",
            F.col("newest.author.screen_name").alias("screen_name"),
            F.col("newest.author.name").alias("name"),
            F.col("newest.author.created_at").alias("created_at"),
            F.col("newest.author.followers_count").alias("followers_count"),
            F.col("newest.author.following").alias("following"),
            F.col("newest.profile_at").alias("profile_at"),
            F.col("posts"),
            F.col("newest.post_id").alias("profile_post_id"),
        )
    )


def merge_users(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of user profiles into the current table; newer profile wins.

    Both sides have the :func:`users_table` columns. Post counts add up; this is exact
    when each post id is counted in only one batch.
    """
    both = current.unionByName(batch)
    ordered = F.struct(F.col("profile_at"), F.col("profile_post_id"))
    profile = [c for c in both.columns if c not in ("user_id", "posts")]
    return (
        both.groupBy("user_id")
        .agg(F.max_by(F.struct(*profile), ordered).alias("n"), F.sum("posts").alias("posts"))
        .select("user_id", "n.*", "posts")
        .select(*current.columns)
    )


USER_COLUMNS = ["user_id", "screen_name", "name", "created_at", "followers_count",
                "following", "profile_at", "posts"]


def places_table(posts: DataFrame) -> DataFrame:
    """Every place attached to a post, with corners, parent places and post count."""
    with_place = posts.filter(F.col("place.place_id").isNotNull()).select(
        "id", "place")
    parents = (
        with_place.select(F.col("place.place_id").alias("place_id"),
                          F.explode("place.parent_ids").alias("parent_id"))
        .filter(F.col("parent_id").isNotNull())
        .groupBy("place_id")
        .agg(F.array_sort(F.collect_set("parent_id")).alias("parent_ids"))
    )
    has_box = F.col("place.sw_lon").isNotNull()
    boxed = F.when(has_box, F.struct("place.sw_lon", "place.sw_lat", "place.ne_lon",
                                     "place.ne_lat"))
    summary = with_place.groupBy(F.col("place.place_id").alias("place_id")).agg(
        F.max("place.name").alias("name"),
        F.max("place.full_name").alias("full_name"),
        F.max("place.country_code").alias("country_code"),
        F.max("place.place_type").alias("place_type"),
        F.max(boxed).alias("box"),
        F.count("*").alias("posts"),
    )
    return summary.join(parents, "place_id", "left").select(
        "place_id", "name", "full_name", "country_code", "place_type",
        F.col("box.sw_lon").alias("sw_lon"), F.col("box.sw_lat").alias("sw_lat"),
        F.col("box.ne_lon").alias("ne_lon"), F.col("box.ne_lat").alias("ne_lat"),
        F.coalesce("parent_ids", F.array().cast("array<string>")).alias("parent_ids"),
        "posts",
    )


def notices_table(feed_lines: DataFrame) -> DataFrame:
    """Control messages, one row per landing line id (copies of a line are identical)."""
    routed = message_lines(feed_lines).filter(F.col("kind").isin(feed.NOTICE_KINDS))
    return feed.parse_notices(routed).distinct()


def reposts_only(posts: DataFrame) -> DataFrame:
    """Posts that repost an original, with the original's id and author."""
    return posts.filter(F.col("is_repost")).select(
        "id", "author_id", F.col("retweeted_id").alias("original_id"),
        "original_author_id", "created_at")


def apply_deletions(posts: DataFrame, deletions: DataFrame) -> DataFrame:
    """Remove every post whose id a deletion names, regardless of arrival order."""
    named = deletions.filter(F.col("status_id").isNotNull()).select(
        F.col("status_id").alias("id")).distinct()
    return posts.join(named, "id", "left_anti")
