"""Receiving sessions: stretches of the feed without a long silence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources import feed

#: Seconds of silence after which the collecting client gives up a connection.
TIMEOUT = 300
#: Time slots that are ordered together (about a week).
SLOTS_PER_CHUNK = 2016


def _carried(chunks: DataFrame, value: str, name: str) -> DataFrame:
    """(chunk, name): the last non-null ``value`` of all earlier chunks (one row per week)."""
    earlier = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return chunks.select("chunk", F.last(value, ignorenulls=True).over(earlier).alias(name))


def session_starts(slots: DataFrame, timeout: int = TIMEOUT) -> DataFrame:
    """Add ``started_at`` to rows of (slot, first_at, last_at), one per non-empty time slot.

    Slots are ``timeout`` long, so a session never ends inside one. They are ordered a
    week at a time; what a week needs from earlier ones is one value per week.
    """
    slots = slots.withColumn("chunk", F.floor(F.col("slot") / SLOTS_PER_CHUNK))
    inside = Window.partitionBy("chunk").orderBy("slot")
    before = _carried(slots.groupBy("chunk").agg(F.max("last_at").alias("last_at")), "last_at", "chunk_before")
    gap = F.unix_micros("first_at") - F.unix_micros(F.coalesce("before", "chunk_before"))
    opened = (slots.withColumn("before", F.lag("last_at").over(inside)).join(F.broadcast(before), "chunk")
              .withColumn("opens", F.when(F.coalesce(gap > timeout * 1_000_000, F.lit(True)), F.col("first_at"))))
    carried = _carried(opened.groupBy("chunk").agg(F.max("opens").alias("opens")), "opens", "carried")
    return (opened.withColumn("latest", F.last("opens", ignorenulls=True).over(inside)).join(F.broadcast(carried), "chunk")
            .withColumn("started_at", F.coalesce("latest", "carried"))
            .drop("chunk", "before", "chunk_before", "opens", "latest", "carried"))


def collection_sessions(feed_lines: DataFrame, timeout: int = TIMEOUT) -> DataFrame:
    """One row per session: started_at, ended_at, lines, posts, limits, silent_since.

    A session ends where the next line of the whole feed lands more than ``timeout``
    seconds later. All landed lines count, keep-alive ones too. ``silent_since`` is the end of
    the session before. Lines are first reduced to time slots, so however much lands in
    one session, only its slots are put in order.
    """
    spark = feed_lines.sparkSession
    out = run_dir(spark, "collection_sessions")
    raw = F.col("raw")
    kind = F.when(feed.is_message_line(raw), feed.message_kind(raw))
    post_id = F.when(F.col("kind") == "status", F.from_json("raw", "id BIGINT")["id"])
    # Copies of a landing line are equal.
    (feed_lines.select("line_id", "received_at", "raw", kind.alias("kind"))
     .select("line_id", "received_at", F.expr(f"unix_micros(received_at) div {timeout * 1_000_000}").alias("slot"),
             (F.coalesce(F.col("kind") == "limit", F.lit(False))).alias("is_limit"), post_id.alias("post_id"))
     .distinct().write.parquet(f"{out}/lines"))
    lines = spark.read.parquet(f"{out}/lines")
    slots = lines.groupBy("slot").agg(
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"), F.count("*").alias("lines"),
        F.count_if("is_limit").alias("limits"))
    session_starts(slots, timeout).write.parquet(f"{out}/slots")
    slots = spark.read.parquet(f"{out}/slots")
    posts = (lines.where("post_id IS NOT NULL").select("slot", "post_id").distinct()
             .join(slots.select("slot", "started_at"), "slot")
             .groupBy("started_at").agg(F.count_distinct("post_id").alias("posts")))
    sessions = slots.groupBy("started_at").agg(
        F.max("last_at").alias("ended_at"), F.sum("lines").alias("lines"), F.sum("limits").alias("limits"))
    sessions.write.parquet(f"{out}/sessions")
    sessions = spark.read.parquet(f"{out}/sessions")
    # The end of the session before, again a week of starts at a time.
    week = F.expr(f"unix_micros(started_at) div {timeout * 1_000_000 * SLOTS_PER_CHUNK}")
    chunked = sessions.withColumn("chunk", week)
    before = _carried(chunked.groupBy("chunk").agg(F.max("ended_at").alias("ended_at")), "ended_at", "chunk_before")
    previous = F.lag("ended_at").over(Window.partitionBy("chunk").orderBy("started_at"))
    return (chunked.withColumn("previous", previous).join(F.broadcast(before), "chunk").join(posts, "started_at", "left")
            .select("started_at", "ended_at", "lines", F.coalesce("posts", F.lit(0)).cast("long").alias("posts"), "limits",
                    F.coalesce("previous", "chunk_before").alias("silent_since")))
