"""The landed message feed: line filtering, routing by kind and typed parsing.

A landed line holds one JSON message. Keep-alive lines (blank) and length prefixes
(digits only) carry no message and are skipped. A message's kind is decided by the first
of a fixed list of top-level keys that is present, even with a null value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEED_SCHEMA = "line_id BIGINT, received_at TIMESTAMP, source_file STRING, raw STRING"

# Top-level keys that decide a message's kind, in the order they are tested.
ROUTING_KEYS = [
    ("in_reply_to_status_id", "status"),
    ("delete", "delete"),
    ("event", "event"),
    ("direct_message", "direct_message"),
    ("friends", "friends"),
    ("limit", "limit"),
    ("disconnect", "disconnect"),
    ("warning", "warning"),
]

NOTICE_KINDS = ["delete", "limit", "friends", "disconnect", "warning"]

_USER = """struct<id: BIGINT, screen_name: STRING, name: STRING, created_at: STRING,
    followers_count: BIGINT, following: VARIANT>"""

_PLACE = """struct<id: STRING, name: STRING, full_name: STRING, country_code: STRING,
    place_type: STRING,
    bounding_box: struct<coordinates: array<array<array<DOUBLE>>>>,
    contained_within: array<struct<id: STRING>>>"""

# Fields of a post message that the jobs read; everything else stays in `raw`.
POST_SCHEMA = f"""struct<
    created_at: STRING, id: BIGINT, text: STRING, source: STRING,
    in_reply_to_status_id: BIGINT, in_reply_to_screen_name: STRING,
    user: {_USER},
    coordinates: struct<coordinates: array<DOUBLE>>,
    place: {_PLACE},
    retweeted_status: struct<id: BIGINT, created_at: STRING, user: struct<id: BIGINT>>,
    entities: struct<hashtags: array<struct<text: STRING>>>,
    filter_level: STRING, lang: STRING>"""

NOTICE_SCHEMA = """struct<
    delete: struct<status: struct<id: BIGINT, user_id: BIGINT>>,
    limit: struct<track: BIGINT>,
    friends: array<BIGINT>,
    disconnect: struct<code: STRING, reason: STRING>,
    warning: struct<code: STRING, message: STRING>>"""


def is_message_line(raw: Column) -> Column:
    """True for lines that carry a message: not blank and not a bare length prefix."""
    return ~raw.rlike(r"^\s*$") & ~raw.rlike(r"^\s*[0-9]+\s*$")


def keep_message_lines(lines: DataFrame) -> DataFrame:
    """Drop keep-alive and length-prefix lines."""
    return lines.filter(is_message_line(F.col("raw")))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per landing line id; a line landed twice is a verbatim copy.

    Copies are whole-row equal, so a plain ``distinct`` on the needed columns removes
    them with a hash aggregate (no sort of the raw text).
    """
    return lines.select("line_id", "received_at", "raw").distinct()


def message_kind(raw: Column) -> Column:
    """Kind of a message from its top-level keys; 'malformed' when not a JSON object."""
    keys = F.json_object_keys(raw)
    kind = F.lit("unknown")
    for key, name in reversed(ROUTING_KEYS):
        kind = F.when(F.array_contains(keys, key), F.lit(name)).otherwise(kind)
    return F.when(keys.isNull(), F.lit("malformed")).otherwise(kind)


def route_messages(lines: DataFrame) -> DataFrame:
    """Add column ``kind`` to message lines."""
    return lines.withColumn("kind", message_kind(F.col("raw")))


def parse_post_time(text: Column) -> Column:
    """Parse 'Wed Nov 04 00:24:35 +0000 2026' into a UTC timestamp (null if invalid).

    The weekday is dropped before parsing; the pattern letter for it is not accepted by
    the parser, and the date already determines it.
    """
    return F.try_to_timestamp(F.substring(text, 5, 1 << 20), F.lit("MMM dd HH:mm:ss Z yyyy"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def _source_parts(source: Column) -> tuple[Column, Column]:
    anchor = source.contains("<")
    name = F.when(anchor, F.regexp_extract(source, r">([^<]*)<", 1)).otherwise(source)
    url = F.when(anchor, F.nullif(F.regexp_extract(source, r"""href\s*=\s*"([^"]*)""", 1),
                                  F.lit("")))
    return name, url


def parse_posts(status_lines: DataFrame) -> DataFrame:
    """Typed rows for status messages, one per line, before de-duplication by id.

    Keeps ``line_id`` and the parsed author so later steps can pick the newest profile.
    Lines whose id is not an integer yield a null ``id``; callers quarantine them.
    """
    m = F.from_json(F.col("raw"), POST_SCHEMA)
    src_name, src_url = _source_parts(F.col("m.source"))
    coords = F.col("m.coordinates.coordinates")
    box = F.col("m.place.bounding_box.coordinates")
    return (
        status_lines.select("line_id", "received_at", m.alias("m"))
        .select(
            "line_id",
            "received_at",
            F.col("m.id").alias("id"),
            parse_post_time(F.col("m.created_at")).alias("created_at"),
            F.col("m.text").alias("text"),
            F.col("m.user.id").alias("author_id"),
            F.col("m.user.screen_name").alias("author_screen_name"),
            F.col("m.lang").alias("lang"),
            F.col("m.filter_level").alias("filter_level"),
            F.col("m.in_reply_to_status_id").alias("in_reply_to_status_id"),
            F.col("m.retweeted_status.id").alias("retweeted_id"),
            src_name.alias("source"),
            src_url.alias("source_url"),
            F.get(coords, 0).alias("lon"),
            F.get(coords, 1).alias("lat"),
            F.col("m.place.id").alias("place_id"),
            F.coalesce(
                F.transform(F.col("m.entities.hashtags"), lambda h: h["text"]),
                F.array().cast("array<string>"),
            ).alias("hashtags"),
            F.struct(
                F.col("m.user.id").alias("user_id"),
                F.col("m.user.screen_name").alias("screen_name"),
                F.col("m.user.name").alias("name"),
                parse_post_time(F.col("m.user.created_at")).alias("created_at"),
                F.col("m.user.followers_count").alias("followers_count"),
                F.coalesce(
                    (F.expr("schema_of_variant(m.user.following)") == "BOOLEAN")
                    & F.expr("try_variant_get(m.user.following, '$', 'boolean')"),
                    F.lit(False),
                ).alias("following"),
            ).alias("author"),
            F.struct(
                F.col("m.place.id").alias("place_id"),
                F.col("m.place.name").alias("name"),
                F.col("m.place.full_name").alias("full_name"),
                F.col("m.place.country_code").alias("country_code"),
                F.col("m.place.place_type").alias("place_type"),
                F.get(F.get(F.get(box, 0), 0), 0).alias("sw_lon"),
                F.get(F.get(F.get(box, 0), 0), 1).alias("sw_lat"),
                F.get(F.get(F.get(box, 0), 2), 0).alias("ne_lon"),
                F.get(F.get(F.get(box, 0), 2), 1).alias("ne_lat"),
                F.transform(F.col("m.place.contained_within"), lambda p: p["id"]).alias(
                    "parent_ids"),
            ).alias("place"),
            F.col("m.retweeted_status.user.id").alias("original_author_id"),
            F.col("m.retweeted_status").isNotNull().alias("is_repost"),
        )
    )


def parse_notices(notice_lines: DataFrame) -> DataFrame:
    """Fields of control messages (deletions, limits, friend lists, disconnects, warnings).

    Expects columns ``line_id``, ``kind`` and ``raw``; fields that do not belong to a
    row's kind are null.
    """
    m = F.from_json(F.col("raw"), NOTICE_SCHEMA)
    kind = F.col("kind")
    return notice_lines.select("line_id", "kind", m.alias("m")).select(
        "line_id",
        "kind",
        F.when(kind == "delete", F.col("m.delete.status.id")).alias("status_id"),
        F.when(kind == "delete", F.col("m.delete.status.user_id")).alias("user_id"),
        F.when(kind == "limit", F.col("m.limit.track")).alias("track"),
        F.when(kind == "friends",
               F.coalesce(F.col("m.friends"), F.array().cast("array<bigint>"))
               ).alias("friend_ids"),
        F.when(kind == "disconnect", F.col("m.disconnect.code"))
        .when(kind == "warning", F.col("m.warning.code")).alias("code"),
        F.when(kind == "disconnect", F.col("m.disconnect.reason"))
        .when(kind == "warning", F.col("m.warning.message")).alias("message"),
    )
