"""Raw result pages returned by read calls: unwrap envelopes into entry rows.

A body is a bare JSON array, or an object holding ``statuses``, ``users`` or ``ids``,
or ``result.places``. Entries keep their raw JSON text so one parse serves every kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .feed import parse_post_time

ENVELOPE_SCHEMA = """struct<statuses: array<string>, users: array<string>,
    ids: array<string>, result: struct<places: array<string>>,
    search_metadata: struct<query: string, completed_in: double, count: bigint,
        max_id: bigint, next_results: string, refresh_url: string>>"""

POST_ENDPOINTS = ["search", "user_timeline", "statuses_lookup"]


def _parsed(pages: DataFrame) -> DataFrame:
    is_array = F.ltrim(F.col("body")).startswith("[")
    return pages.select(
        "page_id", "endpoint", "body",
        F.when(is_array, F.from_json("body", "array<string>")).alias("arr"),
        F.when(~is_array, F.from_json("body", ENVELOPE_SCHEMA)).alias("env"),
    )


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per non-empty entry: page_id, endpoint, position, entry_kind, id,
    place_id, query. Positions count entries before null or ``{}`` ones are skipped."""
    return page_entries(pages).drop("entry")


def fetched_posts(pages: DataFrame) -> DataFrame:
    """Posts on result pages that have a whole number as id, one row per entry:
    page_id, position, fetched_at, id, created_at, author_id, lang, text."""
    m = F.from_json("entry", "created_at STRING, text STRING, lang STRING, user STRUCT<id: BIGINT>")
    found = page_entries(pages).where("entry_kind = 'status' AND id IS NOT NULL").select("page_id", "position", "id", m.alias("m"))
    return found.join(pages.select("page_id", "fetched_at"), "page_id").select(
        "page_id", "position", "fetched_at", "id", parse_post_time(F.col("m.created_at")).alias("created_at"),
        F.col("m.user.id").alias("author_id"), "m.lang", "m.text")


def page_entries(pages: DataFrame) -> DataFrame:
    """The rows of :func:`flatten_pages` with the entry's own JSON text, ``entry``."""
    p = _parsed(pages)
    entries = F.coalesce(F.col("arr"), F.col("env.statuses"), F.col("env.users"),
                         F.col("env.ids"), F.col("env.result.places"))
    exploded = p.select("page_id", "endpoint", F.col("env.search_metadata.query").alias("query"),
                        F.posexplode(entries).alias("position", "entry"))
    e = F.col("entry")
    keys = F.json_object_keys(e)
    is_int = e.rlike(r"^\s*-?[0-9]+\s*$")
    kind = (F.when(F.array_contains(keys, "text"), F.lit("status"))
            .when(F.array_contains(keys, "screen_name"), F.lit("user"))
            .when(F.array_contains(keys, "place_type"), F.lit("place"))
            .when(is_int, F.lit("id")))
    obj_id = F.get_json_object(e, "$.id")
    return (exploded.filter(e.isNotNull() & (F.coalesce(F.size(keys), F.lit(1)) > 0))
            .select(
                "page_id", "endpoint", F.col("position").cast("int"), kind.alias("entry_kind"),
                F.when(is_int, F.trim(e).cast("bigint"))
                .when(kind.isin("status", "user"), obj_id.try_cast("bigint")).alias("id"),
                F.when(kind == "place", obj_id).alias("place_id"),
                "query", "entry"))


def search_page_metadata(pages: DataFrame) -> DataFrame:
    """The search_metadata block of each page that has one, with the post count."""
    p = _parsed(pages).filter(F.col("env.search_metadata").isNotNull())
    m = "env.search_metadata."
    return p.select(
        "page_id", F.col(m + "query").alias("query"),
        F.col(m + "completed_in").alias("completed_in"), F.col(m + "count").alias("count"),
        F.col(m + "max_id").alias("max_id"), F.col(m + "next_results").alias("next_results"),
        F.col(m + "refresh_url").alias("refresh_url"),
        F.coalesce(F.size("env.statuses"), F.lit(0)).cast("int").alias("posts"))


def post_pages(pages: DataFrame) -> DataFrame:
    """Pages from endpoints that return posts."""
    return pages.filter(F.col("endpoint").isin(POST_ENDPOINTS))
