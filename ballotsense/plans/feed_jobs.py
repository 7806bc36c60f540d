"""Jobs over the landed feed and the archive tables built from it.

Each job takes a session and the folder holding the input tables and returns a
DataFrame; nothing is collected except the small filter-rule table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators import archive, filters, posts as P
from ..sources import feed, pages as PG
from ..sources.tables import read_table


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines")


def _rules(spark: SparkSession, folder: str) -> filters.Rules:
    return filters.load_rules(read_table(spark, folder, "filter_rules"))


def full_posts(spark: SparkSession, folder: str) -> DataFrame:
    return P.full_posts(_feed(spark, folder))


def posts(spark: SparkSession, folder: str) -> DataFrame:
    return full_posts(spark, folder).select(*P.POST_COLUMNS)


def read_messages_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Kept message lines, one row per landing line id (batch form)."""
    kept = feed.distinct_lines(feed.keep_message_lines(_feed(spark, folder)))
    return kept.select("line_id", "received_at", "raw")


def route_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Kind of every kept landing line."""
    return P.line_kinds(_feed(spark, folder))


def write_posts_table(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the typed posts to ``out/posts`` and return them.

    Status lines whose id cannot be read go to ``out/quarantine`` with a reason.
    """
    # Messages are parsed once; whether an id could be read divides them.
    rows = P.status_rows(_feed(spark, folder)).select("line_id", *P.POST_COLUMNS, F.col("id").isNotNull().alias("readable"))
    rows.write.partitionBy("readable").parquet(f"{out}/parsed")
    parsed = spark.read.schema(rows.schema).parquet(f"{out}/parsed")
    P.unreadable_ids(parsed.where("NOT readable")).write.parquet(f"{out}/quarantine")
    P.dedup_posts(parsed.where("readable")).select(*P.POST_COLUMNS).write.parquet(f"{out}/posts")
    return spark.read.parquet(f"{out}/posts")


def posts_table(spark: SparkSession, folder: str) -> DataFrame:
    """Typed posts, one row per post id, stored in a new folder."""
    return write_posts_table(spark, folder, session.run_dir(spark, "posts_table"))


def users_table(spark: SparkSession, folder: str) -> DataFrame:
    """Newest profile per author."""
    return P.users_table(full_posts(spark, folder)).select(*P.USER_COLUMNS)


def places_table(spark: SparkSession, folder: str) -> DataFrame:
    """Places attached to posts."""
    return P.places_table(full_posts(spark, folder))


def notices_table(spark: SparkSession, folder: str) -> DataFrame:
    """Control messages."""
    return P.notices_table(_feed(spark, folder))


def reposts_only(spark: SparkSession, folder: str) -> DataFrame:
    """Reposts with their original's id and author."""
    return P.reposts_only(full_posts(spark, folder))


def keyword_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Post and tracked phrase pairs."""
    return filters.keyword_matches(posts(spark, folder), _rules(spark, folder))


def follow_users(spark: SparkSession, folder: str) -> DataFrame:
    """Posts by followed accounts."""
    return filters.follow_users(posts(spark, folder), _rules(spark, folder))


def within_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose point lies in a configured box; rejected box rules are reported."""
    from .. import session

    rules = _rules(spark, folder)
    filters.rejected_box_rules(spark, rules).write.mode("overwrite").parquet(
        session.run_dir(spark, "within_boxes") + "/rejected_rules")
    for rule_id, value in rules.rejected_boxes:
        print(f"location rule {rule_id} ignored: {value!r} is not four numbers")
    return filters.within_boxes(posts(spark, folder), rules)


def in_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Posts in a configured language."""
    return filters.in_languages(posts(spark, folder), _rules(spark, folder))


def min_filter_level(spark: SparkSession, folder: str) -> DataFrame:
    """Posts at or above the configured filter level."""
    return filters.min_filter_level(posts(spark, folder), _rules(spark, folder))


def sample_posts(spark: SparkSession, folder: str) -> DataFrame:
    """About ten percent of posts, stable on replay (seed 11)."""
    return filters.sample_posts(posts(spark, folder), 0.1, 11)


def filter_posts_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The full collecting filter over the posts table (batch form)."""
    return filters.collecting_filter(posts(spark, folder), _rules(spark, folder))


def lookup_reply_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Every replied-to id, found in the archive or not."""
    p = posts(spark, folder)
    return archive.lookup_posts(p, archive.reply_targets(p), keep_missing=True)


def user_timelines(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's 20 newest posts."""
    return archive.user_timelines(posts(spark, folder), count=20)


def mention_timelines(spark: SparkSession, folder: str) -> DataFrame:
    """For each known user, the 20 newest posts mentioning them."""
    fp = full_posts(spark, folder)
    return archive.mentions(fp, P.users_table(fp), count=20)


def repost_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reposts and reposters per original."""
    fp = full_posts(spark, folder)
    return archive.repost_counts(P.reposts_only(fp), fp.select("id")).select(
        "original_id", "original_author_id", "reposts", "reposters", "first_repost_at",
        "in_archive")


def search_posts(spark: SparkSession, folder: str) -> DataFrame:
    """English posts with 'vantor' from 2026-11-03 (inclusive) to 2026-11-05 (exclusive)."""
    return archive.search_posts(
        posts(spark, folder), words="vantor", lang="en",
        since=dt.datetime(2026, 11, 3, tzinfo=dt.timezone.utc),
        until=dt.datetime(2026, 11, 5, tzinfo=dt.timezone.utc))


def find_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users with a followed id, or 'ball' in their screen name or name."""
    fp = full_posts(spark, folder)
    return archive.find_users(P.users_table(fp), _rules(spark, folder).follow, "ball")


def hashtag_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten hashtags per place."""
    return archive.hashtag_trends(posts(spark, folder), k=10)


def page_posts(spark: SparkSession, folder: str) -> DataFrame:
    """All posts of 'pollwatch_bot' in pages of 50, newest first."""
    mine = posts(spark, folder).filter(F.col("author_screen_name") == "pollwatch_bot")
    return archive.page_posts(mine, page_size=50)


def flatten_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Entries of every result page."""
    return PG.flatten_pages(read_table(spark, folder, "result_pages"))


def search_page_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata block of search pages."""
    return PG.search_page_metadata(read_table(spark, folder, "result_pages"))


def id_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Resume points of each page of posts."""
    pages = PG.post_pages(read_table(spark, folder, "result_pages"))
    entries = PG.flatten_pages(pages).filter(F.col("entry_kind") == "status")
    return archive.id_bounds(entries, pages)


def apply_deletions(spark: SparkSession, folder: str) -> DataFrame:
    """Posts that no deletion notice names (batch form of the archive merge)."""
    feed_lines = _feed(spark, folder)
    notices = P.notices_table(feed_lines).filter(F.col("kind") == "delete")
    return P.apply_deletions(P.posts_table(feed_lines), notices).select(
        "id", "author_id", "created_at")


# ------------------------------------------------------------------ keyword reports

def _matched(spark, folder):
    from ..operators import reports

    p = posts(spark, folder)
    return reports.matched_posts(filters.keyword_matches(p, _rules(spark, folder)), p)


def daily_keyword_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Posts, authors and reposts per day and tracked phrase."""
    from ..operators import reports

    return reports.daily_keyword_volume(_matched(spark, folder))


def keyword_language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Language shares among posts about each tracked phrase."""
    from ..operators import reports

    return reports.keyword_language_mix(_matched(spark, folder))


def source_app_share(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and authors per posting application."""
    from ..operators import reports

    return reports.source_app_share(posts(spark, folder))


def top_authors_per_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most active authors per tracked phrase."""
    from ..operators import reports

    fp = full_posts(spark, folder)
    p = fp.select(*P.POST_COLUMNS)
    mp = reports.matched_posts(filters.keyword_matches(p, _rules(spark, folder)), p)
    return reports.top_authors_per_keyword(mp, P.users_table(fp), 10)


def _with_sentiment(spark, folder, p):
    """``p`` with a ``prediction`` column from presence naive Bayes trained on the class
    corpus; scoring is narrow (broadcast weights), so no join back is needed."""
    from ..operators import models as M
    from . import model_jobs as MJ
    from . import text_jobs as TJ

    model = M.presence_nb_model(MJ.presence(spark, folder))
    feats = MJ.score_features(p, TJ.english_stop_words(spark, folder), text_col="text")
    return M.score_models(feats, [model], key="id").withColumn(
        "prediction", F.col("presence_nb"))


def keyword_sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Positive and negative English posts per tracked phrase (presence naive Bayes)."""
    from ..operators import reports

    english = posts(spark, folder).filter(F.col("lang") == "en").select("id", "text")
    scored = _with_sentiment(spark, folder, english)
    labelled = scored.select("id", "prediction", F.explode(
        filters.matched_phrases(F.col("text"), _rules(spark, folder))).alias("m")
    ).select("id", "prediction", "m.phrase")
    return reports.sentiment_counts(labelled, ["phrase"]).select("phrase", "sentiment", "posts")


def sentiment_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Positive and negative tracked English posts per country of their place."""
    from ..operators import reports

    fp = full_posts(spark, folder)
    rules = _rules(spark, folder)
    tracked = (fp.filter((F.col("lang") == "en") & F.col("place_id").isNotNull())
               .filter(F.size(filters.matched_phrases(F.col("text"), rules)) > 0)
               .select(*P.POST_COLUMNS))
    places = P.places_table(fp).select("place_id", "country_code")
    labelled = _with_sentiment(spark, folder, tracked.select("id", "text", "place_id")).join(
        places, "place_id")
    return reports.sentiment_counts(labelled, ["country_code"]).select(
        "country_code", "sentiment", "posts")


def daily_keyword_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Positive and negative English posts per day (of the post) and tracked phrase."""
    from ..operators import reports

    english = posts(spark, folder).filter(F.col("lang") == "en").select(
        "id", "text", feed.utc_date(F.col("created_at")).alias("day"))
    scored = _with_sentiment(spark, folder, english)
    labelled = scored.select("id", "day", "prediction", F.explode(
        filters.matched_phrases(F.col("text"), _rules(spark, folder))).alias("m")
    ).select("id", "day", "prediction", "m.phrase")
    return reports.sentiment_counts(labelled, ["day", "phrase"]).select(
        "day", "phrase", "sentiment", "posts")


def hourly_kind_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct landed lines per landing hour and kind ('keepalive' for skipped lines)."""
    lines = _feed(spark, folder)
    kind = F.when(~feed.is_message_line(F.col("raw")), F.lit("keepalive")).otherwise(
        feed.message_kind(F.col("raw")))
    return (lines.select("line_id", F.date_trunc("hour", "received_at").alias("hour"),
                         kind.alias("kind"))
            .groupBy("hour", "kind").agg(F.countDistinct("line_id").alias("lines")))


# ------------------------------------------------------------------ reference SQL
# DuckDB statement routing every kept landing line by its first present top-level key;
# the test suite compares it with route_messages.

ROUTED_LINES_SQL = r"""
WITH kept AS (
    SELECT DISTINCT line_id, raw FROM feed_lines
    WHERE NOT regexp_matches(raw, '^\s*$') AND NOT regexp_matches(raw, '^\s*[0-9]+\s*$')
), keyed AS (
    SELECT line_id,
           CASE WHEN json_valid(raw) AND json_type(raw) = 'OBJECT' THEN json_keys(raw) END
           AS k
    FROM kept
)
SELECT line_id,
       CASE WHEN k IS NULL THEN 'malformed'
            WHEN list_contains(k, 'in_reply_to_status_id') THEN 'status'
            WHEN list_contains(k, 'delete') THEN 'delete'
            WHEN list_contains(k, 'event') THEN 'event'
            WHEN list_contains(k, 'direct_message') THEN 'direct_message'
            WHEN list_contains(k, 'friends') THEN 'friends'
            WHEN list_contains(k, 'limit') THEN 'limit'
            WHEN list_contains(k, 'disconnect') THEN 'disconnect'
            WHEN list_contains(k, 'warning') THEN 'warning'
            ELSE 'unknown' END AS kind
FROM keyed
"""

# Posts of the feed as DuckDB rows: status lines (first present key), integer ids,
# fields extracted from the JSON text, one row per id (earliest landing line).
_POSTS_CTE = r"""
kept AS (
    SELECT line_id, raw FROM feed_lines
    WHERE NOT regexp_matches(raw, '^\s*$') AND NOT regexp_matches(raw, '^\s*[0-9]+\s*$')
), status AS (
    SELECT line_id, raw FROM kept
    WHERE json_valid(raw) AND json_type(raw) = 'OBJECT'
      AND list_contains(json_keys(raw), 'in_reply_to_status_id')
), parsed AS (
    SELECT line_id,
           CASE WHEN json_type(raw, '$.id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(raw, '$.id') AS BIGINT) END AS id,
           CAST(timezone('UTC', try_strptime(json_extract_string(raw, '$.created_at'),
                                             '%a %b %d %H:%M:%S %z %Y')) AS TIMESTAMP)
               AS created_at,
           json_extract_string(raw, '$.text') AS text,
           TRY_CAST(json_extract_string(raw, '$.user.id') AS BIGINT) AS author_id,
           json_extract_string(raw, '$.user.screen_name') AS author_screen_name,
           json_extract_string(raw, '$.lang') AS lang,
           json_extract_string(raw, '$.filter_level') AS filter_level,
           TRY_CAST(json_extract_string(raw, '$.in_reply_to_status_id') AS BIGINT)
               AS in_reply_to_status_id,
           TRY_CAST(json_extract_string(raw, '$.retweeted_status.id') AS BIGINT)
               AS retweeted_id,
           json_type(raw, '$.retweeted_status') = 'OBJECT' AS is_repost,
           TRY_CAST(json_extract_string(raw, '$.retweeted_status.user.id') AS BIGINT)
               AS original_author_id,
           json_extract_string(raw, '$.source') AS src,
           TRY_CAST(json_extract_string(raw, '$.coordinates.coordinates[0]') AS DOUBLE) AS lon,
           TRY_CAST(json_extract_string(raw, '$.coordinates.coordinates[1]') AS DOUBLE) AS lat,
           json_extract_string(raw, '$.place.id') AS place_id,
           json_extract(raw, '$.place') AS place,
           coalesce(json_extract_string(raw, '$.entities.hashtags[*].text'), []) AS hashtags
    FROM status
), posts AS (
    SELECT id, created_at, text, author_id, author_screen_name, lang, filter_level,
           in_reply_to_status_id, retweeted_id,
           CASE WHEN contains(src, '<') THEN regexp_extract(src, '>([^<]*)<', 1) ELSE src END
               AS source,
           CASE WHEN contains(src, '<')
                THEN nullif(regexp_extract(src, 'href\s*=\s*"([^"]*)', 1), '') END
               AS source_url,
           lon, lat, place_id, place, hashtags, is_repost, original_author_id
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_id) AS rn
          FROM parsed WHERE id IS NOT NULL)
    WHERE rn = 1
)"""

POSTS_TABLE_SQL = "WITH " + _POSTS_CTE + r"""
SELECT id, created_at, text, author_id, author_screen_name, lang, filter_level,
       in_reply_to_status_id, retweeted_id, source, source_url, lon, lat, place_id, hashtags
FROM posts
"""

_TRACKED_CTE = _POSTS_CTE + r""",
tracked AS (
    SELECT rule_id, value AS phrase,
           regexp_extract_all(lower(value), '[\p{L}\p{N}_]+') AS tokens
    FROM filter_rules WHERE kind = 'track'
), matches AS (
    SELECT p.id, t.rule_id, t.phrase
    FROM posts p JOIN tracked t
      ON len(t.tokens) > 0
     AND list_has_all(regexp_extract_all(lower(p.text), '[\p{L}\p{N}_]+'), t.tokens)
)"""

KEYWORD_MATCHES_SQL = "WITH " + _TRACKED_CTE + r"""
SELECT id, rule_id, phrase FROM matches
"""

FOLLOWED_POSTS_SQL = "WITH " + _POSTS_CTE + r"""
SELECT id, author_id, created_at FROM posts
WHERE author_id IN (SELECT TRY_CAST(trim(value) AS BIGINT) FROM filter_rules
                    WHERE kind = 'follow')
"""

LANGUAGE_POSTS_SQL = "WITH " + _POSTS_CTE + r"""
SELECT id, lang FROM posts
WHERE lang IN (SELECT value FROM filter_rules WHERE kind = 'language')
"""

LEVEL_POSTS_SQL = "WITH " + _POSTS_CTE + r""",
levels AS (SELECT * FROM (VALUES ('none', 1), ('low', 2), ('medium', 3)) t(level, rank))
SELECT p.id, p.filter_level FROM posts p
JOIN levels l ON p.filter_level = l.level
WHERE l.rank >= (SELECT l2.rank FROM filter_rules r JOIN levels l2 ON r.value = l2.level
                 WHERE r.kind = 'filter_level')
"""

REPLY_TARGETS_SQL = "WITH " + _POSTS_CTE + r""",
requested AS (SELECT DISTINCT in_reply_to_status_id AS requested_id FROM posts
              WHERE in_reply_to_status_id IS NOT NULL)
SELECT r.requested_id, p.id IS NOT NULL AS found, p.author_id, p.created_at
FROM requested r LEFT JOIN posts p ON p.id = r.requested_id
"""

USER_TIMELINES_SQL = "WITH " + _POSTS_CTE + r"""
SELECT author_id, CAST(rank AS INTEGER) AS rank, id FROM (
    SELECT author_id, id, row_number() OVER (PARTITION BY author_id ORDER BY id DESC) AS rank
    FROM posts WHERE author_id IS NOT NULL)
WHERE rank <= 20
"""

REPOSTS_SQL = "WITH " + _POSTS_CTE + r"""
SELECT id, author_id, retweeted_id AS original_id, original_author_id, created_at
FROM posts WHERE is_repost
"""

HASHTAG_TRENDS_SQL = "WITH " + _POSTS_CTE + r""",
tags AS (SELECT DISTINCT place_id, id, lower(unnest(hashtags)) AS tag FROM posts
         WHERE place_id IS NOT NULL),
counts AS (SELECT place_id, tag, count(*) AS posts FROM tags GROUP BY place_id, tag)
SELECT place_id, CAST(rank AS INTEGER) AS rank, tag, posts FROM (
    SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY posts DESC, tag) AS rank
    FROM counts)
WHERE rank <= 10
"""

SEARCH_POSTS_SQL = "WITH " + _POSTS_CTE + r"""
SELECT id, created_at, CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS rank
FROM posts
WHERE list_contains(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+'), 'vantor')
  AND lang = 'en'
  AND created_at >= TIMESTAMP '2026-11-03 00:00:00'
  AND created_at < TIMESTAMP '2026-11-05 00:00:00'
"""

PAGED_POSTS_SQL = "WITH " + _POSTS_CTE + r"""
SELECT CAST((i - 1) // 50 + 1 AS INTEGER) AS page, CAST((i - 1) % 50 + 1 AS INTEGER) AS position,
       id
FROM (SELECT id, row_number() OVER (ORDER BY id DESC) AS i FROM posts
      WHERE author_screen_name = 'pollwatch_bot')
"""

DAILY_KEYWORD_VOLUME_SQL = "WITH " + _TRACKED_CTE + r"""
SELECT CAST(p.created_at AS DATE) AS day, m.phrase, count(DISTINCT p.id) AS posts,
       count(DISTINCT p.author_id) AS authors,
       count(DISTINCT CASE WHEN p.retweeted_id IS NOT NULL THEN p.id END) AS reposts
FROM matches m JOIN posts p ON m.id = p.id
GROUP BY 1, 2
"""

SOURCE_APP_SHARE_SQL = "WITH " + _POSTS_CTE + r"""
SELECT source, source_url, count(DISTINCT id) AS posts, count(DISTINCT author_id) AS authors,
       count(DISTINCT id) / (SELECT count(*) FROM posts) AS share
FROM posts GROUP BY source, source_url
"""

_POSTS_WITH_PROFILES_CTE = "WITH " + _POSTS_CTE + r""",
profiles AS (
    SELECT p.id, p.created_at AS profile_at, s.raw
    FROM posts p
    JOIN (SELECT id, raw FROM (
              SELECT id, raw, row_number() OVER (PARTITION BY id ORDER BY line_id) AS rn
              FROM (SELECT line_id, raw,
                           TRY_CAST(json_extract_string(raw, '$.id') AS BIGINT) AS id,
                           json_type(raw, '$.id') AS id_type
                    FROM status)
              WHERE id_type IN ('BIGINT', 'UBIGINT') AND id IS NOT NULL)
          WHERE rn = 1) s ON s.id = p.id
), users AS (
    SELECT TRY_CAST(json_extract_string(raw, '$.user.id') AS BIGINT) AS user_id,
           arg_max(json_extract_string(raw, '$.user.screen_name'), (profile_at, id))
               AS screen_name,
           arg_max(json_extract_string(raw, '$.user.name'), (profile_at, id)) AS name,
           arg_max(CAST(timezone('UTC', try_strptime(json_extract_string(raw, '$.user.created_at'),
                        '%a %b %d %H:%M:%S %z %Y')) AS TIMESTAMP), (profile_at, id)) AS created_at,
           arg_max(TRY_CAST(json_extract_string(raw, '$.user.followers_count') AS BIGINT),
                   (profile_at, id)) AS followers_count,
           arg_max(coalesce(json_type(raw, '$.user.following') = 'BOOLEAN'
                            AND json_extract_string(raw, '$.user.following') = 'true', false),
                   (profile_at, id)) AS following,
           max((profile_at, id))[1] AS profile_at,
           count(*) AS posts
    FROM profiles
    WHERE json_extract_string(raw, '$.user.id') IS NOT NULL
    GROUP BY 1
)"""

USERS_TABLE_SQL = _POSTS_WITH_PROFILES_CTE + r"""
SELECT user_id, screen_name, name, created_at, followers_count, following, profile_at, posts
FROM users
"""

MENTION_TIMELINES_SQL = _POSTS_WITH_PROFILES_CTE + r""",
mentioned AS (
    SELECT DISTINCT p.id, lower(unnest(regexp_extract_all(p.text, '@([A-Za-z0-9_]+)', 1)))
           AS name
    FROM posts p
), pairs AS (
    SELECT DISTINCT u.user_id, m.id FROM mentioned m
    JOIN users u ON lower(u.screen_name) = m.name
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY id DESC) AS rank FROM pairs)
WHERE rank <= 20
"""

FIND_USERS_SQL = _POSTS_WITH_PROFILES_CTE + r""",
flagged AS (
    SELECT user_id, screen_name,
           user_id IN (SELECT TRY_CAST(trim(value) AS BIGINT) FROM filter_rules
                       WHERE kind = 'follow') AS by_id,
           coalesce(contains(lower(screen_name), 'ball'), false)
               OR coalesce(contains(lower(name), 'ball'), false) AS by_text
    FROM users
)
SELECT user_id, screen_name,
       list_filter([CASE WHEN by_id THEN 'id' END, CASE WHEN by_text THEN 'text' END],
                   lambda x: x IS NOT NULL) AS matched_by
FROM flagged WHERE by_id OR by_text
"""

REPOST_COUNTS_SQL = "WITH " + _POSTS_CTE + r"""
SELECT r.retweeted_id AS original_id, max(r.original_author_id) AS original_author_id,
       count(DISTINCT r.id) AS reposts, count(DISTINCT r.author_id) AS reposters,
       min(r.created_at) AS first_repost_at,
       bool_or(o.id IS NOT NULL) AS in_archive
FROM posts r LEFT JOIN posts o ON o.id = r.retweeted_id
WHERE r.is_repost AND r.retweeted_id IS NOT NULL
GROUP BY r.retweeted_id
"""

KEYWORD_LANGUAGE_MIX_SQL = "WITH " + _TRACKED_CTE + r""",
per AS (SELECT m.phrase, coalesce(p.lang, 'null') AS lang, count(DISTINCT p.id) AS posts
        FROM matches m JOIN posts p ON m.id = p.id GROUP BY 1, 2),
tot AS (SELECT phrase, count(DISTINCT id) AS total FROM matches GROUP BY 1)
SELECT per.phrase, per.lang, per.posts, per.posts / tot.total AS share
FROM per JOIN tot ON per.phrase = tot.phrase
"""

NOTICES_TABLE_SQL = r"""
WITH kept AS (
    SELECT DISTINCT line_id, raw FROM feed_lines
    WHERE NOT regexp_matches(raw, '^\s*$') AND NOT regexp_matches(raw, '^\s*[0-9]+\s*$')
      AND json_valid(raw) AND json_type(raw) = 'OBJECT'
), routed AS (
    SELECT line_id, raw, json_keys(raw) AS k,
           CASE WHEN list_contains(json_keys(raw), 'in_reply_to_status_id') THEN 'status'
                WHEN list_contains(json_keys(raw), 'delete') THEN 'delete'
                WHEN list_contains(json_keys(raw), 'event') THEN 'event'
                WHEN list_contains(json_keys(raw), 'direct_message') THEN 'direct_message'
                WHEN list_contains(json_keys(raw), 'friends') THEN 'friends'
                WHEN list_contains(json_keys(raw), 'limit') THEN 'limit'
                WHEN list_contains(json_keys(raw), 'disconnect') THEN 'disconnect'
                WHEN list_contains(json_keys(raw), 'warning') THEN 'warning'
                ELSE 'unknown' END AS kind
    FROM kept
)
SELECT line_id, kind,
       CASE WHEN kind = 'delete'
            THEN TRY_CAST(json_extract_string(raw, '$.delete.status.id') AS BIGINT) END
           AS status_id,
       CASE WHEN kind = 'delete'
            THEN TRY_CAST(json_extract_string(raw, '$.delete.status.user_id') AS BIGINT) END
           AS user_id,
       CASE WHEN kind = 'limit'
            THEN TRY_CAST(json_extract_string(raw, '$.limit.track') AS BIGINT) END AS track,
       CASE WHEN kind = 'friends'
            THEN coalesce(TRY_CAST(json_extract(raw, '$.friends') AS BIGINT[]), []) END
           AS friend_ids,
       CASE WHEN kind = 'disconnect' THEN json_extract_string(raw, '$.disconnect.code')
            WHEN kind = 'warning' THEN json_extract_string(raw, '$.warning.code') END AS code,
       CASE WHEN kind = 'disconnect' THEN json_extract_string(raw, '$.disconnect.reason')
            WHEN kind = 'warning' THEN json_extract_string(raw, '$.warning.message') END
           AS message
FROM routed
WHERE kind IN ('delete', 'limit', 'friends', 'disconnect', 'warning')
"""

# Result pages: the entry list of each body, with 0-based positions before skipping.
_PAGE_ENTRIES_CTE = r"""
bodies AS (
    SELECT page_id, endpoint, body, json_type(body) AS t FROM result_pages
), lists AS (
    SELECT page_id, endpoint,
           CASE WHEN t = 'ARRAY' THEN body
                WHEN json_type(body, '$.statuses') = 'ARRAY' THEN json_extract(body, '$.statuses')
                WHEN json_type(body, '$.users') = 'ARRAY' THEN json_extract(body, '$.users')
                WHEN json_type(body, '$.ids') = 'ARRAY' THEN json_extract(body, '$.ids')
                ELSE json_extract(body, '$.result.places') END AS list,
           CASE WHEN t = 'OBJECT' THEN json_extract_string(body, '$.search_metadata.query') END
               AS query
    FROM bodies
), entries AS (
    SELECT page_id, endpoint, query, e.entry, CAST(e.pos - 1 AS INTEGER) AS position
    FROM lists, unnest(CAST(json_extract(list, '$[*]') AS JSON[])) WITH ORDINALITY AS e(entry, pos)
), kinds AS (
    SELECT *,
           CASE WHEN json_type(entry) = 'OBJECT' AND list_contains(json_keys(entry), 'text')
                    THEN 'status'
                WHEN json_type(entry) = 'OBJECT'
                     AND list_contains(json_keys(entry), 'screen_name') THEN 'user'
                WHEN json_type(entry) = 'OBJECT'
                     AND list_contains(json_keys(entry), 'place_type') THEN 'place'
                WHEN json_type(entry) IN ('BIGINT', 'UBIGINT') THEN 'id' END AS entry_kind
    FROM entries
    WHERE json_type(entry) <> 'NULL'
      AND NOT (json_type(entry) = 'OBJECT' AND len(json_keys(entry)) = 0)
), flat AS (
    SELECT page_id, endpoint, position, entry_kind,
           CASE WHEN entry_kind = 'id' THEN TRY_CAST(CAST(entry AS VARCHAR) AS BIGINT)
                WHEN entry_kind IN ('status', 'user')
                    THEN TRY_CAST(json_extract_string(entry, '$.id') AS BIGINT) END AS id,
           CASE WHEN entry_kind = 'place' THEN json_extract_string(entry, '$.id') END
               AS place_id,
           query
    FROM kinds
)"""

FLATTEN_PAGES_SQL = "WITH " + _PAGE_ENTRIES_CTE + r"""
SELECT page_id, endpoint, position, entry_kind, id, place_id, query FROM flat
"""

ID_BOUNDS_SQL = "WITH " + _PAGE_ENTRIES_CTE + r""",
stats AS (SELECT page_id, count(*) AS posts, min(id) - 1 AS max_id, max(id) AS since_id
          FROM flat WHERE entry_kind = 'status' GROUP BY page_id)
SELECT p.page_id, coalesce(s.posts, 0) AS posts, s.max_id, s.since_id
FROM result_pages p LEFT JOIN stats s ON p.page_id = s.page_id
WHERE p.endpoint IN ('search', 'user_timeline', 'statuses_lookup')
"""

SEARCH_PAGE_METADATA_SQL = r"""
SELECT page_id,
       json_extract_string(body, '$.search_metadata.query') AS query,
       TRY_CAST(json_extract_string(body, '$.search_metadata.completed_in') AS DOUBLE)
           AS completed_in,
       TRY_CAST(json_extract_string(body, '$.search_metadata.count') AS BIGINT) AS count,
       TRY_CAST(json_extract_string(body, '$.search_metadata.max_id') AS BIGINT) AS max_id,
       json_extract_string(body, '$.search_metadata.next_results') AS next_results,
       json_extract_string(body, '$.search_metadata.refresh_url') AS refresh_url,
       CAST(coalesce(json_array_length(body, '$.statuses'), 0) AS INTEGER) AS posts
FROM result_pages
WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.search_metadata') = 'OBJECT'
"""

TOP_AUTHORS_SQL = _POSTS_WITH_PROFILES_CTE + r""",
tracked AS (
    SELECT rule_id, value AS phrase,
           regexp_extract_all(lower(value), '[\p{L}\p{N}_]+') AS tokens
    FROM filter_rules WHERE kind = 'track'
), matches AS (
    SELECT p.id, p.author_id, t.phrase
    FROM posts p JOIN tracked t
      ON len(t.tokens) > 0
     AND list_has_all(regexp_extract_all(lower(p.text), '[\p{L}\p{N}_]+'), t.tokens)
), per AS (SELECT phrase, author_id, count(DISTINCT id) AS posts FROM matches
           GROUP BY 1, 2)
SELECT r.phrase, CAST(r.rank AS INTEGER) AS rank, r.author_id, u.screen_name, r.posts
FROM (SELECT *, row_number() OVER (PARTITION BY phrase ORDER BY posts DESC, author_id) AS rank
      FROM per) r
LEFT JOIN users u ON u.user_id = r.author_id
WHERE r.rank <= 10
"""

PLACES_TABLE_SQL = "WITH " + _POSTS_CTE + r""",
occ AS (
    SELECT id, place_id,
           json_extract_string(place, '$.name') AS name,
           json_extract_string(place, '$.full_name') AS full_name,
           json_extract_string(place, '$.country_code') AS country_code,
           json_extract_string(place, '$.place_type') AS place_type,
           TRY_CAST(json_extract_string(place, '$.bounding_box.coordinates[0][0][0]') AS DOUBLE) AS sw_lon,
           TRY_CAST(json_extract_string(place, '$.bounding_box.coordinates[0][0][1]') AS DOUBLE) AS sw_lat,
           TRY_CAST(json_extract_string(place, '$.bounding_box.coordinates[0][2][0]') AS DOUBLE) AS ne_lon,
           TRY_CAST(json_extract_string(place, '$.bounding_box.coordinates[0][2][1]') AS DOUBLE) AS ne_lat,
           coalesce(json_extract_string(place, '$.contained_within[*].id'), []) AS parents
    FROM posts WHERE place_id IS NOT NULL
), parents AS (
    SELECT place_id, list_sort(list(DISTINCT p)) AS parent_ids
    FROM (SELECT place_id, unnest(parents) AS p FROM occ) WHERE p IS NOT NULL
    GROUP BY place_id
)
SELECT o.place_id, max(name) AS name, max(full_name) AS full_name,
       max(country_code) AS country_code, max(place_type) AS place_type,
       max(sw_lon) FILTER (WHERE sw_lon IS NOT NULL) AS sw_lon,
       max(sw_lat) FILTER (WHERE sw_lon IS NOT NULL) AS sw_lat,
       max(ne_lon) FILTER (WHERE sw_lon IS NOT NULL) AS ne_lon,
       max(ne_lat) FILTER (WHERE sw_lon IS NOT NULL) AS ne_lat,
       coalesce(any_value(p.parent_ids), []) AS parent_ids, count(*) AS posts
FROM occ o LEFT JOIN parents p ON o.place_id = p.place_id
GROUP BY o.place_id
"""
