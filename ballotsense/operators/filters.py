"""The collecting filter: tracked phrases, followed accounts, boxes, languages, level.

Filter rules are parameters of the collector. They are read once and become constants of
the plan, so matching a post is a per-row expression with no join and no shuffle, in batches
and in streams. All phrases are one constant, whatever their number; the time that a post takes grows with them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Filter levels in increasing order.
FILTER_LEVELS = ["none", "low", "medium"]

TOKEN_PATTERN = r"[\p{L}\p{N}_]+"


def word_tokens(text: Column) -> Column:
    """Maximal runs of Unicode letters, digits and underscore of the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


@dataclass(frozen=True)
class Rules:
    """Parsed filter rules."""

    phrases: list[tuple[int, str, list[str]]]
    follow: list[int]
    boxes: list[tuple[int, float, float, float, float]]
    rejected_boxes: list[tuple[int, str]]
    languages: list[str]
    level: str | None


def _rule_rows(rules: DataFrame, kind: str) -> list:
    rows = rules.filter(F.col("kind") == kind).select("rule_id", "value").collect()
    return sorted(rows, key=lambda r: r.rule_id)


def phrase_tokens(phrase: str) -> list[str]:
    """Tokens of a tracked phrase, by the same rule as post text."""
    import regex

    return regex.findall(r"[\p{L}\p{N}_]+", phrase.lower())


def parse_box(value: str) -> tuple[float, float, float, float] | None:
    """'west,south,east,north' as four numbers, or None when it is not exactly four."""
    parts = [p.strip() for p in value.split(",")]
    if len(parts) != 4:
        return None
    try:
        nums = tuple(float(p) for p in parts)
    except ValueError:
        return None
    if any(n != n or n in (float("inf"), float("-inf")) for n in nums):
        return None
    return (nums[0], nums[1], nums[2], nums[3])


def load_rules(rules: DataFrame) -> Rules:
    """Read and validate the rule table (bounded in size)."""
    phrases = [(r.rule_id, r.value, phrase_tokens(r.value)) for r in _rule_rows(rules, "track")]
    follow = []
    for r in _rule_rows(rules, "follow"):
        try:
            follow.append(int(r.value.strip()))
        except ValueError:
            continue
    boxes, rejected = [], []
    for r in _rule_rows(rules, "locations"):
        box = parse_box(r.value)
        if box is None:
            rejected.append((r.rule_id, r.value))
        else:
            boxes.append((r.rule_id, *box))
    languages = [r.value for r in _rule_rows(rules, "language")]
    levels = [r.value for r in _rule_rows(rules, "filter_level")]
    return Rules(phrases, follow, boxes, rejected, languages, levels[0] if levels else None)


def _phrase_literal(rules: Rules) -> Column:
    items = [{"rule_id": rid, "phrase": text, "tokens": toks} for rid, text, toks in rules.phrases if toks]
    # Parsed once, when the plan is made.
    return F.from_json(F.lit(json.dumps(items)), "array<struct<rule_id:bigint,phrase:string,tokens:array<string>>>")


def matched_phrases(text: Column, rules: Rules) -> Column:
    """Array of (rule_id, phrase) structs whose tokens all occur among the text's tokens."""
    def hits(toks: Column) -> Column:
        found = F.filter(_phrase_literal(rules),
                         lambda p: F.forall(p["tokens"], lambda t: F.array_contains(toks, t)))
        return F.transform(found, lambda p: F.struct(p["rule_id"].alias("rule_id"),
                                                     p["phrase"].alias("phrase")))

    # A lambda's argument is computed once; a plain expression would split the text per phrase.
    return F.get(F.transform(F.array(word_tokens(text)), hits), F.lit(0))


def keyword_matches(posts: DataFrame, rules: Rules) -> DataFrame:
    """One row per (post, matching tracked phrase): id, rule_id, phrase."""
    return (posts.select("id", F.explode(matched_phrases(F.col("text"), rules)).alias("m"))
            .select("id", "m.rule_id", "m.phrase"))


def matched_phrase_names(text: Column, rules: Rules) -> Column:
    """Sorted distinct phrases (as written) that the text matches."""
    return F.array_sort(F.array_distinct(
        F.transform(matched_phrases(text, rules), lambda m: m["phrase"])))


def follow_users(posts: DataFrame, rules: Rules) -> DataFrame:
    """Posts written by a followed account."""
    return posts.filter(followed(rules)).select("id", "author_id", "created_at")


def followed(rules: Rules) -> Column:
    if not rules.follow:
        return F.lit(False)
    return F.col("author_id").isin(rules.follow)


def _box_literal(rules: Rules) -> Column:
    items = [F.struct(F.lit(rid).cast("bigint").alias("rule_id"), F.lit(w).alias("w"),
                      F.lit(s).alias("s"), F.lit(e).alias("e"), F.lit(n).alias("n"))
             for rid, w, s, e, n in rules.boxes]
    if not items:
        return F.array().cast(
            "array<struct<rule_id:bigint,w:double,s:double,e:double,n:double>>")
    return F.array(*items)


def boxes_containing(rules: Rules) -> Column:
    """Boxes (edges included) that contain the post's point; empty without a point."""
    lon, lat = F.col("lon"), F.col("lat")
    hits = F.filter(_box_literal(rules), lambda b: lon.between(b["w"], b["e"])
                    & lat.between(b["s"], b["n"]))
    return F.when(lon.isNotNull() & lat.isNotNull(), hits).otherwise(
        F.array().cast("array<struct<rule_id:bigint,w:double,s:double,e:double,n:double>>"))


def within_boxes(posts: DataFrame, rules: Rules) -> DataFrame:
    """One row per (post, containing box): id, rule_id, lon, lat."""
    return (posts.select("id", "lon", "lat", F.explode(boxes_containing(rules)).alias("b"))
            .select("id", F.col("b.rule_id").alias("rule_id"), "lon", "lat"))


def rejected_box_rules(spark, rules: Rules) -> DataFrame:
    """Location rules that do not hold exactly four numbers."""
    return spark.createDataFrame(rules.rejected_boxes, "rule_id bigint, value string")


def in_languages_expr(rules: Rules) -> Column:
    if not rules.languages:
        return F.lit(False)
    return F.col("lang").isin(rules.languages)


def in_languages(posts: DataFrame, rules: Rules) -> DataFrame:
    """Posts whose own lang field is a configured language."""
    return posts.filter(in_languages_expr(rules)).select("id", "lang")


def level_at_least(level: str | None) -> Column:
    rank = F.array_position(F.array(*[F.lit(x) for x in FILTER_LEVELS]), F.col("filter_level"))
    if level not in FILTER_LEVELS:
        return F.lit(False)
    return rank >= FILTER_LEVELS.index(level) + 1


def min_filter_level(posts: DataFrame, rules: Rules) -> DataFrame:
    """Posts whose filter level is at least the configured one."""
    return posts.filter(level_at_least(rules.level)).select("id", "filter_level")


def sample_fraction_expr(key: Column, fraction: float, seed: int) -> Column:
    """Deterministic Bernoulli draw from a seeded 64-bit hash of ``key``."""
    scale = 1 << 40
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(scale))
    return bucket < F.lit(int(round(fraction * scale)))


def sample_posts(posts: DataFrame, fraction: float = 0.1, seed: int = 11) -> DataFrame:
    """A replay-stable sample: membership depends only on the post id and the seed."""
    return posts.filter(sample_fraction_expr(F.col("id"), fraction, seed)).select("id")


def collecting_filter(posts: DataFrame, rules: Rules) -> DataFrame:
    """(track OR follow OR locations) AND language AND level; reasons that held."""
    reasons = F.array_compact(F.array(
        F.when(followed(rules), F.lit("follow")),
        F.when(F.size(boxes_containing(rules)) > 0, F.lit("locations")),
        F.when(F.size(matched_phrases(F.col("text"), rules)) > 0, F.lit("track")),
    ))
    return (posts.select("id", reasons.alias("reasons"), "lang", "filter_level")
            .filter((F.size("reasons") > 0) & in_languages_expr(rules)
                    & level_at_least(rules.level))
            .select("id", "reasons"))
