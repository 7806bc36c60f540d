"""Feed parsing, archive tables and read queries: fixture cases and table laws."""

import datetime as dt

from pyspark.sql import functions as F

from ballotsense.operators import filters, posts as P
from ballotsense.plans import feed_jobs
from ballotsense.sources import feed, pages

# Made-up messages covering each routing rule.
ROUTING = [
    ('{"id":1,"text":"hi","in_reply_to_status_id":null}', "status"),
    ('{"id":2,"text":"hi"}', "unknown"),
    ('{"delete":{"status":{"id":1,"user_id":7}}}', "delete"),
    ('{"event":"follow","limit":{"track":3}}', "event"),
    ('{"direct_message":{"id":3}}', "direct_message"),
    ('{"friends":[7,8]}', "friends"),
    ('{"limit":{"track":12}}', "limit"),
    ('{"disconnect":{"code":4}}', "disconnect"),
    ('{"warning":{"code":"slow"}}', "warning"),
    ('{broken', "malformed"),
    ('{"user":{"delete":1}}', "unknown"),
]


def _lines(spark, raws):
    return spark.createDataFrame(
        [(i, dt.datetime(2026, 11, 1), "landing/x.jsonl", r) for i, r in enumerate(raws)],
        feed.FEED_SCHEMA)


def test_routing_cases(spark):
    df = _lines(spark, [r for r, _ in ROUTING])
    got = {r.line_id: r.kind for r in feed.route_messages(df).collect()}
    assert [got[i] for i in range(len(ROUTING))] == [k for _, k in ROUTING]


def test_keep_alive_lines_skipped(spark):
    # Made-up landing lines.
    df = _lines(spark, ["", "   ", "\r", "123", " 42 ", '{"a":1}'])
    assert [r.raw for r in feed.keep_message_lines(df).collect()] == ['{"a":1}']


def test_post_fields(spark):
    # Made-up post messages.
    msg = ('{"created_at":"Wed Nov 09 07:30:00 +0000 2016","id":5,"text":"VANTOR wins",'
           '"in_reply_to_status_id":null,"source":"<a href=\\"https://example.com/app\\">Phone</a>",'
           '"user":{"id":9,"screen_name":"a","following":"true"},"lang":"en",'
           '"place":{"id":"p1","bounding_box":{"coordinates":[[[-75,40],[-73,40],[-73,41],[-75,41]]]}},'
           '"entities":{"hashtags":[{"text":"X"},{"text":"y"}]}}')
    web = ('{"created_at":"Wed Nov 09 07:30:00 +0000 2016","id":6,"text":"#Vantor",'
           '"in_reply_to_status_id":1,"source":"web","user":{"id":9,"following":true},'
           '"place":{"id":"p2","bounding_box":null}}')
    posts = P.full_posts(_lines(spark, [msg, web, msg])).orderBy("id").collect()
    assert len(posts) == 2
    a, b = posts
    assert a.created_at == dt.datetime(2016, 11, 9, 7, 30)
    assert (a.source, a.source_url) == ("Phone", "https://example.com/app")
    assert (b.source, b.source_url) == ("web", None)
    assert a.hashtags == ["X", "y"]
    assert (a.place.sw_lon, a.place.sw_lat, a.place.ne_lon, a.place.ne_lat) == (-75, 40, -73, 41)
    assert b.place.sw_lon is None
    assert a.author.following is False and b.author.following is True


def test_keyword_rule_cases(spark):
    rules = filters.Rules([(1, "Vantor", ["vantor"]), (2, "debate night", ["debate", "night"])],
                          [], [], [], [], None)
    # Made-up post texts.
    texts = ["VANTOR wins", "#Vantor", "Vantor's", "vantorism", "@vantorfan",
             "night of the DEBATE", "debate"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    got = {(r.id, r.rule_id) for r in filters.keyword_matches(df, rules).collect()}
    assert got == {(0, 1), (1, 1), (2, 1), (5, 2)}


def test_thousands_of_phrases(spark):
    # Made-up phrases; one holds quotes and a backslash.
    table = spark.createDataFrame([(i, "track", f'word{i} "x\\' if i == 9 else f"word{i} x") for i in range(6000)]
                                  + [(7000 + i, "follow", str(i)) for i in range(6000)], "rule_id long, kind string, value string")
    rules = filters.load_rules(table)
    posts = spark.createDataFrame([(1, "x WORD9 word5999"), (2, "word7"), (3, None)], "id long, text string")
    found = {(r.id, r.rule_id, r.phrase) for r in filters.keyword_matches(posts, rules).collect()}
    assert found == {(1, 9, 'word9 "x\\'), (1, 5999, "word5999 x")} and len(rules.follow) == 6000


def test_posts_table_one_row_per_id(spark, sf001):
    p = feed_jobs.posts_table(spark, sf001)
    assert p.count() == p.select("id").distinct().count()
    assert p.filter(F.col("id").isNull()).count() == 0


def test_users_batch_equals_merged_batches(spark, sf001):
    fp = feed_jobs.full_posts(spark, sf001).cache()
    whole = P.users_table(fp)
    first = P.users_table(fp.filter(F.pmod(F.col("id"), F.lit(3)) == 0))
    rest = P.users_table(fp.filter(F.pmod(F.col("id"), F.lit(3)) != 0))
    merged = P.merge_users(first, rest)
    cols = P.USER_COLUMNS
    assert sorted(whole.select(*cols).collect()) == sorted(merged.select(*cols).collect())


def test_apply_deletions_law(spark, sf001):
    kept = feed_jobs.apply_deletions(spark, sf001)
    posts = feed_jobs.posts_table(spark, sf001)
    notices = feed_jobs.notices_table(spark, sf001).filter(F.col("kind") == "delete")
    again = P.apply_deletions(kept, notices)
    assert kept.count() == again.count()
    assert kept.join(notices.select(F.col("status_id").alias("id")), "id").count() == 0
    removed = posts.join(kept, "id", "left_anti")
    assert removed.join(notices.select(F.col("status_id").alias("id")), "id", "left_anti"
                        ).count() == 0


def test_page_posts_exact_pages(spark, sf001):
    posts = feed_jobs.posts(spark, sf001).filter(F.col("author_screen_name") == "pollwatch_bot")
    n = posts.count()
    pages = feed_jobs.page_posts(spark, sf001).collect()
    assert len(pages) == n
    ordered = sorted(pages, key=lambda r: (r.page, r.position))
    assert [r.id for r in ordered] == sorted([r.id for r in posts.collect()], reverse=True)
    assert max(r.page for r in pages) == -(-n // 50)


def test_global_rank_is_exact_on_skewed_keys(spark):
    from ballotsense.operators.ranking import global_rank

    # One key range holds most rows; ranks must still be 1..n in key order.
    rows = [(i, 5 if i % 3 else i) for i in range(3000)]
    df = spark.createDataFrame(rows, "pk long, k long")
    ranked = global_rank(df, "k", tie_breaker="pk", ranges=16).collect()
    expected = sorted(rows, key=lambda r: (r[1], r[0]))
    assert [(r.pk, r.rank) for r in sorted(ranked, key=lambda r: r.rank)] == [
        (pk, i + 1) for i, (pk, _) in enumerate(expected)]


def test_sample_posts_size_and_membership(spark, sf001):
    posts = feed_jobs.posts(spark, sf001)
    n = posts.count()
    s = feed_jobs.sample_posts(spark, sf001)
    k = s.count()
    assert abs(k - 0.1 * n) <= 3 * (0.09 * n) ** 0.5 + 1
    assert s.join(posts, "id", "left_anti").count() == 0
    assert sorted(s.collect()) == sorted(
        filters.sample_posts(posts.repartition(3), 0.1, 11).collect())


def test_within_boxes_rejects_three_numbers(spark, sf001):
    from ballotsense.sources.tables import read_table

    rules = filters.load_rules(read_table(spark, sf001, "filter_rules"))
    assert len(rules.rejected_boxes) == 1
    hits = feed_jobs.within_boxes(spark, sf001).collect()
    boxes = {b[0]: b[1:] for b in rules.boxes}
    for h in hits:
        w, s, e, n = boxes[h.rule_id]
        assert w <= h.lon <= e and s <= h.lat <= n


def test_rejected_lines_are_kept_with_their_reason(spark, sf0001, tmp_path):
    from ballotsense.plans import text_jobs
    from ballotsense.sources.tables import read_table

    valid = text_jobs.parse_labelled_shards(spark, sf0001, f"{tmp_path}/shards").count()
    rejected = spark.read.parquet(f"{tmp_path}/shards/quarantine")
    assert valid + rejected.count() == read_table(spark, sf0001, "labelled_lines").count()
    assert rejected.filter("shard IS NULL OR reason IS NULL").count() == 0

    # Made up for this test: one status message whose id is not a number.
    bad = '{"id": "x", "text": "t", "in_reply_to_status_id": null, "user": {"id": 1}}'
    lines = read_table(spark, sf0001, "feed_lines").limit(50)
    odd = spark.createDataFrame([(-1, None, "f", bad)], "line_id bigint, received_at timestamp, source_file string, raw string")
    lines.unionByName(odd).write.parquet(f"{tmp_path}/feed_lines.parquet")
    from ballotsense.plans import feed_jobs
    posts = feed_jobs.write_posts_table(spark, str(tmp_path), f"{tmp_path}/out")
    assert posts.count() == posts.select("id").distinct().count() > 0
    assert -1 in [r.line_id for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()]
