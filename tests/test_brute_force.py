"""Whole-corpus jobs against straightforward Python re-computations."""

import re
from collections import Counter
from functools import lru_cache

from pyspark.ml.feature import HashingTF

from ballotsense.functions import porter
from ballotsense.functions.text import TOKEN_TRIM_CHARS
from ballotsense.plans import text_jobs

_TRIM = "[" + re.escape(TOKEN_TRIM_CHARS) + "]+"


def _python_terms(text: str, stop: set[str]) -> list[str]:
    tokens = []
    for piece in re.split(r"[ \t\n\x0b\f\r]+", text):
        if not piece or not re.match(r"[A-Za-z]", piece):
            continue
        t = re.sub(f"^{_TRIM}|{_TRIM}$", "", piece)
        t = re.sub(r"(.)\1+", r"\1", t, flags=re.S)
        if t:
            tokens.append(t)
    stems = [porter.stem(t.lower()) for t in tokens]
    return [s for s in stems if s not in stop]


def test_featurize_matches_python(spark, sf001):
    docs = text_jobs.read_class_corpus(spark, sf001).toPandas()
    stop = set(text_jobs.english_stop_words(spark, sf001))
    expected = {i: _python_terms(t, stop) for i, t in zip(docs.line_id, docs.text)}
    got = {r.line_id: list(r.terms) for r in text_jobs.featurize_corpus(spark, sf001).collect()}
    assert got == expected


def test_term_frequencies_and_top_terms_match_python(spark, sf001):
    terms = {r.line_id: list(r.terms)
             for r in text_jobs.featurize_corpus(spark, sf001).collect()}
    expected, ranks = {}, {}
    for line_id, ts in terms.items():
        counts = Counter(ts)
        first = {}
        for i, t in enumerate(ts):
            first.setdefault(t, i)
        for t, c in counts.items():
            expected[(line_id, t)] = (c, first[t])
        order = sorted(counts, key=lambda t: (-counts[t], first[t]))
        for r, t in enumerate(order, start=1):
            ranks[(line_id, t)] = r
    got = {(r.line_id, r.term): (r["count"], r.first_pos)
           for r in text_jobs.term_frequencies(spark, sf001).collect()}
    assert got == expected
    top = {(r.line_id, r.term): r.rank for r in text_jobs.top_terms_per_doc(spark, sf001).collect()}
    assert top == ranks


def test_hashed_counts_match_python(spark, sf001):
    words = {r.line_id: list(r.words) for r in text_jobs.split_words(spark, sf001).collect()}
    bucket = lru_cache(None)(HashingTF(numFeatures=1 << 18).indexOf)
    expected = {}
    for line_id, ws in words.items():
        for w in ws:
            key = (line_id, bucket(w))
            expected[key] = expected.get(key, 0) + 1
    got = {(r.line_id, r.bucket): r["count"]
           for r in text_jobs.hashed_term_counts(spark, sf001).collect()}
    assert got == expected


def test_keyword_sentiment_counts_match_python(spark, sf001):
    import math

    from ballotsense.operators import filters
    from ballotsense.plans import feed_jobs
    from ballotsense.sources.tables import read_table

    stop = set(text_jobs.english_stop_words(spark, sf001))
    corpus = text_jobs.read_class_corpus(spark, sf001).toPandas()
    n = {0.0: 0, 1.0: 0}
    d: dict[str, dict[float, int]] = {}
    for text, label in zip(corpus.text, corpus.label):
        n[label] += 1
        for t in set(_python_terms(text, stop)):
            d.setdefault(t, {0.0: 0, 1.0: 0})[label] += 1
    total = n[0.0] + n[1.0]

    def predict(text):
        s = {c: math.log((n[c] + 0.5) / (total + 1)) for c in (0.0, 1.0)}
        for t in set(_python_terms(text, stop)):
            if t in d:
                for c in (0.0, 1.0):
                    s[c] += math.log((d[t][c] + 0.5) / (n[c] + 1))
        return "pos" if s[1.0] > s[0.0] else "neg"

    rules = filters.load_rules(read_table(spark, sf001, "filter_rules"))
    posts = feed_jobs.posts(spark, sf001).filter("lang = 'en'").select("id", "text").toPandas()
    import regex

    expected: dict[tuple, set] = {}
    for pid, text in zip(posts.id, posts.text):
        toks = set(regex.findall(r"[\p{L}\p{N}_]+", (text or "").lower()))
        sentiment = predict(text or "")
        for _, phrase, ptoks in rules.phrases:
            if ptoks and all(t in toks for t in ptoks):
                expected.setdefault((phrase, sentiment), set()).add(pid)
    got = {(r.phrase, r.sentiment): r.posts
           for r in feed_jobs.keyword_sentiment_counts(spark, sf001).collect()}
    assert got == {k: len(v) for k, v in expected.items()}
