"""Per-value rules: stemming, hashing, tokens, cleaning, labelled-line parsing."""

import pytest
from pyspark.sql import functions as F

from ballotsense.functions import porter
from ballotsense.functions import text as T
from ballotsense.operators import cleaning, corpus, features

# Worked examples from Porter (1980) and their full-algorithm stems.
PORTER_CASES = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat",
    "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled",
    "motoring": "motor", "sing": "sing", "conflated": "conflat", "troubled": "troubl",
    "sized": "size", "hopping": "hop", "tanned": "tan", "falling": "fall", "hissing": "hiss",
    "fizzed": "fizz", "failing": "fail", "filing": "file", "happy": "happi", "sky": "sky",
    "relational": "relat", "rational": "ration", "generalizations": "gener",
    "oscillators": "oscil", "running": "run", "was": "wa", "merry": "merri",
    "formaliti": "formal", "sensibiliti": "sensibl", "triplicate": "triplic",
    "goodness": "good", "revival": "reviv", "adjustment": "adjust", "adoption": "adopt",
    "controll": "control", "roll": "roll", "cease": "ceas", "god": "god",
    "conformabli": "conform", "as": "a",
}


def test_porter_examples():
    assert {w: porter.stem(w) for w in PORTER_CASES} == PORTER_CASES


def test_hashed_buckets_and_counts(spark):
    # MurmurHash3 (x86, 32 bits, seed 42) of the UTF-8 bytes, modulo 262,144.
    buckets = {'a': 107107, 'ab': 69191, 'abc': 204392, 'abcd': 58828, 'abcde': 142320, 'élan': 71876, '': 249180, 'hello world': 39929, 'greaaat': 173465}
    docs = spark.createDataFrame([(i, [w] * (i + 1)) for i, w in enumerate(buckets)] + [(99, []), (100, list(buckets))],
                                 "line_id long, words array<string>")
    found = {}
    for r in features.hashed_term_counts(docs).collect():
        found.setdefault(r.line_id, {})[r.bucket] = r["count"]
    wanted = {i: {b: i + 1} for i, b in enumerate(buckets.values())}
    assert found == wanted | {100: {b: 1 for b in buckets.values()}}


def test_word_tokens_cases(spark):
    df = spark.createDataFrame([("looove! good élan 100% Kellamm don't (wow)",)], "text string")
    plain = df.select(T.word_tokens(F.col("text")).alias("t")).first().t
    assert plain == ["love", "god", "Kelam", "don't"]
    digits = df.select(T.word_tokens(F.col("text"), allow_digits=True).alias("t")).first().t
    assert "10%" in digits


def test_collapse_runs_idempotent(spark):
    rows = ["good", "2000", "Aa", "  x\n\n\ny", "greaaat!!!", "", "😀😀 ok"]
    df = spark.createDataFrame([(r,) for r in rows], "v string")
    once = df.select(T.collapse_runs(F.col("v")).alias("c"))
    twice = once.select(T.collapse_runs(F.col("c")).alias("c"))
    got = [r.c for r in once.collect()]
    assert got[:3] == ["god", "20", "Aa"]
    assert got[3] == " x\ny"
    assert got == [r.c for r in twice.collect()]


def test_featurize_keeps_was_drops_too(spark):
    docs = spark.createDataFrame([(1, "was too not running looove!", 1.0), (2, "", 0.0)],
                                 "line_id long, text string, label double")
    out = {r.line_id: r.terms for r in
           features.featurize(docs, ["too", "to", "not", "was"]).collect()}
    # Runs collapse before stemming: running -> runing -> rune.
    assert out[1] == ["wa", "rune", "love"]
    assert out[2] == []


def test_labelled_line_rules(spark):
    # Made-up shard lines covering each acceptance rule.
    lines = [(1, "s 1.tsv", "fine day\t007\t1"), (2, "s 1.tsv", '"open quote\t8\t0'),
             (3, "s 1.tsv", "\t9\t1"), (4, "s 1.tsv", "two\tfields"),
             (5, "s 1.tsv", "a\tb\t1\t"), (6, "s 1.tsv", "text\t10\tyes"),
             (7, "s 1.tsv", "x\t11\t 1"), (8, "s 1.tsv", "x\t12\tnan"),
             (9, "s 1.tsv", "x\t13\t1d"), (10, "s 1.tsv", "x\t14\t-1")]
    df = spark.createDataFrame(lines, "line_id long, shard string, value string")
    ok = {r.line_id: (r.text, r.id, r.label) for r in corpus.read_labelled_shards(df).collect()}
    assert ok == {1: ("fine day", "007", 1.0), 2: ('"open quote', "8", 0.0), 3: ("", "9", 1.0),
                  7: ("x", "11", 1.0), 10: ("x", "14", -1.0)}
    report = {(r.reason): r.lines for r in corpus.shard_validation_report(df).collect()}
    assert report == {"ok": 5, "fields": 2, "label": 3}


def test_cleaning_chain_rules(spark):
    docs = spark.createDataFrame(
        [(1, "The CAT saw http://x.y/z @bob_1 a dog!! the! élan 42", 1.0)],
        "line_id long, text string, label double")
    stop = cleaning.remove_stop_words(docs, ["the", "a", "saw"]).first().stop_text
    assert stop == "CAT http://x.y/z @bob_1 dog!! the! élan 42"
    noise = cleaning.remove_noise(docs, in_col="text").first().feat_text
    assert noise == "the cat saw dog the élan"
    lex = spark.createDataFrame(
        [("the", "DET", None), ("cat", "NOUN", "cat"), ("saw", "VERB", "see"),
         ("saw", "NOUN", "saw"), ("dog", "NOUN", None)], "word string, pos string, lemma string")
    out = cleaning.content_words_and_lemmas(
        cleaning.remove_noise(docs, in_col="text"), lex).first()
    assert out.tagged_text == "cat saw dog élan"
    assert out.lemm_text == "cat saw dog élan"


@pytest.mark.parametrize("text,expected", [("  Ab c", ["", "", "ab", "c"]), ("", [""]),
                                           ("a\tb  ", ["a", "b"])])
def test_split_words(spark, text, expected):
    df = spark.createDataFrame([(1, text, 1.0)], "line_id long, text string, label double")
    assert features.split_words(df).first().words == expected
