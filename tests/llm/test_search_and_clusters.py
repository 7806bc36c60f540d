"""Ranked search, toxicity and clusters against plain Python. All texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from ballotsense.llm import centroid_clusters, ranked_search, toxicity
from ballotsense.llm.word_counts import word_lists

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, text, k):
    """The ``k`` best of (doc_id, text) by the scores that the module's docstring defines."""
    counts = [(i, Counter(words_of(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    total = sum(c.total() for _, c in counts)
    found = []
    for i, c in counts:
        m, score = 75 + 25 * c.total() * len(counts) // total, 0
        for w in words_of(text):
            held = sum(w in other for _, other in counts)
            weight = math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held + 1)))
            score += weight * (10**9 * c[w] // (1000 * c[w] + 12 * m))
        if score > 0:
            found.append((-score, i))
    return [(i, -s) for s, i in sorted(found)[:k]]


def test_words_of_long_texts_are_whole(monkeypatch):
    monkeypatch.setattr("ballotsense.llm.word_counts.SLICE", 7)
    text = "Één TWO-three\x00four_5\n élan İx " + "long" * 20
    assert [w.decode() for some in word_lists(text) for w in some] == words_of(text)
    assert list(word_lists(None)) == list(word_lists("")) == []


def test_search_equals_scoring_every_document(spark):
    draw = random.Random(7)
    often = [f"w{int(draw.paretovariate(0.6))}" for _ in range(20_000)]  # few words make up most of the text
    docs = [(3 * i, " ".join(draw.sample(often, draw.randint(1, 60)))) for i in range(300)]
    docs += [(1, None), (2, ""), (4, " ...\n"), (5, "W1 " * 40_000), (7, docs[0][1]), (8, docs[0][1])]
    items = [(i, " ".join(draw.sample(often, 12))) for i in range(12)]
    items += [(50, docs[0][1]), (51, None), (52, "nowhere"), (53, "W1, w1! w2"), (54, "")]
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, score int, words string")
    table = table.repartition(3)
    found = {}
    asked = spark.createDataFrame(items, "item_id long, text string")
    for r in ranked_search.rank_documents(spark, table, asked, k=4).orderBy("item_id", "rank").collect():
        found.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r.rank == len(found[r.item_id])
    assert found == {i: want for i, t in items if (want := ranked(docs, t, 4))}
    assert ranked_search.rank_documents(spark, table.where("false"), asked).count() == 0
    assert ranked_search.rank_documents(spark, table, asked.where("false")).count() == 0


def test_search_in_blocks_and_with_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", 5)
    docs = spark.createDataFrame([(1, "red fish"), (1, "red fish"), (2, "blue fish"), (3, "fish")], "doc_id long, text string")
    items = spark.createDataFrame([(i, t) for i, t in enumerate(["red", "blue", "blue fish"])] * 2, "item_id long, text string")
    found = ranked_search.rank_documents(spark, docs, items).orderBy("item_id", "rank").collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in found][:3] == [(0, 1, 1), (0, 2, 1), (1, 1, 2)]
    assert len({(r.item_id, r.rank) for r in found}) == len(found)


def lloyd(rows, k, rounds):
    """rows: (start, vec_id, vector), by whole numbers."""
    rows = sorted(rows, key=lambda r: r[:2])
    centres = [list(v) for _, _, v in rows[:k]]
    for turn in range(rounds + 1):
        near = [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centres)) for _, _, v in rows]
        if turn == rounds:
            return sorted((i, j, d) for (_, i, _), (d, j) in zip(rows, near)), centres
        for j in range(len(centres)):
            if own := [v for (_, _, v), (_, cluster) in zip(rows, near) if cluster == j]:
                centres[j] = [sum(c) // len(own) for c in zip(*own)]


@pytest.mark.parametrize("largest", [300, 2**27])
def test_clusters_equal_plain_rounds(spark, monkeypatch, largest):
    monkeypatch.setattr(centroid_clusters, "COLUMNS", 3)
    monkeypatch.setattr(centroid_clusters, "VECTORS", 40)
    draw = random.Random(largest)
    rows = [(f"{draw.random():.9f}", i, [draw.randint(-largest, largest) for _ in range(7)]) for i in range(200)]
    rows += [(s, 1000 + i, v) for s, i, v in rows[:70]] + rows[:5]  # equal vectors, repeated rows
    df = spark.createDataFrame(rows, "start string, vec_id long, v array<long>").repartition(3)
    found, centres = centroid_clusters.cluster_vectors(spark, df, k=6, rounds=3)
    wanted, wanted_centres = lloyd(rows, 6, 3)
    assert sorted(map(tuple, found.collect())) == wanted and centres.tolist() == wanted_centres
    few, centres = centroid_clusters.cluster_vectors(spark, df.where("vec_id < 3"), k=40, rounds=1)
    assert len(centres) == few.count() == 6
    assert centroid_clusters.cluster_vectors(spark, df.where("false"), k=6, rounds=3)[0].count() == 0


def test_embeddings_that_are_not_whole_take_no_part(spark, tmp_path):
    good = [(i, [i / 8, -i / 3], "x") for i in range(9)]
    odd = [(20, None, "x"), (21, [], "x"), (22, [1.0], None), (23, [1.0, None], "x"), (24, [float("nan"), 1.0], "x"),
           (25, [1.0, float("-inf")], "x"), (26, [1.0, 1.0, 1.0], "x")]
    spark.createDataFrame(good + odd, "vec_id long, embedding array<float>, cluster string").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = centroid_clusters.embedding_clusters(spark, str(tmp_path), k=3, rounds=2, width=2).collect()
    whole = [(hashlib.sha256(f"2:{i}".encode()).hexdigest(), i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, _ in good]
    wanted, centres = lloyd(whole, 3, 2)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == wanted
    for r in found:
        assert r.inertia == sum(d for _, _, d in wanted)
        assert r.cluster_inertia == sum(d for _, j, d in wanted if j == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()


def test_nearest_examples_equal_brute_force(monkeypatch):
    monkeypatch.setattr(toxicity, "RANGE", 5)
    draw = np.random.default_rng(5)
    vectors = []
    for _ in range(120):
        words = np.sort(draw.choice(30, draw.integers(0, 6), replace=False)).astype(np.int64)
        vectors.append((words, draw.integers(1, 4, len(words))))
    idf = draw.uniform(0.1, 3, 30)
    model = toxicity.Examples(np.arange(120), draw.integers(0, 2, 120).astype(float), vectors, idf)

    def dense(words, counts):
        v = np.zeros(30)
        v[words] = (1 + np.log(counts)) * idf[words]
        return v / max(np.linalg.norm(v), 1e-9)

    matrix = np.stack([dense(*v) for v in vectors])
    for v in vectors:
        cosines = np.sort(matrix @ dense(*v))[::-1]
        found = model.nearest(*v, 7)[1] if len(v[0]) else np.empty(0)
        assert np.allclose(found, cosines[:7][cosines[:7] > 0])


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in toxicity.document_toxicity(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted for r in rows if labels[r.doc_id] == 1]) > 0.8
    assert np.mean([r.predicted for r in rows if labels[r.doc_id] == 0]) < 0.03
    assert abs(np.mean([r.score for r in rows]) - np.mean([labels[r.doc_id] for r in rows])) < 0.03


def test_toxicity_of_odd_tables(spark):
    mean = [(i, f"you are a horrid person number {i}") for i in range(20)]
    kind = [(100 + i, f"you are a pleasant person number {i}") for i in range(60)]
    odd = [(200, None), (201, ""), (202, "horrid " * 50_000), (203, "HORRID"), (203, "HORRID")]
    docs = spark.createDataFrame([(i, t, 5) for i, t in mean + kind + odd], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, int(i < 100), 1) for i, _ in mean + kind] * 2 + [(200, None, 1), (None, 1, 1)],
                                   "doc_id long, toxic int, text int")
    found = toxicity.score_toxicity(spark, docs, labels).collect()
    assert len(found) == 85 and all(0 <= r.score <= 1 for r in found)
    by_id = {r.doc_id: r for r in found}
    assert min(by_id[i].score for i in (0, 202, 203)) > 0.5 > max(by_id[i].score for i in (100, 200, 201))
    assert all(e.toxic and e.doc_id < 20 for e in by_id[203].evidence) and by_id[200].evidence == []
    assert {r.score for r in toxicity.score_toxicity(spark, docs, labels.where("false")).collect()} == {0.0}
    assert toxicity.score_toxicity(spark, docs.where("false"), labels).count() == 0
