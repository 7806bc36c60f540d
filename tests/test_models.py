"""Classifiers: closed forms against brute force, optimality, splits, votes, persistence."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ballotsense import session
from ballotsense.operators import clusters, corpus, features, hashed_nb, models as M
from ballotsense.plans import model_jobs, text_jobs


def _docs(spark, rows):
    return spark.createDataFrame([(i, lab, sorted(set(f))) for i, (f, lab) in enumerate(rows)],
                                 "line_id long, label double, features array<string>")


def test_presence_nb_worked_example(spark):
    train = _docs(spark, [(["great", "win"], 1.0), (["great", "vote"], 1.0),
                          (["love", "vote"], 1.0), (["bad", "vote"], 0.0),
                          (["bad", "great"], 0.0)])
    model = M.presence_nb_model(train)
    test = spark.createDataFrame([(10, ["great", "unseen"]), (11, ["bad", "vote"]), (12, [])],
                                 "line_id long, features array<string>")
    out = {r.line_id: (r.presence_nb, 1 / (1 + math.exp(r.presence_nb_s0 - r.presence_nb_s1)))
           for r in M.score_models(test, [model]).collect()}
    assert out[10][0] == 1.0 and out[10][1] == pytest.approx(7 / 11)
    assert out[11][0] == 0.0 and out[11][1] == pytest.approx(21 / 101)
    assert out[12][0] == 1.0 and out[12][1] == pytest.approx(7 / 12)


def test_nb_tables_match_brute_force(spark, sf001):
    docs = text_jobs.presence_docs(spark, sf001).cache()
    pdf = docs.toPandas()
    n = {c: int((pdf.label == c).sum()) for c in (0.0, 1.0)}
    d = {}
    for feats, lab in zip(pdf.features, pdf.label):
        for t in feats:
            d.setdefault(t, {0.0: 0, 1.0: 0})[lab] += 1
    vocab = len(d)
    tot = {c: sum(v[c] for v in d.values()) for c in (0.0, 1.0)}
    pres, _, _ = M.presence_nb_table(docs)
    multi = M.multinomial_nb_table(docs)
    bern = M.bernoulli_nb_table(docs)
    for r in pres.collect():
        assert r.docs == d[r.term][r.label]
        assert r.log_prob == pytest.approx(math.log((d[r.term][r.label] + 0.5) / (n[r.label] + 1)),
                                           abs=1e-12)
    for r in multi.collect():
        assert r.log_theta == pytest.approx(
            math.log((d[r.term][r.label] + 1) / (tot[r.label] + vocab)), abs=1e-12)
    for r in bern.collect():
        p = (d[r.term][r.label] + 1) / (n[r.label] + 2)
        assert r.log_present == pytest.approx(math.log(p), abs=1e-12)
        assert r.log_absent == pytest.approx(math.log(1 - p), abs=1e-12)
    assert pres.count() == 2 * vocab


def test_hashed_cross_validation_equals_refits(spark, sf001):
    docs = features.with_bucket_counts(features.split_words(
        text_jobs.labelled_docs(spark, sf001).filter(F.col("label").isin(0.0, 1.0)))).cache()
    cv = hashed_nb.cross_validate(docs, [0.0, 1.0], folds=4, seed=7)
    from ballotsense.operators.evaluation import confusion, metrics_from_confusion

    with_fold = docs.withColumn("fold", hashed_nb.fold_of(7, 4)).cache()
    for s in (0.0, 1.0):
        f1s = []
        for f in range(4):
            train = with_fold.filter(F.col("fold") != f)
            test = with_fold.filter(F.col("fold") == f)
            model = hashed_nb.fit(hashed_nb.explode_counts(train), M.class_sizes(train), s)
            pred = hashed_nb.predict(model, hashed_nb.explode_counts(test),
                                     test.select("line_id", "label"))
            f1s.append(metrics_from_confusion(confusion(pred))["weighted_f1"])
        assert cv[s] == pytest.approx(sum(f1s) / 4, abs=1e-12)


@pytest.mark.parametrize("first_rows", [100_000, 500])
def test_logistic_and_svc_are_optimal(spark, sf001, monkeypatch, first_rows):
    docs = text_jobs.presence_docs(spark, sf001).cache()
    monkeypatch.setattr(M, "FIRST_ROWS", first_rows)
    lr = M.fit_logistic(docs)
    svc = M.fit_squared_hinge_svc(docs)
    d = M.IndexedDocs(docs)
    spark_, vocab, data, n, parts = d.spark, d.vocabulary, d.data, d.n, d.parts
    for model, loss in ((lr, "logistic"), (svc, "squared_hinge")):
        coef = {r.term: r.w1 for r in model.weights.collect()}
        w = np.array([coef[t] for t in vocab] + [model.base1])
        f, g = M._objective(data, w, loss, n, spark_, parts)
        assert np.max(np.abs(g)) < 1e-5
        # No nearby point is better by more than 1e-6 relative.
        rng = np.random.default_rng(0)
        for _ in range(3):
            f2, _ = M._objective(data, w + rng.normal(0, 1e-2, len(w)), loss, n, spark_, parts)
            assert f2 >= f * (1 - 1e-6)


def test_splits_laws(spark, sf001):
    docs = text_jobs.presence_docs(spark, sf001).cache()
    n = docs.count()
    parts = corpus.split_exact(docs, 0.8, 7).cache()
    assert parts.count() == n
    assert parts.select("line_id").distinct().count() == n
    assert parts.filter(F.col("part") == "train").count() == int(0.8 * n)
    again = corpus.split_exact(docs.repartition(5), 0.8, 7)
    assert sorted(parts.collect()) == sorted(again.collect())
    per_class = text_jobs.split_per_class(spark, sf001).groupBy("label").agg(
        F.count("*").alias("n"), F.avg((F.col("part") == "train").cast("double")).alias("share"))
    for r in per_class.collect():
        assert abs(r.share - 0.6) <= 0.01 + 3 * math.sqrt(0.24 / r.n)


@pytest.mark.parametrize("votes,expected", [([1, 1, 1, 1, 1], ("pos", 1.0)),
                                            ([1, 1, 1, 1, 0], ("pos", 0.8)),
                                            ([1, 1, 0, 0, 0], ("neg", 0.6)),
                                            ([1, 0], ("neg", 0.5))])
def test_vote_rule(spark, votes, expected):
    cols = [f"v{i}" for i in range(len(votes))]
    df = spark.createDataFrame([tuple(float(v) for v in votes)], ", ".join(
        f"{c} double" for c in cols))
    _, sentiment, confidence = M.vote(cols)
    r = df.select(sentiment.alias("s"), confidence.alias("c")).first()
    assert (r.s, r.c) == expected


def test_ensemble_accuracy_save_reload_and_cue_words(spark, sf001, tmp_path):
    out = str(tmp_path / "ensemble")
    test, fitted = model_jobs.train_ensemble(spark, sf001, out)
    scored = M.score_models(test, fitted).cache()
    acc = {r.model: r.accuracy for r in model_jobs._accuracy_rows(
        scored, model_jobs.ALL_MODELS).collect()}
    train = spark.read.parquet(f"{out}/features").filter(F.col("part") == "train")
    n0, n1 = M.class_sizes(train)
    majority = 1.0 if n1 > n0 else 0.0
    share = scored.agg(F.avg((F.col("label") == majority).cast("double"))).first()[0] * 100
    for name, a in acc.items():
        assert a >= share - 2, (name, a, share)
    reloaded = model_jobs.load_models(spark, out, model_jobs.ALL_MODELS)
    for m in reloaded:
        m.name = "re_" + m.name
    both = M.score_models(scored, reloaded)
    for name in model_jobs.ALL_MODELS:
        assert both.filter(F.col(name) != F.col("re_" + name)).count() == 0
    voters = model_jobs.load_models(spark, out, model_jobs.VOTERS)
    texts = spark.createDataFrame([(1, "great wonderful awesome"), (2, "horrible awful junk")],
                                  "line_id long, value string")
    verdicts = {r.line_id: r.sentiment for r in
                model_jobs._verdicts(spark, sf001, voters, source=texts).collect()}
    assert verdicts == {1: "pos", 2: "neg"}


def test_narrow_and_join_scoring_agree(spark, sf001):
    docs = text_jobs.presence_docs(spark, sf001).cache()
    models = [M.presence_nb_model(docs), M.bernoulli_nb_model(docs)]
    weights = M._combined_weights(models)
    narrow = {r.line_id: r for r in M._score_narrow(
        docs, models, M._narrow_sums(models, weights), "features").collect()}
    joined = {r.line_id: r for r in
              M._score_by_join(docs, models, weights, "line_id", "features").collect()}
    assert narrow.keys() == joined.keys()
    for k, a in narrow.items():
        b = joined[k]
        for m in models:
            assert a[f"{m.name}_s0"] == pytest.approx(b[f"{m.name}_s0"], abs=1e-9)
            assert a[f"{m.name}_s1"] == pytest.approx(b[f"{m.name}_s1"], abs=1e-9)


def test_sgd_weights_are_summed_before_they_reach_the_driver(spark):
    rows = [(i, 1.0 if i % 2 else -1.0, [i % 2, 2]) for i in range(60)]
    data = spark.createDataFrame(rows, "line_id long, y double, idx array<int>").repartition(6)
    start = spark.sparkContext.broadcast(np.zeros(4))
    sums = M._local_sgd_sums(data, start, 3, 1e-4, 1000.0, 1, 3).collect()
    assert len(sums) == len({r.i for r in sums}) <= 5
    assert {r.i: r.total for r in sums}[4] == 60
    w = M._local_sgd_epoch(data, start, 3, 1e-4, 1000.0, 1, 3)
    assert w[0] < 0 < w[1]


def test_idf_comparison_uses_training_documents_only(spark, sf001):
    """Both models against plain Python on the cleaned checkpoint."""
    from pyspark.ml.feature import HashingTF

    out = session.run_dir(spark, "test_idf")
    model_jobs.write_cleaned_checkpoint(spark, sf001, out)
    cleaned = corpus.reload_cleaned(spark, f"{out}/checkpoint_tsv")
    found = {(r.features, r.metric): r.value for r in model_jobs.idf_comparison(cleaned).collect()}

    rows = cleaned.where("label IN (0, 1)").select("text", "label").distinct().withColumn("line_id", F.xxhash64("text", "label"))
    rows = rows.withColumn("train", corpus.unit_hash(7, F.col("line_id")) < 0.6).collect()
    bucket = HashingTF(numFeatures=1 << 18).indexOf
    memo = {}
    docs = [(Counter(memo.setdefault(w, bucket(w)) for w in r.text.lower().split(" ")), r.label, r.train) for r in rows]
    train = [(c, y) for c, y, t in docs if t]
    held = Counter(b for c, _ in train for b in c)
    idf = {b: math.log((len(train) + 1) / (n + 1)) for b, n in held.items() if n >= 3}
    for name, weight in (("counts", lambda b: 1.0), ("idf", lambda b: idf.get(b, 0.0))):
        s = found[name, "smoothing"]
        total = {y: Counter() for y in (0.0, 1.0)}
        for c, y in train:
            for b, n in c.items():
                total[y][b] += n * weight(b)
        n_docs = Counter(y for _, y in train)

        def score(c, y):
            prior = math.log((n_docs[y] + s) / (len(train) + 2 * s))
            size = sum(total[y].values()) + s * (1 << 18)
            log = lambda x: math.log(x) if x > 0 else float("-inf")
            return prior + sum(n * weight(b) * log((total[y][b] + s) / size) for b, n in c.items() if weight(b) > 0)

        right = [(1.0 if score(c, 1.0) > score(c, 0.0) else 0.0) == y for c, y, t in docs if not t]
        assert abs(sum(right) / len(right) - found[name, "accuracy"]) < 0.01


def test_cleaned_shards_come_back_from_the_checkpoint(spark, sf001):
    wanted = sorted(tuple(r) for r in model_jobs.cleaned_shards(spark, sf001).select(
        "line_id", "shard", "id", "label", "raw_text", "text").collect())
    assert sorted(tuple(r) for r in model_jobs.clean_labelled_shards(spark, sf001).collect()) == wanted


def test_solver_reaches_optimum_below_rounding_of_values():
    scale, goal = np.array([1.0, 10.0, 1000.0]), np.array([1.0, -2.0, 3.0])

    def fun(x):  # near the goal all values round to 1e6
        return 1e6 + 0.5 * float(scale @ (x - goal) ** 2), scale * (x - goal)

    found = M.lbfgs(fun, np.zeros(3), lambda x, g: g / 300.0, gtol=1e-9)
    assert np.max(np.abs(scale * (found - goal))) <= 1e-9


def test_gradient_is_one_sum_for_any_number_of_partitions(spark):
    rows = [(i, 1.0 if i % 3 else -1.0, [i % 5, 5 + i % 2]) for i in range(60)]
    data = spark.createDataFrame(rows, "line_id long, y double, idx array<int>").repartition(8)
    w = spark.sparkContext.broadcast(np.linspace(-1, 1, 8))
    few, many = (M._partial_gradients(data, w, "logistic", n) for n in (1, 8))
    assert few[0] == pytest.approx(many[0]) and few[2] == many[2] == 60
    assert few[1] == pytest.approx(many[1])


def test_passes_read_a_row_for_each_batch_of_documents(spark):
    docs = _docs(spark, [([f"t{i % 5}", f"u{i % 2}"], float(i % 3 > 0)) for i in range(60)] + [([], 1.0)])
    d = M.IndexedDocs(docs)
    assert d.data.count() <= d.parts and d.rows.count() == 61
    w = spark.sparkContext.broadcast(np.linspace(-1, 1, len(d.vocabulary) + 1))
    by_batch, by_row = (M._partial_gradients(data, w, "logistic", 1) for data in (d.data, d.rows))
    assert by_batch[0] == pytest.approx(by_row[0]) and by_batch[2] == by_row[2] == 61
    assert by_batch[1] == pytest.approx(by_row[1])


def test_cluster_vectors_are_as_long_as_the_vocabulary(spark):
    from pyspark.ml.linalg import Vectors

    idf = np.zeros(1000)
    idf[[3, 70, 900]] = 1.0, 2.0, 3.0
    rows = spark.createDataFrame([(1, Vectors.sparse(1000, [3, 5, 900], [1.0, 0.0, 6.0]))], ["id", "weighed"])
    assert clusters.weighted_buckets_only(rows, idf).first().weighed == Vectors.sparse(3, [0, 2], [1.0, 6.0])


def test_svc_of_more_documents_than_the_sample_needs_few_steps(spark, monkeypatch):
    rng = np.random.default_rng(1)
    rows = []
    for _ in range(4000):
        terms = np.unique((400 * rng.random(12) ** 3).astype(int))
        rows.append(([f"t{t}" for t in terms], float((terms % 2).mean() + rng.normal(0, 0.2) > 0.5)))
    monkeypatch.setattr(M, "FIRST_ROWS", 400)
    model = M.fit_squared_hinge_svc(_docs(spark, rows), max_iter=30)
    coef = {r.term: r.w1 for r in model.weights.collect()}
    assert coef["t1"] > 0 > coef["t0"]


def test_svc_of_often_repeated_documents_needs_few_steps(spark):
    """Copies leave the penalty little weight, so that the loss is almost flat in many directions."""
    rng = np.random.default_rng(2)
    rows = []
    for _ in range(600):
        terms = np.unique((400 * rng.random(12) ** 2).astype(int))
        rows.append(([f"t{t}" for t in terms], float((terms % 2).mean() + rng.normal(0, 0.2) > 0.5)))
    docs = _docs(spark, rows * 20)
    model = M.fit_squared_hinge_svc(docs, max_iter=40)
    coef = {r.term: r.w1 for r in model.weights.collect()}
    d = M.IndexedDocs(docs)
    w = np.array([coef[t] for t in d.vocabulary] + [model.base1])
    assert np.max(np.abs(M._objective(d.data, w, "squared_hinge", d.n, spark, d.parts)[1])) <= 1.01e-4 / d.n
