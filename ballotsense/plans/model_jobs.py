"""Training, evaluation and scoring jobs.

Class-corpus models: documents are featurised once (stems without stop words, then
presence sets), split exactly 80/20 by a seeded hash order, and six classifiers are fitted
on the training part. Five of them vote. Models are saved as weight tables with their
featuriser settings and reloaded for scoring.

Labelled-shard models: the hashed-term naive Bayes on cleaned shards, with smoothing
chosen by four-fold cross-validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators import cleaning, corpus, evaluation, features, hashed_nb, models as M
from ..sources.tables import read_table
from ..sources.verdicts import read_verdicts, write_verdicts
from . import text_jobs as TJ

VOTERS = ["presence_nb", "linear_svc", "multinomial_nb", "bernoulli_nb", "logistic"]
ALL_MODELS = ["presence_nb", "multinomial_nb", "bernoulli_nb", "logistic", "linear_svc", "sgd"]


# ------------------------------------------------------------------ class corpus

def presence(spark: SparkSession, folder: str) -> DataFrame:
    """Presence features of the class corpus, cached for repeated use in one job."""
    return TJ.presence_docs(spark, folder).cache()


def split_presence(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(train, test) parts of the exact split, with features."""
    docs = presence(spark, folder)
    parts = corpus.split_exact(docs, 0.8, 7).select("line_id", "part")
    joined = docs.join(parts, "line_id").cache()
    return (joined.filter(F.col("part") == "train"), joined.filter(F.col("part") == "test"))


def fit_model(name: str, docs: DataFrame, shared: M.IndexedDocs | None = None) -> M.LinearModel:
    """Fit one classifier; ``shared`` are the same documents, indexed once for several models."""
    if name == "presence_nb":
        return M.presence_nb_model(docs)
    if name == "multinomial_nb":
        return M.multinomial_nb_model(docs)
    if name == "bernoulli_nb":
        return M.bernoulli_nb_model(docs)
    if name == "logistic":
        return M.fit_logistic(shared or docs)
    if name == "linear_svc":
        return M.fit_squared_hinge_svc(shared or docs)
    if name == "sgd":
        return M.fit_sgd_hinge(shared or docs)
    raise ValueError(name)


def fit_models(train: DataFrame, names: list[str]) -> list[M.LinearModel]:
    shared, out = M.IndexedDocs(train), []
    for name in names:
        m = fit_model(name, train, shared)
        m.weights = m.weights.cache()
        out.append(m)
    shared.close()
    return out


def fit_presence_nb(spark: SparkSession, folder: str) -> DataFrame:
    """Presence naive Bayes on the whole class corpus: (term, label) likelihoods, priors."""
    table, _, _ = M.presence_nb_table(presence(spark, folder))
    return table.select("term", "label", F.col("docs").cast("bigint"), "log_prob", "log_prior")


def informative_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 terms whose presence most separates the classes."""
    table, _, _ = M.presence_nb_table(presence(spark, folder))
    return M.informative_features(table, 15)


def fit_multinomial_nb(spark: SparkSession, folder: str) -> DataFrame:
    """Add-one multinomial naive Bayes on presence features of the whole corpus."""
    return M.multinomial_nb_table(presence(spark, folder))


def fit_bernoulli_nb(spark: SparkSession, folder: str) -> DataFrame:
    """Add-one Bernoulli naive Bayes on presence features of the whole corpus."""
    return M.bernoulli_nb_table(presence(spark, folder))


def fit_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """L2 logistic regression coefficients on the whole corpus."""
    return M.coefficient_table(fit_model("logistic", presence(spark, folder)))


def fit_linear_svc(spark: SparkSession, folder: str) -> DataFrame:
    """Squared-hinge linear SVC coefficients on the whole corpus."""
    return M.coefficient_table(fit_model("linear_svc", presence(spark, folder)))


def fit_sgd_svm(spark: SparkSession, folder: str) -> DataFrame:
    """SGD hinge classifier trained on the 80% part; held-out accuracy and majority."""
    train, test = split_presence(spark, folder)
    model = fit_model("sgd", train)
    scored = M.score_models(test, [model])
    n0, n1 = M.class_sizes(train)
    majority_label = 1.0 if n1 > n0 else 0.0
    return scored.agg(
        F.lit("sgd").alias("model"),
        F.lit(train.count()).cast("bigint").alias("train_rows"),
        F.count("*").alias("test_rows"),
        evaluation.accuracy_percent(scored, "sgd").alias("accuracy"),
        (F.avg((F.col("label") == majority_label).cast("double")) * 100.0).alias("majority"))


def _accuracy_rows(scored: DataFrame, names: list[str]) -> DataFrame:
    aggs = [evaluation.accuracy_percent(scored, n).alias(n) for n in names]
    wide = scored.agg(*aggs)
    return wide.unpivot([], names, "model", "accuracy")


def accuracy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy (percent) of the six classifiers."""
    train, test = split_presence(spark, folder)
    scored = M.score_models(test, fit_models(train, ALL_MODELS))
    return _accuracy_rows(scored, ALL_MODELS)


def _with_vote(scored: DataFrame) -> DataFrame:
    pos, sentiment, confidence = M.vote(VOTERS)
    return scored.withColumn("pos_votes", pos).withColumn("sentiment", sentiment).withColumn(
        "confidence", confidence)


def ensemble_holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Vote accuracy on held-out rows, per confidence level."""
    train, test = split_presence(spark, folder)
    scored = _with_vote(M.score_models(test, fit_models(train, VOTERS)))
    right = (F.when(F.col("sentiment") == "pos", 1.0).otherwise(0.0) == F.col("label"))
    return scored.groupBy("confidence").agg(
        F.count("*").alias("rows"), (F.avg(right.cast("double")) * 100.0).alias("accuracy"))


def train_ensemble(spark: SparkSession, folder: str, out: str) -> tuple[DataFrame, list]:
    """Featurise, split, fit six models, save features and models under ``out``."""
    train, test = split_presence(spark, folder)
    train.unionByName(test).write.mode("overwrite").parquet(f"{out}/features")
    fitted = fit_models(train, ALL_MODELS)
    settings = {"allow_digits": False, "stop_words": TJ.english_stop_words(spark, folder)}
    for m in fitted:
        m.settings = {**m.settings, **settings}
        m.save(f"{out}/models/{m.name}")
    return test, fitted


def load_models(spark: SparkSession, out: str, names: list[str]) -> list[M.LinearModel]:
    return [M.LinearModel.load(spark, f"{out}/models/{n}") for n in names]


def train_vote_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the six models and of the five-model vote; models are saved."""
    out = session.run_dir(spark, "train_vote_ensemble")
    test, fitted = train_ensemble(spark, folder, out)
    table, _, _ = M.presence_nb_table(
        spark.read.parquet(f"{out}/features").filter(F.col("part") == "train"))
    M.informative_features(table, 15).show(15, truncate=False)
    scored = _with_vote(M.score_models(test, fitted))
    scored = scored.withColumn("vote", F.when(F.col("sentiment") == "pos", 1.0).otherwise(0.0))
    return _accuracy_rows(scored, ALL_MODELS + ["vote"])


def save_and_reload_models(spark: SparkSession, folder: str) -> DataFrame:
    """Mismatches between original and reloaded models on the held-out rows."""
    out = session.run_dir(spark, "save_and_reload_models")
    test, fitted = train_ensemble(spark, folder, out)
    # Reload through a separate session: nothing is shared but the saved files.
    reloaded = load_models(spark.newSession(), out, ALL_MODELS)
    for m in reloaded:
        m.name = "re_" + m.name
    scored = M.score_models(M.score_models(test, fitted), reloaded)
    return scored.agg(*[F.struct(F.count("*").alias("rows"), F.sum(
        (F.col(n) != F.col("re_" + n)).cast("long")).alias("mismatches")).alias(n)
        for n in ALL_MODELS]).select(F.explode(F.array(*[
            F.struct(F.lit(n).alias("model"), F.col(f"{n}.rows").alias("rows"),
                     F.coalesce(F.col(f"{n}.mismatches"), F.lit(0)).alias("mismatches"))
            for n in ALL_MODELS])).alias("r")).select("r.*")


def score_features(docs: DataFrame, stop_words: list[str], allow_digits: bool = False,
                   text_col: str = "value") -> DataFrame:
    """Presence features of raw texts, by the class-corpus featuriser."""
    return features.presence_features(
        features.featurize(docs, stop_words, allow_digits, in_col=text_col))


def score_presence_nb(spark: SparkSession, folder: str) -> DataFrame:
    """Every text to score, labelled by presence naive Bayes on the whole corpus."""
    model = M.presence_nb_model(presence(spark, folder))
    lines = read_table(spark, folder, "score_lines")
    feats = score_features(lines, TJ.english_stop_words(spark, folder))
    scored = M.score_models(feats, [model])
    prob = 1.0 / (1.0 + F.exp(F.col("presence_nb_s0") - F.col("presence_nb_s1")))
    return scored.select("line_id", "target", F.col("presence_nb").alias("prediction"),
                         prob.alias("prob_pos"))


def _verdicts(spark, folder, voters, text_col="value", source=None):
    lines = source if source is not None else read_table(spark, folder, "score_lines")
    feats = score_features(lines, voters[0].settings.get("stop_words")
                           or TJ.english_stop_words(spark, folder),
                           bool(voters[0].settings.get("allow_digits", False)), text_col)
    return _with_vote(M.score_models(feats, voters))


def score_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Five-model vote and confidence for every text to score."""
    train, _ = split_presence(spark, folder)
    voters = fit_models(train, VOTERS)
    return _verdicts(spark, folder, voters).select("line_id", "target", "sentiment",
                                                    "confidence")


def score_candidate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts per candidate file, written as fully quoted CSV and read back."""
    out = session.run_dir(spark, "score_candidate_files")
    train_ensemble(spark, folder, out)
    voters = load_models(spark, out, VOTERS)
    verdicts = _verdicts(spark, folder, voters).select(
        "target", "line_id", F.col("value").alias("text"), "sentiment", "confidence")
    write_verdicts(verdicts, f"{out}/verdicts")
    return read_verdicts(spark, f"{out}/verdicts")


def dataset_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write presence features, read them back and count differences."""
    out = session.run_dir(spark, "dataset_round_trip")
    docs = presence(spark, folder)
    docs.write.mode("overwrite").parquet(f"{out}/features")
    back = spark.read.parquet(f"{out}/features")
    a = docs.select("line_id", F.struct("label", "features").alias("a"))
    b = back.select("line_id", F.struct("label", "features").alias("b"))
    diff = a.join(b, "line_id", "full_outer").filter(
        F.col("a").isNull() | F.col("b").isNull() | ~F.col("a").eqNullSafe(F.col("b")))
    return spark.range(1).select(
        F.lit(docs.count()).alias("rows_written"), F.lit(back.count()).alias("rows_read"),
        F.lit(diff.count()).alias("differing"))


def export_class_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Rated rows written as one text folder per polarity, read back line by line."""
    out = session.run_dir(spark, "export_class_corpus")
    rated = read_table(spark, folder, "rated_texts")
    rows = corpus.class_corpus_rows(rated)
    corpus.rated_rows_left_out(rated).write.mode("overwrite").parquet(f"{out}/left_out")
    rows.select("polarity", "text").write.mode("overwrite").partitionBy("polarity").text(
        f"{out}/corpus")
    return rows


def vote_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Majority of five hash-derived stand-in votes per labelled line."""
    docs = TJ.labelled_docs(spark, folder)
    cols = []
    for k in range(1, 6):
        h = F.substring(F.md5(F.concat(F.lit(f"{k}:"), F.col("line_id").cast("string"))), 1, 1)
        cols.append(F.when(h.isin(list("01234567")), 1.0).otherwise(0.0).alias(f"v{k}"))
    voted = docs.select("line_id", *cols)
    pos, sentiment, confidence = M.vote([f"v{k}" for k in range(1, 6)])
    return voted.select("line_id", pos.alias("pos_votes"), sentiment.alias("sentiment"),
                        confidence.alias("confidence"))


# ------------------------------------------------------------------ labelled shards

def cleaned_shards(spark: SparkSession, folder: str) -> DataFrame:
    docs = TJ.labelled_docs(spark, folder)
    return cleaning.clean_texts(docs, TJ.stop_lists(spark, folder),
                                read_table(spark, folder, "lexicon")).select(
        "line_id", "shard", "id", "label", "raw_text", "text")


def clean_labelled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned English shard rows, written as a tab-separated checkpoint and reloaded.

    The checkpoint holds text, id and label; where each row came from is kept beside it.
    """
    out = session.run_dir(spark, "clean_labelled_shards")
    write_cleaned_checkpoint(spark, folder, out)
    key = F.sha2("text", 256).alias("key")
    reloaded = corpus.reload_cleaned(spark, f"{out}/checkpoint_tsv").distinct().select("text", "id", "label", key)
    return (spark.read.parquet(f"{out}/origins").join(reloaded, ["key", "id", "label"])
            .select("line_id", "shard", "id", "label", "raw_text", "text"))


def write_cleaned_checkpoint(spark: SparkSession, folder: str, out: str) -> None:
    """Clean the labelled shards once and write ``out/checkpoint_tsv``, with rejected lines in ``out/quarantine``."""
    lines = read_table(spark, folder, "labelled_lines")
    corpus.rejected_labelled_lines(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    cleaned_shards(spark, folder).write.mode("overwrite").parquet(f"{out}/cleaned")
    cleaned = spark.read.parquet(f"{out}/cleaned")
    cleaned.select(F.sha2("text", 256).alias("key"), "line_id", "shard", "id", "label", "raw_text").write.mode(
        "overwrite").parquet(f"{out}/origins")
    corpus.write_cleaned(cleaned, f"{out}/checkpoint_tsv")


def _hashed_docs(docs: DataFrame) -> DataFrame:
    return features.with_bucket_counts(features.split_words(docs))


def fit_hashed_nb(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed multinomial NB (smoothing 1) on labelled rows with label 0 or 1."""
    docs = _hashed_docs(TJ.labelled_docs(spark, folder).filter(F.col("label").isin(0.0, 1.0)))
    model = hashed_nb.fit(hashed_nb.explode_counts(docs), M.class_sizes(docs), 1.0)
    return hashed_nb.model_rows(model)


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Training-set accuracy and weighted precision, recall, F1 of the hashed NB."""
    docs = _hashed_docs(TJ.labelled_docs(spark, folder).filter(
        F.col("label").isin(0.0, 1.0))).cache()
    ex = hashed_nb.explode_counts(docs)
    model = hashed_nb.fit(ex, M.class_sizes(docs), 1.0)
    pred = hashed_nb.predict(model, ex, docs.select("line_id", "label"))
    return evaluation.metrics_frame(spark, evaluation.metrics_from_confusion(
        evaluation.confusion(pred)))


def _hashed_split(spark, folder):
    cleaned = cleaned_shards(spark, folder).filter(F.col("label").isin(0.0, 1.0))
    dedup = corpus.dedup_corpus(cleaned.select("text", "label", "id", "line_id"))
    parts = corpus.split_per_class(dedup, 0.6, 7)
    docs = dedup.select("line_id", "text", "label").join(parts.select("line_id", "part"),
                                                          "line_id")
    return _hashed_docs(docs).cache()


def tune_smoothing(spark: SparkSession, folder: str) -> DataFrame:
    """Four-fold cross-validated weighted F1 for smoothing 0.0 and 1.0.

    Rows are those of the raw corpus's training part, with their cleaned text.
    """
    train = TJ.split_per_class(spark, folder).filter(F.col("part") == "train")
    cleaned = cleaned_shards(spark, folder).select("line_id", "text", "label")
    docs = _hashed_docs(cleaned.join(train, "line_id", "left_semi")).cache()
    scores = hashed_nb.cross_validate(docs, [0.0, 1.0], folds=4, seed=7)
    best = max(scores.items(), key=lambda kv: (kv[1], kv[0]))[0]
    return spark.createDataFrame([(s, f, s == best) for s, f in sorted(scores.items())],
                                 "smoothing double, avg_f1 double, chosen boolean")


def _train_hashed(spark, folder):
    docs = _hashed_split(spark, folder)
    train = docs.filter(F.col("part") == "train")
    test = docs.filter(F.col("part") == "test")
    scores = hashed_nb.cross_validate(train, [0.0, 1.0], folds=4, seed=7)
    best = max(scores.items(), key=lambda kv: (kv[1], kv[0]))[0]
    model = hashed_nb.fit(hashed_nb.explode_counts(train), M.class_sizes(train), best)
    pred = hashed_nb.predict(model, hashed_nb.explode_counts(test),
                             test.select("line_id", "text", "label"))
    return model, pred, best


def train_hashed_text_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out metrics of the tuned hashed NB, plus the chosen smoothing."""
    out = session.run_dir(spark, "train_hashed_text_model")
    model, pred, best = _train_hashed(spark, folder)
    hashed_nb.model_rows(model).write.mode("overwrite").parquet(f"{out}/model")
    pred = pred.cache()
    for lab in (0.0, 1.0):
        pred.filter(F.col("label") == lab).select("text", "label", "prediction").show(5)
    metrics = evaluation.metrics_from_confusion(evaluation.confusion(pred))
    metrics["smoothing"] = best
    return evaluation.metrics_frame(spark, metrics)


def held_out_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The tuned hashed model's predictions on held-out rows, label 0.0 first."""
    _, pred, _ = _train_hashed(spark, folder)
    return pred.select("line_id", "text", "label", "prediction").orderBy("label", "line_id")


def compare_idf_weighting(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the hashed naive Bayes gains from inverse document frequencies, on the cleaned checkpoint."""
    out = session.run_dir(spark, "compare_idf_weighting")
    write_cleaned_checkpoint(spark, folder, out)
    return idf_comparison(corpus.reload_cleaned(spark, f"{out}/checkpoint_tsv"))


def idf_comparison(cleaned: DataFrame, seed: int = 7) -> DataFrame:
    """Held-out metrics and chosen smoothing of the model on counts and on counts times IDF.

    ``cleaned`` has text and label. Each (text, label) counts once; 60 percent of them train
    both models. Document frequencies come from training rows only.
    """
    spark = cleaned.sparkSession
    rows = cleaned.where(F.col("label").isin(0.0, 1.0)).select("text", "label").distinct()
    keyed = rows.withColumn("line_id", F.xxhash64("text", "label"))
    part = F.when(corpus.unit_hash(seed, F.col("line_id")) < 0.6, "train").otherwise("test")
    docs = _hashed_docs(keyed.withColumn("part", part)).select("line_id", "label", "part", "bc").cache()
    train, test = docs.where("part = 'train'"), docs.where("part = 'test'")
    weights = features.tf_idf_weights(hashed_nb.explode_counts(train), train.count(), 3).cache()
    found = []
    for name, idf in (("counts", None), ("idf", weights)):
        scores = hashed_nb.cross_validate(train, [0.0, 1.0], folds=4, seed=seed, weights=idf)
        best = max(scores.items(), key=lambda kv: (kv[1], kv[0]))[0]
        model = hashed_nb.fit(hashed_nb.explode_counts(train, weights=idf), M.class_sizes(train), best)
        pred = hashed_nb.predict(model, hashed_nb.explode_counts(test, weights=idf), test.select("line_id", "label"))
        metrics = evaluation.metrics_from_confusion(evaluation.confusion(pred)) | {"smoothing": best}
        found += [(name, metric, float(value)) for metric, value in metrics.items()]
    docs.unpersist()
    weights.unpersist()
    return spark.createDataFrame(found, "features string, metric string, value double")


# ------------------------------------------------------------------ reference SQL
# DuckDB statement computing the same rows as vote_verdicts (see text_jobs for the
# labelled-row parsing it builds on).

VOTE_VERDICTS_SQL = "WITH docs AS (" + TJ.LABELLED_ROWS_SQL + r"""),
votes AS (
    SELECT line_id,
           (SELECT count(*) FROM range(1, 6) k(k)
            WHERE substr(md5(CAST(k AS VARCHAR) || ':' || CAST(line_id AS VARCHAR)), 1, 1)
                  IN ('0', '1', '2', '3', '4', '5', '6', '7')) AS pos_votes
    FROM docs
)
SELECT line_id, CAST(pos_votes AS INTEGER) AS pos_votes,
       CASE WHEN pos_votes * 2 > 5 THEN 'pos' ELSE 'neg' END AS sentiment,
       CASE WHEN pos_votes * 2 > 5 THEN pos_votes / 5.0 ELSE (5 - pos_votes) / 5.0 END
       AS confidence
FROM votes
"""
