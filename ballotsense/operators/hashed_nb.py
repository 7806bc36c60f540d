"""Multinomial naive Bayes over hashed word counts, with smoothing chosen by k-fold CV.

Fitting is an aggregation of bucket counts by label. Cross-validation does not refit k
times: it aggregates counts once in total and once per fold, and a held-out document of
fold f is scored with (total - fold f) counts, which is exactly the model trained on the
other folds. Every candidate smoothing is scored in the same pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .evaluation import metrics_from_confusion
from .features import NUM_HASH_BUCKETS

NEG_INF = float("-inf")


def _safe_log(x: Column) -> Column:
    """Natural log with log(0) = -infinity (Spark's log gives null there)."""
    return F.when(x > 0, F.log(x)).otherwise(F.lit(NEG_INF))


def explode_counts(docs: DataFrame, extra: list[str] | None = None,
                   weights: DataFrame | None = None) -> DataFrame:
    """(line_id, label, [extra], bucket, count) rows from a ``bc`` struct column.

    With ``weights`` (bucket, idf; one row per bucket at most), counts are multiplied by the
    bucket's weight, and buckets without one are left out.
    """
    keep = ["line_id", "label"] + (extra or [])
    rows = docs.select(*keep, F.explode(F.arrays_zip(
        F.col("bc.buckets").alias("bucket"), F.col("bc.counts").alias("count"))).alias("e")
    ).select(*keep, "e.bucket", "e.count")
    if weights is None:
        return rows
    return rows.join(F.broadcast(weights.select("bucket", "idf")), "bucket").select(
        *keep, "bucket", (F.col("count") * F.col("idf")).alias("count")).where("count > 0")


@dataclass
class HashedNB:
    """log_theta per (bucket, class) plus the value for buckets unseen in a class."""

    table: DataFrame  # bucket, lt0, lt1
    prior: tuple[float, float]
    unseen: tuple[float, float]
    smoothing: float
    num_buckets: int


def fit(exploded: DataFrame, n: tuple[int, int], smoothing: float = 1.0,
        num_buckets: int = NUM_HASH_BUCKETS) -> HashedNB:
    """Fit on exploded bucket counts; ``n`` = documents per class."""
    per_bucket = exploded.groupBy("bucket").agg(
        F.sum(F.when(F.col("label") == 0.0, F.col("count")).otherwise(0)).alias("c0"),
        F.sum(F.when(F.col("label") == 1.0, F.col("count")).otherwise(0)).alias("c1")).cache()
    tot = per_bucket.agg(F.sum("c0").alias("t0"), F.sum("c1").alias("t1")).first()
    t = (float(tot.t0 or 0), float(tot.t1 or 0))
    denom = (t[0] + num_buckets * smoothing, t[1] + num_buckets * smoothing)
    table = per_bucket.select(
        "bucket", "c0", "c1",
        _safe_log((F.col("c0") + smoothing) / F.lit(denom[0])).alias("lt0"),
        _safe_log((F.col("c1") + smoothing) / F.lit(denom[1])).alias("lt1"))
    total = n[0] + n[1]
    prior = tuple(math.log((n[c] + smoothing) / (total + 2 * smoothing))
                  if n[c] + smoothing > 0 else NEG_INF for c in (0, 1))
    unseen = tuple(math.log(smoothing / denom[c]) if smoothing > 0 and denom[c] > 0
                   else NEG_INF for c in (0, 1))
    return HashedNB(table, prior, unseen, smoothing, num_buckets)


def model_rows(model: HashedNB) -> DataFrame:
    """(bucket, label, log_theta, log_prior) for every bucket seen in training."""
    rows = [F.struct(F.lit(float(c)).alias("label"), F.col(f"lt{c}").alias("log_theta"),
                     F.lit(model.prior[c]).alias("log_prior")) for c in (0, 1)]
    return model.table.select(F.col("bucket").cast("int"), F.explode(F.array(*rows)).alias("r")
                              ).select("bucket", "r.*")


def predict(model: HashedNB, exploded: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``prediction`` to ``docs`` (needs ``line_id``); ties go to 0.0."""
    # At most num_buckets rows: small enough to broadcast whatever the corpus size.
    theta = F.broadcast(model.table.select("bucket", "lt0", "lt1"))
    sums = (exploded.select("line_id", "bucket", "count").join(theta, "bucket", "left")
            .groupBy("line_id").agg(
                F.sum(F.col("count") * F.coalesce("lt0", F.lit(model.unseen[0]))).alias("s0"),
                F.sum(F.col("count") * F.coalesce("lt1", F.lit(model.unseen[1]))).alias("s1")))
    s0 = F.lit(model.prior[0]) + F.coalesce("s0", F.lit(0.0))
    s1 = F.lit(model.prior[1]) + F.coalesce("s1", F.lit(0.0))
    return (docs.join(sums, "line_id", "left")
            .withColumn("prediction", F.when(s1 > s0, 1.0).otherwise(0.0))
            .drop("s0", "s1"))


def fold_of(seed: int, folds: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col("line_id")), F.lit(folds)).cast("int")


def cross_validate(docs: DataFrame, smoothings: list[float], folds: int = 4, seed: int = 7,
                   num_buckets: int = NUM_HASH_BUCKETS,
                   weights: DataFrame | None = None) -> dict[float, float]:
    """Average held-out weighted F1 per smoothing over ``folds`` disjoint hashed folds.

    ``docs`` has ``line_id``, ``label`` and ``bc``; for ``weights`` see :func:`explode_counts`.
    """
    with_fold = docs.withColumn("fold", fold_of(seed, folds))
    ex = explode_counts(with_fold, ["fold"], weights).cache()
    is0 = F.col("label") == 0.0
    total = ex.groupBy("bucket").agg(
        F.sum(F.when(is0, F.col("count")).otherwise(0)).alias("a0"),
        F.sum(F.when(~is0, F.col("count")).otherwise(0)).alias("a1"))
    per_fold = ex.groupBy("fold", "bucket").agg(
        F.sum(F.when(is0, F.col("count")).otherwise(0)).alias("f0"),
        F.sum(F.when(~is0, F.col("count")).otherwise(0)).alias("f1"))
    t_fold = {(r.fold, r.label): float(r.t) for r in
              ex.groupBy("fold", "label").agg(F.sum("count").alias("t")).collect()}
    n_fold = {(r.fold, r.label): int(r["count"]) for r in
              with_fold.groupBy("fold", "label").count().collect()}
    t_all = {c: sum(v for (f, lab), v in t_fold.items() if lab == c) for c in (0.0, 1.0)}
    n_all = {c: sum(v for (f, lab), v in n_fold.items() if lab == c) for c in (0.0, 1.0)}

    rows = []
    for f in range(folds):
        for s in smoothings:
            tr_t = [t_all[c] - t_fold.get((f, c), 0.0) for c in (0.0, 1.0)]
            tr_n = [n_all[c] - n_fold.get((f, c), 0) for c in (0.0, 1.0)]
            rows.append((f, float(s),
                         tr_t[0] + num_buckets * s, tr_t[1] + num_buckets * s,
                         _log_or_inf((tr_n[0] + s) / max(sum(tr_n) + 2 * s, 1e-300)),
                         _log_or_inf((tr_n[1] + s) / max(sum(tr_n) + 2 * s, 1e-300))))
    params = docs.sparkSession.createDataFrame(
        rows, "fold int, smoothing double, d0 double, d1 double, p0 double, p1 double")
    # Both count tables have at most (folds + 1) * num_buckets rows: a proven bound.
    held = (ex.join(F.broadcast(total), "bucket").join(F.broadcast(per_fold), ["fold", "bucket"])
            .join(F.broadcast(params), "fold"))
    c0 = F.col("a0") - F.col("f0")
    c1 = F.col("a1") - F.col("f1")
    lt0 = _safe_log((c0 + F.col("smoothing")) / F.col("d0"))
    lt1 = _safe_log((c1 + F.col("smoothing")) / F.col("d1"))
    scored = held.groupBy("line_id", "label", "fold", "smoothing").agg(
        (F.first("p0") + F.sum(F.col("count") * lt0)).alias("s0"),
        (F.first("p1") + F.sum(F.col("count") * lt1)).alias("s1"))
    pred = scored.withColumn("prediction", F.when(F.col("s1") > F.col("s0"), 1.0).otherwise(0.0))
    conf = pred.groupBy("smoothing", "fold", "label", "prediction").count().collect()
    ex.unpersist()
    by_run: dict[tuple, dict] = {}
    for r in conf:
        by_run.setdefault((r.smoothing, r.fold), {})[(r.label, r.prediction)] = r["count"]
    result = {}
    for s in smoothings:
        f1s = [metrics_from_confusion(by_run[(float(s), f)])["weighted_f1"]
               for f in range(folds) if (float(s), f) in by_run]
        result[float(s)] = sum(f1s) / len(f1s) if f1s else 0.0
    return result


def _log_or_inf(x: float) -> float:
    return math.log(x) if x > 0 else NEG_INF
