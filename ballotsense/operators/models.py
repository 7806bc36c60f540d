"""Classifiers over presence features, and a scorer that applies several at once.

Every binary model here scores a document as ``score_c = base_c + sum of w_c(t)`` over
the distinct known terms ``t`` it contains, for classes ``c`` in {0, 1}; the prediction
is the class with the higher score, exact ties going to 0. A model is therefore a small
weight table ``(term, w0, w1)`` plus two constants, which is how models are saved, and
several models can be applied in one join and one aggregation.

* Naive Bayes variants are closed-form aggregations over ``(term, label)``.
* Logistic regression and the squared-hinge support vector classifier (which Spark ML does
  not offer) are fitted by L-BFGS, with loss and gradient over all documents computed by a
  distributed job per step. A bounded sample (``FIRST_ROWS``) gives the start and, for
  logistic regression, the curvature, so few such steps are left. The squared hinge's curvature
  jumps wherever a document crosses the margin, so it is minimised by Newton steps on all
  documents, each as long as it lowers the loss.
* The SGD classifier takes subgradient steps on the hinge loss row by row within each
  partition and averages the partitions' weights after every pass.
"""

from __future__ import annotations

import json
import math
from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_TERMS = 2_000_000
INTERCEPT = "(intercept)"


@dataclass
class LinearModel:
    """``score_c = base[c] + sum of weights.w<c>`` over a document's known terms."""

    name: str
    base0: float
    base1: float
    weights: DataFrame  # term, w0, w1
    settings: dict = field(default_factory=dict)

    def save(self, path: str) -> None:
        self.weights.write.mode("overwrite").parquet(f"{path}/weights")
        meta = {"name": self.name, "base0": self.base0, "base1": self.base1,
                "settings": self.settings}
        spark = self.weights.sparkSession
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode(
            "overwrite").text(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "LinearModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        return LinearModel(meta["name"], meta["base0"], meta["base1"],
                           spark.read.parquet(f"{path}/weights"), meta.get("settings", {}))


# ---------------------------------------------------------------- class statistics

def class_sizes(docs: DataFrame) -> tuple[int, int]:
    """(n_0, n_1): documents per label."""
    counts = {r.label: r["count"] for r in docs.groupBy("label").count().collect()}
    return int(counts.get(0.0, 0)), int(counts.get(1.0, 0))


def term_doc_counts(docs: DataFrame) -> DataFrame:
    """Per term: d0, d1 = documents of each label containing it."""
    return (docs.select("label", F.explode("features").alias("term"))
            .groupBy("term")
            .agg(F.sum((F.col("label") == 0.0).cast("long")).alias("d0"),
                 F.sum((F.col("label") == 1.0).cast("long")).alias("d1")))


def _long_form(wide: DataFrame, cols: dict[str, tuple]) -> DataFrame:
    """Melt per-class columns into one row per (term, label)."""
    rows = [F.struct(F.lit(float(lab)).alias("label"),
                     *[c[lab].alias(name) for name, c in cols.items()])
            for lab in (0, 1)]
    return wide.select("term", F.explode(F.array(*rows)).alias("r")).select("term", "r.*")


# ---------------------------------------------------------------- naive Bayes

def presence_nb_table(docs: DataFrame) -> tuple[DataFrame, int, int]:
    """Presence-only naive Bayes: P(c) = (n_c + .5)/(N + 1), P(w|c) = (d_cw + .5)/(n_c + 1).

    Returns the (term, label, docs, log_prob, log_prior) table and the class sizes.
    """
    n0, n1 = class_sizes(docs)
    n = n0 + n1
    wide = term_doc_counts(docs)
    nc = (F.lit(n0), F.lit(n1))
    d = (F.col("d0"), F.col("d1"))
    prior = (math.log((n0 + 0.5) / (n + 1)), math.log((n1 + 0.5) / (n + 1)))
    table = _long_form(wide, {
        "docs": d,
        "log_prob": tuple(F.log((d[c] + 0.5) / (nc[c] + 1.0)) for c in (0, 1)),
        "log_prior": tuple(F.lit(prior[c]) for c in (0, 1)),
    })
    return table, n0, n1


def presence_nb_model(docs: DataFrame) -> LinearModel:
    table, n0, n1 = presence_nb_table(docs)
    n = n0 + n1
    w = _wide(table, "log_prob")
    return LinearModel("presence_nb", math.log((n0 + 0.5) / (n + 1)),
                       math.log((n1 + 0.5) / (n + 1)), w)


def multinomial_nb_table(docs: DataFrame) -> DataFrame:
    """Add-one multinomial NB on presence: ln((d_cw + 1) / (T_c + |V|))."""
    n0, n1 = class_sizes(docs)
    n = n0 + n1
    wide = term_doc_counts(docs).cache()
    stats = wide.agg(F.count("*").alias("v"), F.sum("d0").alias("t0"),
                     F.sum("d1").alias("t1")).first()
    v, t0, t1 = int(stats.v), int(stats.t0 or 0), int(stats.t1 or 0)
    theta = (F.log((F.col("d0") + 1.0) / F.lit(float(t0 + v))),
             F.log((F.col("d1") + 1.0) / F.lit(float(t1 + v))))
    prior = (math.log((n0 + 1) / (n + 2)), math.log((n1 + 1) / (n + 2)))
    return _long_form(wide, {"log_theta": theta,
                             "log_prior": tuple(F.lit(p) for p in prior)})


def multinomial_nb_model(docs: DataFrame) -> LinearModel:
    table = multinomial_nb_table(docs)
    w = _wide(table, "log_theta")
    p = _priors(table)
    return LinearModel("multinomial_nb", p[0], p[1], w)


def bernoulli_nb_table(docs: DataFrame) -> DataFrame:
    """Add-one Bernoulli NB: p = (d_cw + 1)/(n_c + 2); absent terms count as evidence."""
    n0, n1 = class_sizes(docs)
    n = n0 + n1
    wide = term_doc_counts(docs)
    p = ((F.col("d0") + 1.0) / F.lit(n0 + 2.0), (F.col("d1") + 1.0) / F.lit(n1 + 2.0))
    prior = (math.log((n0 + 1) / (n + 2)), math.log((n1 + 1) / (n + 2)))
    return _long_form(wide, {
        "log_present": tuple(F.log(p[c]) for c in (0, 1)),
        "log_absent": tuple(F.log(1.0 - p[c]) for c in (0, 1)),
        "log_prior": tuple(F.lit(x) for x in prior),
    })


def bernoulli_nb_model(docs: DataFrame) -> LinearModel:
    table = bernoulli_nb_table(docs)
    delta = table.withColumn("d", F.col("log_present") - F.col("log_absent"))
    w = _wide(delta, "d")
    absent = {r.label: r.s for r in table.groupBy("label").agg(
        F.sum("log_absent").alias("s")).collect()}
    p = _priors(table)
    return LinearModel("bernoulli_nb", p[0] + float(absent.get(0.0, 0.0)),
                       p[1] + float(absent.get(1.0, 0.0)), w)


def _wide(table: DataFrame, value: str) -> DataFrame:
    return table.groupBy("term").agg(
        F.sum(F.when(F.col("label") == 0.0, F.col(value))).alias("w0"),
        F.sum(F.when(F.col("label") == 1.0, F.col(value))).alias("w1"))


def _priors(table: DataFrame) -> tuple[float, float]:
    rows = {r.label: r.p for r in table.groupBy("label").agg(
        F.first("log_prior").alias("p")).collect()}
    return float(rows.get(0.0, float("-inf"))), float(rows.get(1.0, float("-inf")))


def informative_features(table: DataFrame, k: int = 15) -> DataFrame:
    """Top ``k`` terms by likelihood ratio between classes (terms seen in both)."""
    wide = table.groupBy("term").agg(
        F.max(F.when(F.col("label") == 0.0, F.col("docs"))).alias("d0"),
        F.max(F.when(F.col("label") == 1.0, F.col("docs"))).alias("d1"),
        F.max(F.when(F.col("label") == 0.0, F.exp("log_prob"))).alias("p0"),
        F.max(F.when(F.col("label") == 1.0, F.exp("log_prob"))).alias("p1"))
    cand = wide.filter((F.col("d0") > 0) & (F.col("d1") > 0)).select(
        "term",
        F.when(F.col("p1") > F.col("p0"), "pos").when(F.col("p0") > F.col("p1"), "neg")
        .otherwise("none").alias("favours"),
        (F.greatest("p0", "p1") / F.least("p0", "p1")).alias("ratio"))
    top = cand.orderBy(F.col("ratio").desc(), F.col("term")).limit(k)
    from .ranking import top_k_per_group

    return top_k_per_group(top.withColumn("_g", F.lit(0)), ["_g"],
                           [F.col("ratio").desc(), F.col("term")], k).select(
        F.col("rank").cast("int"), "term", "favours", "ratio")


# ---------------------------------------------------------------- vectorised linear models

def _coef_model(spark: SparkSession, name: str, vocabulary: list[str], coef, intercept: float,
                settings: dict) -> LinearModel:
    pdf = pd.DataFrame({"term": vocabulary, "w0": 0.0, "w1": np.asarray(coef, dtype=float)})
    weights = spark.createDataFrame(pdf, "term string, w0 double, w1 double")
    return LinearModel(name, 0.0, float(intercept), weights, settings)


def coefficient_table(model: LinearModel) -> DataFrame:
    """(term, coefficient) rows plus '(intercept)'."""
    spark = model.weights.sparkSession
    icpt = spark.createDataFrame([(INTERCEPT, model.base1 - model.base0)],
                                 "term string, coefficient double")
    return model.weights.select("term", (F.col("w1") - F.col("w0")).alias("coefficient")
                                ).unionByName(icpt)


#: Partitions whose gradients are added without a shuffle.
FEW_PARTITIONS = 4


def index_documents(docs: DataFrame, vocab_bc) -> DataFrame:
    """Cache documents as (line_id, y in {-1, +1}, term indices) over a vocabulary.

    The lookup runs once; every later optimisation pass reads the cached integer arrays.
    """
    def lookup(batches):
        for rows in batches:
            terms, doc = flat_lists(rows.column("features"))
            found = vocab_bc.value.get_indexer(terms)
            known = found >= 0
            ends = np.cumsum(np.bincount(doc[known], minlength=rows.num_rows))
            yield pa.RecordBatch.from_pydict({
                "line_id": rows.column("line_id"),
                "y": np.asarray(rows.column("label"), dtype=float) * 2.0 - 1.0,
                "idx": pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()),
                                                pa.array(found[known], pa.int32()))})

    return docs.select("line_id", "label", "features").mapInArrow(
        lookup, "line_id long, y double, idx array<int>")


def flat_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The entries of all lists in one array, and the list that holds each."""
    lens = np.asarray(pc.list_value_length(lists), dtype=np.int64)
    return np.asarray(pc.list_flatten(lists)), np.repeat(np.arange(len(lens)), lens)


def flat_rows(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Term indices of all documents in one array, the document of each, and every document's y."""
    idx, doc = flat_lists(rows.column("idx"))
    return idx.astype(np.int64), doc, np.asarray(rows.column("y"), dtype=float)


def packed(data: DataFrame) -> DataFrame:
    """Indexed documents with those of a batch in one row, as they are if they already were.

    The row holds the arrays of ``flat_rows`` as bytes, so that a pass need not convert every list.
    """
    if data.columns == ["terms", "docs", "ys"]:
        return data

    def pack(batches):
        for rows in batches:
            idx, doc, y = flat_rows(rows)
            yield pa.RecordBatch.from_pydict({"terms": [idx.astype(np.int32).tobytes()],
                                              "docs": [doc.astype(np.int32).tobytes()], "ys": [y.tobytes()]})

    return data.select("y", "idx").mapInArrow(pack, "terms binary, docs binary, ys binary")


def unpacked(rows: pa.RecordBatch):
    """``flat_rows`` of each batch that ``packed`` put in a row."""
    for terms, docs, ys in zip(*rows.columns):
        yield (np.frombuffer(terms.as_buffer(), np.int32).astype(np.int64),
               np.frombuffer(docs.as_buffer(), np.int32).astype(np.int64), np.frombuffer(ys.as_buffer()))


def loss_and_gradient(w: np.ndarray, idx: np.ndarray, doc: np.ndarray, y: np.ndarray, loss: str):
    """Summed loss and gradient over some documents (intercept last)."""
    v = len(w) - 1
    z = y * (np.bincount(doc, weights=w[idx], minlength=len(y)) + w[v])
    if loss == "squared_hinge":
        slack = np.maximum(0.0, 1.0 - z)
        total, coef = slack @ slack, -2.0 * y * slack
    else:
        total, coef = np.logaddexp(0.0, -z).sum(), -y / (1.0 + np.exp(np.minimum(z, 700.0)))
    return total, np.append(np.bincount(idx, weights=coef[doc], minlength=v), coef.sum())


def curvature(z: np.ndarray, loss: str) -> np.ndarray:
    """Second derivative of the loss at each margin ``z``."""
    if loss == "squared_hinge":
        return 2.0 * (z < 1.0)
    e = np.exp(-np.minimum(np.abs(z), 700.0))
    return e / (1.0 + e) ** 2


def _sum_over_documents(data: DataFrame, sums_of, size: int, num_parts: int) -> np.ndarray:
    """One distributed pass over indexed documents: the sum of ``sums_of(idx, doc, y)`` over all batches.

    Each partition computes its sums with numpy. Spark adds them up by term, so
    that one vector comes back however many partitions there are; those of a few partitions
    come back as they are, which saves small inputs a shuffle.
    """
    def part(batches):
        out = np.zeros(size)
        for rows in batches:
            for documents in unpacked(rows):
                out += sums_of(*documents)
        used = np.flatnonzero(out)
        yield pa.RecordBatch.from_pydict({"i": used, "g": out[used]})

    sums = packed(data).mapInArrow(part, "i long, g double")
    if num_parts > FEW_PARTITIONS:
        sums = sums.groupBy("i").agg(F.sum("g").alias("g"))
    found = sums.toArrow()
    return np.bincount(found.column("i").to_numpy(), weights=found.column("g").to_numpy(), minlength=size)


def _partial_gradients(data: DataFrame, w_bc, loss: str, num_parts: int):
    """One distributed pass over indexed documents: loss sum, gradient, row count."""
    v = len(w_bc.value) - 1

    def sums_of(idx, doc, y):
        total, grad = loss_and_gradient(w_bc.value, idx, doc, y, loss)
        return np.append(grad, [total, len(y)])

    total = _sum_over_documents(data, sums_of, v + 3, num_parts)
    return float(total[v + 1]), total[:v + 1], float(total[v + 2])


def _objective(data, w, loss, n, spark, num_parts):
    """(1/N) * sum loss + |w|^2 / (2N), and its gradient (intercept unpenalised)."""
    w_bc = spark.sparkContext.broadcast(w)
    try:
        total, g, _ = _partial_gradients(data, w_bc, loss, num_parts)
    finally:
        w_bc.destroy()
    reg = np.append(w[:-1], 0.0)
    return total / n + 0.5 * float(reg @ reg) / n, g / n + reg / n


def conjugate_gradients(times, solve, g: np.ndarray, accuracy: float) -> np.ndarray:
    """Solve ``times(x) = g`` for a positive definite matrix, of which ``solve`` is about the inverse.

    Ends when the squared residual, weighed by ``solve``, is below ``accuracy`` of its start.
    """
    x, left = np.zeros_like(g), g
    p = z = solve(left)
    size = first = left @ z
    for _ in range(500):
        if size <= accuracy * first:
            break
        hp = times(p)
        a = (left @ p) / (p @ hp)
        x, left = x + a * p, left - a * hp
        z = solve(left)
        p = z - a * (hp @ z) / size * p
        size = left @ z
    return x


def _newton_step(docs: IndexedDocs, w: np.ndarray, g: np.ndarray, loss: str, n: int) -> np.ndarray:
    """The inverse Hessian of all documents at ``w`` times ``g``; each product with the Hessian is one pass."""
    context, v = docs.spark.sparkContext, len(w) - 1
    w_bc = context.broadcast(w)

    def times(p):
        p_bc = context.broadcast(p)

        def sums_of(idx, doc, y):
            by_doc = [np.bincount(doc, weights=x[idx], minlength=len(y)) + x[v] for x in (w_bc.value, p_bc.value)]
            part = curvature(y * by_doc[0], loss) * by_doc[1]
            return np.append(np.bincount(idx, weights=part[doc], minlength=v), part.sum())

        try:
            return (_sum_over_documents(docs.data, sums_of, v + 1, docs.parts) + p) / n
        finally:
            p_bc.destroy()

    try:
        # Terms are in a document or not, so the intercept's column is also the diagonal.
        diagonal = times(np.append(np.zeros(v), 1.0)) + np.append(np.full(v, 1.0 / n), 0.0)
        return conjugate_gradients(times, lambda r: r / diagonal, g, 0.01)
    finally:
        w_bc.destroy()


#: Step lengths at which a line search looks at the slope.
STEPS = np.concatenate([[0.0], 2.0 ** np.arange(-12, -4), np.linspace(0.0625, 1.5, 24), [2.0, 4.0, 8.0]])


def squared_hinge_slopes(w: np.ndarray, d: np.ndarray, idx: np.ndarray, doc: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Slope of the summed squared hinge along ``d``, at each of ``STEPS`` from ``w``."""
    z, change = (y * (np.bincount(doc, weights=x[idx], minlength=len(y)) + x[-1]) for x in (w, d))
    return np.array([-2.0 * (change @ np.maximum(0.0, 1.0 - z - s * change)) for s in STEPS])


def _slopes(docs: IndexedDocs, w: np.ndarray, d: np.ndarray) -> np.ndarray:
    """``squared_hinge_slopes`` over all documents, in one pass."""
    both = docs.spark.sparkContext.broadcast((w, d))
    try:
        return _sum_over_documents(docs.data, lambda *rows: squared_hinge_slopes(*both.value, *rows), len(STEPS), docs.parts)
    finally:
        both.destroy()


def newton(gradient, x0: np.ndarray, newton_step, slopes, gtol: float, max_iter: int = 500) -> np.ndarray:
    """Minimise a convex function until no entry of its ``gradient`` is above ``gtol``.

    ``newton_step(x, g)`` is the inverse Hessian at ``x`` times ``g``, and ``slopes(x, d)`` the slope
    along ``d`` at each of ``STEPS``. Each step ends where the slope crosses zero. Only
    gradients are compared, never values of the function, whose rounding errors are larger.
    """
    x, g = x0, gradient(x0)
    for _ in range(max_iter):
        if np.max(np.abs(g)) <= gtol:
            return x
        d = -newton_step(x, g)
        along = slopes(x, d)
        k = int(np.argmax(along > 0)) if along[-1] > 0 else len(STEPS)
        step = STEPS[-1] if k == len(STEPS) else np.interp(0.0, along[k - 1:k + 1], STEPS[k - 1:k + 1]) if k else 1.0
        x = x + step * d
        g = gradient(x)
    raise RuntimeError(f"no convergence within {max_iter} steps: the gradient is {np.max(np.abs(g)):.2g}, above {gtol:.2g}")


def lbfgs(fun, x0: np.ndarray, newton_step, gtol: float, max_iter: int = 500, memory: int = 10) -> np.ndarray:
    """Minimise a smooth convex function until no gradient entry is above ``gtol``.

    L-BFGS, where ``newton_step(x, g)`` estimates the inverse Hessian at ``x`` times ``g``.
    Close to the optimum, values of the function differ by less than their rounding errors.
    There a step counts as good if the slope along it has not grown (the approximate Wolfe
    condition of Hager and Zhang), for gradients stay exact much longer.
    """
    x = x0.copy()
    f, g = fun(x)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iter):
        if np.max(np.abs(g)) <= gtol:
            return x
        q, alphas = g.copy(), []
        for s, y in reversed(past):
            alphas.append((s @ q) / (y @ s))
            q -= alphas[-1] * y
        q = newton_step(x, q)
        for (s, y), a in zip(past, reversed(alphas)):
            q += s * (a - (y @ q) / (y @ s))
        d = -q
        if g @ d >= 0:
            d = -newton_step(x, g)
            past.clear()
        slope, step = g @ d, 1.0
        while True:
            x_new = x + step * d
            f_new, g_new = fun(x_new)
            level = f_new <= f + 1e-12 * abs(f) and g_new @ d <= -(1 - 2e-4) * slope
            if level or f_new <= f + 1e-4 * step * slope:
                break
            step *= 0.5
            if step < 1e-12:
                raise RuntimeError(f"stuck at a gradient of {np.max(np.abs(g)):.2g}, above {gtol:.2g}")
        if (x_new - x) @ (g_new - g) > 0:
            past = [*past, (x_new - x, g_new - g)][-memory:]
        x, f, g = x_new, f_new, g_new
    raise RuntimeError(f"no convergence within {max_iter} steps")


def _document_frequencies(data: DataFrame, v: int) -> np.ndarray:
    """Rows containing each term, plus the row count in the last slot (model-sized)."""
    counts = np.zeros(v + 1)
    rows = (data.select(F.explode("idx").alias("i")).groupBy("i").count().collect())
    for r in rows:
        counts[r.i] = r["count"]
    counts[v] = data.count()
    return counts


def vocabulary_of(docs: DataFrame) -> list[str]:
    """Sorted distinct terms of the documents (model-sized)."""
    return [r.term for r in docs.select(F.explode("features").alias("term")).distinct()
            .orderBy("term").collect()]


ROWS_PER_PASS_PARTITION = 50_000


def sized_for_passes(docs: DataFrame, n: int) -> DataFrame:
    """Repartition an input that many passes will scan: one partition per
    ``ROWS_PER_PASS_PARTITION`` documents, so per-task overhead does not dominate small
    inputs and large inputs still spread over the cluster."""
    return docs.repartition(max(1, -(-n // ROWS_PER_PASS_PARTITION)))


class IndexedDocs:
    """Documents as term indices, cached once for all models that read them many times."""

    def __init__(self, docs: DataFrame):
        self.spark = docs.sparkSession
        self.vocabulary = vocabulary_of(docs)
        self.lookup = self.spark.sparkContext.broadcast(pd.Index(self.vocabulary))
        self.n = docs.count()
        self.rows = index_documents(sized_for_passes(docs, self.n), self.lookup).cache()
        self.data = packed(self.rows).cache()
        self.data.count()
        self.parts = self.data.rdd.getNumPartitions()

    def close(self) -> None:
        self.data.unpersist()
        self.rows.unpersist()
        self.lookup.destroy()


@contextmanager
def indexed(docs: DataFrame | IndexedDocs):
    """``docs`` indexed for the time of a fit, or as they are if they already were."""
    if isinstance(docs, IndexedDocs):
        yield docs
        return
    own = IndexedDocs(docs)
    try:
        yield own
    finally:
        own.close()


#: Documents whose optimum is the starting point for all of them, and whose Hessian guides the steps.
FIRST_ROWS = 100_000


class FirstRows:
    """About ``FIRST_ROWS`` documents, drawn by a hash of their ids."""

    def __init__(self, docs: IndexedDocs, loss: str):
        scale = 1 << 40
        drawn = F.pmod(F.xxhash64(F.lit(5), "line_id"), F.lit(scale)) < int(min(1.0, FIRST_ROWS / max(docs.n, 1)) * scale)
        self.idx, self.doc, self.y = flat_rows(docs.rows.where(drawn).select("y", "idx").toArrow())
        self.loss, self.v, self.n = loss, len(docs.vocabulary), len(self.y)
        self.share = self.by_term(np.ones(self.n)) / max(self.n, 1)

    def by_doc(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.doc, weights=w[self.idx], minlength=self.n) + w[-1]

    def by_term(self, x: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(self.idx, weights=x[self.doc], minlength=self.v), x.sum())

    def objective(self, w: np.ndarray):
        total, g = loss_and_gradient(w, self.idx, self.doc, self.y, self.loss)
        reg = np.append(w[:-1], 0.0)
        return (total + 0.5 * (reg @ reg)) / self.n, (g + reg) / self.n

    def newton_step(self, w: np.ndarray, g: np.ndarray, share: np.ndarray, n: int) -> np.ndarray:
        """The inverse Hessian at ``w`` times ``g``, by conjugate gradients.

        ``share`` is the part of all ``n`` documents that holds each term. If there are more than
        these, which fit too well to show the curvature of all, half of it is taken as even, and
        the diagonal gets what terms lack that are rarer here, or may lack by chance.
        """
        curve = curvature(self.y * self.by_doc(w), self.loss)
        rows, more = max(self.n, 1), np.full(len(g), 1.0 / n)
        if n > self.n:
            most = {"squared_hinge": 2.0, "logistic": 0.25}[self.loss]
            usual = curve.mean() if self.n else most
            curve = (curve + usual) / 2
            more += most * np.maximum(0.0, share - self.share) + usual / 2 * np.sqrt(share / rows)
        diagonal = self.by_term(curve) / rows + more
        return conjugate_gradients(lambda p: self.by_term(curve * self.by_doc(p)) / rows + more * p, lambda r: r / diagonal, g, 1e-6)

    def slopes(self, w: np.ndarray, d: np.ndarray) -> np.ndarray:
        return squared_hinge_slopes(w, d, self.idx, self.doc, self.y)


def _fit_smooth(docs: DataFrame | IndexedDocs, name: str, loss: str, max_iter: int, weight_tol: float) -> LinearModel:
    """Minimise (1/N) * sum of losses + |w|^2 / (2N) over all documents; the intercept is free.

    The objective's Hessian is at least I/N, so stopping once every gradient entry is
    below ``weight_tol / N`` bounds the distance to the optimum by about ``weight_tol``.
    A fit that gets no closer raises an error.
    """
    with indexed(docs) as d:
        n, first = max(d.n, 1), FirstRows(d, loss)
        w = np.zeros(len(d.vocabulary) + 1)

        def first_step(x, g):
            return first.newton_step(x, g, first.share, first.n)

        def objective(x):
            return _objective(d.data, x, loss, n, d.spark, d.parts)

        if loss == "squared_hinge":
            def slopes_of(sums, rows):
                def slopes(x, p):
                    return (sums(x, p) + x[:-1] @ p[:-1] + STEPS * (p[:-1] @ p[:-1])) / rows
                return slopes

            if first.n:
                w = newton(lambda x: first.objective(x)[1], w, first_step, slopes_of(first.slopes, first.n),
                           gtol=0.1 * weight_tol / first.n, max_iter=max_iter)
            w = newton(lambda x: objective(x)[1], w, lambda x, g: _newton_step(d, x, g, loss, n),
                       slopes_of(lambda x, p: _slopes(d, x, p), n), gtol=weight_tol / n, max_iter=max_iter)
        else:
            if first.n:
                w = lbfgs(first.objective, w, first_step, gtol=0.1 * weight_tol / first.n, max_iter=max_iter)
            share = _document_frequencies(d.rows, len(d.vocabulary)) / n
            w = lbfgs(objective, w, lambda x, g: first.newton_step(x, g, share, n), gtol=weight_tol / n, max_iter=max_iter)
        return _coef_model(d.spark, name, d.vocabulary, w[:-1], w[-1], {"loss": loss})


def fit_logistic(docs: DataFrame | IndexedDocs, max_iter: int = 1000, weight_tol: float = 1e-4) -> LinearModel:
    """L2 logistic regression with penalty |w|^2 / (2N) (C = 1), unscaled."""
    return _fit_smooth(docs, "logistic", "logistic", max_iter, weight_tol)


def fit_squared_hinge_svc(docs: DataFrame | IndexedDocs, max_iter: int = 1000, weight_tol: float = 1e-4) -> LinearModel:
    """Linear SVC with squared hinge loss and penalty |w|^2 / (2N) (C = 1)."""
    return _fit_smooth(docs, "linear_svc", "squared_hinge", max_iter, weight_tol)


def _local_sgd_sums(data: DataFrame, w_bc, v: int, alpha: float, t0: float,
                    epoch: int, seed: int) -> DataFrame:
    """One epoch of per-row SGD in every partition, starting from the broadcast model.

    Rows are visited in a seeded-hash order. Returns (i, total): for every index, the sum
    over partitions of final weight times row count, with the number of rows at index
    ``v + 1``. Zeros are left out.
    """
    def part(batches):
        w0 = w_bc.value
        scale, vec, b = 1.0, w0[:v].copy(), w0[v]
        pdfs = [p for p in batches if not p.empty]
        rows = 0
        if pdfs:
            pdf = pd.concat(pdfs, ignore_index=True)
            order = np.argsort(pdf["_order"].to_numpy(), kind="stable")
            ys = pdf["y"].to_numpy()
            idxs = pdf["idx"].to_numpy()
            t = (epoch - 1) * len(pdf)
            for k in order:
                t += 1
                eta = 1.0 / (alpha * (t0 + t))
                idx = np.asarray(idxs[k], dtype=np.int64)
                y = ys[k]
                margin = scale * vec[idx].sum() + b
                scale *= (1.0 - eta * alpha)
                if scale < 1e-9:
                    vec *= scale
                    scale = 1.0
                if y * margin < 1.0:
                    vec[idx] += eta * y / scale
                    b += eta * y * 0.01
            rows = len(pdf)
        out = np.append(np.append(vec * scale, b) * rows, rows)
        used = np.flatnonzero(out)
        yield pd.DataFrame({"i": used, "w": out[used]})

    ordered = data.withColumn("_order", F.xxhash64(F.lit(seed), F.lit(epoch), F.col("line_id")))
    parts = ordered.select("y", "idx", "_order").mapInPandas(part, "i long, w double")
    # Added in order of size, so that the sum does not depend on which partition ends first.
    total = F.aggregate(F.array_sort(F.collect_list("w")), F.lit(0.0), lambda x, w: x + w)
    return parts.groupBy("i").agg(total.alias("total"))


def _local_sgd_epoch(data: DataFrame, w_bc, v: int, alpha: float, t0: float,
                     epoch: int, seed: int):
    """Weights averaged over partitions after one epoch (parallelised SGD with model averaging)."""
    sums = _local_sgd_sums(data, w_bc, v, alpha, t0, epoch, seed).toArrow()
    total = np.zeros(v + 2)
    total[sums.column("i").to_numpy()] = sums.column("total").to_numpy()
    return total[:-1] / max(total[-1], 1)


def fit_sgd_hinge(docs: DataFrame | IndexedDocs, alpha: float = 1e-4, epochs: int = 5,
                  seed: int = 3) -> LinearModel:
    """Linear classifier by stochastic gradient descent: hinge loss, L2 penalty
    ``alpha``, intercept. Every row is one update, with step 1 / (alpha (t0 + t)); each
    partition runs an epoch from the current model and the results are averaged."""
    with indexed(docs) as d:
        v = len(d.vocabulary)
        w = np.zeros(v + 1)
        # Initial step about 10 for hinge loss with typical weights of size 1 / sqrt(alpha).
        t0 = 1.0 / (10.0 * alpha)
        for epoch in range(1, epochs + 1):
            w_bc = d.spark.sparkContext.broadcast(w)
            w = _local_sgd_epoch(d.rows, w_bc, v, alpha, t0, epoch, seed)
            w_bc.destroy()
        return _coef_model(d.spark, "sgd", d.vocabulary, w[:-1], w[-1],
                           {"loss": "hinge", "alpha": alpha, "epochs": epochs})


# ---------------------------------------------------------------- scoring

def _combined_weights(models: list[LinearModel]) -> DataFrame:
    parts = []
    for i, m in enumerate(models):
        cols = [F.lit(None).cast("double").alias(f"m{j}_{c}") for j in range(len(models))
                for c in (0, 1)]
        cols[2 * i] = F.col("w0").alias(f"m{i}_0")
        cols[2 * i + 1] = F.col("w1").alias(f"m{i}_1")
        parts.append(m.weights.select("term", *cols))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    sums = [F.sum(f"m{j}_{c}").alias(f"m{j}_{c}") for j in range(len(models)) for c in (0, 1)]
    return union.groupBy("term").agg(*sums)


def prepare_scorer(models: list[LinearModel], key: str = "line_id",
                   terms_col: str = "features"):
    """A function that applies several models in one pass, prepared once.

    The returned function adds ``<name>_s0``, ``<name>_s1`` and ``<name>`` to a
    DataFrame of documents. When the combined vocabulary is within ``BROADCAST_TERMS``
    the weights are broadcast now and each batch of documents is scored in place (no
    shuffle, like a Spark ML model's transform); otherwise documents are exploded,
    joined to the weights and regrouped.
    """
    weights = _combined_weights(models)
    if weights.count() <= BROADCAST_TERMS:
        sums = _narrow_sums(models, weights)
        return lambda docs: _score_narrow(docs, models, sums, terms_col)
    return lambda docs: _score_by_join(docs, models, weights, key, terms_col)


def score_models(docs: DataFrame, models: list[LinearModel], key: str = "line_id",
                 terms_col: str = "features") -> DataFrame:
    """Apply several models in one pass (see :func:`prepare_scorer`)."""
    return prepare_scorer(models, key, terms_col)(docs)


def _finish_scores(out: DataFrame, models: list[LinearModel], sums) -> DataFrame:
    for j, m in enumerate(models):
        s0 = F.lit(m.base0) + sums(j, 0)
        s1 = F.lit(m.base1) + sums(j, 1)
        out = (out.withColumn(f"{m.name}_s0", s0).withColumn(f"{m.name}_s1", s1)
               .withColumn(m.name, F.when(F.col(f"{m.name}_s1") > F.col(f"{m.name}_s0"), 1.0)
                           .otherwise(0.0)))
    return out


def _narrow_sums(models: list[LinearModel], weights: DataFrame):
    """An Arrow UDF summing each model's class weights over a document's distinct terms,
    with the weight table broadcast once."""
    spark = weights.sparkSession
    pdf = weights.toPandas()
    cols = [f"m{j}_{c}" for j in range(len(models)) for c in (0, 1)]
    payload = (pd.Index(pdf["term"].to_numpy()), pdf[cols].fillna(0.0).to_numpy(np.float64))
    bc = spark.sparkContext.broadcast(payload)
    width = len(cols)

    @F.pandas_udf("array<double>")
    def sums(features: pd.Series) -> pd.Series:
        index, matrix = bc.value
        uniq = [np.unique(np.asarray(f, dtype=object)) if f is not None and len(f) else
                np.array([], dtype=object) for f in features]
        lens = np.fromiter((len(u) for u in uniq), dtype=np.int64, count=len(uniq))
        flat = np.concatenate(uniq) if lens.sum() else np.array([], dtype=object)
        pos = index.get_indexer(flat) if len(flat) else np.zeros(0, dtype=np.int64)
        doc = np.repeat(np.arange(len(uniq)), lens)
        known = pos >= 0
        out = np.zeros((len(uniq), width))
        np.add.at(out, doc[known], matrix[pos[known]])
        return pd.Series(list(out))

    return sums


def _score_narrow(docs: DataFrame, models: list[LinearModel], sums,
                  terms_col: str) -> DataFrame:
    scored = docs.withColumn("_sums", sums(F.col(terms_col)))
    return _finish_scores(scored, models,
                          lambda j, c: F.get(F.col("_sums"), 2 * j + c)).drop("_sums")


def _score_by_join(docs: DataFrame, models: list[LinearModel], weights: DataFrame, key: str,
                   terms_col: str) -> DataFrame:
    exploded = docs.select(key, F.explode_outer(F.array_distinct(F.col(terms_col)))
                           .alias("term"))
    sums = [F.coalesce(F.sum(f"m{j}_{c}"), F.lit(0.0)).alias(f"m{j}_{c}")
            for j in range(len(models)) for c in (0, 1)]
    per_doc = exploded.join(weights, "term", "left").groupBy(key).agg(*sums)
    out = docs.join(per_doc, key, "left")
    out = _finish_scores(out, models,
                         lambda j, c: F.coalesce(F.col(f"m{j}_{c}"), F.lit(0.0)))
    return out.drop(*[f"m{j}_{c}" for j in range(len(models)) for c in (0, 1)])


def vote(prediction_cols: list[str]) -> tuple[F.Column, F.Column, F.Column]:
    """(pos_votes, sentiment, confidence) of a majority vote; ties go to 'neg'."""
    votes = F.array(*[F.col(c) for c in prediction_cols])
    pos = F.size(F.filter(votes, lambda v: v == 1.0))
    n = len(prediction_cols)
    sentiment = F.when(pos * 2 > n, "pos").otherwise("neg")
    confidence = F.when(pos * 2 > n, pos / n).otherwise((F.lit(n) - pos) / n)
    return pos.cast("int"), sentiment, confidence.cast("double")
