"""Accuracy and weighted precision, recall and F1 from (label, prediction) pairs.

The confusion counts are one small aggregation; only those counts reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> dict:
    rows = pred.groupBy(label, prediction).count().collect()
    return {(r[label], r[prediction]): r["count"] for r in rows}


def metrics_from_confusion(conf: dict) -> dict[str, float]:
    """Accuracy and label-weighted precision, recall and F1 (0 when undefined)."""
    total = sum(conf.values())
    labels = sorted({lab for lab, _ in conf})
    correct = sum(c for (lab, p), c in conf.items() if lab == p)
    out = {"accuracy": correct / total if total else 0.0}
    wp = wr = wf = 0.0
    for lab in labels:
        tp = conf.get((lab, lab), 0)
        predicted = sum(c for (_, p), c in conf.items() if p == lab)
        actual = sum(c for (lb, _), c in conf.items() if lb == lab)
        prec = tp / predicted if predicted else 0.0
        rec = tp / actual if actual else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        weight = actual / total
        wp += weight * prec
        wr += weight * rec
        wf += weight * f1
    out.update({"weighted_precision": wp, "weighted_recall": wr, "weighted_f1": wf})
    return out


def metrics_frame(spark, metrics: dict[str, float]) -> DataFrame:
    return spark.createDataFrame([(k, float(v)) for k, v in metrics.items()],
                                 "metric string, value double")


def accuracy_percent(pred: DataFrame, prediction: str, label: str = "label") -> F.Column:
    """Aggregate expression: percent of rows whose prediction equals the label."""
    return F.avg((F.col(prediction) == F.col(label)).cast("double")) * 100.0
