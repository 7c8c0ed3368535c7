"""True classifier metrics from (actual, predicted) columns, never rescaled.

Every metric is one global aggregate of conditional counts, merged from
per-task partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketlake.functions import ratio_or


def rate_rule_predictions(features: DataFrame) -> DataFrame:
    """A rule baseline: team 1 is predicted to win when its win rate is higher."""
    predicted = F.when(F.col("team1_win_rate") > F.col("team2_win_rate"), 1).otherwise(0)
    return features.select(F.col("target").cast("int").alias("actual"), predicted.cast("int").alias("predicted"))


def _counts(pred: DataFrame) -> DataFrame:
    a, p = F.col("actual"), F.col("predicted")
    return pred.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((a == 1) & (p == 1)).alias("tp"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 0) & (p == 0)).alias("tn"),
    )


def _f1(p: F.Column, r: F.Column) -> F.Column:
    return ratio_or(2 * p * r, p + r, 0.0)


def classifier_metrics(pred: DataFrame) -> DataFrame:
    """Accuracy, and precision, recall and F1 of class 1."""
    c = _counts(pred)
    precision = ratio_or("tp", F.col("tp") + F.col("fp"), 0.0)
    recall = ratio_or("tp", F.col("tp") + F.col("fn"), 0.0)
    return c.select(
        "rows",
        ratio_or(F.col("tp") + F.col("tn"), "rows", 0.0).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _f1(precision, recall).alias("f1"),
    )


def confusion_matrix(pred: DataFrame) -> DataFrame:
    """Four (actual, predicted, n) rows, zero counts included."""
    c = _counts(pred)
    cells = [(1, 1, "tp"), (0, 1, "fp"), (1, 0, "fn"), (0, 0, "tn")]
    return c.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(n).alias("n")) for a, p, n in cells
    ])))


def class_report(pred: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and weighted means."""
    c = _counts(pred)
    p1, r1 = ratio_or("tp", F.col("tp") + F.col("fp"), 0.0), ratio_or("tp", F.col("tp") + F.col("fn"), 0.0)
    p0, r0 = ratio_or("tn", F.col("tn") + F.col("fn"), 0.0), ratio_or("tn", F.col("tn") + F.col("fp"), 0.0)
    s1, s0 = F.col("tp") + F.col("fn"), F.col("tn") + F.col("fp")
    f1, f0 = _f1(p1, r1), _f1(p0, r0)
    n = F.col("rows")

    def row(label: str, p: F.Column, r: F.Column, f: F.Column, s: F.Column) -> F.Column:
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("long").alias("support"))

    def weighted(x0: F.Column, x1: F.Column) -> F.Column:
        return ratio_or(x0 * s0 + x1 * s1, n, 0.0)

    return c.select(F.inline(F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), n),
    )))


def majority_rate(actual: DataFrame) -> DataFrame:
    """Share of the commoner class among rows of an ``actual`` column."""
    c = actual.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("actual") == 1).alias("ones"))
    return c.select(ratio_or(F.greatest(F.col("ones"), F.col("n") - F.col("ones")), "n", 0.0).alias("majority_rate"))
