"""Classifier evaluation as aggregations: confusion counts, report, precision, recall, AUC."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.running import running_totals


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b == 0, F.lit(0.0)).otherwise(a / b)


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row with tp, fp, fn and tn (longs), from a single aggregate."""
    y, p = F.col(label), F.col(prediction)
    return df.agg(
        F.count(F.when((y == 1) & (p == 1), 1)).alias("tp"),
        F.count(F.when((y == 0) & (p == 1), 1)).alias("fp"),
        F.count(F.when((y == 1) & (p == 0), 1)).alias("fn"),
        F.count(F.when((y == 0) & (p == 0), 1)).alias("tn"),
    )


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Exactly four rows (label, prediction, count), zero-filled."""
    counts = confusion_counts(df, label, prediction)
    cells = F.array(
        *[
            F.struct(F.lit(y).cast("long").alias("label"), F.lit(p).cast("long").alias("prediction"),
                     F.col(c).alias("count"))
            for y, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
        ]
    )
    return counts.select(F.inline(cells))


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means.

    A zero denominator gives 0.  The accuracy row carries the accuracy in ``f1``.
    """
    c = confusion_counts(df, label, prediction)
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    s1, s0 = tp + fn, tn + fp
    total = s0 + s1
    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, s1)
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, s0)
    step = c.select(
        p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
        s0.alias("s0"), s1.alias("s1"), total.alias("n"), _safe_div(tp + tn, total).alias("acc"),
    )
    step = step.select(
        "*",
        _safe_div(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0")).alias("f0"),
        _safe_div(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1")).alias("f1"),
    )

    def row(name, prec, rec, f, sup):
        return F.struct(
            F.lit(name).alias("class"),
            prec.cast("double").alias("precision"),
            rec.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            sup.cast("long").alias("support"),
        )

    col = F.col

    def weighted(a: Column, b: Column) -> Column:
        return _safe_div(a * col("s0") + b * col("s1"), col("n"))

    rows = F.array(
        row("0", col("p0"), col("r0"), col("f0"), col("s0")),
        row("1", col("p1"), col("r1"), col("f1"), col("s1")),
        row("accuracy", F.lit(None), F.lit(None), col("acc"), col("n")),
        row("macro avg", (col("p0") + col("p1")) / 2, (col("r0") + col("r1")) / 2,
            (col("f0") + col("f1")) / 2, col("n")),
        row("weighted avg", weighted(col("p0"), col("p1")), weighted(col("r0"), col("r1")),
            weighted(col("f0"), col("f1")), col("n")),
    )
    return step.select(F.inline(rows))


def rank_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """ROC AUC as the share of (positive, negative) pairs ordered correctly, ties counting half.

    Rows are first reduced to one row per distinct score; the totals over those
    run in stretches, so continuous scores are fine.  NULL when either class is empty.
    """
    per_score = df.where(F.col(score).isNotNull()).groupBy(F.col(score).cast("double").alias("s")).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("pos"),
        F.count(F.when(F.col(label) == 0, 1)).alias("neg"),
    )
    step = running_totals(per_score, "s", ["neg"]).select("pos", "neg", (F.col("neg_upto") - F.col("neg")).alias("neg_below"))
    agg = step.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("u"),
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
    )
    return agg.select(
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("u") / (F.col("positives") * F.col("negatives"))).alias("auc"),
        F.coalesce("positives", F.lit(0).cast("long")).alias("positives"),
        F.coalesce("negatives", F.lit(0).cast("long")).alias("negatives"),
    )


def threshold_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """(threshold, alerts, caught, precision, recall) for every distinct score as the alert threshold.

    Rows with a score at or above the threshold raise an alert; ``caught`` are those with label 1.
    """
    per_score = df.groupBy((-F.col(score).cast("double")).alias("below")).agg(
        F.count(F.lit(1)).alias("alerts"), F.count(F.when(F.col(label) == 1, 1)).alias("caught")
    )
    curve = running_totals(per_score, "below", ["alerts", "caught"])
    positives = curve.agg(F.sum("caught")).scalar()
    return curve.select(
        (0 - F.col("below")).alias("threshold"),  # no negative zero
        F.col("alerts_upto").alias("alerts"),
        F.col("caught_upto").alias("caught"),
        (F.col("caught_upto") / F.col("alerts_upto")).alias("precision"),
        F.try_divide(F.col("caught_upto"), positives).alias("recall"),
    )


def model_auc(df: DataFrame, label: str, score: str) -> float:
    """Exact ROC AUC of a continuous score (distributed; every distinct score is a threshold)."""
    ev = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0
    )
    return float(ev.evaluate(df.select(F.col(score).cast("double").alias(score),
                                       F.col(label).cast("double").alias(label))))


def cut_metrics(df: DataFrame, label: str, score: str, cuts) -> DataFrame:
    """One row of accuracy, precision and recall of class 1 at several cuts, in one aggregate.

    ``cuts`` holds ``(cut, inclusive, suffix)``: ``inclusive`` predicts 1 at
    ``score >= cut`` (the alert rule), otherwise at ``score > cut`` (the
    classifier's own class cut).  A zero denominator gives 0.
    """
    y = F.col(label) == 1
    aggs, outs = [], []
    for i, (cut, inclusive, suffix) in enumerate(cuts):
        hit = F.col(score) >= F.lit(cut) if inclusive else F.col(score) > F.lit(cut)
        aggs += [
            F.count(F.when(y & hit, 1)).alias(f"tp{i}"),
            F.count(F.when(~y & hit, 1)).alias(f"fp{i}"),
            F.count(F.when(y & ~hit, 1)).alias(f"fn{i}"),
            F.count(F.when(~y & ~hit, 1)).alias(f"tn{i}"),
        ]
        tp, fp, fn, tn = (F.col(f"{x}{i}").cast("double") for x in ("tp", "fp", "fn", "tn"))
        outs += [
            _safe_div(tp + tn, tp + fp + fn + tn).alias(f"accuracy{suffix}"),
            _safe_div(tp, tp + fp).alias(f"precision_1{suffix}"),
            _safe_div(tp, tp + fn).alias(f"recall_1{suffix}"),
        ]
    return df.agg(*aggs).select(*outs)


def as_metric_rows(wide: DataFrame, names) -> DataFrame:
    """Turn the named columns of a one-row DataFrame into (metric, value) rows."""
    return wide.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names]
            )
        )
    )
