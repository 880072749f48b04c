"""Training jobs: metric names, quality floors, exact round trip, and the rule-score report."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardwatch.operators import evaluation
from cardwatch.operators import training as operators
from cardwatch.plans import events, training


def test_fraud_model_quality_and_round_trip(spark, small_root):
    metrics = {r.metric: r.value for r in training.train_fraud_model(spark, small_root).collect()}
    assert set(metrics) == {
        "auc", "accuracy", "precision_1", "recall_1",
        "accuracy_at_080", "precision_1_at_080", "recall_1_at_080",
    }
    assert metrics["auc"] >= 0.95 and metrics["recall_1"] >= 0.80
    held = training.predict_holdout(spark, small_root)
    accuracy = held.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert accuracy >= 0.95
    assert evaluation.model_auc(held, "label", "probability") >= 0.95
    trip = training.model_roundtrip(spark, small_root)
    assert trip.where(~F.col("before").eqNullSafe(F.col("after"))).count() == 0
    assert trip.count() == spark.read.parquet(f"{small_root}/training_rows.parquet").count()
    one = training.train_model(spark, small_root).first()
    assert one.trees == 100 and one.test_auc >= 0.95


def test_model_trained_on_events(spark, small_root):
    metrics = {r.metric: r.value for r in training.train_from_events(spark, small_root).collect()}
    assert set(metrics) == {"auc", "precision_1", "recall_1", "precision_1_at_080", "recall_1_at_080", "rule_auc"}
    assert metrics["auc"] >= 0.80
    scored = training.score_model(spark, small_root)
    labels = events.valid_card_events(spark, small_root).select("arrival_seq", "fraud_type")
    joined = scored.join(labels, "arrival_seq").where(F.col("fraud_type").isNotNull()).select(
        (F.col("fraud_type") != "none").cast("int").alias("y"), "fraud_probability"
    )
    assert evaluation.model_auc(joined, "y", "fraud_probability") >= 0.75
    assert scored.where((F.col("fraud_probability") < 0) | (F.col("fraud_probability") > 1)).count() == 0


def test_merging_rows_in_the_same_bins_keeps_the_scores(spark):
    rows = spark.range(4000).select(
        (F.pmod(F.xxhash64("id"), F.lit(40)) * 5.0).alias("amount"),
        (F.col("id") % 7).alias("tx_count_10m"),
        (F.col("id") % 30 * 10.0).alias("tx_sum_10m"),
        (F.col("id") % 11 == 0).cast("long").alias("impossible_travel"),
    )
    fraud = (F.col("amount") > 150) & (F.col("tx_count_10m") > 2) | (F.col("impossible_travel") == 1)
    rows = rows.withColumn("is_fraud", fraud.cast("long")).checkpoint()
    whole, merged = (operators.train_model(rows, merge_rows=n) for n in (4000, 3999))
    assert len(merged.stages) == len(whole.stages) + 1
    scored = operators.positive_probability(merged, operators.positive_probability(whole, rows, "whole"), "merged")
    assert scored.agg(F.max(F.abs(F.col("whole") - F.col("merged")))).first()[0] < 1e-6


def test_classification_report_matches_python(spark, small_root):
    rows = training.events_training_table(spark, small_root).collect()

    def rule(r):
        score = max(
            0.01,
            0.85 if r.amount > 1000 else 0,
            0.95 if r.impossible_travel == 1 else 0,
            0.92 if r.tx_count_10m >= 6 and r.tx_sum_10m > 500 else 0,
            0.82 if r.tx_count_10m >= 3 and r.amount > 300 else 0,
        )
        return int(score >= 0.80)

    pairs = [(r.is_fraud, rule(r)) for r in rows]

    def div(a, b):
        return a / b if b else 0.0

    out = {}
    for c in (0, 1):
        tp = sum(1 for y, p in pairs if y == c and p == c)
        pred = sum(1 for _, p in pairs if p == c)
        sup = sum(1 for y, _ in pairs if y == c)
        prec, rec = div(tp, pred), div(tp, sup)
        out[str(c)] = (prec, rec, div(2 * prec * rec, prec + rec), sup)
    got = {r["class"]: r for r in training.classification_report(spark, small_root).collect()}
    for c in ("0", "1"):
        g = got[c]
        assert abs(g.precision - out[c][0]) < 1e-12 and abs(g.recall - out[c][1]) < 1e-12
        assert abs(g.f1 - out[c][2]) < 1e-12 and g.support == out[c][3]
    acc = sum(1 for y, p in pairs if y == p) / len(pairs)
    assert abs(got["accuracy"].f1 - acc) < 1e-12 and got["accuracy"].precision is None
    assert abs(got["macro avg"].f1 - (out["0"][2] + out["1"][2]) / 2) < 1e-12
    weighted = (out["0"][2] * out["0"][3] + out["1"][2] * out["1"][3]) / len(pairs)
    assert abs(got["weighted avg"].f1 - weighted) < 1e-12
