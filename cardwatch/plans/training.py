"""Training, evaluation and anomaly-injection jobs.

Every job that needs a new model fits one on the rows it is given.  Each fit is saved
under the session's shared folder, and scoring jobs load it from its path.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.operators import drift, evaluation, inject, training
from cardwatch.operators.scoring import rule_score, score_with_fallback, with_model_fallback
from cardwatch.plans.events import BASE_COLUMNS, featured_events, valid_card_events
from cardwatch.session import fresh_dir
from cardwatch.sources.tables import read_table


def labelled_rows(spark: SparkSession, root: str) -> DataFrame:
    """The labelled feature table, money rounded to cents."""
    return training.rounded_rows(read_table(spark, root, "training_rows"))


def split_rows(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows with their 'train' or 'test' split (80/20 per class, seed 42)."""
    return training.stratified_split(labelled_rows(spark, root), "row_id")


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled row's split."""
    return split_rows(spark, root).select("row_id", "split")


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Size and positive share of each split."""
    return training.class_balance(split_rows(spark, root))


def _fit(spark: SparkSession, train_rows: DataFrame) -> tuple[PipelineModel, str]:
    model = training.train_model(train_rows)
    path = fresh_dir(spark, "models")
    model.write().save(path)
    return model, path


def fitted_model(spark: SparkSession, root: str) -> tuple[PipelineModel, str]:
    """The fraud model fitted on the train split of the labelled rows, and where it is saved."""
    split = split_rows(spark, root).checkpoint(eager=True)
    return _fit(spark, split.where(F.col("split") == "train"))


def train_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit the boosted-tree classifier on the train split; report trees, rows and test AUC."""
    split = split_rows(spark, root).checkpoint(eager=True)
    model, _ = fitted_model(spark, root)
    test = training.positive_probability(model, split.where(F.col("split") == "test"))
    auc = evaluation.model_auc(test, "is_fraud", "probability_1")
    trees = len(model.stages[-1].trees)
    return split.where(F.col("split") == "train").agg(
        F.lit(trees).cast("long").alias("trees"),
        F.count(F.lit(1)).alias("train_rows"),
        F.lit(auc).alias("test_auc"),
    )


def predict_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Predicted class and fraud probability of each held-out row."""
    model, _ = fitted_model(spark, root)
    test = split_rows(spark, root).where(F.col("split") == "test")
    scored = training.positive_probability(model, test)
    return scored.select(
        "row_id",
        F.col("is_fraud").alias("label"),
        F.col("probability_1").alias("probability"),
        F.when(F.col("probability_1") > 0.5, 1).otherwise(0).cast("long").alias("prediction"),
    )


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every labelled row by the fitted model and by a copy loaded in a new session."""
    model, path = fitted_model(spark, root)
    reloaded = PipelineModel.read().session(spark.newSession()).load(path)
    rows = labelled_rows(spark, root)
    before = training.positive_probability(model, rows, "before")
    after = training.positive_probability(reloaded, before, "after")
    return after.select("row_id", "before", "after")


CUTS = ((0.5, False, ""), (config.FRAUD_THRESHOLD, True, "_at_080"))


def _metrics(scored: DataFrame, label: str, score: str, names, extra: dict | None = None) -> DataFrame:
    """(metric, value) rows of a scored test set: AUC and the named metrics at both cuts."""
    auc = evaluation.model_auc(scored, label, score)
    wide = evaluation.cut_metrics(scored, label, score, CUTS).select(
        F.lit(auc).alias("auc"), "*", *[v.alias(k) for k, v in (extra or {}).items()]
    )
    return evaluation.as_metric_rows(wide, ["auc", *names, *(extra or {})])


def train_fraud_model(spark: SparkSession, root: str) -> DataFrame:
    """The training job: split, fit, evaluate on held-out rows, save, reload and verify, report.

    The metrics table is also written next to the saved model.
    """
    model, path = fitted_model(spark, root)
    test = split_rows(spark, root).where(F.col("split") == "test")
    scored = training.positive_probability(model, test)
    reloaded = PipelineModel.read().session(spark.newSession()).load(path)
    check = training.positive_probability(reloaded, scored, "reloaded")
    if check.where(~F.col("reloaded").eqNullSafe(F.col("probability_1"))).limit(1).count():
        raise RuntimeError("the reloaded model scores differently")
    names = [f"{m}{s}" for s in ("", "_at_080") for m in ("accuracy", "precision_1", "recall_1")]
    metrics = _metrics(scored, "is_fraud", "probability_1", names)
    metrics.write.mode("overwrite").parquet(path + "-metrics")
    return spark.read.parquet(path + "-metrics")


def events_training_table(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows from the served event-time features and the producers' labels."""
    featured = featured_events(
        spark, root, ("arrival_seq", "transaction_id", "card_id", "timestamp", "amount", "fraud_type")
    )
    return training.training_table(featured)


def training_table(spark: SparkSession, root: str) -> DataFrame:
    """Labelled training rows built from the typed feed."""
    return events_training_table(spark, root)


def _rule_labelled(spark: SparkSession, root: str) -> DataFrame:
    return events_training_table(spark, root).select(
        F.col("is_fraud").alias("label"),
        rule_score().alias("score"),
        F.when(rule_score() >= F.lit(config.FRAUD_THRESHOLD), 1).otherwise(0).alias("prediction"),
    )


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall and F1 of the rule flags against producer labels."""
    return evaluation.classification_report(_rule_labelled(spark, root))


def threshold_curve(spark: SparkSession, root: str) -> DataFrame:
    """Alerts, precision and recall at every possible alert threshold, against producer labels."""
    featured = featured_events(spark, root, (*BASE_COLUMNS, "fraud_type")).where(F.col("fraud_type").isNotNull())
    scored = score_with_fallback(featured, read_table(spark, root, "model_responses"), config.DEFAULT_MODEL_LABEL)
    fraud = (F.col("fraud_type") != "none").cast("int")
    return evaluation.threshold_curve(scored.withColumn("label", fraud), "label", "fraud_probability")


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how far the stored features are from those of the training rows."""
    return drift.feature_drift(read_table(spark, root, "training_rows"), read_table(spark, root, "txn_history"))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows counted by actual and rule-predicted class (four cells)."""
    return evaluation.confusion_matrix(_rule_labelled(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC of the rule scores against producer labels."""
    return evaluation.rank_auc(_rule_labelled(spark, root), "label", "score")


def train_from_events(spark: SparkSession, root: str) -> DataFrame:
    """Train and evaluate the model on served features labelled by the producers.

    Also reports the rule scores' AUC on the same test rows for comparison.
    """
    rows = events_training_table(spark, root)
    split = training.stratified_split(rows, "arrival_seq").checkpoint(eager=True)
    model, _ = _fit(spark, split.where(F.col("split") == "train"))
    test = split.where(F.col("split") == "test")
    scored = training.positive_probability(model, test).select("*", rule_score().alias("rule_score"))
    rule_auc = evaluation.rank_auc(scored, "is_fraud", "rule_score").select("auc").scalar()
    names = [f"{m}{s}" for s in ("", "_at_080") for m in ("precision_1", "recall_1")]
    return _metrics(scored, "is_fraud", "probability_1", names, {"rule_auc": rule_auc})


def score_model(spark: SparkSession, root: str, model_label: str = "gbt-fraud-model") -> DataFrame:
    """Score featured events with the trained model; unusable scores fall back to the rules."""
    model, _ = fitted_model(spark, root)
    featured = featured_events(spark, root)
    scored = training.positive_probability(model, featured, "model_probability")
    return with_model_fallback(scored, F.col("model_probability"), model_label).select(
        "arrival_seq", "fraud_probability", "is_fraud", "model_version"
    )


def inject_event_anomalies(spark: SparkSession, root: str, rate: float = 0.05, seed: int = 42) -> DataFrame:
    """Valid events with a seeded share rewritten into labelled fraud patterns."""
    return inject.inject_event_anomalies(valid_card_events(spark, root), rate, seed)


def detector_recall(spark: SparkSession, root: str, rate: float = 0.05, seed: int = 42) -> DataFrame:
    """Share of each injected fraud pattern the features and rules catch."""
    return inject.detector_recall(inject_event_anomalies(spark, root, rate, seed))


def inject_feature_anomalies(spark: SparkSession, root: str, rate: float = 0.04, seed: int = 42) -> DataFrame:
    """Labelled feature rows with a seeded share rewritten into fraud profiles."""
    return inject.inject_feature_anomalies(read_table(spark, root, "training_rows"), rate, seed)
