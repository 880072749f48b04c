"""Jobs over the typed event feed (``card_events``): validation, features and scoring.

Each public function takes a session and the folder holding the tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.operators import outputs, scoring
from cardwatch.operators.arrival_split import arrival_order_features
from cardwatch.operators.features import event_time_features
from cardwatch.operators.monitoring import arrival_delay_by_hour
from cardwatch.operators.validate import clean_events, invalid_events, write_quarantine
from cardwatch.session import fresh_dir
from cardwatch.sources.tables import read_table

FEATURE_OUTPUT = (
    "arrival_seq",
    "transaction_id",
    "card_id",
    "timestamp",
    "amount",
    "tx_count_10m",
    "tx_sum_10m",
    "impossible_travel",
)
BASE_COLUMNS = ("arrival_seq", "transaction_id", "card_id", "timestamp", "amount")


def valid_card_events(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the typed feed that satisfy the event contract."""
    return clean_events(read_table(spark, root, "card_events"))


def validate_events_table(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the typed feed: write clean and breaking rows, return the breaking ones.

    The breaking rows carry their sorted violation codes; both tables are written
    under a new folder of the session's shared folder.
    """
    out = fresh_dir(spark, "validate_events_table")
    write_quarantine(
        read_table(spark, root, "card_events"), os.path.join(out, "clean"), os.path.join(out, "quarantine")
    )
    return spark.read.parquet(os.path.join(out, "quarantine")).select("arrival_seq", "errors")


def invalid_card_events(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the typed feed that break the event contract, with sorted violation codes."""
    return invalid_events(read_table(spark, root, "card_events"))


def featured_events(spark: SparkSession, root: str, passthrough=BASE_COLUMNS) -> DataFrame:
    """Valid events with event-time features (all feature columns)."""
    return event_time_features(valid_card_events(spark, root), passthrough=passthrough)


def card_features(spark: SparkSession, root: str) -> DataFrame:
    """The three per-card risk features of every valid transaction, in event-time order."""
    return featured_events(spark, root).select(*FEATURE_OUTPUT)


def rolling_count(spark: SparkSession, root: str) -> DataFrame:
    """Each card's transactions in the trailing ten minutes, this one included."""
    return featured_events(spark, root, ("arrival_seq", "card_id")).select(
        "arrival_seq", "card_id", "tx_count_10m"
    )


def rolling_sum(spark: SparkSession, root: str) -> DataFrame:
    """Each card's exact spend over the same rows, rounded to cents."""
    return featured_events(spark, root, ("arrival_seq", "card_id")).select(
        "arrival_seq", "card_id", "tx_sum_10m"
    )


def previous_position(spark: SparkSession, root: str) -> DataFrame:
    """The previous same-card position and time, and the absolute gap in seconds."""
    return featured_events(spark, root, ("arrival_seq", "card_id")).select(
        "arrival_seq", "prev_latitude", "prev_longitude", "prev_timestamp", "gap_seconds"
    )


def travel_distance(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle km from the previous same-card position (NULL for a card's first row)."""
    return featured_events(spark, root, ("arrival_seq", "card_id")).select(
        "arrival_seq", "distance_km"
    )


def impossible_travel(spark: SparkSession, root: str) -> DataFrame:
    """1 when the hop from the previous same-card transaction is implausibly fast."""
    return featured_events(spark, root, ("arrival_seq", "card_id")).select(
        "arrival_seq", "impossible_travel"
    )


def features_arrival_order(spark: SparkSession, root: str) -> DataFrame:
    """Features as the live job computes them: per card, in arrival order, with eviction."""
    return arrival_order_features(valid_card_events(spark, root)).select(*FEATURE_OUTPUT)


def hot_card_arrival_replay(spark: SparkSession, root: str) -> DataFrame:
    """The same replay over a feed in which one shared company card has a third of all rows."""
    valid = clean_events(read_table(spark, root, "shared_card_events"))
    return arrival_order_features(valid).select(*FEATURE_OUTPUT)


def feature_mode_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose features differ between event-time and arrival-order computation."""
    valid = valid_card_events(spark, root)
    by_time = event_time_features(valid, passthrough=("arrival_seq", "card_id")).select(
        "arrival_seq",
        "card_id",
        F.col("tx_count_10m").alias("event_count"),
        F.col("tx_sum_10m").alias("event_sum"),
        F.col("impossible_travel").alias("event_travel"),
    )
    by_arrival = arrival_order_features(valid, passthrough=("arrival_seq", "card_id")).select(
        "arrival_seq",
        F.col("tx_count_10m").alias("arrival_count"),
        F.col("tx_sum_10m").alias("arrival_sum"),
        F.col("impossible_travel").alias("arrival_travel"),
    )
    joined = by_time.join(by_arrival, "arrival_seq")
    differs = (
        (F.col("event_count") != F.col("arrival_count"))
        | (F.col("event_sum") != F.col("arrival_sum"))
        | (F.col("event_travel") != F.col("arrival_travel"))
    )
    return joined.where(differs).select(
        "arrival_seq",
        "card_id",
        "event_count",
        "event_sum",
        "event_travel",
        "arrival_count",
        "arrival_sum",
        "arrival_travel",
    )


def feature_vector(spark: SparkSession, root: str) -> DataFrame:
    """The model input of each featured transaction, in the training order."""
    return card_features(spark, root).select("arrival_seq", scoring.feature_array().alias("features"))


def scored_events(spark: SparkSession, root: str, passthrough=BASE_COLUMNS) -> DataFrame:
    """Valid events with features and rule scores."""
    return scoring.score_rules(featured_events(spark, root, passthrough))


def score_rules(spark: SparkSession, root: str) -> DataFrame:
    """The highest matching fallback-rule score of each featured transaction."""
    return scored_events(spark, root, ("arrival_seq", "card_id", "amount")).select(
        "arrival_seq", "fraud_probability", "model_version"
    )


def flag_fraud(spark: SparkSession, root: str, threshold: float = config.FRAUD_THRESHOLD) -> DataFrame:
    """Whether each transaction's rule score reaches the alert threshold."""
    scored = scored_events(spark, root, ("arrival_seq", "card_id", "amount"))
    return scoring.flag_fraud(scored, threshold).select("arrival_seq", "fraud_probability", "is_fraud")


def suspicious_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Which transactions look fraudulent, and why.

    Reads the typed feed, keeps the valid rows, computes event-time features,
    scores them with the fallback rules and reports every row at or above the
    alert threshold with the names of the rules that fired, highest score first.
    """
    scored = scored_events(spark, root)
    return (
        scored.where(F.col("fraud_probability") >= F.lit(config.FRAUD_THRESHOLD))
        .select(*FEATURE_OUTPUT, "fraud_probability", scoring.rule_reasons().alias("reasons"))
        .orderBy(F.col("fraud_probability").desc(), F.col("arrival_seq").asc())
    )


def label_recall(spark: SparkSession, root: str) -> DataFrame:
    """How often the rules flag transactions of each producer label ('none' gives false alarms)."""
    scored = scored_events(spark, root, (*BASE_COLUMNS, "fraud_type"))
    flagged = F.col("fraud_probability") >= F.lit(config.FRAUD_THRESHOLD)
    return (
        scored.groupBy("fraud_type")
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(flagged, 1)).alias("flagged"))
        .select("fraud_type", "rows", "flagged", (F.col("flagged") / F.col("rows")).alias("flag_rate"))
    )


TRANSACTION_PASSTHROUGH = (
    "arrival_seq",
    "transaction_id",
    "card_id",
    "timestamp",
    "amount",
    "merchant_id",
    "merchant_category",
    "location",
    "device_id",
)


def transactions_from_events(events: DataFrame, processed_at=None, score=scoring.by_rules) -> DataFrame:
    """Valid events featured, scored, flagged and flattened to the transaction row."""
    scored = score(event_time_features(events, passthrough=TRANSACTION_PASSTHROUGH))
    return outputs.project_transactions(scored, processed_at)


def project_transactions(spark: SparkSession, root: str, processed_at=None) -> DataFrame:
    """The 16-column transaction rows of the valid feed, stamped with one processing time."""
    return transactions_from_events(valid_card_events(spark, root), processed_at)


def filter_alerts(spark: SparkSession, root: str, processed_at=None) -> DataFrame:
    """Transaction rows flagged as fraud."""
    return outputs.filter_alerts(project_transactions(spark, root, processed_at))


def project_alerts(spark: SparkSession, root: str, processed_at=None) -> DataFrame:
    """The 7-column alert rows of the flagged transactions."""
    return outputs.project_alerts(filter_alerts(spark, root, processed_at))


def score_with_fallback(
    spark: SparkSession, root: str, model_label: str = config.DEFAULT_MODEL_LABEL
) -> DataFrame:
    """Logged model predictions where a call succeeded, the rules otherwise."""
    featured = featured_events(spark, root)
    responses = read_table(spark, root, "model_responses")
    return scoring.score_with_fallback(featured, responses, model_label).select(
        "arrival_seq", "fraud_probability", "is_fraud", "model_version"
    )


def ingest_latency(spark: SparkSession, root: str) -> DataFrame:
    """Hourly arrival delay of events: on time, late, from the future, and the worst delay."""
    return arrival_delay_by_hour(read_table(spark, root, "card_events"))
