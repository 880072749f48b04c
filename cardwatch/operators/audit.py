"""Audits of the stored transaction and alert tables.

All of these are aggregations with map-side partial combine or top-k sorts, so a
transaction id, card or scorer holding a large share of rows never lands whole in
one task.  Deduplication picks the surviving row with a ``max`` over a struct
whose leading fields encode the preference, which Spark combines per partition
before the shuffle, rather than a ``row_number`` window that would gather every
copy of an id into one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch import config, schemas
from cardwatch.functions.timex import seconds_between, utc_date
from cardwatch.operators.scoring import rule_score


def audit_throughput(history: DataFrame) -> DataFrame:
    """Row count and the first and last processing times of the transaction table."""
    return history.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.min("processed_timestamp").alias("stream_start"),
        F.max("processed_timestamp").alias("stream_end"),
    )


def audit_features(history: DataFrame, limit: int = 100) -> DataFrame:
    """The first ``limit`` rows by card, newest time and id, with their stored features."""
    return (
        history.select(
            "transaction_id",
            "card_id",
            "timestamp",
            "amount",
            "tx_count_10m",
            "tx_sum_10m",
            "impossible_travel",
        )
        .orderBy(F.col("card_id").asc(), F.col("timestamp").desc(), F.col("transaction_id").asc())
        .limit(limit)
    )


def audit_fraud(history: DataFrame) -> DataFrame:
    """Every stored row flagged as fraud, highest score first."""
    return (
        history.where(F.col("is_fraud") == F.lit(True))
        .select(
            "transaction_id",
            "card_id",
            "amount",
            "tx_count_10m",
            "tx_sum_10m",
            "impossible_travel",
            "fraud_probability",
            "is_fraud",
            "model_version",
        )
        .orderBy(F.col("fraud_probability").desc(), F.col("transaction_id").asc())
    )


def dedupe_history(history: DataFrame) -> DataFrame:
    """One row per transaction id: latest write, then a present score, then the higher score."""
    cols = [f.name for f in schemas.TRANSACTIONS.fields]
    pick = F.struct(
        F.col("processed_timestamp").alias("_k1"),
        F.col("fraud_probability").isNotNull().alias("_k2"),
        F.col("fraud_probability").alias("_k3"),
        *[F.col(c) for c in cols if c != "transaction_id"],
    )
    best = history.groupBy("transaction_id").agg(F.max(pick).alias("_best"))
    return best.select(
        *[
            F.col("transaction_id") if c == "transaction_id" else F.col(f"_best.{c}").alias(c)
            for c in cols
        ]
    )


def reconcile_alerts(history: DataFrame, alerts: DataFrame) -> DataFrame:
    """Transactions on which the alert table and the transaction table disagree.

    Both tables are unioned into per-id counters and aggregated in one shuffle.
    """
    h = history.select(
        "transaction_id",
        F.lit(1).alias("h"),
        F.when(F.col("is_fraud") == F.lit(True), 1).otherwise(0).alias("f"),
        F.lit(0).alias("a"),
    )
    a = alerts.select("transaction_id", F.lit(0).alias("h"), F.lit(0).alias("f"), F.lit(1).alias("a"))
    counts = h.unionByName(a).groupBy("transaction_id").agg(
        F.sum("h").cast("long").alias("history_rows"),
        F.sum("f").cast("long").alias("flagged_rows"),
        F.sum("a").cast("long").alias("alert_rows"),
    )
    status = (
        F.when((F.col("alert_rows") > 0) & (F.col("history_rows") == 0), F.lit("orphan_alert"))
        .when((F.col("flagged_rows") > 0) & (F.col("alert_rows") == 0), F.lit("missing_alert"))
        .when((F.col("alert_rows") > 0) & (F.col("flagged_rows") == 0), F.lit("unflagged_alert"))
        .when(F.col("alert_rows") > 1, F.lit("duplicate_alert"))
    )
    return counts.select(
        "transaction_id", status.alias("status"), "history_rows", "flagged_rows", "alert_rows"
    ).where(F.col("status").isNotNull())


def daily_fraud_summary(history: DataFrame) -> DataFrame:
    """Per UTC event day and scorer: rows, flags, flagged amount and flag rate."""
    flagged = F.col("is_fraud") == F.lit(True)
    return (
        history.groupBy(utc_date(F.col("timestamp")).alias("event_date"), "model_version")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count(F.when(flagged, 1)).alias("flagged"),
            F.sum(F.when(flagged, F.col("amount").cast("decimal(28,6)"))).alias("_amt"),
        )
        .select(
            "event_date",
            "model_version",
            "transactions",
            "flagged",
            F.coalesce(F.round("_amt", 2).cast("double"), F.lit(0.0)).alias("flagged_amount"),
            (F.col("flagged") / F.col("transactions")).alias("flag_rate"),
        )
    )


def rule_model_agreement(history: DataFrame) -> DataFrame:
    """Per scorer, how stored flags compare with the rules re-run on the stored features."""
    rows = history.where(
        F.col("is_fraud").isNotNull()
        & F.col("tx_count_10m").isNotNull()
        & F.col("tx_sum_10m").isNotNull()
        & F.col("impossible_travel").isNotNull()
    )
    stored = F.col("is_fraud")
    rules = rule_score() >= F.lit(config.FRAUD_THRESHOLD)
    return rows.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(stored & rules, 1)).alias("both"),
        F.count(F.when(stored & ~rules, 1)).alias("stored_only"),
        F.count(F.when(~stored & rules, 1)).alias("rules_only"),
        F.count(F.when(~stored & ~rules, 1)).alias("neither"),
    )


def processing_latency(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC event day: rows, rows under 500 ms, and approximate median and p99 latency."""
    latency = seconds_between(F.col("processed_timestamp"), F.col("timestamp"))
    q = F.percentile_approx(latency, [0.5, 0.99], accuracy)
    return (
        history.groupBy(utc_date(F.col("timestamp")).alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(latency < 0.5, 1)).alias("under_500ms"),
            q.alias("_q"),
        )
        .select(
            "event_date",
            "rows",
            "under_500ms",
            F.col("_q")[0].alias("p50_seconds"),
            F.col("_q")[1].alias("p99_seconds"),
        )
    )


def dedupe_first_arrival(events: DataFrame) -> DataFrame:
    """One row per transaction id: the earliest arrival, all columns unchanged."""
    cols = events.columns
    first = events.groupBy("transaction_id").agg(
        F.min(F.struct("arrival_seq", *[c for c in cols if c not in ("arrival_seq", "transaction_id")])).alias(
            "_first"
        )
    )
    return first.select(
        *[F.col("transaction_id") if c == "transaction_id" else F.col(f"_first.{c}").alias(c) for c in cols]
    )



def notify_latency(alerts: DataFrame, target_seconds: float = 120.0, accuracy: int = 10000) -> DataFrame:
    """Per UTC event day: alerts, alerts written within ``target_seconds`` of the event, and
    approximate median and p99 of the event-to-alert delay in seconds.

    Repeated alert rows count once per row, as they were each written.
    """
    delay = seconds_between(F.col("processed_timestamp"), F.col("timestamp"))
    q = F.percentile_approx(delay, [0.5, 0.99], accuracy)
    return (
        alerts.groupBy(utc_date(F.col("timestamp")).alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.count(F.when(delay <= F.lit(target_seconds), 1)).alias("within_target"),
            q.alias("_q"),
        )
        .select(
            "event_date",
            "alerts",
            "within_target",
            (F.col("within_target") / F.col("alerts")).alias("within_target_share"),
            F.col("_q")[0].alias("p50_seconds"),
            F.col("_q")[1].alias("p99_seconds"),
        )
    )


def scorer_share_by_day(history: DataFrame) -> DataFrame:
    """Per UTC event day and scorer: rows, their share of the day, and the scorer's flag rate.

    A jump in the fallback scorer's share shows when the model endpoint was failing.
    A NULL scorer is its own group.  The day totals come from a window over the
    (day, scorer) aggregate, which holds one row per scorer and day.
    """
    per = history.groupBy(utc_date(F.col("timestamp")).alias("event_date"), "model_version").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("is_fraud") == F.lit(True), 1)).alias("flagged"),
    )
    day = Window.partitionBy("event_date")
    return per.select(
        "event_date",
        "model_version",
        "rows",
        (F.col("rows") / F.sum("rows").over(day)).alias("share_of_day"),
        (F.col("flagged") / F.col("rows")).alias("flag_rate"),
    )
