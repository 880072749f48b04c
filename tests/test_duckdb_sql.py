"""Each deterministic job equals its DuckDB statement, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from cardwatch.plans import (
    events,
    events_sql,
    history,
    history_sql,
    jobs,
    monitoring,
    monitoring_sql,
    payloads,
    training,
)
from compare import duck, duck_rows, same_rows, spark_rows

CASES = {
    "audit_throughput": (history.audit_throughput, history_sql.AUDIT_THROUGHPUT_SQL),
    "audit_features": (history.audit_features, history_sql.AUDIT_FEATURES_SQL),
    "audit_fraud": (history.audit_fraud, history_sql.AUDIT_FRAUD_SQL),
    "reconcile_alerts": (history.reconcile_alerts, history_sql.RECONCILE_ALERTS_SQL),
    "daily_fraud_summary": (history.daily_fraud_summary, history_sql.DAILY_FRAUD_SUMMARY_SQL),
    "rule_model_agreement": (history.rule_model_agreement, history_sql.RULE_MODEL_AGREEMENT_SQL),
    "fraud_volume_alert": (history.fraud_volume_alert, history_sql.FRAUD_VOLUME_ALERT_SQL),
    "scorer_share_by_day": (history.scorer_share_by_day, history_sql.SCORER_SHARE_BY_DAY_SQL),
    "alert_incidents": (history.alert_incidents, history_sql.ALERT_INCIDENTS_SQL),
    "feature_drift": (training.feature_drift, history_sql.FEATURE_DRIFT_SQL),
    "card_features": (events.card_features, events_sql.CARD_FEATURES_SQL),
    "previous_position": (events.previous_position, events_sql.PREVIOUS_POSITION_SQL),
    "travel_distance": (events.travel_distance, events_sql.TRAVEL_DISTANCE_SQL),
    "features_arrival_order": (events.features_arrival_order, events_sql.FEATURES_ARRIVAL_ORDER_SQL),
    "hot_card_arrival_replay": (events.hot_card_arrival_replay, events_sql.HOT_CARD_ARRIVAL_REPLAY_SQL),
    "feature_vector": (events.feature_vector, events_sql.FEATURE_VECTOR_SQL),
    "flag_fraud": (events.flag_fraud, events_sql.FLAG_FRAUD_SQL),
    "suspicious_transactions": (events.suspicious_transactions, events_sql.SUSPICIOUS_TRANSACTIONS_SQL),
    "label_recall": (events.label_recall, events_sql.LABEL_RECALL_SQL),
    "training_table": (training.training_table, events_sql.TRAINING_TABLE_SQL),
    "confusion_matrix": (training.confusion_matrix, events_sql.CONFUSION_MATRIX_SQL),
    "roc_auc": (training.roc_auc, events_sql.ROC_AUC_SQL),
    "validate_events_table": (events.validate_events_table, events_sql.VALIDATE_EVENTS_TABLE_SQL),
    "dedupe_redeliveries": (jobs.dedupe_redeliveries, events_sql.DEDUPE_REDELIVERIES_SQL),
    "ingest_latency": (events.ingest_latency, events_sql.INGEST_LATENCY_SQL),
    "backlog_per_minute": (monitoring.backlog_per_minute, monitoring_sql.BACKLOG_PER_MINUTE_SQL),
    "lag_per_minute": (monitoring.lag_per_minute, monitoring_sql.LAG_PER_MINUTE_SQL),
    "lag_alert": (monitoring.lag_alert, monitoring_sql.LAG_ALERT_SQL),
    "backlog_alert": (monitoring.backlog_alert, monitoring_sql.BACKLOG_ALERT_SQL),
    "ingest_rate": (payloads.ingest_rate, monitoring_sql.INGEST_RATE_SQL),
    "class_balance": (training.class_balance, monitoring_sql.TRAINING_CLASS_BALANCE_SQL),
}

ORDERED = {"audit_features", "suspicious_transactions"}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, name, scale):
    from compare import data_dir

    root = data_dir(scale)
    job, sql = CASES[name]
    ok, diff = same_rows(spark_rows(job(spark, root)), duck_rows(duck(root), sql), ordered=name in ORDERED)
    assert ok, diff
