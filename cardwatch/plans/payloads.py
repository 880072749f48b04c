"""Jobs over the raw message stream (``tx_payloads``): validation, dead letters, rates, backfill."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import monitoring, outputs, scoring
from cardwatch.operators.validate import check_payloads, dead_letters, valid_events
from cardwatch.plans.events import transactions_from_events
from cardwatch.sources import sinks
from cardwatch.sources.tables import read_table


def checked_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every raw message with all contract checks, its stage and its codes."""
    return check_payloads(read_table(spark, root, "tx_payloads"))


def reject_bad_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose bytes are not well-formed UTF-8, bytes unchanged."""
    return (
        read_table(spark, root, "tx_payloads")
        .where(~F.is_valid_utf8(F.col("payload").cast("string")))
        .select("arrival_seq", "payload")
    )


def parse_events(spark: SparkSession, root: str) -> DataFrame:
    """For each UTF-8 message: whether it is strict JSON, and the JSON type of its root."""
    return checked_payloads(spark, root).where("utf8_ok").select(
        "arrival_seq", "is_json", F.when(F.col("is_json"), F.col("root_type")).alias("root_type")
    )


def _objects(spark: SparkSession, root: str) -> DataFrame:
    return checked_payloads(spark, root).where(F.col("root_type") == "object")


def check_required(spark: SparkSession, root: str) -> DataFrame:
    """Required event fields each JSON-object message lacks, as sorted paths."""
    return _objects(spark, root).select("arrival_seq", "missing")


def check_unknown_fields(spark: SparkSession, root: str) -> DataFrame:
    """Keys outside the event contract in each JSON-object message, at both levels."""
    return _objects(spark, root).select("arrival_seq", "unknown")


def check_types(spark: SparkSession, root: str) -> DataFrame:
    """Present event fields whose JSON type is wrong, with no coercion."""
    return _objects(spark, root).select("arrival_seq", "type_errors")


def check_values(spark: SparkSession, root: str) -> DataFrame:
    """Card pattern, amount bounds, category list and coordinate range violations."""
    return _objects(spark, root).select("arrival_seq", "value_errors")


def parse_event_time(spark: SparkSession, root: str) -> DataFrame:
    """The event time of each JSON-object message with a string timestamp, as a UTC instant."""
    return (
        _objects(spark, root)
        .where(F.col("_ts_text").isNotNull())
        .select("arrival_seq", "event_ts")
    )


def validation_errors(spark: SparkSession, root: str) -> DataFrame:
    """Every message's failing stage and full list of violation codes."""
    return checked_payloads(spark, root).select("arrival_seq", "stage", "errors", "error_text")


def split_valid_invalid(spark: SparkSession, root: str) -> DataFrame:
    """Accepted messages as typed events (the rejected ones are the dead letters)."""
    return valid_events(checked_payloads(spark, root))


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages per stage and violation code, with their share of all messages."""
    checked = checked_payloads(spark, root)
    per_code = (
        checked.select(
            "stage",
            F.explode_outer(F.when(F.col("stage").isNotNull(), F.col("errors"))).alias("error"),
        )
        .groupBy("stage", "error")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    # The message total is a scalar subquery: computed once, no join.
    total = read_table(spark, root, "tx_payloads").agg(F.count(F.lit(1))).scalar()
    return per_code.where(F.col("stage").isNotNull()).select(
        "stage", "error", "messages", (F.col("messages") / total).alias("share")
    )


def rejects_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages per minute of arrival and failing stage."""
    return monitoring.rejects_per_minute(checked_payloads(spark, root))


def ingest_rate(spark: SparkSession, root: str) -> DataFrame:
    """Messages received per minute and per second."""
    return monitoring.ingest_rate(read_table(spark, root, "tx_payloads"))


def score_batch_job(
    spark: SparkSession, payloads: DataFrame, out: str, run_id: str = "backfill", processed_at=None,
    score=scoring.by_rules, alerts_path: str | None = None, new_fields: Sequence[str] = (),
) -> None:
    """Backfill: validate, feature in event time, score and write all three tables under ``out``.

    A rerun with the same ``run_id`` replaces all that its earlier run wrote, days that
    no longer occur included.  ``score``, ``alerts_path`` and ``new_fields`` are as in the live job.  The validated messages are checkpointed once so the valid and the
    rejected branches do not parse the payloads twice.
    """
    checked = check_payloads(payloads, new_fields).select(
        "arrival_seq",
        F.when(F.col("stage").isNotNull(), F.col("payload")).alias("payload"),  # only dead letters need it
        "ingest_ts", "stage", "errors", "_m", "_loc", "event_ts",
    )
    checked = checked.checkpoint(eager=True)
    tx_path = os.path.join(out, "raw_transactions")
    alert_path = alerts_path or sinks.alerts_path_for(tx_path)
    sinks.ensure_tables(spark, tx_path, alert_path)
    tx = transactions_from_events(valid_events(checked), processed_at, score).checkpoint(eager=True)
    sinks.write_transactions(tx, tx_path, batch_id=run_id, replace=True)
    sinks.write_alerts(outputs.project_alerts(outputs.filter_alerts(tx)), alert_path, batch_id=run_id,
                       replace=True)
    sinks.write_dead_letters(dead_letters(checked), os.path.join(out, "dead_letters"), batch_id=run_id,
                             replace=True)
