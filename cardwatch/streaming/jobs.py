"""The streaming jobs, each with its own checkpoint so a stop and restart loses nothing.

Every job reads a folder of Parquet files as a stream with a fixed schema.  The
file source takes new files in modification-time order, so files must land in
arrival order (each with a later modification time) for arrival-order features
to see rows as they arrived.  ``available_now=True`` processes what is there and
stops (a backfill or a test); otherwise the query keeps running and is returned.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.operators import monitoring, outputs, scoring
from cardwatch.operators.validate import check_payloads, clean_events
from cardwatch.sources import sinks
from cardwatch.sources.tables import read_stream
from cardwatch.streaming.monitor import JobMonitor, stream_samples
from cardwatch.streaming.state import stream_features

def _check_expiry(expire_seconds: float | None, available_now: bool) -> None:
    if expire_seconds and available_now:
        raise ValueError("expire_seconds needs a query that keeps running: set available_now=False")


FEATURE_COLUMNS = (
    "arrival_seq",
    "transaction_id",
    "card_id",
    "timestamp",
    "amount",
    "tx_count_10m",
    "tx_sum_10m",
    "impossible_travel",
)


def _start(df: DataFrame, out: str, checkpoint: str, available_now: bool, name: str):
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.queryName(name).start(out)
    if available_now:
        query.awaitTermination()
    return query


def ingest_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Copy raw messages from the stream to ``out``, bytes unchanged, exactly once."""
    stream = read_stream(spark, source, "tx_payloads", max_files_per_trigger)
    return _start(stream.select("arrival_seq", "payload", "ingest_ts"), out, checkpoint, available_now,
                  "ingest_stream")


def features_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True, expire_seconds: float | None = None,
):
    """Keep per-card feature state over the typed feed read as a stream; write emitted rows.

    With ``expire_seconds``, a card not seen for that long is forgotten (not with ``available_now``,
    as such a query waits for the last card to expire).
    """
    _check_expiry(expire_seconds, available_now)
    events = clean_events(read_stream(spark, source, "card_events", max_files_per_trigger))
    featured = stream_features(events, expire_seconds=expire_seconds).select(*FEATURE_COLUMNS)
    return _start(featured, out, checkpoint, available_now, "features_stream")


def dedupe_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, delay: str = "1 hour",
    max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Keep the first arrival of each transaction id on a stream of the typed feed.

    See :func:`cardwatch.streaming.state.first_arrivals`: a copy arriving more than
    ``delay`` (of arrival time) after the first may be kept again.
    """
    from cardwatch.streaming.state import first_arrivals

    events = read_stream(spark, source, "card_events", max_files_per_trigger)
    return _start(first_arrivals(events, delay), out, checkpoint, available_now, "dedupe_stream")


SCORED_PASSTHROUGH = (
    "arrival_seq",
    "transaction_id",
    "card_id",
    "timestamp",
    "amount",
    "merchant_id",
    "merchant_category",
    "device_id",
    "ingest_ts",
    "payload",
    "stage",
    "errors",
)


def scored_stream(checked: DataFrame, score=scoring.by_rules, expire_seconds: float | None = None) -> DataFrame:
    """Checked messages with arrival-order features, scores and flags for the valid ones.

    Rejected messages ride along (``stage`` set, payload kept); valid ones drop their
    payload before the shuffle.
    """
    from cardwatch.operators.validate import event_fields
    from cardwatch.streaming.state import stream_features_with_rejects

    rejected = F.col("stage").isNotNull()
    rows = event_fields(
        checked,
        keep=(F.when(rejected, F.col("payload")).alias("payload"), F.col("stage"), F.col("errors")),
    )
    featured = stream_features_with_rejects(rows, SCORED_PASSTHROUGH, expire_seconds=expire_seconds)
    featured = featured.withColumn(
        "location", F.struct(F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))
    )
    return score(featured)


def score_stream(
    spark: SparkSession, source: str | DataFrame, out: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
    clock=None, score=scoring.by_rules, alerts_path: str | None = None, expire_seconds: float | None = None,
    transactions_path: str | None = None, dead_letters_path: str | None = None, monitor: JobMonitor | None = None,
    new_fields: Sequence[str] = (),
):
    """The whole live job over raw messages: validate, keep features, score, write three tables.

    ``source`` is a folder of Parquet files or any streaming DataFrame with the columns
    of ``tx_payloads``, such as a queue reader's.  ``score`` adds the score, the flag and
    the scorer's label to featured rows: the rules, :func:`cardwatch.operators.training.model_scorer`
    or :func:`cardwatch.operators.predictor.predictor_scorer`.  Each of the three tables can have a
    path of its own.  ``new_fields`` are further keys that messages may have.  ``monitor`` keeps samples of the job's backlog and lag.  With ``expire_seconds``, a card not seen for that long is forgotten.

    ``out`` receives ``raw_transactions/`` and ``fraud_alerts/`` (partitioned by UTC
    event day and micro-batch id), ``dead_letters/`` (by micro-batch id) and
    ``_checkpoints/``.  One query parses each message once; each micro-batch stamps
    one processing time on its transaction and alert rows and replaces its own
    partitions of all three tables, so a replayed batch writes the same rows once.
    """
    _check_expiry(expire_seconds, available_now)
    clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))
    tx_path = transactions_path or os.path.join(out, "raw_transactions")
    alert_path = alerts_path or sinks.alerts_path_for(tx_path)
    letters_path = dead_letters_path or os.path.join(out, "dead_letters")
    sinks.ensure_tables(spark, tx_path, alert_path)
    raw = source
    if isinstance(source, str):
        raw = read_stream(spark, source, "tx_payloads", max_files_per_trigger)
    scored = scored_stream(check_payloads(raw, new_fields), score, expire_seconds)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            tx = outputs.project_transactions(batch.where(F.col("stage").isNull()), clock())
            sinks.write_transactions(tx, tx_path, batch_id=str(batch_id), replace=True, check_table=False)
            alerts = outputs.project_alerts(outputs.filter_alerts(tx))
            sinks.write_alerts(alerts, alert_path, batch_id=str(batch_id), replace=True, check_table=False)
            letters = batch.where(F.col("stage").isNotNull()).select(
                *[f.name for f in schemas.DEAD_LETTERS.fields]
            )
            sinks.write_dead_letters(letters, letters_path, batch_id=str(batch_id), replace=True)
            if monitor:
                monitor.record(batch, batch_id)
        finally:
            batch.unpersist()

    writer = (
        scored.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(out, "_checkpoints", "scoring"))
        .queryName("score_stream")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def operational_alerts(
    spark: SparkSession, samples: str | DataFrame, out: str, delay: str = "2 minutes", available_now: bool = True
) -> list:
    """Raise lag and backlog alerts from metric samples while jobs write them.

    ``samples`` is the folder of a :class:`cardwatch.streaming.monitor.JobMonitor` or a streaming DataFrame.  Alerts
    go to ``lag_alerts/`` and ``backlog_alerts/`` under ``out``.  A minute is judged once samples
    ``delay`` newer have come.
    """
    stream = stream_samples(spark, samples) if isinstance(samples, str) else samples
    stream = stream.withWatermark("ts", delay)
    return [
        _start(alert(stream), os.path.join(out, name), os.path.join(out, "_checkpoints", name), available_now, name)
        for name, alert in (("lag_alerts", monitoring.lag_alert), ("backlog_alerts", monitoring.backlog_alert))
    ]
