"""Running the writing jobs against a tables folder and reading their results back.

Outputs and checkpoints go to a new folder under the session's shared folder
(``spark.checkpoint.dir``) for every run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.operators.audit import dedupe_first_arrival
from cardwatch.operators.training import model_scorer
from cardwatch.operators.validate import dead_letters
from cardwatch.plans import events, payloads, training
from cardwatch.session import fresh_dir
from cardwatch.sources import sinks
from cardwatch.sources.tables import read_table, table_path
from cardwatch.streaming import jobs as streams
from cardwatch.streaming.monitor import JobMonitor, read_samples, waiting_in


ROW_GROUP_BYTES = 4 << 20


def ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Read the raw messages as a stream, copy them exactly once, and read the copy back."""
    out = fresh_dir(spark, "ingest_stream")
    streams.ingest_stream(spark, table_path(root, "tx_payloads"), os.path.join(out, "data"),
                          os.path.join(out, "_checkpoint"))
    return spark.read.schema(schemas.TX_PAYLOADS).parquet(os.path.join(out, "data")).select(
        "arrival_seq", "payload", "ingest_ts"
    )


def features_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-card feature state over the typed feed read as a stream; the emitted rows."""
    out = fresh_dir(spark, "features_stream")
    streams.features_stream(spark, table_path(root, "card_events"), os.path.join(out, "data"),
                            os.path.join(out, "_checkpoint"))
    return spark.read.parquet(os.path.join(out, "data")).select(*streams.FEATURE_COLUMNS)


def score_stream(spark: SparkSession, root: str) -> DataFrame:
    """The whole live job over the raw messages as a stream; the transaction table it wrote."""
    out = fresh_dir(spark, "score_stream")
    streams.score_stream(spark, table_path(root, "tx_payloads"), out)
    return sinks.read_written(spark, os.path.join(out, "raw_transactions"), schemas.TRANSACTIONS).drop(
        "event_date"
    )


def monitor_live_job(spark: SparkSession, root: str, pieces: int = 4) -> DataFrame:
    """Run the live job over messages that arrive in ``pieces``; the backlog and lag it recorded meanwhile.

    Operational alerts are raised from the same samples.
    """
    out = fresh_dir(spark, "monitor_live_job")
    messages = read_table(spark, root, "tx_payloads")
    queue, samples = os.path.join(out, "queue"), os.path.join(out, "metric_samples")
    cuts = messages.approxQuantile("arrival_seq", [i / pieces for i in range(1, pieces)], 0.01)
    edges = [-float("inf"), *cuts, float("inf")]
    for low, high in zip(edges, edges[1:], strict=False):  # each lands later than the one before
        arrived = messages.where((F.col("arrival_seq") > low) & (F.col("arrival_seq") <= high))
        # A file is one micro-batch; small row groups let many tasks read it.
        arrived.coalesce(1).write.mode("append").option("parquet.block.size", ROW_GROUP_BYTES).parquet(queue)
    monitor = JobMonitor(samples, "score_stream", "transactions", waiting_in(messages))
    streams.score_stream(spark, queue, out, max_files_per_trigger=1, monitor=monitor)
    streams.operational_alerts(spark, samples, out)
    return read_samples(spark, samples).select("last_seq", "metric", "series", "job_name", "ts", "value")


def score_batch(spark: SparkSession, root: str) -> DataFrame:
    """The backfill over all raw messages; the transaction table it wrote."""
    out = fresh_dir(spark, "score_batch")
    payloads.score_batch_job(spark, read_table(spark, root, "tx_payloads"), out)
    return sinks.read_written(spark, os.path.join(out, "raw_transactions"), schemas.TRANSACTIONS).drop(
        "event_date"
    )


MODEL_LABEL = "gbt-fraud-model"


def score_stream_with_model(spark: SparkSession, root: str) -> DataFrame:
    """The live job scored by a model trained on the labelled rows; the transaction table it wrote."""
    _, model_path = training.fitted_model(spark, root)
    out = fresh_dir(spark, "score_stream_with_model")
    score = model_scorer(spark, model_path, MODEL_LABEL)
    streams.score_stream(spark, table_path(root, "tx_payloads"), out, score=score)
    return sinks.read_written(spark, os.path.join(out, "raw_transactions"), schemas.TRANSACTIONS).drop(
        "event_date"
    )


def score_batch_with_model(spark: SparkSession, root: str) -> DataFrame:
    """The backfill scored by a model trained on the labelled rows; the transaction table it wrote."""
    _, model_path = training.fitted_model(spark, root)
    out = fresh_dir(spark, "score_batch_with_model")
    score = model_scorer(spark, model_path, MODEL_LABEL)
    payloads.score_batch_job(spark, read_table(spark, root, "tx_payloads"), out, score=score)
    return sinks.read_written(spark, os.path.join(out, "raw_transactions"), schemas.TRANSACTIONS).drop(
        "event_date"
    )


def sink_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Append the transaction rows of the typed feed to a new table and read it back."""
    path = os.path.join(fresh_dir(spark, "sink_transactions"), "raw_transactions")
    sinks.create_transactions_table(spark, path)
    sinks.write_transactions(events.project_transactions(spark, root), path)
    return sinks.read_written(spark, path, schemas.TRANSACTIONS)


def sink_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Append the alert rows of the typed feed next to a new transaction table; read them back."""
    tx_path = os.path.join(fresh_dir(spark, "sink_alerts"), "raw_transactions")
    alert_path = sinks.alerts_path_for(tx_path)
    sinks.create_alerts_table(spark, alert_path)
    sinks.write_alerts(events.project_alerts(spark, root), alert_path)
    return sinks.read_written(spark, alert_path, schemas.ALERTS)


def sink_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Write every rejected raw message with its stage and errors; read the folder back."""
    path = os.path.join(fresh_dir(spark, "sink_dead_letters"), "dead_letters")
    sinks.write_dead_letters(dead_letters(payloads.checked_payloads(spark, root)), path)
    return sinks.read_dead_letters(spark, path)


def dedupe_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """The typed feed with one row per transaction id: its first arrival."""
    return dedupe_first_arrival(read_table(spark, root, "card_events"))
