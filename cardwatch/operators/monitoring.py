"""Operational time series: per-minute counts, rates, backlog, lag and alert conditions.

Buckets are epoch-aligned tumbling windows (``F.window``), so minutes and hours are
UTC whatever the session time zone.  Every rollup is a hash aggregate keyed by
bucket and series, combined map-side before the shuffle, and the per-minute ones and their alerts also run
unchanged on a stream (with a watermark the caller supplies).

A condition *sustained for d seconds* means ``d / 60`` consecutive one-minute
buckets all over the threshold; a missing bucket breaks the run.  It is computed
with a sliding window of ``d`` seconds that slides by a minute: a window
qualifies when it holds ``d / 60`` buckets and the smallest is over the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.timex import seconds_between
from cardwatch.operators.scoring import with_prediction_probability

MINUTE = "60 seconds"
HOUR = "3600 seconds"


def _bounds() -> list:
    w = F.col("window")
    return [w.getField("start").alias("window_start"), w.getField("end").alias("window_end")]


def rejects_per_minute(checked: DataFrame) -> DataFrame:
    """Rejected messages per minute of arrival and failing stage (encoding failures included)."""
    return (
        checked.where(F.col("stage").isNotNull())
        .groupBy(F.window("ingest_ts", MINUTE).alias("window"), "stage")
        .agg(F.count(F.lit(1)).alias("rejects"))
        .select(*_bounds(), "stage", "rejects")
    )


def ingest_rate(payloads: DataFrame) -> DataFrame:
    """Messages received per minute, and per second averaged over the minute."""
    return (
        payloads.groupBy(F.window("ingest_ts", MINUTE).alias("window"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(*_bounds(), "messages", (F.col("messages") / F.lit(60.0)).alias("per_second"))
    )


def backlog_per_minute(samples: DataFrame) -> DataFrame:
    """Mean undelivered-message backlog per job, subscription series and minute."""
    return (
        samples.where((F.col("metric") == "backlog_messages") & F.col("value").isNotNull())
        .groupBy("job_name", "series", F.window("ts", MINUTE).alias("window"))
        .agg(F.avg("value").alias("mean_backlog"), F.count(F.lit(1)).alias("samples"))
        .select("job_name", "series", *_bounds(), "mean_backlog", "samples")
    )


def lag_per_minute(samples: DataFrame) -> DataFrame:
    """Highest data lag per job, stage series and minute."""
    return (
        samples.where((F.col("metric") == "lag_seconds") & F.col("value").isNotNull())
        .groupBy("job_name", "series", F.window("ts", MINUTE).alias("window"))
        .agg(F.max("value").alias("max_lag"))
        .select("job_name", "series", *_bounds(), "max_lag")
    )


def lag_alert(samples: DataFrame, threshold: float = 60.0) -> DataFrame:
    """Minutes in which a job's worst stage lag exceeds ``threshold`` seconds.

    Sustained for 60 s is one bucket, so every qualifying minute fires.
    """
    return (
        samples.where((F.col("metric") == "lag_seconds") & F.col("value").isNotNull())
        .groupBy("job_name", F.window("ts", MINUTE).alias("window"))
        .agg(F.max("value").alias("job_lag"))
        .where(F.col("job_lag") > F.lit(threshold))
        .select("job_name", *_bounds(), "job_lag")
    )


def sustained(
    per_bucket: DataFrame, keys: list, value: str, threshold: float, seconds: int, out: str
) -> DataFrame:
    """Windows of ``seconds`` (sliding by a minute) whose every minute bucket exceeds ``threshold``.

    ``per_bucket`` has the ``keys``, the ``window`` of one-minute buckets and ``value``.
    """
    k = seconds // 60
    wins = (
        per_bucket.groupBy(*keys, F.window("window", f"{seconds} seconds", MINUTE))
        .agg(F.count(F.lit(1)).alias("_n"), F.min(value).alias(out))
        .where((F.col("_n") == k) & (F.col(out) > F.lit(threshold)))
    )
    return wins.select(*keys, *_bounds(), out)


def backlog_alert(samples: DataFrame, threshold: float = 10000.0, seconds: int = 120) -> DataFrame:
    """Windows in which a job's summed backlog stays above ``threshold`` for ``seconds``.

    The chained aggregates keep their windows, so a stream's watermark passes through all three.
    """
    totals = (
        samples.where((F.col("metric") == "backlog_messages") & F.col("value").isNotNull())
        .groupBy("job_name", "series", F.window("ts", MINUTE))
        .agg(F.avg("value").alias("mean_backlog"))
        .groupBy("job_name", "window")
        .agg(F.sum("mean_backlog").alias("total"))
    )
    return sustained(totals, ["job_name"], "total", threshold, seconds, "min_total")


def fraud_volume_alert(alerts: DataFrame, threshold: int = 20) -> DataFrame:
    """Minutes of processing time in which more than ``threshold`` fraud alerts were written."""
    return (
        alerts.groupBy(F.window("processed_timestamp", MINUTE).alias("window"))
        .agg(F.count(F.lit(1)).alias("alerts"))
        .where(F.col("alerts") > F.lit(threshold))
        .select(*_bounds(), "alerts")
    )


def endpoint_failure_rate(responses: DataFrame) -> DataFrame:
    """Per UTC hour: model calls, failed calls, failure share, and retried calls.

    A call is a retry when its transaction had an earlier call (by time, then id).
    Retries per hour are calls minus first calls, where first calls come from a
    map-side-combined ``min`` per transaction; no join is needed.
    """
    calls = (
        with_prediction_probability(responses.select("requested_at", "response"))
        .groupBy(F.window("requested_at", HOUR).alias("window"))
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count(F.when(F.col("probability").isNull(), 1)).alias("failed"),
        )
    )
    firsts = (
        responses.groupBy("transaction_id")
        .agg(F.min(F.struct("requested_at", "call_id")).alias("first"))
        .groupBy(F.window("first.requested_at", HOUR).alias("window"))
        .agg(F.count(F.lit(1)).alias("firsts"))
    )
    joined = calls.join(firsts, "window", "left")
    return joined.select(
        F.col("window.start").alias("hour_start"),
        "calls",
        "failed",
        (F.col("failed") / F.col("calls")).alias("failure_share"),
        (F.col("calls") - F.coalesce(F.col("firsts"), F.lit(0))).alias("retried"),
    )


def endpoint_latency(responses: DataFrame, limit_ms: float = 50.0, accuracy: int = 10000) -> DataFrame:
    """Per UTC hour: calls, approximate median and p99 latency, and calls over ``limit_ms``."""
    q = F.percentile_approx("latency_ms", [0.5, 0.99], accuracy)
    return (
        responses.groupBy(F.window("requested_at", HOUR).alias("window"))
        .agg(
            F.count(F.lit(1)).alias("calls"),
            q.alias("_q"),
            F.count(F.when(F.col("latency_ms") > F.lit(limit_ms), 1)).alias("over_50ms"),
        )
        .select(
            F.col("window.start").alias("hour_start"),
            "calls",
            F.col("_q")[0].alias("p50_ms"),
            F.col("_q")[1].alias("p99_ms"),
            "over_50ms",
        )
    )


def arrival_delay_by_hour(events: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: events, on-time, late and future rows, and the worst delay."""
    delay = seconds_between(F.col("ingest_ts"), F.col("timestamp"))
    return (
        events.where(F.col("timestamp").isNotNull())
        .groupBy(F.window("ingest_ts", HOUR).alias("window"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when((delay >= 0) & (delay < 1), 1)).alias("under_1s"),
            F.count(F.when(delay > 60, 1)).alias("late_over_60s"),
            F.count(F.when(delay < 0, 1)).alias("future"),
            F.max(delay).alias("max_delay_seconds"),
        )
        .select(
            F.col("window.start").alias("hour_start"),
            "events",
            "under_1s",
            "late_over_60s",
            "future",
            "max_delay_seconds",
        )
    )
