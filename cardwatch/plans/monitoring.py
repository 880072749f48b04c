"""Jobs over monitoring samples and logged model calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import monitoring, scoring
from cardwatch.sources.tables import read_table


def backlog_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Mean subscription backlog per series per minute."""
    return monitoring.backlog_per_minute(read_table(spark, root, "metric_samples"))


def lag_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Highest stage lag per series per minute."""
    return monitoring.lag_per_minute(read_table(spark, root, "metric_samples"))


def lag_alert(spark: SparkSession, root: str) -> DataFrame:
    """Minutes in which a job's data lag exceeds 60 s (sustained for 60 s)."""
    return monitoring.lag_alert(read_table(spark, root, "metric_samples"))


def backlog_alert(spark: SparkSession, root: str) -> DataFrame:
    """Two-minute windows in which a job's backlog stays above 10,000 messages."""
    return monitoring.backlog_alert(read_table(spark, root, "metric_samples"))


def normalize_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The fraud probability of each logged model call, NULL for a failed call."""
    return scoring.normalize_predictions(read_table(spark, root, "model_responses"))


def endpoint_failure_rate(spark: SparkSession, root: str) -> DataFrame:
    """Hourly model calls, failures and retries."""
    return monitoring.endpoint_failure_rate(read_table(spark, root, "model_responses"))


def endpoint_latency_p99(spark: SparkSession, root: str) -> DataFrame:
    """Hourly approximate median and p99 model call latency against 50 ms."""
    return monitoring.endpoint_latency(read_table(spark, root, "model_responses"))
