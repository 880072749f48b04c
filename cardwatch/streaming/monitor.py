"""A running job's own backlog and lag, kept as metric samples."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.sources.sinks import write_samples

SAMPLES = "metric string, series string, job_name string, ts timestamp, value double, last_seq long"


class JobMonitor(NamedTuple):
    """Where a job writes its samples, and how it measures its backlog.

    ``undelivered`` gives the number of messages behind a queue position.  A message queue knows
    it; for a table of messages there is :func:`waiting_in`.
    """

    path: str
    job_name: str
    subscription: str
    undelivered: Callable[[int], int]

    def record(self, batch: DataFrame, batch_id: int) -> None:
        """Two samples for a micro-batch whose output is written; a replayed batch replaces its own."""
        spark = batch.sparkSession
        read = batch.agg(F.max("arrival_seq").alias("last"), F.min("ingest_ts").cast("double").alias("oldest")).first()
        if read["last"] is None:
            return
        last_seq = max(read["last"], self._last_before(spark, batch_id))
        now = dt.datetime.now(dt.timezone.utc)
        rows = [
            ("backlog_messages", self.subscription, float(self.undelivered(last_seq))),
            ("lag_seconds", f"{self.job_name}/write", now.timestamp() - read["oldest"]),
        ]
        samples = [(metric, series, self.job_name, now, value, last_seq) for metric, series, value in rows]
        write_samples(spark.createDataFrame(samples, SAMPLES).coalesce(1), self.path, str(batch_id))

    def _last_before(self, spark: SparkSession, batch_id: int) -> int:
        """The furthest queue position that earlier micro-batches read."""
        try:
            earlier = read_samples(spark, self.path).where(F.col("batch_id").cast("long") < batch_id)
            return earlier.agg(F.coalesce(F.max("last_seq"), F.lit(-1))).first()[0]
        except AnalysisException:  # no samples yet
            return -1


def read_samples(spark: SparkSession, path: str) -> DataFrame:
    """The samples of all micro-batches, in the form of ``metric_samples`` plus ``last_seq``."""
    return spark.read.schema(f"{SAMPLES}, batch_id string").parquet(path)


def stream_samples(spark: SparkSession, path: str) -> DataFrame:
    """The samples as a stream, while the job writes them."""
    return spark.readStream.schema(schemas.METRIC_SAMPLES).option("recursiveFileLookup", "true").parquet(path)


def waiting_in(messages: DataFrame) -> Callable[[int], int]:
    """Counts the rows of ``messages`` behind a queue position."""
    return lambda last_seq: messages.where(F.col("arrival_seq") > last_seq).count()
