"""Jobs over the stored transaction and alert tables: audits, repairs and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch import schemas
from cardwatch.functions.timex import utc_date
from cardwatch.operators import audit, incidents, monitoring
from cardwatch.session import fresh_dir
from cardwatch.sources.tables import read_table


def audit_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Stored row count and first and last processing times."""
    return audit.audit_throughput(read_table(spark, root, "txn_history"))


def audit_features(spark: SparkSession, root: str) -> DataFrame:
    """First 100 stored rows by card and newest time, with their features."""
    return audit.audit_features(read_table(spark, root, "txn_history"))


def audit_fraud(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows flagged as fraud, highest score first."""
    return audit.audit_fraud(read_table(spark, root, "txn_history"))


def alert_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Each card's alerts grouped into incidents, so that a burst is one case."""
    return incidents.alert_incidents(read_table(spark, root, "alert_history"))


def dedupe_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored transactions, kept as a day-partitioned table, after its duplicates are repaired."""
    path = f"{fresh_dir(spark, 'dedupe_history')}/txn_history"
    history = read_table(spark, root, "txn_history").withColumn("event_date", utc_date(F.col("timestamp")))
    history.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(path)
    repair_history(spark, path)
    return read_history(spark, path).drop("event_date")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """A day-partitioned transaction table with its ``event_date``."""
    schema = T.StructType([*schemas.TRANSACTIONS.fields, T.StructField("event_date", T.DateType())])
    return spark.read.schema(schema).parquet(path)


def repair_history(spark: SparkSession, path: str) -> None:
    """Leave one row per transaction id in the day-partitioned table at ``path``, in place.

    Only days that hold a copy of a repeated id are read again and rewritten.  Their new
    rows are checkpointed first, which cuts them from the files being replaced.  A day
    whose rows were all copies of another day's is left empty.
    """
    table = read_history(spark, path)
    repeated = table.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("rows"), F.collect_set("event_date").alias("days")
    )
    days = [r.day for r in repeated.where("rows > 1").select(F.explode("days").alias("day")).distinct().collect()]
    if not days:
        return
    affected = table.where(F.col("event_date").isin(days)).drop("event_date")
    once = audit.dedupe_history(affected).withColumn("event_date", utc_date(F.col("timestamp")))
    once = once.checkpoint(eager=True)
    (
        once.hint("rebalance", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )
    left = {r.event_date for r in once.select("event_date").distinct().collect()}
    for day in set(days) - left:
        empty = once.where(F.lit(False)).drop("event_date")
        empty.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/event_date={day}")


def reconcile_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose alert and transaction rows disagree."""
    return audit.reconcile_alerts(
        read_table(spark, root, "txn_history"), read_table(spark, root, "alert_history")
    )


def daily_fraud_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily stored transactions and fraud flags per scorer."""
    return audit.daily_fraud_summary(read_table(spark, root, "txn_history"))


def rule_model_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Stored flags against the fallback rules on stored features, per scorer."""
    return audit.rule_model_agreement(read_table(spark, root, "txn_history"))


def processing_latency(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end latency per event day against the 500 ms target."""
    return audit.processing_latency(read_table(spark, root, "txn_history"))


def fraud_volume_alert(spark: SparkSession, root: str, threshold: int = 20) -> DataFrame:
    """Minutes in which more than ``threshold`` fraud alerts were written."""
    return monitoring.fraud_volume_alert(read_table(spark, root, "alert_history"), threshold)


def notify_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per event day, how many fraud alerts were written within two minutes of the event."""
    return audit.notify_latency(read_table(spark, root, "alert_history"))


def scorer_share_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per event day, the share of stored rows each scorer produced and its flag rate."""
    return audit.scorer_share_by_day(read_table(spark, root, "txn_history"))
