"""Fraud alerts of a card grouped into incidents by the time between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch import config

MICROS = 1_000_000


def alert_incidents(alerts: DataFrame, gap_seconds: float = config.WINDOW_SECONDS) -> DataFrame:
    """One row per incident: alerts of a card, each at most ``gap_seconds`` after the one before.

    Alerts in one stretch of ``gap_seconds`` always belong together, so a card's alerts are first
    combined by stretch.  Only the stretches of a card meet in one task, not its alerts.
    """
    gap = int(gap_seconds * MICROS)
    at = F.unix_micros("timestamp")
    # One row for each transaction and stretch; an alert written twice is there once.
    found = alerts.groupBy("card_id", F.floor(at / F.lit(max(gap, 1))).alias("stretch"), "transaction_id").agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.min("processed_timestamp").alias("written")
    )
    by_card = Window.partitionBy("card_id").orderBy("stretch")
    begins = F.col("before").isNull() | (F.col("first") - F.col("before") > gap)
    stretches = (
        found.groupBy("card_id", "stretch")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .select("card_id", "stretch", "first", F.lag("last").over(by_card).alias("before"))
        .select("card_id", "stretch", F.last(F.when(begins, F.col("first")), ignorenulls=True).over(by_card).alias("start"))
    )
    return (
        found.join(stretches, ["card_id", "stretch"])
        .groupBy("card_id", "start")
        .agg(
            F.max("last").alias("end"),
            F.count_distinct("transaction_id").alias("transactions"),
            F.min("written").alias("first_written"),
        )
        .select(
            "card_id",
            F.timestamp_micros("start").alias("incident_start"),
            F.timestamp_micros("end").alias("incident_end"),
            "transactions",
            "first_written",
        )
    )
