"""Shaping scored transactions into the transaction table and alert table rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch import schemas


def processed_at_column(processed_at: dt.datetime | Column | None) -> Column:
    """One processing instant for every row of a run (the current time when omitted)."""
    if processed_at is None:
        processed_at = dt.datetime.now(dt.timezone.utc)
    if isinstance(processed_at, Column):
        return processed_at.cast("timestamp")
    if processed_at.tzinfo is None:
        processed_at = processed_at.replace(tzinfo=dt.timezone.utc)
    micros = int(processed_at.timestamp()) * 1_000_000 + processed_at.microsecond
    return F.timestamp_micros(F.lit(micros))


def project_transactions(scored: DataFrame, processed_at=None, keep=()) -> DataFrame:
    """The 16-column transaction row, after columns to ``keep``: location flattened, one processing time stamped."""
    stamp = processed_at_column(processed_at)
    cols = {
        "location_latitude": F.col("location.latitude"),
        "location_longitude": F.col("location.longitude"),
        "processed_timestamp": stamp,
    }
    return scored.select(
        *keep,
        *[
            cols.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name)
            for f in schemas.TRANSACTIONS.fields
        ]
    )


def filter_alerts(transactions: DataFrame) -> DataFrame:
    """Transaction rows whose flag is exactly true (false and NULL are dropped)."""
    return transactions.where(F.col("is_fraud") == F.lit(True))


def project_alerts(flagged: DataFrame) -> DataFrame:
    """The 7-column alert row; a missing probability becomes 0.0."""
    return flagged.select(
        "transaction_id",
        "timestamp",
        "card_id",
        "amount",
        "merchant_id",
        F.coalesce(F.col("fraud_probability"), F.lit(0.0)).alias("fraud_probability"),
        "processed_timestamp",
    )
