"""How far served features have moved from those a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions.timex import utc_date
from cardwatch.operators.running import running_totals


def _values(rows: DataFrame, *keep: str) -> DataFrame:
    """One row for each feature value of a row; null and NaN are left out."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in config.FEATURE_COLUMNS]
    )
    return rows.select(*keep, F.inline(pairs)).where(F.col("value").isNotNull() & ~F.isnan("value"))


def feature_drift(baseline: DataFrame, served: DataFrame) -> DataFrame:
    """(event_date, feature, served_rows, drift) of the ``served`` rows against the ``baseline``.

    Drift is the largest distance between the two cumulative distributions.  A day's distribution only
    moves at its own values, so the distance is largest at one of them or just below it.
    """
    trained = _values(baseline).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("trained"))
    daily = (
        _values(served.select(utc_date(F.col("timestamp")).alias("event_date"), *config.FEATURE_COLUMNS), "event_date")
        .groupBy("event_date", "feature", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    daily = running_totals(daily, "value", ["rows"], ["event_date", "feature"])
    known = (
        trained.unionByName(daily.select("feature", "value", F.lit(0).cast("long").alias("trained")))
        .groupBy("feature", "value")
        .agg(F.sum("trained").alias("trained"))
    )
    known = running_totals(known, "value", ["trained"], ["feature"])
    day_sizes = daily.groupBy("event_date", "feature").agg(F.sum("rows").alias("served_rows"))
    sizes = trained.groupBy("feature").agg(F.sum("trained").alias("trained_rows"))  # a row for each feature

    def distance(trained_rows, rows):
        return F.abs(trained_rows / F.col("trained_rows") - rows / F.col("served_rows"))

    at = distance(F.col("trained_upto"), F.col("rows_upto"))
    below = distance(F.col("trained_upto") - F.col("trained"), F.col("rows_upto") - F.col("rows"))
    return (
        daily.join(known, ["feature", "value"])
        .join(day_sizes, ["event_date", "feature"])
        .join(F.broadcast(sizes), "feature", "left")
        .groupBy("event_date", "feature")
        .agg(F.first("served_rows").alias("served_rows"), F.max(F.greatest(at, below)).alias("drift"))
    )
