"""Event-time features of cards with more rows in an hour than a task should take.

The features are running totals in two levels.  Every transaction counts from when it happens, and
is taken off again when it leaves the rolling window, so the total of these marks up to a row is
its feature.  Marks are added up inside *blocks* of event time, and each block starts from the card's totals and
last position before it (its head row).  Busy hours are cut into blocks of a second.  Only one row for each card
and block has to come together in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000

# Kinds of rows in a block, in their order at equal times.
HEAD, LEAVES, OWN = 0, 1, 2


def by_moment(base: DataFrame, busy: DataFrame, width: int, window: int) -> DataFrame:
    """``base`` with ``tx_count_10m``, the exact ``_sum`` and the previous position ``_prev``.

    ``busy`` lists the (card_id, bucket) to cut, buckets being ``width`` microseconds of event time.
    """
    leaving = F.struct(
        F.lit(LEAVES).alias("kind"),
        (F.col("ts_us") + window + 1).alias("at"),
        F.lit(-1).alias("n"),
        (-F.col("amt")).alias("sum"),
    )
    coming = F.struct(
        F.lit(OWN).alias("kind"), F.col("ts_us").alias("at"), F.lit(1).alias("n"), F.col("amt").alias("sum")
    )
    keys = ("card_id", "arrival_seq")
    marks = base.select("*", F.explode(F.array(coming, leaving)).alias("mark")).select(
        *keys,
        # Only a transaction's own mark carries its columns through the shuffle.
        *[F.when(F.col("mark.kind") == OWN, F.col(c)).alias(c) for c in base.columns if c not in (*keys, "bucket")],
        "mark.*",
        F.floor(F.col("mark.at") / F.lit(width)).cast("long").alias("bucket"),
    )
    second = F.floor(F.col("at") / F.lit(MICROS)).cast("long") * MICROS
    marks = marks.join(busy.withColumn("cut", F.lit(True)), ["card_id", "bucket"], "left").withColumn(
        "block", F.when(F.col("cut"), second).otherwise(F.col("bucket") * width)
    )

    totals = marks.groupBy("card_id", "block").agg(
        F.sum("n").alias("n"),
        F.sum("sum").alias("sum"),
        F.max(F.when(F.col("kind") == OWN, F.struct("at", "arrival_seq", "lat", "lon"))).alias("last"),
    )
    before = Window.partitionBy("card_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    heads = (
        totals.select(
            "card_id",
            "block",
            F.sum("n").over(before).alias("n"),
            F.sum("sum").over(before).alias("sum"),
            F.last("last", ignorenulls=True).over(before).alias("last"),
        )
        .where(F.col("last").isNotNull())
        .select("card_id", "block", F.lit(HEAD).alias("kind"), "n", "sum", "last.*")
    )

    ordered = Window.partitionBy("card_id", "block").orderBy("at", "kind", "arrival_seq")
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    position = F.when(F.col("kind") != LEAVES, F.struct("lat", "lon", F.col("at").alias("ts_us")))
    return (
        marks.unionByName(heads, allowMissingColumns=True)
        .select(
            "*",
            F.sum("n").over(upto).alias("tx_count_10m"),
            F.sum("sum").over(upto).alias("_sum"),
            F.last(position, ignorenulls=True).over(earlier).alias("_prev"),
        )
        .where(F.col("kind") == OWN)
    )
