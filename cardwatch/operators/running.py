"""Exact running totals over one global order, without a task that sees all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import checkpoint_root


def running_totals(rows: DataFrame, value: str, totals: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``<total>_upto``: each total's sum over the group's rows with values up to this row's.

    ``rows`` has one row for each value of a group and no null or NaN values.  Approximate quantiles
    cut the order into as many stretches as the session has shuffle partitions.  Totals run inside each
    stretch and start from what the stretches before add up to, so the cuts only affect the load.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    rows = rows.withColumn(value, F.col(value).cast("double")).checkpoint()
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2)
    cuts = rows.approxQuantile(value, [i / parts for i in range(1, parts)], 0.25 / parts)
    inner = sorted({c for c in cuts if abs(c) != float("inf")}) or [0.0]
    stretches = Bucketizer(splits=[-float("inf"), *inner, float("inf")], inputCol=value, outputCol="_stretch")
    rows = stretches.transform(rows)

    before = Window.partitionBy(*by).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(*by, "_stretch")
        .agg(*[F.sum(c).alias(c) for c in totals])
        .select(*by, "_stretch", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in totals])
    )
    inside = Window.partitionBy(*by, "_stretch").orderBy(value)
    inside = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = rows.select("*", *[F.sum(c).over(inside).alias(f"{c}_upto") for c in totals])
    return within.join(starts, [*by, "_stretch"]).select(
        *[c for c in rows.columns if c != "_stretch"],
        *[(F.col(f"{c}_upto") + F.col(f"_{c}")).alias(f"{c}_upto") for c in totals],
    )
