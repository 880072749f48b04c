"""Per-card risk features in event-time order, computed without a hot-card bottleneck.

For each transaction of a card, ordered by (event time, arrival_seq):

* ``tx_count_10m``: the card's transactions in the trailing 600 s, this one
  included; equal times count only earlier arrivals;
* ``tx_sum_10m``: their amounts at six decimals summed exactly, rounded to cents;
* the previous transaction's position and time, the absolute gap, the
  great-circle distance and the ``impossible_travel`` flag.

A plain ``Window.partitionBy("card_id")`` would put a card that holds a large
share of all rows into one task.  Instead rows are partitioned by
``(card_id, bucket)``, where a bucket is a fixed stretch of event time at least
as long as the rolling window.  Each bucket also receives

* a *halo*: copies of the previous bucket's rows from its last 600 s, which the
  rolling frames need but which are not emitted; and
* a *carry-in*: the card's last row before the bucket when no halo row exists,
  which only serves as the predecessor of the bucket's first row.

The count and sum are two running totals: rows up to this one minus rows more
than 600 s older, so equal timestamps follow arrival order.  One shuffle on
``(card_id, bucket)``, one sort and two window passes do the main work; the
carry-in comes from a map-side-combined aggregate one row per card and bucket.

A card with more than ``busy_rows`` rows in one bucket takes another way, as that bucket would fill a
task (:mod:`cardwatch.operators.busy_cards`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions.geo import haversine_km, impossible_travel_flag
from cardwatch.functions.money import MICRO_DECIMAL
from cardwatch.session import checkpoint_root

MICROS = 1_000_000

BROADCAST_BUCKETS = 500_000  # some 30 MB

# Columns every feature computation needs; others pass through untouched.
_KEY_COLUMNS = ("card_id", "arrival_seq", "ts_us", "lat", "lon", "amt")


def keyed_events(events: DataFrame) -> DataFrame:
    """Add the internal key columns: event time in microseconds, flat position, exact amount."""
    return events.select(
        "*",
        F.unix_micros("timestamp").alias("ts_us"),
        F.col("location.latitude").alias("lat"),
        F.col("location.longitude").alias("lon"),
        F.col("amount").cast(MICRO_DECIMAL).alias("amt"),
    )


def _pad(df: DataFrame, columns, types) -> DataFrame:
    """Select ``columns`` in order, filling absent ones with typed NULLs."""
    present = set(df.columns)
    return df.select(
        *[F.col(c) if c in present else F.lit(None).cast(types[c]).alias(c) for c in columns]
    )


def event_time_features(
    events: DataFrame,
    passthrough=("arrival_seq", "transaction_id", "card_id", "timestamp", "amount"),
    bucket_seconds: int = config.DEFAULT_BUCKET_SECONDS,
    window_seconds: int = config.WINDOW_SECONDS,
    busy_rows: int = config.BUSY_ROWS,
) -> DataFrame:
    """Event-time features of valid events (see the module docstring).

    ``events`` must have card_id, arrival_seq, timestamp, amount and location; the
    result has the ``passthrough`` columns followed by tx_count_10m, tx_sum_10m,
    prev_latitude, prev_longitude, prev_timestamp, gap_seconds, distance_km and
    impossible_travel, one row per input row.
    """
    if bucket_seconds < window_seconds:
        raise ValueError("bucket_seconds must be at least window_seconds")
    width = bucket_seconds * MICROS
    window = window_seconds * MICROS
    keyed = keyed_events(events)
    base = keyed.select(
        *[c for c in passthrough if c not in _KEY_COLUMNS],
        *_KEY_COLUMNS,
        F.floor(F.col("ts_us") / F.lit(width)).cast("long").alias("bucket"),
    )
    checkpoint_root(base.sparkSession)
    last = (
        base.groupBy("card_id", "bucket")
        .agg(F.max(F.struct("ts_us", "arrival_seq", "lat", "lon")).alias("last"), F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    busy = last.where(F.col("n") > busy_rows).select("card_id", "bucket")
    busy_buckets = busy.count()
    if not busy_buckets:
        return finish_features(_by_bucket(base, last, width, window), passthrough, F.col("_sum"))

    from cardwatch.operators.busy_cards import by_moment

    if busy_buckets <= BROADCAST_BUCKETS:
        busy = F.broadcast(busy)
    cards = busy.select("card_id").distinct()
    others = _by_bucket(base.join(cards, "card_id", "left_anti"), last.join(cards, "card_id", "left_anti"), width, window)
    split = by_moment(base.join(cards, "card_id", "left_semi"), busy, width, window)
    columns = [*dict.fromkeys((*passthrough, "lat", "lon", "ts_us")), "tx_count_10m", "_sum", "_prev"]
    both = others.select(columns).unionByName(split.select(columns))
    return finish_features(both, passthrough, F.col("_sum"))


def _by_bucket(base: DataFrame, last: DataFrame, width: int, window: int) -> DataFrame:
    """Exact count, sum and previous position of rows whose (card, bucket) fits into a task."""
    types = dict(base.dtypes)
    types["kind"] = "int"
    columns = base.columns + ["kind"]

    # One scan yields both each row (kind 0) and, for rows in the last window of
    # their bucket, a halo copy in the next bucket (kind 1).
    in_halo = F.col("ts_us") >= (F.col("bucket") + 1) * F.lit(width) - F.lit(window)
    copies = base.select(
        "*",
        F.explode(F.when(in_halo, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias(
            "kind"
        ),
    )
    own_rows = copies.select(
        *[
            (F.col(c) + F.col("kind")).alias(c)
            if c == "bucket"
            else (F.when(F.col("kind") == 0, F.col(c)).alias(c) if c not in _KEY_COLUMNS else F.col(c))
            for c in base.columns
        ],
        "kind",
    )
    by_card = Window.partitionBy("card_id").orderBy("bucket")
    carry = (
        last.select(
            "card_id",
            "bucket",
            F.lag("last").over(by_card).alias("prev"),
            F.lag("bucket").over(by_card).alias("prev_bucket"),
        )
        .where(
            F.col("prev").isNotNull()
            & (
                (F.col("prev_bucket") < F.col("bucket") - 1)
                | (F.col("prev.ts_us") < F.col("bucket") * F.lit(width) - F.lit(window))
            )
        )
        .select(
            "card_id",
            "bucket",
            F.col("prev.ts_us").alias("ts_us"),
            F.col("prev.arrival_seq").alias("arrival_seq"),
            F.col("prev.lat").alias("lat"),
            F.col("prev.lon").alias("lon"),
            F.lit(2).alias("kind"),
        )
    )
    rows = own_rows.unionByName(_pad(carry, columns, types))

    part = Window.partitionBy("card_id", "bucket")
    ordered = part.orderBy("ts_us", "arrival_seq")
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    older = part.orderBy("ts_us").rangeBetween(Window.unboundedPreceding, -(window + 1))
    counted = F.col("kind") < 2
    one = F.when(counted, F.lit(1)).otherwise(F.lit(0))
    amt = F.when(counted, F.col("amt"))
    zero = F.lit(0).cast(MICRO_DECIMAL)

    return rows.select(
        "*",
        (F.sum(one).over(upto) - F.coalesce(F.sum(one).over(older), F.lit(0))).alias("tx_count_10m"),
        (F.coalesce(F.sum(amt).over(upto), zero) - F.coalesce(F.sum(amt).over(older), zero)).alias(
            "_sum"
        ),
        F.lag(F.struct("lat", "lon", "ts_us")).over(ordered).alias("_prev"),
    ).where(F.col("kind") == 0)


def finish_features(featured: DataFrame, passthrough, exact_sum: Column) -> DataFrame:
    """Shared tail of both feature modes: round the sum, measure the hop, flag travel.

    ``featured`` carries ``tx_count_10m``, ``_prev`` (struct of lat, lon, ts_us or
    NULL), ``lat``, ``lon`` and ``ts_us``.
    """
    prev = F.col("_prev")
    gap = F.abs(F.col("ts_us") - prev.getField("ts_us")) / F.lit(float(MICROS))
    dist = haversine_km(prev.getField("lat"), prev.getField("lon"), F.col("lat"), F.col("lon"))
    step = featured.select(
        *passthrough,
        F.col("tx_count_10m").cast("long").alias("tx_count_10m"),
        F.round(exact_sum.cast("decimal(38,6)"), 2).cast("double").alias("tx_sum_10m"),
        prev.getField("lat").alias("prev_latitude"),
        prev.getField("lon").alias("prev_longitude"),
        F.timestamp_micros(prev.getField("ts_us")).alias("prev_timestamp"),
        gap.alias("gap_seconds"),
        dist.alias("distance_km"),
    )
    return step.select(
        "*", impossible_travel_flag(F.col("distance_km"), F.col("gap_seconds")).alias("impossible_travel")
    )


FEATURE_COLUMNS = ("tx_count_10m", "tx_sum_10m", "impossible_travel")
