"""Labelled fraud patterns written into real tables, to measure recall or add positives.

Each row is chosen independently with probability ``rate`` by a hash of the seed
and its id, so the result does not depend on partitioning, and gets one of three
equally likely patterns.  Only rows actually rewritten are labelled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions.sampling import between, integer_between, uniform
from cardwatch.operators.features import event_time_features
from cardwatch.operators.scoring import score_rules

EVENT_PATTERNS = ("high_amount", "impossible_travel", "rapid_burst")
FEATURE_PROFILES = ("amount_spike", "travel_anomaly", "burst_anomaly")


def _pattern(seed: int, row_id: Column, rate: float, names) -> Column:
    chosen = uniform(seed, row_id, 0) < F.lit(rate)
    pick = F.floor(uniform(seed, row_id, 1) * F.lit(len(names))).cast("int")
    expr = F.lit(None).cast("string")
    for i in reversed(range(len(names))):
        expr = F.when(pick == i, F.lit(names[i])).otherwise(expr)
    return F.when(chosen, expr)


def _plus_seconds(ts: Column, seconds: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + (seconds * F.lit(1_000_000)).cast("long"))


def _clamp(x: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(x, F.lit(low)), F.lit(high))


def _wrap_longitude(x: Column) -> Column:
    return F.pmod(x + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)


def inject_event_anomalies(events: DataFrame, rate: float = 0.05, seed: int = 42) -> DataFrame:
    """Rewrite a seeded share of valid events into labelled fraud patterns.

    ``high_amount``: amount in [1200, 5000], category travel or online_shopping, a
    merchant id new to the card.  ``impossible_travel``: 5-60 s after the card's
    previous event, about the antipode of its position (so far beyond 1000 km),
    amount in [50, 300], dining or retail.  ``rapid_burst``: 0.1-2 s after the
    previous event, within 0.001 degrees of it, amount in [80, 400],
    online_shopping.  "Previous" is the card's row before it by (event time,
    arrival_seq) before injection; the last two patterns leave a card's first row
    unchanged and unlabelled.  Output: the input columns plus ``injected_type``.
    """
    cols = events.columns
    with_prev = event_time_features(events, passthrough=tuple(cols))
    rid = F.col("arrival_seq")
    pattern = _pattern(seed, rid, rate, EVENT_PATTERNS)
    has_prev = F.col("prev_timestamp").isNotNull()
    applied = F.when((pattern == "high_amount") | has_prev, pattern)
    step = with_prev.select("*", applied.alias("injected_type"))
    kind = F.col("injected_type")
    plat, plon = F.col("prev_latitude"), F.col("prev_longitude")

    def u(k: int, low: float, high: float) -> Column:
        return between(seed, rid, k, low, high)

    amount = (
        F.when(kind == "high_amount", F.round(u(2, 1200, 5000), 2))
        .when(kind == "impossible_travel", F.round(u(2, 50, 300), 2))
        .when(kind == "rapid_burst", F.round(u(2, 80, 400), 2))
        .otherwise(F.col("amount"))
    )
    category = (
        F.when(kind == "high_amount", F.when(uniform(seed, rid, 3) < 0.5, "travel").otherwise("online_shopping"))
        .when(kind == "impossible_travel", F.when(uniform(seed, rid, 3) < 0.5, "dining").otherwise("retail"))
        .when(kind == "rapid_burst", F.lit("online_shopping"))
        .otherwise(F.col("merchant_category"))
    )
    merchant = F.when(
        kind == "high_amount", F.concat(F.lit("m-injected-"), rid.cast("string"))
    ).otherwise(F.col("merchant_id"))
    timestamp = (
        F.when(kind == "impossible_travel", _plus_seconds(F.col("prev_timestamp"), u(4, 5, 60)))
        .when(kind == "rapid_burst", _plus_seconds(F.col("prev_timestamp"), u(4, 0.1, 2)))
        .otherwise(F.col("timestamp"))
    )
    lat = (
        F.when(kind == "impossible_travel", _clamp(-plat + u(5, -1, 1), -90.0, 90.0))
        .when(kind == "rapid_burst", _clamp(plat + u(5, -0.001, 0.001), -90.0, 90.0))
        .otherwise(F.col("location.latitude"))
    )
    lon = (
        F.when(kind == "impossible_travel", _wrap_longitude(plon + F.lit(180.0) + u(6, -1, 1)))
        .when(kind == "rapid_burst", _clamp(plon + u(6, -0.001, 0.001), -180.0, 180.0))
        .otherwise(F.col("location.longitude"))
    )
    replaced = {
        "amount": amount,
        "merchant_category": category,
        "merchant_id": merchant,
        "timestamp": timestamp,
        "location": F.when(kind.isNotNull(), F.struct(lat.alias("latitude"), lon.alias("longitude"))).otherwise(
            F.col("location")
        ),
    }
    return step.select(*[replaced.get(c, F.col(c)).alias(c) for c in cols], "injected_type")


def detector_recall(injected: DataFrame) -> DataFrame:
    """Share of each injected pattern (and of untouched rows) that the rules flag.

    Features are recomputed over the rewritten table, so an injected pattern is
    judged exactly as the job would see it.
    """
    featured = event_time_features(injected, passthrough=("arrival_seq", "card_id", "amount", "injected_type"))
    scored = score_rules(featured)
    flagged = F.col("fraud_probability") >= F.lit(config.FRAUD_THRESHOLD)
    return (
        scored.groupBy(F.coalesce(F.col("injected_type"), F.lit("none")).alias("injected_type"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(flagged, 1)).alias("caught"))
        .select("injected_type", "rows", "caught", (F.col("caught") / F.col("rows")).alias("recall"))
    )


def inject_feature_anomalies(rows: DataFrame, rate: float = 0.04, seed: int = 42) -> DataFrame:
    """Rewrite a seeded share of labelled feature rows into fraud profiles; they become positives.

    ``amount_spike``: amount in [1200, 4500], count 1-2, sum = amount + [0, 50].
    ``travel_anomaly``: travel flag 1, amount in [40, 400], count 1-3,
    sum = amount x [1, 1.5].  ``burst_anomaly``: count 7-17, amount in [50, 300],
    sum in [600, 2500].  Output: the input columns plus ``profile``.
    """
    rid = F.col("row_id")
    profile = _pattern(seed, rid, rate, FEATURE_PROFILES)
    step = rows.select("*", profile.alias("profile"))
    p = F.col("profile")
    amount = (
        F.when(p == "amount_spike", F.round(between(seed, rid, 2, 1200, 4500), 2))
        .when(p == "travel_anomaly", F.round(between(seed, rid, 2, 40, 400), 2))
        .when(p == "burst_anomaly", F.round(between(seed, rid, 2, 50, 300), 2))
        .otherwise(F.col("amount"))
    )
    step = step.select("*", amount.alias("_amount"))
    a = F.col("_amount")
    count = (
        F.when(p == "amount_spike", integer_between(seed, rid, 3, 1, 2))
        .when(p == "travel_anomaly", integer_between(seed, rid, 3, 1, 3))
        .when(p == "burst_anomaly", integer_between(seed, rid, 3, 7, 17))
        .otherwise(F.col("tx_count_10m"))
    )
    total = (
        F.when(p == "amount_spike", a + between(seed, rid, 4, 0, 50))
        .when(p == "travel_anomaly", a * between(seed, rid, 4, 1, 1.5))
        .when(p == "burst_anomaly", between(seed, rid, 4, 600, 2500))
        .otherwise(F.col("tx_sum_10m"))
    )
    travel = F.when(p == "travel_anomaly", F.lit(1).cast("long")).otherwise(F.col("impossible_travel"))
    label = F.when(p.isNotNull(), F.lit(1).cast("long")).otherwise(F.col("is_fraud"))
    return step.select(
        "row_id",
        a.alias("amount"),
        count.alias("tx_count_10m"),
        total.alias("tx_sum_10m"),
        travel.alias("impossible_travel"),
        label.alias("is_fraud"),
        "profile",
    )
