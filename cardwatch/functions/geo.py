"""Great-circle distance and the impossible-travel rule as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch import config


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km.

    The haversine term is clamped to [0, 1] so rounding near antipodes cannot
    produce NaN.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dl = F.radians(lon2 - lon1)
    h = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    h = F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * config.EARTH_RADIUS_KM) * F.atan2(F.sqrt(h), F.sqrt(F.lit(1.0) - h))


def impossible_travel_flag(distance_km: Column, gap_seconds: Column) -> Column:
    """1 when the hop from the previous transaction is physically implausible, else 0.

    A sub-second hop may not exceed 0.5 km; otherwise the implied speed may not
    exceed 800 km/h.  The rule is deliberately discontinuous at one second.  A
    missing previous transaction (NULL distance) gives 0.
    """
    fast = F.try_divide(distance_km, gap_seconds) * F.lit(3600.0) > F.lit(config.MAX_SPEED_KMH)
    flagged = F.when(
        gap_seconds < 1, distance_km > F.lit(config.SUBSECOND_MAX_KM)
    ).otherwise(fast)
    return F.when(distance_km.isNotNull() & flagged, F.lit(1)).otherwise(F.lit(0)).cast("long")
