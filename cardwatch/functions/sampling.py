"""Repeatable pseudo-random draws from a seed and a row id.

``rand()`` and ``randomSplit`` depend on how rows are partitioned.  These draws
hash ``(seed, id, stream)`` instead, so a row gets the same value on any cluster,
in any order, in batch or on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, row_id: Column, stream: int) -> Column:
    """A uniform draw in [0, 1) for ``row_id``; different ``stream`` values are independent."""
    h = F.xxhash64(F.lit(seed), row_id, F.lit(stream))
    return (h.bitwiseAND(F.lit(_MANTISSA))).cast("double") / F.lit(float(1 << 53))


def between(seed: int, row_id: Column, stream: int, low: float, high: float) -> Column:
    """A uniform draw in [low, high)."""
    return F.lit(low) + uniform(seed, row_id, stream) * F.lit(high - low)


def integer_between(seed: int, row_id: Column, stream: int, low: int, high: int) -> Column:
    """A uniform integer in [low, high], as a long."""
    return (F.lit(low) + F.floor(uniform(seed, row_id, stream) * F.lit(high - low + 1))).cast("long")
