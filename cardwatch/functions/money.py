"""Exact money arithmetic: amounts in integer micro-units, rounded half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICRO_DECIMAL = "decimal(28,6)"


def to_micros(amount: Column) -> Column:
    """An amount at six decimal places as exact integer micro-units (long)."""
    return (amount.cast(MICRO_DECIMAL) * F.lit(1_000_000)).cast("long")


def round_cents(x: Column) -> Column:
    """A double rounded to cents, half away from zero, through its six-place decimal value."""
    return F.round(x.cast(MICRO_DECIMAL), 2).cast("double")
