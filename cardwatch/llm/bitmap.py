"""A set of hashes as a bitmap of fixed size, small enough to broadcast at any scale."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITMAP_BITS = 1 << 26  # 8 MB, however many hashes there are
_BUCKET = 1 << 15  # bits of one row of Spark's bitmap aggregate


def bitmap_rows(hashes: DataFrame, column: str) -> DataFrame:
    """(bucket, bits) of all hashes in ``column``: at most 2048 rows of 4 KB."""
    slot = F.col(column).bitwiseAND(F.lit(BITMAP_BITS - 1))
    return (
        hashes.select(F.floor(slot / _BUCKET).cast("int").alias("bucket"), (slot % _BUCKET).alias("bit"))
        .groupBy("bucket")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )


def passing(rows: DataFrame, column: str, bitmap: DataFrame) -> DataFrame:
    """The ``rows`` whose hash in ``column`` is in ``bitmap`` (bucket, bits), and few others, where they are read."""
    slot = F.col(column).bitwiseAND(F.lit(BITMAP_BITS - 1))
    bit = slot % _BUCKET
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        rows.join(F.broadcast(bitmap), F.floor(slot / _BUCKET).cast("int") == F.col("bucket"))
        .filter(F.getbit(byte, (bit % 8).cast("int")) == 1)
        .select(*(rows[c] for c in rows.columns))
    )


def hash_bitmap(hashes: DataFrame, column: str) -> np.ndarray:
    """The bits of all hashes in ``column``, combined on the executors.

    A hash that was not there passes when it falls on a set bit, so what passes has to be
    joined afterwards.
    """
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    for row in bitmap_rows(hashes, column).collect():
        start = row.bucket * (_BUCKET // 8)
        bitmap[start : start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return bitmap
