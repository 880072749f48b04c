"""Shared text pieces: column expressions for words and lines, and word hashing on byte buffers.

A word is a run of characters other than ASCII whitespace (space and U+0009 to
U+000D).  Lower-casing touches A-Z only, so it never changes a text's length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.session import checkpoint_root

SPACES = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Bytes hashed at once; keeps the working arrays of a task to some tens of megabytes.
CHUNK_BYTES = 1 << 20


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """One of the corpus tables (a Parquet dataset) in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that a lost
    executor costs a read instead of the work before it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def row_key() -> Column:
    """``doc_id``, or for a row without one a number above all usual ids that its text decides."""
    hashed = F.xxhash64(F.lit("text"), "text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    return F.coalesce(F.col("doc_id").cast("long"), hashed)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value`` computed once a row.

    Inside a higher-order function's lambda, an outer expression is computed again for
    every element; a variable bound here is not.
    """
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.  Pure ASCII values take the fast path."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )


def strip_spaces(text: Column) -> Column:
    """``text`` without ASCII whitespace at both ends."""
    return F.trim(text, F.lit(SPACES))


def words(text: Column) -> Column:
    """The words of a text as an array (null gives an empty array)."""
    stripped = strip_spaces(F.coalesce(text, F.lit("")))
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, "[ \\t-\\r]+")
    )


def _table(*separators: int) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(separators)] = True
    return table


SPACE_BYTES = _table(32, *range(9, 14))
# Word breaks for loose matching: every ASCII character but letters and digits.
LOOSE_BYTES = _table(*(b for b in range(128) if not chr(b).isalnum()))

_CODES = np.random.default_rng(20260302).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, CHUNK_BYTES + 1)
        table = np.full(size, base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 2 * CHUNK_BYTES:
            _powers[base] = table
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


def word_hashes(texts: list[bytes], separators: np.ndarray = SPACE_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every text: (64-bit hashes, offsets of each text's words).

    A word's hash is a polynomial over its bytes, taken from prefix sums, so that
    no step loops over words.  Equal words have equal hashes on every machine.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    gap = separators[data]
    change = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    if len(data) and not gap[0]:
        change = np.concatenate(([0], change))
    start, end = change[0::2], change[1::2]
    sums = np.concatenate(
        (np.zeros(1, np.uint64), np.cumsum(_CODES[data] * _power_table(_BASE, len(data))[: len(data)]))
    )
    hashes = mix((sums[end] - sums[start]) * _power_table(_BASE_INVERSE, len(data))[start])
    stops = np.cumsum([len(t) + 1 for t in texts]) if texts else np.zeros(0, np.int64)
    return hashes, np.concatenate(([0], np.searchsorted(start, stops))).astype(np.int64)


def shingle_hashes(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every run of ``width`` words: (hashes, text number, position in the text).

    A text with fewer words, but at least one, gives its whole sequence as one shingle.
    """
    counts = np.diff(offsets)
    n = len(hashes)
    rolled = np.zeros(n, np.uint64)
    padded = np.concatenate((hashes, np.zeros(width, np.uint64)))
    factor = 1
    for j in range(width):
        rolled += padded[j : j + n] * np.uint64(factor)
        factor = factor * _BASE % (1 << 64)
    text = np.repeat(np.arange(len(counts)), counts)
    position = np.arange(n) - offsets[text]
    full = position + width <= counts[text]
    short = np.flatnonzero((counts > 0) & (counts < width))
    for t in short:  # at most ``width - 1`` words each
        value, factor = int(counts[t]), 1
        for h in hashes[offsets[t] : offsets[t + 1]].tolist():
            value, factor = (value + h * factor) % (1 << 64), factor * _BASE % (1 << 64)
        rolled[offsets[t]] = value
        full[offsets[t]] = True
    return mix(rolled[full]), text[full], position[full]


def chunks(texts: list[str | None], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Encode texts and hand them out in runs of about ``limit`` bytes: (first row, texts).

    Null counts as empty.  A text longer than the limit gets a run of its own.
    """
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if run and (size + len(data) > limit or len(run) >= 60_000):
            yield first, run
            first, run, size = i, [], 0
        run.append(data)
        size += len(data) + 1
    if run:
        yield first, run
