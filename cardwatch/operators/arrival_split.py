"""Arrival-order features of a whole table, exactly, with busy cards spread over many tasks.

Partitions hold many cards each, sorted by arrival, and stream through one replay
(:class:`cardwatch.operators.arrival.Replay`), so the number of cards costs nothing.

A card with more than ``chunk_size`` rows is cut into chunks of queue positions.  An entry ``j``
(time ``t_j``) is alive at a later arrival ``i`` while no arrival between them is more
than 600 s newer than ``t_j``.  For a row ``i`` of chunk ``c`` the live entries are

* entries of chunk ``c`` itself: a replay of the chunk, from empty state;
* *survivors* of earlier chunks (entries still alive at the end of their own
  chunk) that are still alive at ``i``.  A survivor ``j`` dies in the first later
  chunk ``D_j`` whose newest time exceeds ``t_j + 600 s``.  It is alive in every
  chunk strictly between its own and ``D_j``, and inside ``D_j`` only at rows whose
  running maximum time so far is at most ``t_j + 600 s``.

Survivors and running maxima come from window functions.  ``D_j`` comes from
a binary-lifting descent over the per-card table of chunk maxima: at most
``log2(chunks per card)`` equi-joins of the survivors with a doubling table.
Survivors alive across whole chunks become per-chunk counts and sums through
running totals over that chunk table.  The survivors that die inside a chunk, and one head row with
those totals and the previous chunk's last position, come before the chunk's own rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.operators.arrival import (
    ENTRY,
    HEAD,
    NO_TIME,
    OWN,
    REPLAY_FIELDS,
    REPLAY_NAMES,
    UNIT,
    Replay,
    Rows,
    from_kernel_output,
    to_kernel_input,
)
from cardwatch.session import checkpoint_root

MICROS = 1_000_000
DEFAULT_CHUNK_SIZE = 1_000_000
BROADCAST_CARDS = 500_000  # some 40 MB
_AUX = ("_kind", "_count", "_high", "_low")


def _replay_stream(window_us: int, columns: list[str]):
    """Arrow batches of rows sorted by card, chunk, kind and arrival -> own rows with their features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replay, before = Replay(window_us), None
        for batch in batches:
            if not batch.num_rows:
                continue
            group = [batch.column(name) for name in ("card_id", "_chunk")]
            begins = np.zeros(batch.num_rows, bool)
            for keys in group:
                begins[1:] |= pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
            begins[0] = before != [keys[0].as_py() for keys in group]
            before = [keys[-1].as_py() for keys in group]
            values = {
                name: batch.column(name).to_numpy(zero_copy_only=False)
                for name in ("_kind", "ts_us", "amt_us", "lat", "lon", "_count", "_high", "_low")
            }
            found = replay.advance(Rows(*values.values()), begins)
            own = batch.filter(pa.array(values["_kind"] == OWN))
            yield pa.RecordBatch.from_arrays(
                [own.column(name) for name in columns] + [pa.array(found[name]) for name in REPLAY_NAMES],
                [*columns, *REPLAY_NAMES],
            )

    return run


def _parts(sign):
    """The amount, signed, as high and low parts that add up without overflow."""
    high = F.floor(F.col("amt_us") / F.lit(UNIT).cast("decimal(10,0)")).cast("long")
    return (high * sign).alias("high"), ((F.col("amt_us") - high * F.lit(UNIT)) * sign).alias("low")


def _lifting_tables(chunks: DataFrame, levels: int) -> list[DataFrame]:
    """Per (card, idx): the newest time over chunks idx .. idx + 2^k - 1, for k = 0..levels."""
    by_card = Window.partitionBy("card_id").orderBy("idx")
    tables = [chunks.select("card_id", "idx", F.col("newest").alias("span_max"))]
    for k in range(levels):
        prev = tables[-1]
        tables.append(
            prev.select(
                "card_id",
                "idx",
                F.greatest(F.col("span_max"), F.lead("span_max", 2**k).over(by_card)).alias("span_max"),
            ).checkpoint(eager=True)
        )
    return tables


def _busy_cards(rows: DataFrame, chunk_size: int) -> DataFrame:
    """(card_id, _width): queue positions of a chunk of each card with more than ``chunk_size`` rows."""
    seq = F.col("arrival_seq")
    return (
        rows.groupBy("card_id")
        .agg(F.count(F.lit(1)).alias("n"), (F.max(seq) - F.min(seq) + 1).alias("span"))
        .where(F.col("n") > chunk_size)
        .select("card_id", F.ceil(F.col("span") / F.ceil(F.col("n") / chunk_size)).alias("_width"))
        .checkpoint()
    )


def _between_chunks(rows: DataFrame, window_us: int) -> DataFrame:
    """Head and entry rows that carry what earlier chunks of a card leave for later ones."""
    # From the last arrival back: a frame that only grows is read once, one that shrinks anew for each row.
    in_chunk = Window.partitionBy("card_id", "_chunk").orderBy(F.col("arrival_seq").desc())
    later = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    survivors = (
        rows.select("card_id", "_chunk", "ts_us", "amt_us", F.max("ts_us").over(later).alias("_after"))
        .where(F.col("_after").isNull() | (F.col("_after") <= F.col("ts_us") + F.lit(window_us)))
        .drop("_after")
    )
    chunks = rows.groupBy("card_id", "_chunk").agg(
        F.max("ts_us").alias("newest"),
        F.max(F.struct("arrival_seq", "lat", "lon", "ts_us")).alias("last"),
    )
    by_card = Window.partitionBy("card_id").orderBy("_chunk")
    chunks = chunks.select(
        "*", F.row_number().over(by_card).alias("idx"), F.lag("last").over(by_card).alias("prev_last")
    ).checkpoint(eager=True)
    most = chunks.agg(F.max("idx")).first()[0] or 1
    levels = max(0, int(most).bit_length())
    tables = _lifting_tables(chunks, levels)

    probe = survivors.join(chunks.select("card_id", "_chunk", "idx"), ["card_id", "_chunk"]).select(
        "card_id", "ts_us", "amt_us", "idx", (F.col("idx") + 1).alias("pos")
    )
    limit = F.col("ts_us") + F.lit(window_us)
    for k in reversed(range(levels + 1)):
        table = tables[k].withColumnRenamed("idx", "pos")
        probe = probe.join(table, ["card_id", "pos"], "left").select(
            "card_id",
            "ts_us",
            "amt_us",
            "idx",
            F.when(F.col("span_max").isNotNull() & (F.col("span_max") <= limit), F.col("pos") + F.lit(2**k))
            .otherwise(F.col("pos"))
            .alias("pos"),
        )
    resolved = probe.join(
        chunks.select("card_id", F.col("idx").alias("pos"), F.col("_chunk").alias("_dies_in")),
        ["card_id", "pos"],
        "left",
    )

    marks = resolved.select(
        "card_id", (F.col("idx") + 1).alias("at"), F.lit(1).alias("n"), *_parts(F.lit(1))
    ).unionByName(
        resolved.where(F.col("_dies_in").isNotNull()).select(
            "card_id", F.col("pos").alias("at"), F.lit(-1).alias("n"), *_parts(F.lit(-1))
        )
    )
    marks = marks.groupBy("card_id", "at").agg(*[F.sum(c).alias(c) for c in ("n", "high", "low")])
    by_index = Window.partitionBy("card_id").orderBy("idx")
    running = (
        chunks.select("card_id", "_chunk", "idx", "prev_last")
        .join(marks.withColumnRenamed("at", "idx"), ["card_id", "idx"], "left")
        .select(
            "card_id",
            "_chunk",
            "prev_last",
            *[F.sum(F.coalesce(c, F.lit(0))).over(by_index).alias(c) for c in ("n", "high", "low")],
        )
    )
    heads = running.select(
        "card_id",
        "_chunk",
        F.col("prev_last.lat").alias("lat"),
        F.col("prev_last.lon").alias("lon"),
        F.coalesce("prev_last.ts_us", F.lit(NO_TIME)).alias("ts_us"),
        F.lit(HEAD).alias("_kind"),
        F.col("n").alias("_count"),
        F.col("high").alias("_high"),
        F.col("low").alias("_low"),
    )
    dying = resolved.where(F.col("_dies_in").isNotNull()).select(
        "card_id", F.col("_dies_in").alias("_chunk"), "ts_us", "amt_us", F.lit(ENTRY).alias("_kind")
    )
    return heads.unionByName(dying, allowMissingColumns=True)


def arrival_order_features(
    events: DataFrame,
    passthrough=("arrival_seq", "transaction_id", "card_id", "timestamp", "amount"),
    window_seconds: int = config.WINDOW_SECONDS,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> DataFrame:
    """Arrival-order features of valid events, one row per input row.

    Output columns: ``passthrough`` then the same feature columns as
    :func:`cardwatch.operators.features.event_time_features`.
    """
    window_us = window_seconds * MICROS
    checkpoint_root(events.sparkSession)
    kernel_in, stamps = to_kernel_input(events, passthrough)
    rows = kernel_in.withColumn("_kind", F.lit(OWN))
    busy = _busy_cards(kernel_in, chunk_size)
    cards = busy.count()
    if cards:
        widths = F.broadcast(busy) if cards <= BROADCAST_CARDS else busy
        rows = rows.join(widths, "card_id", "left").withColumn(
            "_chunk", F.coalesce(F.floor(F.col("arrival_seq") / F.col("_width")), F.lit(0)).cast("long")
        )
        ahead = _between_chunks(rows.where(F.col("_width").isNotNull()), window_us)
        rows = rows.drop("_width").unionByName(ahead, allowMissingColumns=True)
    else:
        rows = rows.withColumn("_chunk", F.lit(0).cast("long"))
    # Arrow hands over whole numbers with nulls as floats, so there are none.
    missing = {c: F.lit(0) for c in _AUX if c not in rows.columns}
    rows = rows.withColumns(missing).withColumns(
        {c: F.coalesce(F.col(c).cast("long"), F.lit(0)) for c in ("ts_us", "amt_us", *_AUX)}
    )
    out_schema = ", ".join(f"`{n}` {t}" for n, t in kernel_in.dtypes) + ", " + REPLAY_FIELDS
    group = ("card_id", "_chunk")
    replayed = (
        rows.repartition(*group)
        .sortWithinPartitions(*group, "_kind", "arrival_seq")
        .mapInArrow(_replay_stream(window_us, kernel_in.columns), out_schema)
    )
    return from_kernel_output(replayed, passthrough, stamps)
