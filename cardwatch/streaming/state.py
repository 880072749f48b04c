"""Per-card feature state on a stream, with the same transition as the batch replay.

Cards are dealt into ``CARD_GROUPS`` groups by a hash.  ``applyInPandasWithState`` hands each micro-batch's
rows of one group to :class:`cardwatch.operators.arrival.Replay` together with the state saved by
the previous micro-batch: each card's live rolling entries and last position.  A group is replayed in
one go, so a call's fixed cost is paid for each group and not for each card.  The
rows are taken in ``arrival_seq`` order, so the emitted features equal the
batch replay however the stream is cut into micro-batches and across restarts
from the checkpoint.  No row is dropped as late.

State never expires, unless ``expire_seconds`` is given: a card that is not seen for that long
(processing time) is forgotten.  The last position matters for about a day, so shorter
times can change travel flags.
"""

from __future__ import annotations

import time
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from cardwatch import config
from cardwatch.operators.arrival import (
    ENTRY,
    HEAD,
    OWN,
    REPLAY_FIELDS,
    Replay,
    Rows,
    from_kernel_output,
    to_kernel_input,
)

# One value for each card, then the live entries of all cards, in the order of the cards.
STATE_SCHEMA = (
    "cards array<string>, last_lat array<double>, last_lon array<double>, last_ts array<long>, "
    "seen_ms array<long>, live array<long>, entries_ts array<long>, entries_amt array<long>"
)
STATE_TYPES = (object, float, float, np.int64, np.int64, np.int64, np.int64, np.int64)

MICROS = 1_000_000
CARD_GROUPS = 4096  # part of the state's key: another number needs a new checkpoint
REJECT_GROUPS = 1024
SLICE_ROWS = 1 << 16  # rows replayed at once; bounds the working arrays


class Cards(NamedTuple):
    """The state of a group's cards; ``entry_of`` has the card of each live entry."""

    names: np.ndarray
    lat: np.ndarray
    lon: np.ndarray
    ts: np.ndarray
    seen_ms: np.ndarray
    entry_of: np.ndarray
    entry_ts: np.ndarray
    entry_amt: np.ndarray

    @classmethod
    def load(cls, state) -> Cards:
        saved = state.get if state.exists else [()] * len(STATE_TYPES)
        *cards, live, ts, amounts = (np.array(v, t) for v, t in zip(saved, STATE_TYPES, strict=True))
        return cls(*cards, np.repeat(np.arange(len(live)), live), ts, amounts)

    def save(self, state) -> None:
        order = np.argsort(self.entry_of, kind="stable")
        live = np.bincount(self.entry_of, minlength=len(self.names))
        state.update(tuple(v.tolist() for v in (*self[:5], live, self.entry_ts[order], self.entry_amt[order])))

    def seen_after(self, oldest_ms: int) -> Cards:
        """Only the cards seen after that time."""
        keep = self.seen_ms > oldest_ms
        entries = keep[self.entry_of]
        place = np.cumsum(keep) - 1
        return Cards(*(v[keep] for v in self[:5]), place[self.entry_of[entries]], *(v[entries] for v in self[6:]))


def _replay_group(pdf: pd.DataFrame, cards: Cards, window_us: int, now: int):
    """Yield the new rows of a group's cards with their features; return the cards' new state."""
    known = len(cards.names)
    of, names = pd.factorize(np.concatenate((cards.names, pdf["card_id"].to_numpy(object))))
    order = np.lexsort((pdf["arrival_seq"].to_numpy(), of[known:]))
    pdf, of = pdf.take(order), of[known:][order]
    own = {
        "ts": pdf["ts_us"].to_numpy(np.int64),
        "amount": pdf["amt_us"].to_numpy(np.int64),
        **{c: pdf[c].to_numpy(dtype=float, na_value=np.nan) for c in ("lat", "lon")},
    }
    # Each card's last position and live entries come before its new rows.
    busy = np.bincount(of, minlength=len(names)) > 0
    heads, entries = np.flatnonzero(busy[:known]), busy[cards.entry_of]
    row_of = np.concatenate((heads, cards.entry_of[entries], of))
    kind = np.repeat((HEAD, ENTRY, OWN), (len(heads), entries.sum(), len(of)))
    order = np.lexsort((kind, row_of))
    row_of, kind, none = row_of[order], kind[order], np.zeros(len(order), np.int64)
    blank = np.zeros(entries.sum())

    def column(head, entry, name):
        return np.concatenate((head, entry, own[name]))[order]

    rows = Rows(
        kind,
        column(cards.ts[heads], cards.entry_ts[entries], "ts"),
        column(none[: len(heads)], cards.entry_amt[entries], "amount"),
        column(cards.lat[heads], blank, "lat"),
        column(cards.lon[heads], blank, "lon"),
        none,
        none,
        none,
    )
    begins = np.diff(row_of, prepend=-1) != 0
    turn = row_of[begins]  # the cards in the order of their rows
    replay, before, done = Replay(window_us), -1, 0
    left = [tuple(v[~entries] for v in cards[5:])]
    for at in range(0, len(row_of), SLICE_ROWS):
        part = slice(at, at + SLICE_ROWS)
        found = replay.advance(Rows(*(v[part] for v in rows)), begins[part])
        group, *kept = replay.left
        left.append((turn[before + group], *kept))
        before += int(begins[part].sum())
        fresh = len(found["has_prev"])
        if fresh:
            yield pdf[done : done + fresh].assign(**found)
        done += fresh
    left.append((np.full(len(replay.ts), turn[-1]), replay.ts, replay.amounts))

    last = np.flatnonzero(np.diff(of, append=-1))
    state = []
    for old, new in ((cards.lat, own["lat"]), (cards.lon, own["lon"]), (cards.ts, own["ts"]), (cards.seen_ms, none + now)):
        value = np.concatenate((old, np.zeros(len(names) - known, old.dtype)))
        value[of[last]] = new[last]
        state.append(value)
    return Cards(names, *state, *(np.concatenate(v) for v in zip(*left, strict=True)))


def _update(window_us: int, whole_numbers: list[str], expire_seconds: float | None):
    """The state function; rows of negative groups pass through batch by batch, state untouched."""
    expire_ms = int(expire_seconds * 1000) if expire_seconds else None

    def run(key, pdfs, state):
        if key[0] < 0:
            for pdf in pdfs:
                for c in whole_numbers:
                    pdf[c] = pdf[c].fillna(0).astype("int64")
                yield pdf.assign(
                    tx_count_10m=0, sum_high=0, sum_low=0, prev_lat=np.nan, prev_lon=np.nan, prev_ts_us=0,
                    has_prev=False,
                )
            return
        now = time.time_ns() // 1_000_000
        cards = Cards.load(state)
        if expire_ms:
            cards = cards.seen_after(now - expire_ms)
        if not state.hasTimedOut:
            cards = yield from _replay_group(pd.concat(list(pdfs), ignore_index=True), cards, window_us, now)
        if not len(cards.names):
            state.remove()
            return
        cards.save(state)
        if expire_ms:
            state.setTimeoutDuration(max(1, int(cards.seen_ms.min()) + expire_ms - now))

    return run


def _card_group() -> Column:
    return F.pmod(F.hash("card_id"), F.lit(CARD_GROUPS))


def _keep_features(kernel_in: DataFrame, group: Column, window_seconds: int, expire_seconds: float | None) -> DataFrame:
    kernel_in = kernel_in.withColumn("_group", group)
    whole = [n for n, t in kernel_in.dtypes if t in ("bigint", "int")]
    return kernel_in.groupBy("_group").applyInPandasWithState(
        _update(window_seconds * MICROS, whole, expire_seconds),
        ", ".join(f"`{n}` {t}" for n, t in kernel_in.dtypes) + ", " + REPLAY_FIELDS,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.ProcessingTimeTimeout if expire_seconds else GroupStateTimeout.NoTimeout,
    )


def stream_features_with_rejects(
    rows: DataFrame, passthrough, window_seconds: int = config.WINDOW_SECONDS, expire_seconds: float | None = None
) -> DataFrame:
    """Like :func:`stream_features` over valid and rejected messages together.

    Rows whose ``stage`` is set pass through untouched, spread over many groups by
    their queue position, so one streaming query both keeps feature state and carries
    the dead letters, and each message is parsed once.  Their amounts, which may be
    anything, are not converted.
    """
    valid = F.col("stage").isNull()
    kernel_in, stamps = to_kernel_input(rows, passthrough, F.when(valid, F.col("amount")))
    spread = -1 - F.pmod(F.hash("arrival_seq"), F.lit(REJECT_GROUPS))
    group = F.when(valid, _card_group()).otherwise(spread)
    replayed = _keep_features(kernel_in, group, window_seconds, expire_seconds)
    return from_kernel_output(replayed, passthrough, stamps, keep_position=True)


def stream_features(
    events: DataFrame,
    passthrough=("arrival_seq", "transaction_id", "card_id", "timestamp", "amount"),
    window_seconds: int = config.WINDOW_SECONDS,
    keep_position: bool = False,
    expire_seconds: float | None = None,
) -> DataFrame:
    """Arrival-order features of a stream of valid events, kept per card in state."""
    kernel_in, stamps = to_kernel_input(events, passthrough)
    replayed = _keep_features(kernel_in, _card_group(), window_seconds, expire_seconds)
    return from_kernel_output(replayed, passthrough, stamps, keep_position)


def _first_arrival(delay_ms: int):
    def run(key, pdfs, state):
        if state.hasTimedOut:
            state.remove()
            return
        pdf = pd.concat(list(pdfs), ignore_index=True).sort_values("arrival_seq", kind="stable")
        if state.exists:
            return
        first = pdf.iloc[:1]
        state.update((True,))
        seen_at = int(pd.Timestamp(first["ingest_ts"].iloc[0]).value // 1_000_000)
        state.setTimeoutTimestamp(seen_at + delay_ms)
        yield first

    return run


def first_arrivals(events: DataFrame, delay: str = "1 hour") -> DataFrame:
    """The first arrival (smallest ``arrival_seq``) of each transaction id on a stream.

    Copies in the same micro-batch are ordered by ``arrival_seq``; a later
    micro-batch's copies are dropped while the id is remembered.  An id is
    forgotten once the ``ingest_ts`` watermark passes its first arrival plus
    ``delay``, so state stays bounded.
    """
    delay_ms = _interval_ms(delay)
    flat = events.select(
        *[c for c in events.columns if c != "location"],
        F.col("location.latitude").alias("_lat"),
        F.col("location.longitude").alias("_lon"),
        F.col("location").isNull().alias("_no_location"),
    ).withWatermark("ingest_ts", delay)
    schema = ", ".join(f"`{n}` {t}" for n, t in flat.dtypes)
    firsts = flat.groupBy("transaction_id").applyInPandasWithState(
        _first_arrival(delay_ms), schema, "seen boolean", "append", GroupStateTimeout.EventTimeTimeout
    )
    location = F.when(
        ~F.col("_no_location"), F.struct(F.col("_lat").alias("latitude"), F.col("_lon").alias("longitude"))
    )
    return firsts.select(*[location.alias(c) if c == "location" else F.col(c) for c in events.columns])


def _interval_ms(delay: str) -> int:
    """Milliseconds in a delay such as '1 hour' or '90 seconds'."""
    units = {"second": 1_000, "minute": 60_000, "hour": 3_600_000, "day": 86_400_000}
    amount, unit = delay.split()
    return int(float(amount) * units[unit.rstrip("s")])
