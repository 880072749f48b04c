"""Arrival-order features: the live job's per-card state, replayed exactly.

In arrival order, each card keeps the (time, amount) entries of its recent
transactions.  On every arrival at event time ``t`` the entries more than 600 s
older than ``t`` are evicted for good, the new entry is added, and the count and
exact sum of what is kept are the features.  Entries *later* than ``t`` stay, so
late rows see newer ones.  The previous position is that of the previous arrival.

:class:`Replay` does this for many cards at once, in array steps: every entry looks up the
arrival that evicts it, and running totals of arrivals minus evictions are the features.
The batch job streams whole partitions through it (:mod:`cardwatch.operators.arrival_split`),
the live job the new rows of a group of cards.  Distances and flags are computed afterwards by the
same Column expressions as event-time mode.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.money import to_micros
from cardwatch.operators.features import finish_features

MICROS = 1_000_000
UNIT = 1_000_000_000  # sums are carried as UNIT * high + low, so they cannot overflow

# Row kinds of a group, in the order in which they come.
HEAD, ENTRY, OWN = 0, 1, 2


class Rows(NamedTuple):
    """Rows of groups one after the other, each group's in the order of their kinds and arrival.

    A head brings the position before the group (``lat``, ``lon``, ``ts``; none if ``ts`` is ``NO_TIME``)
    and what is alive throughout it (``count``, ``high``, ``low``).  Entries are alive when the group begins.
    """

    kind: np.ndarray
    ts: np.ndarray
    amount: np.ndarray
    lat: np.ndarray
    lon: np.ndarray
    count: np.ndarray
    high: np.ndarray
    low: np.ndarray


NO_TIME = np.iinfo(np.int64).min


def own_rows(ts, amount, lat, lon) -> Rows:
    """Rows of one card without a head."""
    none = np.zeros(len(ts), np.int64)
    return Rows(none + OWN, ts, amount, lat, lon, none, none, none)


def _first_above(values: np.ndarray, start: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """For each start, the first position from there on with a value above its limit (or the length).

    Maxima over spans of doubling length let every search skip ahead in ``log2(n)`` steps.
    """
    if not len(values):
        return start
    tables, span = [values], 1
    while 2 * span <= len(values):
        tables.append(np.maximum(tables[-1][:-span], tables[-1][span:]))
        span *= 2
    at = start.copy()
    for table in reversed(tables):
        inside = at + span <= len(values)
        skip = inside & (table[np.where(inside, at, 0)] <= limit)
        at += span * skip
        span //= 2
    return at


class Replay:
    """The state of the group being read: its live entries, last position and head.

    After each call ``left`` has the group, time and amount of what is alive at the end of the groups before it.
    """

    def __init__(self, window_us: int, ts=(), amounts=(), last: tuple | None = None):
        self.window_us = window_us
        self.ts, self.amounts = np.array(ts, np.int64), np.array(amounts, np.int64)
        self.last = last or (np.nan, np.nan, NO_TIME)  # (lat, lon, ts_us)
        self.head = np.zeros(3, np.int64)

    def advance(self, rows: Rows, begins: np.ndarray) -> dict[str, np.ndarray]:
        """Features of the own rows among ``rows``; ``begins`` marks the first row of each new group."""
        group = np.cumsum(begins)  # 0 goes on from the rows before
        groups = int(group[-1]) + 1 if len(group) else 1
        own, entry, head = (rows.kind == kind for kind in (OWN, ENTRY, HEAD))
        ts, of = rows.ts[own], group[own]
        n = len(ts)
        first, end = (np.searchsorted(of, np.arange(groups), side) for side in ("left", "right"))

        kept_of = np.concatenate((np.zeros(len(self.ts), np.int64), group[entry]))
        entry_ts = np.concatenate((self.ts, rows.ts[entry], ts))
        amounts = np.concatenate((self.amounts, rows.amount[entry], rows.amount[own]))
        entry_of = np.concatenate((kept_of, of))
        start = np.concatenate((first[kept_of], np.arange(1, n + 1)))
        # Times as ranks, higher in each later group, so that no search passes a group's end.
        times = np.unique(ts)
        step = len(times) + 1
        limit = np.searchsorted(times, entry_ts + self.window_us, side="right") - 1 + entry_of * step
        dies = np.minimum(_first_above(np.searchsorted(times, ts) + of * step, start, limit), end[entry_of])
        alive = dies == end[entry_of]

        heads = np.zeros((3, groups), np.int64)
        heads[:, 0] = self.head
        heads[:, group[head]] += np.stack((rows.count[head], rows.high[head], rows.low[head]))

        def total(part: np.ndarray, ahead: np.ndarray) -> np.ndarray:
            # What arrived minus what was evicted, within each group.  Weights are exact as doubles.
            gone = np.bincount(dies[~alive], part[~alive].astype(float), n).astype(np.int64)
            change = np.concatenate(([0], np.cumsum(part[len(kept_of) :] - gone)))
            before = np.bincount(kept_of, part[: len(kept_of)].astype(float), groups).astype(np.int64)
            return change[1:] + (before + ahead - change[first])[of]

        last = [np.full(groups, x) for x in (np.nan, np.nan, NO_TIME)]
        previous = []
        for value, at_start, column in zip(self.last, last, (rows.lat, rows.lon, rows.ts), strict=True):
            at_start[0] = value
            at_start[group[head]] = column[head]
            mine = column[own]
            shifted = np.concatenate((mine[:1], mine[:-1]))
            busy = end > first
            shifted[first[busy]] = at_start[busy]
            previous.append(shifted)
            if busy[-1]:
                at_start[-1] = mine[-1]

        found = (
            total(np.ones(len(entry_ts), np.int64), heads[0]),
            total(amounts // UNIT, heads[1]),
            total(amounts % UNIT, heads[2]),
            *previous,
            previous[2] != NO_TIME,
        )
        left = alive & (entry_of == groups - 1)
        self.ts, self.amounts = entry_ts[left], amounts[left]
        done = alive & (entry_of < groups - 1)
        self.left = entry_of[done], entry_ts[done], amounts[done]
        self.last, self.head = tuple(x[-1].item() for x in last), heads[:, -1]
        return dict(zip(REPLAY_NAMES, found, strict=True))


REPLAY_NAMES = ("tx_count_10m", "sum_high", "sum_low", "prev_lat", "prev_lon", "prev_ts_us", "has_prev")
REPLAY_FIELDS = (
    "tx_count_10m long, sum_high long, sum_low long, prev_lat double, prev_lon double, "
    "prev_ts_us long, has_prev boolean"
)


def to_kernel_input(events: DataFrame, passthrough, amount: Column | None = None) -> tuple[DataFrame, list]:
    """Project the kernel's input: passthrough columns (timestamps as micros) and keys.

    ``amount`` replaces the amount that goes into the sums.
    """
    types = dict(events.dtypes)
    stamps = [c for c in passthrough if types.get(c) == "timestamp"]
    cols = [
        (F.unix_micros(c).alias(c) if c in stamps else F.col(c)) for c in passthrough
    ]
    for key in ("card_id", "arrival_seq"):
        if key not in passthrough:
            cols.append(F.col(key))
    cols += [
        F.col("location.latitude").alias("lat"),
        F.col("location.longitude").alias("lon"),
        F.unix_micros("timestamp").alias("ts_us"),
        to_micros(F.col("amount") if amount is None else amount).alias("amt_us"),
    ]
    return events.select(*cols), stamps


def from_kernel_output(replayed: DataFrame, passthrough, stamps, keep_position: bool = False) -> DataFrame:
    """Restore timestamps and finish the features of the kernel's output rows.

    With ``keep_position`` the row's own ``lat`` and ``lon`` are kept as well.
    """
    featured = replayed.select(
        *[(F.timestamp_micros(c).alias(c) if c in stamps else F.col(c)) for c in passthrough],
        "tx_count_10m",
        "sum_high",
        "sum_low",
        "lat",
        "lon",
        "ts_us",
        F.when(
            F.col("has_prev"),
            F.struct(
                F.col("prev_lat").alias("lat"),
                F.col("prev_lon").alias("lon"),
                F.col("prev_ts_us").alias("ts_us"),
            ),
        ).alias("_prev"),
    )
    out = tuple(passthrough) + (("lat", "lon") if keep_position else ())
    total = F.col("sum_high").cast("decimal(20,0)") * F.lit(UNIT) + F.col("sum_low")
    return finish_features(featured, out, total.cast("decimal(38,0)") / F.lit(MICROS))
