"""Property tests: event-time features equal a brute-force computation on random rows,
whatever the bucket size, and both modes agree on cards whose rows arrive in time order."""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardwatch import schemas
from cardwatch.operators.arrival_split import arrival_order_features
from cardwatch.operators.features import event_time_features

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)

row = st.tuples(
    st.sampled_from(["a", "b", "c"]),
    # seconds: cluster near bucket edges, allow exact ties and sub-second offsets
    st.one_of(st.integers(0, 4 * 3600), st.sampled_from([3599, 3600, 3000, 3000, 7200, 6600])),
    st.sampled_from([0, 0, 0, 500_000]),
    st.sampled_from([1.0, 10.25, 333.33, 0.01, 1500.0]),
    st.sampled_from([(40.0, -74.0), (40.004, -74.0), (48.0, -74.0), (-40.0, 106.0)]),
)


def frame(spark, rows):
    data = []
    for seq, (card, sec, micros, amount, (lat, lon)) in enumerate(rows):
        ts = T0 + dt.timedelta(seconds=sec, microseconds=micros)
        data.append((seq, T0, f"t{seq}", ts, card, amount, "m", "dining", (lat, lon), None, "none"))
    return spark.createDataFrame(data, schemas.CARD_EVENTS)


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dl = math.radians(lon2 - lon1)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    h = min(max(h, 0.0), 1.0)
    return 2 * 6371.0 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def brute_force(rows):
    keyed = []
    for seq, (card, sec, micros, amount, pos) in enumerate(rows):
        keyed.append((card, sec * 1_000_000 + micros, seq, Decimal(str(amount)), pos))
    out = {}
    for card, t, seq, amt, pos in keyed:
        mine = sorted((x for x in keyed if x[0] == card), key=lambda x: (x[1], x[2]))
        before = [x for x in mine if (x[1], x[2]) <= (t, seq) and t - x[1] <= 600_000_000]
        total = sum(x[3] for x in before).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        earlier = [x for x in mine if (x[1], x[2]) < (t, seq)]
        travel = 0
        if earlier:
            p = earlier[-1]
            gap = abs(t - p[1]) / 1e6
            d = haversine(p[4][0], p[4][1], pos[0], pos[1])
            travel = int(d > 0.5 if gap < 1 else d / gap * 3600 > 800)
        out[seq] = (len(before), float(total), travel)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    rows=st.lists(row, min_size=1, max_size=25),
    bucket=st.sampled_from([600, 900, 3600, 86400]),
    busy=st.sampled_from([10**6, 3, 0]),
)
def test_event_time_features_match_brute_force(spark, rows, bucket, busy):
    got = event_time_features(frame(spark, rows), bucket_seconds=bucket, busy_rows=busy).collect()
    assert {r.arrival_seq: (r.tx_count_10m, r.tx_sum_10m, r.impossible_travel) for r in got} == brute_force(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(row, min_size=1, max_size=25))
def test_modes_agree_when_rows_arrive_in_time_order(spark, rows):
    ordered = sorted(rows, key=lambda r: r[1] * 1_000_000 + r[2])
    df = frame(spark, ordered)
    cols = ("arrival_seq", "tx_count_10m", "tx_sum_10m", "impossible_travel")
    by_time = sorted(tuple(r) for r in event_time_features(df).select(*cols).collect())
    by_arrival = sorted(tuple(r) for r in arrival_order_features(df).select(*cols).collect())
    assert by_time == by_arrival
