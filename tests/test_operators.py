"""Operator cases on rows the tests build, including the odd ones."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.operators import outputs, scoring
from cardwatch.operators.arrival_split import arrival_order_features
from cardwatch.operators.features import event_time_features
from cardwatch.operators.validate import check_payloads, valid_events

T0 = dt.datetime(2026, 3, 4, 17, 25, 9)
# One accepted purchase, invented for the test: every field at a plain value within its limits.
BASE = {
    "transaction_id": "a3d5c7e9-0b1f-4a68-9c02-5e7d81f3b640",
    "timestamp": f"{T0:%Y-%m-%dT%H:%M:%S}Z",
    "card_id": "5f0c2b9e-77d1-4e3a-8b64-c19a0de25f83",
    "amount": 318.07,
    "merchant_id": "bookshop 17, Graz",
    "merchant_category": "retail",
    "location": {"latitude": 47.0667, "longitude": 15.45},
    "device_id": "till-3",
}


def payload_rows(spark, bodies):
    rows = [(i, bytearray(b), T0) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.TX_PAYLOADS)


def stages(spark, bodies):
    checked = check_payloads(payload_rows(spark, bodies)).orderBy("arrival_seq")
    return [(r.stage, list(r.errors)) for r in checked.select("stage", "errors").collect()]


def with_(**changes):
    doc = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            doc.pop(k, None)
        else:
            doc[k] = v
    return json.dumps(doc).encode()


def test_valid_event_passes_unchanged(spark):
    checked = check_payloads(payload_rows(spark, [json.dumps(BASE).encode()]))
    row = valid_events(checked).collect()[0]
    assert row.transaction_id == BASE["transaction_id"]
    assert row.card_id == BASE["card_id"] and row.amount == BASE["amount"]
    assert row.location.asDict() == BASE["location"] and row.device_id == BASE["device_id"]
    assert row.timestamp == T0


def test_missing_amount_is_rejected_with_bytes_kept(spark):
    body = with_(amount=..., device_id=...)
    checked = check_payloads(payload_rows(spark, [body]))
    dead = checked.where("stage IS NOT NULL").collect()
    assert len(dead) == 1 and bytes(dead[0].payload) == body
    assert list(dead[0].errors) == ["required:amount"]
    assert valid_events(checked).count() == 0


def test_stages_of_broken_messages(spark):
    # Deliberately corrupted message bodies, made up for the test.
    bodies = [
        b"\xff\xfe",
        b'{"amount": 12.5, "card_id": ',
        b"",
        b"{'amount': 1}",
        json.dumps(BASE).encode() + b" trailing",
        b"\xef\xbb\xbf" + json.dumps(BASE).encode(),
        b"[]",
        b"null",
        b"42",
        with_(amount=0),
        with_(amount=0.009),
        with_(amount="42.5"),
        with_(amount=True),
        with_(location={"latitude": 90.0001, "longitude": 0}),
        with_(location={"latitude": 0, "longitude": -180.0001}),
        with_(merchant_category="Dining"),
        with_(card_id="card-aaa"),
        with_(merchant_id=7),
        with_(extra=1),
        with_(location={"latitude": 1, "longitude": 2, "alt": 3}),
        with_(device_id=None),
        with_(amount=0.01),
        with_(amount=42),
        with_(location={"latitude": 90, "longitude": -180}),
        with_(device_id=...),
        with_(transaction_id="x"),
        with_(timestamp="junk"),
        with_(timestamp="2026"),
        with_(timestamp="06:00:00"),
        json.dumps(BASE).replace("318.07", "NaN").encode(),
        json.dumps(BASE).replace('"amount": 318.07', '"amount": 1, "amount": 2').encode(),
        json.dumps(BASE).replace("318.07", "1e999").encode(),
        with_(card_id="11111111-1111-1111-1111-111111111111\n"),
        with_(amount=1e12),
    ]
    got = stages(spark, bodies)
    expect = [
        ("encoding", ["encoding"]),
        ("json", ["json"]),
        ("json", ["json"]),
        ("json", ["json"]),
        ("json", ["json"]),
        ("json", ["json"]),
        ("schema", ["type:root"]),
        ("schema", ["type:root"]),
        ("schema", ["type:root"]),
        ("schema", ["minimum:amount"]),
        ("schema", ["minimum:amount"]),
        ("schema", ["type:amount"]),
        ("schema", ["type:amount"]),
        ("schema", ["range:location.latitude"]),
        ("schema", ["range:location.longitude"]),
        ("schema", ["enum:merchant_category"]),
        ("schema", ["pattern:card_id"]),
        ("schema", ["type:merchant_id"]),
        ("schema", ["additional:extra"]),
        ("schema", ["additional:location.alt"]),
        ("schema", ["type:device_id"]),
        (None, []),
        (None, []),
        (None, []),
        (None, []),
        (None, []),
        ("timestamp", ["timestamp"]),
        ("timestamp", ["timestamp"]),
        ("timestamp", ["timestamp"]),
        ("json", ["json"]),
        ("json", ["json"]),
        ("json", ["json"]),
        ("schema", ["pattern:card_id"]),
        ("schema", ["maximum:amount"]),
    ]
    assert got == expect


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2026-03-02T00:01:27.915Z", dt.datetime(2026, 3, 2, 0, 1, 27, 915000)),
        ("2026-03-02T00:01:27", dt.datetime(2026, 3, 2, 0, 1, 27)),
        ("2026-03-01T23:48:13.417-03:00", dt.datetime(2026, 3, 2, 2, 48, 13, 417000)),
        ("2026-03-02T09:07:45.055+05:30", dt.datetime(2026, 3, 2, 3, 37, 45, 55000)),
        ("2026-03-02T00:00:00.123456789Z", dt.datetime(2026, 3, 2, 0, 0, 0, 123456)),
        ("2026-02-30T00:00:00Z", None),
        ("2026-03-02 00:00:00Z", None),
        ("2026-03-02T00:00:60Z", None),
        ("2026-03-02", None),
        ("2026-03-02t00:00:00z", None),
    ],
)
def test_parse_event_time(spark, text, expected):
    from cardwatch.functions.timex import parse_iso_instant

    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_iso_instant(F.col("t")).alias("ts")).collect()[0].ts == expected


def events_frame(spark, rows, card="card-aaa"):
    """Typed events from (arrival_seq, seconds after T0, amount[, lat, lon])."""
    data = []
    for r in rows:
        seq, sec, amt = r[0], r[1], r[2]
        lat, lon = (float(r[3]), float(r[4])) if len(r) > 3 else (40.0, -74.0)
        data.append((seq, T0, f"tx-{seq}", T0 + dt.timedelta(seconds=sec), card, float(amt),
                     "m", "dining", (lat, lon), None, "none"))
    return spark.createDataFrame(data, schemas.CARD_EVENTS)


def feats(df, mode):
    fn = event_time_features if mode == "event" else arrival_order_features
    out = fn(df).orderBy("arrival_seq").collect()
    return [(r.tx_count_10m, r.tx_sum_10m) for r in out], [r.impossible_travel for r in out]


@pytest.mark.parametrize("mode", ["event", "arrival"])
def test_rolling_count_and_sum(spark, mode):
    three = events_frame(spark, [(0, 0, 10), (1, 120, 20), (2, 240, 15)])
    assert feats(three, mode)[0] == [(1, 10.0), (2, 30.0), (3, 45.0)]
    gap = events_frame(spark, [(0, 0, 10), (1, 660, 25)])
    assert feats(gap, mode)[0] == [(1, 10.0), (1, 25.0)]
    edge = events_frame(spark, [(0, 0, 10), (1, 600, 20)])
    assert feats(edge, mode)[0] == [(1, 10.0), (2, 30.0)]
    past = events_frame(spark, [(0, 0, 10), (1, 600.000001, 20)])
    assert feats(past, mode)[0] == [(1, 10.0), (1, 20.0)]
    tie = events_frame(spark, [(0, 0, 10), (1, 0, 20)])
    assert feats(tie, mode)[0] == [(1, 10.0), (2, 30.0)]


def test_late_rows_in_both_modes(spark):
    late = events_frame(spark, [(0, 0, 10), (1, 700, 20), (2, 50, 5), (3, 60, 1), (4, 710, 2)])
    assert feats(late, "arrival")[0] == [(1, 10.0), (1, 20.0), (2, 25.0), (3, 26.0), (2, 22.0)]
    assert feats(late, "event")[0] == [(1, 10.0), (1, 20.0), (2, 15.0), (3, 16.0), (2, 22.0)]


def test_features_cross_time_buckets(spark):
    # Rows straddling an hour boundary and a long idle gap: halo and carry-in rows.
    rows = [(0, 3500, 10, 40.0, -74.0), (1, 3590, 20, 40.0, -74.0), (2, 3610, 30, 40.0, -74.0),
            (3, 3 * 3600 + 5, 40, 41.0, -74.0), (4, 3 * 3600 + 6, 50, 40.0, -74.0)]
    df = events_frame(spark, rows)
    got = event_time_features(df, bucket_seconds=3600).orderBy("arrival_seq").collect()
    assert [(r.tx_count_10m, r.tx_sum_10m) for r in got] == [(1, 10.0), (2, 30.0), (3, 60.0), (1, 40.0), (2, 90.0)]
    assert got[3].prev_timestamp == T0 + dt.timedelta(seconds=3610)
    assert [r.impossible_travel for r in got] == [0, 0, 0, 0, 1]
    small = event_time_features(df, bucket_seconds=600).orderBy("arrival_seq").collect()
    assert [tuple(r) for r in small] == [tuple(r) for r in got]


def test_a_busy_hour_of_one_card_spreads_over_tasks(spark):
    df = events_frame(spark, [(i, i / 2, 1, 40.0, -74.0) for i in range(6000)])
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # such few rows would go into one task again
    try:
        got = event_time_features(df, busy_rows=1000).where("tx_count_10m > 0")  # keeps the totals in the plan
        shares = [r["count"] for r in got.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    finally:
        spark.conf.unset(setting)
    assert sum(shares) == 6000 and max(shares) < 2000
    assert got.where("arrival_seq >= 1200 and tx_count_10m != 1201").isEmpty()


@pytest.mark.parametrize(
    "second, gap, flag",
    [
        ((40, -74), 0, 0),
        ((40.004, -74), 0.9, 0),
        ((40.004, -74), 1, 1),
        ((40.005, -74), 0, 1),
        ((47.19, -74), 3600, 0),
        ((47.2, -74), 3600, 1),
    ],
)
def test_impossible_travel_rule(spark, second, gap, flag):
    df = events_frame(spark, [(0, 0, 1, 40, -74), (1, gap, 1, second[0], second[1])])
    assert feats(df, "event")[1] == [0, flag]


def test_travel_far_cities_and_antipodes(spark):
    ny_la = events_frame(spark, [(0, 0, 1, 40.7128, -74.0060), (1, 60, 1, 34.0522, -118.2437)])
    assert feats(ny_la, "event")[1] == [0, 1]
    anti = events_frame(spark, [(0, 0, 1, 2.5, 0.0), (1, 26 * 3600, 1, -2.5, 180.0)])
    out = event_time_features(anti).orderBy("arrival_seq").collect()
    assert abs(out[1].distance_km - 20015.09) < 0.01 and out[1].impossible_travel == 0


@pytest.mark.parametrize(
    "amount, count, total, travel, score",
    [
        (25.0, 1, 25.0, 0, 0.01),
        (1500.0, 1, 1500.0, 0, 0.85),
        (1000.0, 1, 1000.0, 0, 0.01),
        (1000.01, 1, 1000.01, 0, 0.85),
        (50.0, 6, 500.0, 0, 0.01),
        (50.0, 6, 500.01, 0, 0.92),
        (300.0, 3, 400.0, 0, 0.01),
        (300.01, 3, 400.0, 0, 0.82),
        (1500.0, 6, 2000.0, 1, 0.95),
    ],
)
def test_rules(spark, amount, count, total, travel, score):
    df = spark.createDataFrame([(amount, count, total, travel)],
                               "amount double, tx_count_10m long, tx_sum_10m double, impossible_travel long")
    row = scoring.flag_fraud(scoring.score_rules(df)).collect()[0]
    assert row.fraud_probability == score
    assert row.is_fraud == (score >= 0.8)
    assert row.model_version == "local-heuristic-fallback"


@pytest.mark.parametrize(
    "response, p",
    [("[0.8]", 0.8), ("[[0.1, 0.9]]", 0.9), ("[[0.3]]", 0.3), ("[]", None), ("[[]]", None),
     (None, None), ("0.4", None), ("[NaN]", None), ("[1.7]", None), ("[-0.2]", None), ("[0.85]", 0.85),
     ('["0.5"]', None), ("[0.5] x", None)],
)
def test_prediction_responses(spark, response, p):
    df = spark.createDataFrame([(response,)], "response string")
    assert scoring.with_prediction_probability(df).collect()[0].probability == p


def test_projections(spark):
    row = [("tx", T0, "card", 72.5, "m", "dining", (40.0, -74.0), None, 0.95, True, "model-x", 3, 72.5, 1)]
    df = spark.createDataFrame(
        row,
        "transaction_id string, timestamp timestamp, card_id string, amount double, merchant_id string, "
        "merchant_category string, location struct<latitude:double,longitude:double>, device_id string, "
        "fraud_probability double, is_fraud boolean, model_version string, tx_count_10m long, "
        "tx_sum_10m double, impossible_travel long",
    )
    stamp = dt.datetime(2026, 6, 14, 7, 0, 0)
    tx = outputs.project_transactions(df, stamp)
    assert tx.columns == [f.name for f in schemas.TRANSACTIONS.fields]
    got = tx.collect()[0]
    assert (got.tx_count_10m, got.tx_sum_10m, got.impossible_travel) == (3, 72.5, 1)
    assert got.processed_timestamp == stamp and got.device_id is None
    alert = outputs.project_alerts(outputs.filter_alerts(tx))
    assert alert.columns == [f.name for f in schemas.ALERTS.fields]
    assert alert.collect()[0].fraud_probability == 0.95


@pytest.mark.parametrize("chunk", [1, 2, 3])
def test_chunked_arrival_replay_on_late_rows(spark, chunk):
    late = events_frame(spark, [(0, 0, 10), (1, 700, 20), (2, 50, 5), (3, 60, 1), (4, 710, 2), (5, 2000, 1),
                                (6, 100, 3), (7, 2001, 4)])
    got = arrival_order_features(late, chunk_size=chunk).orderBy("arrival_seq").collect()
    want = arrival_order_features(late).orderBy("arrival_seq").collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]
    assert [(r.tx_count_10m, r.tx_sum_10m) for r in got][:5] == [(1, 10.0), (1, 20.0), (2, 25.0), (3, 26.0), (2, 22.0)]


def test_replay_does_not_depend_on_chunks(spark):
    rows = [(i, i * 7 % 900, 1.5) for i in range(30)]
    df = events_frame(spark, rows)
    whole = arrival_order_features(df).orderBy("arrival_seq").collect()
    split = arrival_order_features(df, chunk_size=4).orderBy("arrival_seq").collect()
    assert [tuple(r) for r in split] == [tuple(r) for r in whole]


def test_replay_of_a_busy_card_reads_no_frame_again_for_each_row(spark, capsys):
    df = events_frame(spark, [(i, i * 7 % 900, 1.5) for i in range(30)])
    arrival_order_features(df, chunk_size=4).explain()
    plan = capsys.readouterr().out
    # A frame up to the end of its partition costs the square of its rows.
    assert "Window" in plan and "unboundedfollowing" not in plan


def test_user_predictor_with_row_fallback(spark):
    from cardwatch.operators.predictor import score_with_predictor

    rows = [(25.0, 1, 25.0, 0), (1500.0, 1, 1500.0, 0), (66.6, 1, 66.6, 0), (10.0, 1, 10.0, 0)]
    df = spark.createDataFrame(rows, "amount double, tx_count_10m long, tx_sum_10m double, impossible_travel long")

    def make():
        # A made-up predictor: fails on the 66.6 row, returns an out-of-range value for 10.0.
        def predict(x):
            if (x[:, 0] == 66.6).any():
                raise ValueError("bad row")
            return np.where(x[:, 0] == 10.0, 1.7, x[:, 0] / 2000.0)

        return predict

    got = {r.amount: (r.fraud_probability, r.model_version, r.is_fraud)
           for r in score_with_predictor(df, make, "local-model").collect()}
    assert got[25.0] == (0.0125, "local-model", False)
    assert got[1500.0] == (0.75, "local-model", False)
    assert got[66.6] == (0.01, "local-heuristic-fallback", False)
    assert got[10.0] == (0.01, "local-heuristic-fallback", False)


def test_one_bad_row_costs_no_other_row_its_model_score(spark):
    from cardwatch.operators.predictor import score_with_predictor

    df = spark.range(5000, numPartitions=1).selectExpr(
        "cast(id as double) amount", "1L tx_count_10m", "cast(id as double) tx_sum_10m", "0L impossible_travel"
    )

    def make():
        def predict(x):  # a made-up predictor that cannot take one value
            if (x[:, 0] == 4321).any():
                raise ValueError("bad row")
            return np.full(len(x), 0.25)

        return predict

    counts = {r.model_version: r["count"] for r in score_with_predictor(df, make, "m").groupBy("model_version").count().collect()}
    assert counts == {"m": 4999, "local-heuristic-fallback": 1}


def test_replay_matches_a_plain_loop():
    from cardwatch.operators import arrival

    rng = np.random.default_rng(1)
    cards = np.sort(rng.integers(0, 9, 300))  # several cards, cut into calls anywhere
    ts = np.arange(300) * 40 + rng.choice([0, 0, 0, -900, 700], 300)
    amounts = rng.integers(1, 10**18, 300)  # a dozen of these overflow 64 bits
    begins = np.diff(cards, prepend=-1) != 0
    replay, live = arrival.Replay(600), []
    for part in (slice(0, 70), slice(70, 71), slice(71, 71), slice(71, 300)):
        place = np.arange(300.0)[part]
        got = replay.advance(arrival.own_rows(ts[part], amounts[part], place, place), begins[part])
        for k, i in enumerate(range(300)[part]):
            live = [] if begins[i] else [(t, a) for t, a in live if t >= ts[i] - 600]
            live.append((int(ts[i]), int(amounts[i])))
            total = int(got["sum_high"][k]) * arrival.UNIT + int(got["sum_low"][k])
            assert (got["tx_count_10m"][k], total) == (len(live), sum(a for _, a in live))
            assert got["has_prev"][k] == (not begins[i]) and (begins[i] or got["prev_lat"][k] == i - 1)


def test_state_of_many_cards_is_replayed_in_one_call(monkeypatch):
    from cardwatch.streaming import state as stream_state

    class Saved:  # what Spark keeps for a group of cards
        exists = hasTimedOut = False

        def update(self, value):
            self.get, self.exists = value, True

    monkeypatch.setattr(stream_state, "SLICE_ROWS", 7)
    rng = np.random.default_rng(0)
    rows = pd.DataFrame({"arrival_seq": np.arange(200), "card_id": rng.choice(list("abcde"), 200), "amt_us": 3})
    rows["ts_us"] = rows.arrival_seq * 40 + rng.choice([0, 0, 0, -900, 700], 200)
    rows["lat"] = rows["lon"] = rows.arrival_seq.astype(float)
    replay, saved = stream_state._update(600, [], None), Saved()
    parts = [rows[:50], rows[50:51], rows[51:]]
    got = pd.concat([out for part in parts for out in replay((3,), iter([part[::-1]]), saved)]).sort_values("arrival_seq")
    live, before = {}, {}
    for r in got.itertuples():
        live[r.card_id] = [t for t in live.get(r.card_id, []) if t >= r.ts_us - 600] + [r.ts_us]
        assert (r.tx_count_10m, r.sum_low) == (len(live[r.card_id]), 3 * len(live[r.card_id]))
        assert r.has_prev == (r.card_id in before) and (not r.has_prev or r.prev_lat == before[r.card_id])
        before[r.card_id] = r.lat
    assert len(got) == 200


def test_many_amounts_near_the_limit_add_up(spark):
    near = 999_999_999_999.99
    df = events_frame(spark, [(i, i, near) for i in range(12)])
    rows = arrival_order_features(df).orderBy("arrival_seq").collect()
    assert rows[-1].tx_count_10m == 12 and rows[-1].tx_sum_10m == pytest.approx(12 * near, rel=1e-15)


def test_lag_alert_is_the_same_on_a_stream(spark, tmp_path):
    from cardwatch.operators.monitoring import lag_alert

    rows = [("lag_seconds", f"job/{s}", "job", T0 + dt.timedelta(seconds=30 * i), float(20 * i + s))
            for i in range(8) for s in (0, 1)]
    samples = spark.createDataFrame(rows, "metric string, series string, job_name string, ts timestamp, value double")
    samples.write.parquet(str(tmp_path / "in"))
    want = sorted(map(tuple, lag_alert(samples).collect()))
    stream = spark.readStream.schema(samples.schema).parquet(str(tmp_path / "in")).withWatermark("ts", "1 minute")
    query = (lag_alert(stream).writeStream.format("memory").queryName("lag_alerts").outputMode("complete")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert want and sorted(map(tuple, spark.table("lag_alerts").collect())) == want


def test_fraud_volume_alert_fires(spark):
    from cardwatch.operators.monitoring import fraud_volume_alert

    stamps = [T0.replace(second=1)] * 21 + [T0.replace(minute=40)] * 20
    alerts = spark.createDataFrame([(t,) for t in stamps], "processed_timestamp timestamp")
    got = [tuple(r) for r in fraud_volume_alert(alerts).collect()]
    assert got == [(T0.replace(second=0), T0.replace(second=0) + dt.timedelta(minutes=1), 21)]


def test_logged_predictions_or_rules(spark):
    featured = spark.createDataFrame(
        [("a", 10.0, 1, 10.0, 0), ("b", 10.0, 1, 10.0, 0), ("c", 10.0, 1, 10.0, 1)],
        "transaction_id string, amount double, tx_count_10m long, tx_sum_10m double, impossible_travel long",
    )
    calls = [(1, "a", T0, "[[0.1, 0.9]]"), (2, "a", T0 + dt.timedelta(1), "[0.3]"), (3, "a", T0 + dt.timedelta(2), "[]"),
             (4, "b", T0, "[1.5]")]
    responses = spark.createDataFrame(calls, "call_id long, transaction_id string, requested_at timestamp, response string")
    got = {r.transaction_id: (r.fraud_probability, r.is_fraud, r.model_version)
           for r in scoring.score_with_fallback(featured, responses, "m").collect()}
    assert got == {"a": (0.3, False, "m"), "b": (0.01, False, "local-heuristic-fallback"),
                   "c": (0.95, True, "local-heuristic-fallback")}
