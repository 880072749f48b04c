"""Payload validation against a plain-Python validator written from the contract rules."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pytest

from cardwatch.plans import monitoring, payloads
from cardwatch.sources.tables import read_table

REQUIRED = ["transaction_id", "timestamp", "card_id", "amount", "merchant_id", "merchant_category", "location"]
ALLOWED = REQUIRED + ["device_id"]
STRINGS = ["transaction_id", "timestamp", "card_id", "merchant_id", "merchant_category", "device_id"]
CATEGORIES = {"retail", "grocery", "entertainment", "travel", "dining", "gas_station", "online_shopping", "other"}
CARD = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?")
MAX_DOUBLE = 1.7976931348623157e308


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(set(keys)) != len(keys):
        raise ValueError("repeated key")
    return dict(pairs)


def _reject(_):
    raise ValueError("constant")


def _finite(v) -> bool:
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return True
    if isinstance(v, float):
        return math.isfinite(v)
    if isinstance(v, int):
        return abs(v) <= MAX_DOUBLE
    if isinstance(v, list):
        return all(_finite(x) for x in v)
    return all(_finite(x) for x in v.values())


def parse(body: bytes):
    """(stage, value): 'encoding' or 'json' on failure, else (None, parsed value)."""
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return "encoding", None
    try:
        value = json.loads(text, object_pairs_hook=_no_dupes, parse_constant=_reject)
    except ValueError:
        return "json", None
    return (None, value) if _finite(value) else ("json", None)


def is_num(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def event_time(text: str):
    m = ISO.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s),
                            int((frac or "").ljust(6, "0")[:6] or 0))
    except ValueError:
        return None
    if zone and zone != "Z":
        oh, om = int(zone[1:3]), int(zone[4:6])
        if oh > 23 or om > 59:
            return None
        off = dt.timedelta(hours=oh, minutes=om)
        local = local - off if zone[0] == "+" else local + off
    return local


def expected(body: bytes):
    stage, doc = parse(body)
    if stage:
        return stage, [stage], None
    if not isinstance(doc, dict):
        return "schema", ["type:root"], None
    codes = [f"required:{k}" for k in REQUIRED if k not in doc]
    codes += [f"additional:{k}" for k in doc if k not in ALLOWED]
    codes += [f"type:{k}" for k in STRINGS if k in doc and not isinstance(doc[k], str)]
    if "amount" in doc and not is_num(doc["amount"]):
        codes.append("type:amount")
    loc = doc.get("location")
    if "location" in doc and not isinstance(loc, dict):
        codes.append("type:location")
    if isinstance(loc, dict):
        codes += [f"required:location.{k}" for k in ("latitude", "longitude") if k not in loc]
        codes += [f"additional:location.{k}" for k in loc if k not in ("latitude", "longitude")]
        codes += [f"type:location.{k}" for k in ("latitude", "longitude") if k in loc and not is_num(loc[k])]
        if is_num(loc.get("latitude")) and not -90 <= loc["latitude"] <= 90:
            codes.append("range:location.latitude")
        if is_num(loc.get("longitude")) and not -180 <= loc["longitude"] <= 180:
            codes.append("range:location.longitude")
    if isinstance(doc.get("card_id"), str) and not CARD.fullmatch(doc["card_id"]):
        codes.append("pattern:card_id")
    if is_num(doc.get("amount")):
        if doc["amount"] < 0.01:
            codes.append("minimum:amount")
        if doc["amount"] >= 1e12:
            codes.append("maximum:amount")
    if isinstance(doc.get("merchant_category"), str) and doc["merchant_category"] not in CATEGORIES:
        codes.append("enum:merchant_category")
    if codes:
        return "schema", sorted(set(codes)), None
    ts = event_time(doc["timestamp"])
    if ts is None:
        return "timestamp", ["timestamp"], None
    return None, [], ts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validation_match_plain_python(spark, scale):
    from compare import data_dir

    root = data_dir(scale)
    raw = {r.arrival_seq: bytes(r.payload) for r in read_table(spark, root, "tx_payloads").collect()}
    got = {r.arrival_seq: (r.stage, list(r.errors)) for r in payloads.validation_errors(spark, root).collect()}
    wrong = [(k, got[k], expected(b)[:2]) for k, b in raw.items() if got[k] != expected(b)[:2]]
    assert not wrong, wrong[:5]
    valid = {r.arrival_seq: r.timestamp for r in payloads.split_valid_invalid(spark, root).collect()}
    want = {k: expected(b)[2] for k, b in raw.items() if expected(b)[0] is None}
    assert valid == want


def python_probability(text):
    if text is None:
        return None
    stage, doc = parse(text.encode())
    if stage or not isinstance(doc, list) or not doc:
        return None
    first = doc[0]
    if is_num(first):
        p = first
    elif isinstance(first, list) and first:
        p = first[1] if len(first) >= 2 else first[0]
    else:
        return None
    return float(p) if is_num(p) and 0 <= p <= 1 else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_predictions_match_plain_python(spark, scale):
    from compare import data_dir

    root = data_dir(scale)
    raw = {r.call_id: r.response for r in read_table(spark, root, "model_responses").collect()}
    got = {r.call_id: r.probability for r in monitoring.normalize_predictions(spark, root).collect()}
    assert got == {k: python_probability(v) for k, v in raw.items()}


def _minute(ts: dt.datetime) -> dt.datetime:
    return ts.replace(second=0, microsecond=0)


def test_reject_rollups_match_plain_python(spark, small_root):
    from collections import Counter

    rows = read_table(spark, small_root, "tx_payloads").collect()
    stages = [(r.ingest_ts, expected(bytes(r.payload))) for r in rows]
    per_minute = Counter((_minute(ts), e[0]) for ts, e in stages if e[0])
    got = {(r.window_start, r.stage): r.rejects for r in payloads.rejects_per_minute(spark, small_root).collect()}
    assert got == dict(per_minute)
    per_code = Counter((e[0], code) for _, e in stages if e[0] for code in e[1])
    summary = {(r.stage, r.error): (r.messages, r.share) for r in payloads.reject_summary(spark, small_root).collect()}
    assert summary == {k: (n, n / len(rows)) for k, n in per_code.items()}


def test_endpoint_failure_rate_match_plain_python(spark, small_root):
    from collections import defaultdict

    calls = read_table(spark, small_root, "model_responses").collect()
    seen = set()
    per_hour = defaultdict(lambda: [0, 0, 0])
    for c in sorted(calls, key=lambda c: (c.requested_at, c.call_id)):
        hour = c.requested_at.replace(minute=0, second=0, microsecond=0)
        per_hour[hour][0] += 1
        per_hour[hour][1] += python_probability(c.response) is None
        per_hour[hour][2] += c.transaction_id in seen
        seen.add(c.transaction_id)
    got = {r.hour_start: (r.calls, r.failed, r.retried, r.failure_share)
           for r in monitoring.endpoint_failure_rate(spark, small_root).collect()}
    assert got == {h: (v[0], v[1], v[2], v[1] / v[0]) for h, v in per_hour.items()}
