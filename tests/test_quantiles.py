"""Approximate latency quantiles stay within one percent of rank of the exact ones."""

from __future__ import annotations

import math
from collections import defaultdict

from cardwatch.plans import history, monitoring
from cardwatch.sources.tables import read_table


def within_rank_bound(values, q, got) -> bool:
    s = sorted(values)
    n = len(s)
    lo = s[max(0, min(n - 1, math.floor((q - 0.01) * n)))]
    hi = s[max(0, min(n - 1, math.ceil((q + 0.01) * n)))]
    return lo <= got <= hi


def test_endpoint_latency_bounds(spark, small_root):
    per_hour = defaultdict(list)
    for r in read_table(spark, small_root, "model_responses").collect():
        per_hour[r.requested_at.replace(minute=0, second=0, microsecond=0)].append(r.latency_ms)
    for r in monitoring.endpoint_latency_p99(spark, small_root).collect():
        values = per_hour[r.hour_start]
        assert r.calls == len(values)
        assert r.over_50ms == sum(v > 50 for v in values)
        assert within_rank_bound(values, 0.5, r.p50_ms) and within_rank_bound(values, 0.99, r.p99_ms)


def test_processing_latency_bounds(spark, small_root):
    per_day = defaultdict(list)
    for r in read_table(spark, small_root, "txn_history").collect():
        per_day[r.timestamp.date()].append((r.processed_timestamp - r.timestamp).total_seconds())
    for r in history.processing_latency(spark, small_root).collect():
        values = per_day[r.event_date]
        assert r.rows == len(values)
        assert r.under_500ms == sum(v < 0.5 for v in values)
        assert within_rank_bound(values, 0.5, r.p50_seconds) and within_rank_bound(values, 0.99, r.p99_seconds)


def test_notify_latency(spark, small_root):
    from compare import duck, duck_rows, same_rows, spark_rows

    from cardwatch.plans import history_sql

    got = history.notify_latency(spark, small_root)
    ok, diff = same_rows(
        spark_rows(got.select("event_date", "alerts", "within_target")),
        duck_rows(duck(small_root), history_sql.NOTIFY_LATENCY_COUNTS_SQL),
    )
    assert ok, diff
    per_day = defaultdict(list)
    for r in read_table(spark, small_root, "alert_history").collect():
        per_day[r.timestamp.date()].append((r.processed_timestamp - r.timestamp).total_seconds())
    for r in got.collect():
        values = per_day[r.event_date]
        assert within_rank_bound(values, 0.5, r.p50_seconds) and within_rank_bound(values, 0.99, r.p99_seconds)
