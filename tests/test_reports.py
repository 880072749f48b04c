"""Running totals, the threshold curve, drift and incidents against plain loops over small rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from cardwatch.operators.drift import feature_drift
from cardwatch.operators.evaluation import rank_auc, threshold_curve
from cardwatch.operators.incidents import alert_incidents
from cardwatch.operators.running import running_totals
from cardwatch.plans import training


@pytest.mark.parametrize("distinct", [1, 3, 500])
def test_running_totals_match_a_loop(spark, distinct):
    rng = random.Random(distinct)
    groups = {g: {rng.choice([-1, 1]) * rng.random() ** 9 * 1e6: rng.randint(0, 9) for _ in range(distinct)} for g in "ab"}
    groups["a"][-0.5] = 4
    rows = [(g, v, n) for g, values in groups.items() for v, n in values.items()]
    got = running_totals(spark.createDataFrame(rows, "g string, v double, n long"), "v", ["n"], ["g"]).collect()
    want = {(g, v, n, sum(m for w, m in groups[g].items() if w <= v)) for g, v, n in rows}
    assert {tuple(r) for r in got} == want and len(got) == len(rows)


def test_threshold_curve_and_auc_match_a_loop(spark):
    rng = random.Random(4)
    rows = [(rng.choice([0.0, 0.01, 0.5, 1.0, rng.random()]), int(rng.random() < 0.3)) for _ in range(400)]
    df = spark.createDataFrame(rows, "p double, y int")
    got = {r.threshold: tuple(r)[1:] for r in threshold_curve(df, "y", "p").collect()}
    positives = sum(y for _, y in rows)
    assert set(got) == {p for p, _ in rows}
    for cut, (alerts, caught, precision, recall) in got.items():
        hit = [y for p, y in rows if p >= cut]
        assert (alerts, caught) == (len(hit), sum(hit))
        assert (precision, recall) == pytest.approx((sum(hit) / len(hit), sum(hit) / positives))
    pairs = [(p > q) + (p == q) / 2 for p, y in rows if y for q, z in rows if not z]
    assert rank_auc(df, "y", "p").first().auc == pytest.approx(sum(pairs) / len(pairs))
    assert [r.recall for r in threshold_curve(df.where("y = 0"), "y", "p").collect()] == [None] * len({p for p, y in rows if not y})
    assert threshold_curve(df.limit(0), "y", "p").count() == 0


def test_threshold_curve_of_stored_predictions(spark, small_root):
    curve = training.threshold_curve(spark, small_root).orderBy("threshold").collect()
    labelled = training.training_table(spark, small_root).count()
    assert curve[0].alerts == labelled and curve[0].recall == 1.0
    assert all(a.alerts > b.alerts and a.caught >= b.caught for a, b in zip(curve, curve[1:], strict=False))


def test_drift_of_odd_days(spark):
    day = dt.datetime(2026, 3, 4, 23, 59, 59)
    columns = "amount double, tx_count_10m long, tx_sum_10m double, impossible_travel long"
    trained = spark.createDataFrame([(1.0, 1, None, 0), (2.0, 1, math.nan, 0)], columns)
    served = spark.createDataFrame(
        [(day, 2.0, 1, 5.0, 0), (day, 2.0, 1, 5.0, 1), (day + dt.timedelta(seconds=1), math.nan, None, 1.0, 0)],
        "timestamp timestamp, " + columns,
    )
    got = {(r.event_date.day, r.feature): (r.served_rows, r.drift) for r in feature_drift(trained, served).collect()}
    assert got == {
        (4, "amount"): (2, 0.5), (4, "tx_count_10m"): (2, 0.0), (4, "tx_sum_10m"): (2, None), (4, "impossible_travel"): (2, 0.5),
        (5, "tx_sum_10m"): (1, None), (5, "impossible_travel"): (1, 0.0),
    }


@pytest.mark.parametrize("gap", [0, 7, 600])
def test_incidents_match_a_loop(spark, gap):
    rng = random.Random(gap)
    start = dt.datetime(2026, 3, 4)
    rows = [
        (f"t{rng.randint(0, 60)}", start + dt.timedelta(seconds=rng.choice([rng.randint(0, 40000), rng.randint(0, 90)])),
         rng.choice(["a", "A"]), start + dt.timedelta(seconds=rng.randint(0, 99)))
        for _ in range(150)
    ]
    got = alert_incidents(spark.createDataFrame(rows, "transaction_id string, timestamp timestamp, card_id string, processed_timestamp timestamp"), gap)
    want = set()
    for card in "aA":
        groups = []
        for row in sorted((r for r in rows if r[2] == card), key=lambda r: r[1]):
            if not groups or (row[1] - groups[-1][-1][1]).total_seconds() > gap:
                groups.append([])
            groups[-1].append(row)
        want |= {(card, g[0][1], g[-1][1], len({r[0] for r in g}), min(r[3] for r in g)) for g in groups}
    assert {tuple(r) for r in got.collect()} == want
