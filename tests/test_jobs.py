"""Streaming, sinks, splits and injection: laws checked on the tables and on built rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import shutil
import time
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch import schemas
from cardwatch.operators import inject, monitoring, training, validate
from cardwatch.plans import events, jobs, payloads, redrive
from cardwatch.session import fresh_dir
from cardwatch.sources import sinks
from cardwatch.sources.tables import read_table
from cardwatch.streaming import jobs as streams
from compare import same_rows, spark_rows


def split_into_files(df, folder: str, pieces: int) -> list[str]:
    """Write rows in arrival order as ``pieces`` files, returning their paths in order."""
    bounds = df.agg(F.min("arrival_seq"), F.max("arrival_seq")).collect()[0]
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // pieces + 1
    paths = []
    for i in range(pieces):
        part = df.where((F.col("arrival_seq") >= lo + i * step) & (F.col("arrival_seq") < lo + (i + 1) * step))
        path = os.path.join(folder, f"part-{i:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


_CLOCK = [1_700_000_000]


def stage_files(spark, paths, target):
    """Copy prepared chunks into the watched folder one by one (a growing stream).

    The file source takes new files in modification-time order, so each copy gets
    a later time than the one before, as files landing in arrival order would.
    """
    os.makedirs(target, exist_ok=True)
    for p in paths:
        for name in sorted(os.listdir(p)):
            if name.endswith(".parquet"):
                dest = os.path.join(target, f"{os.path.basename(p)}-{name}")
                shutil.copyfile(os.path.join(p, name), dest)
                _CLOCK[0] += 10
                os.utime(dest, (_CLOCK[0], _CLOCK[0]))


def test_feature_stream_equals_replay_across_cuts_and_restart(spark, small_root):
    work = fresh_dir(spark, "test-features-stream")
    table = read_table(spark, small_root, "card_events")
    paths = split_into_files(table, os.path.join(work, "chunks"), 5)
    source = os.path.join(work, "source")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    stage_files(spark, paths[:2], source)
    streams.features_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    stage_files(spark, paths[2:], source)
    streams.features_stream(spark, source, out, ckpt, max_files_per_trigger=2)
    streamed = spark.read.parquet(out).select(*streams.FEATURE_COLUMNS)
    replayed = events.features_arrival_order(spark, small_root)
    ok, diff = same_rows(spark_rows(streamed), spark_rows(replayed))
    assert ok, diff
    assert streamed.count() == streamed.select("arrival_seq").distinct().count()


def test_idle_cards_are_forgotten_on_request(spark):
    work = fresh_dir(spark, "test-expiry")
    card = "0123abcd-0000-4000-8000-00000000000a"
    at = dt.datetime(2026, 3, 4, 12)
    rows = [(i, at, f"t{i}", at + dt.timedelta(seconds=i), card, 5.0, "m", "dining", (40.0, -74.0), None, "none") for i in range(3)]
    paths = []
    for i, row in enumerate(rows):
        paths.append(os.path.join(work, "chunks", str(i)))
        spark.createDataFrame([row], schemas.CARD_EVENTS).coalesce(1).write.parquet(paths[-1])
    source, out, ckpt = (os.path.join(work, x) for x in ("source", "out", "ckpt"))
    with pytest.raises(ValueError):
        streams.features_stream(spark, source, out, ckpt, expire_seconds=1)
    stage_files(spark, paths[:1], source)
    query = streams.features_stream(spark, source, out, ckpt, available_now=False, expire_seconds=1)
    try:
        for path in (*paths[1:], None):
            deadline = time.time() + 60
            arrived = len(os.listdir(source))
            while time.time() < deadline and sum(p["numInputRows"] for p in query.recentProgress) < arrived:
                time.sleep(0.2)
            time.sleep(1.1)
            if path:
                stage_files(spark, [path], source)
    finally:
        query.stop()
    counts = [r.tx_count_10m for r in spark.read.parquet(out).orderBy("arrival_seq").collect()]
    assert counts == [1, 1, 1]  # without expiry: 1, 2, 3


def test_score_stream_laws(spark, small_root):
    work = fresh_dir(spark, "test-score-stream")
    table = read_table(spark, small_root, "tx_payloads")
    paths = split_into_files(table, os.path.join(work, "chunks"), 3)
    source = os.path.join(work, "source")
    stage_files(spark, paths[:1], source)
    streams.score_stream(spark, source, work, max_files_per_trigger=1)
    stage_files(spark, paths[1:], source)
    streams.score_stream(spark, source, work, max_files_per_trigger=1)
    tx = sinks.read_written(spark, os.path.join(work, "raw_transactions"), schemas.TRANSACTIONS)
    alerts = sinks.read_written(spark, os.path.join(work, "fraud_alerts"), schemas.ALERTS)
    dead = spark.read.parquet(os.path.join(work, "dead_letters"))
    assert tx.count() + dead.count() == table.count()
    flagged = tx.where("is_fraud").select("transaction_id", "processed_timestamp")
    assert sorted(map(tuple, flagged.collect())) == sorted(
        map(tuple, alerts.select("transaction_id", "processed_timestamp").collect())
    )
    batch_tx = spark.read.parquet(os.path.join(work, "raw_transactions"))
    per_batch = batch_tx.groupBy("batch_id").agg(F.countDistinct("processed_timestamp").alias("n"))
    assert per_batch.where("n > 1").count() == 0


def test_score_batch_rerun_replaces_its_rows(spark, small_root):
    out = fresh_dir(spark, "test-score-batch")
    raw = read_table(spark, small_root, "tx_payloads")
    stamp = dt.datetime(2026, 3, 9, 0, 0, 0)
    payloads.score_batch_job(spark, raw, out, processed_at=stamp)
    payloads.score_batch_job(spark, raw, out, processed_at=stamp)
    tx = sinks.read_written(spark, os.path.join(out, "raw_transactions"), schemas.TRANSACTIONS)
    dead = sinks.read_dead_letters(spark, os.path.join(out, "dead_letters"))
    assert tx.count() + dead.count() == raw.count()
    alerts = sinks.read_written(spark, os.path.join(out, "fraud_alerts"), schemas.ALERTS)
    assert alerts.count() == tx.where("is_fraud").count()


def test_sinks_refuse_missing_table_and_null_required(spark, small_root):
    rows = events.project_transactions(spark, small_root).limit(5)
    path = os.path.join(fresh_dir(spark, "test-sinks"), "raw_transactions")
    with pytest.raises(sinks.TableMissingError):
        sinks.write_transactions(rows, path)
    sinks.create_transactions_table(spark, path)
    bad = rows.withColumn("card_id", F.lit(None).cast("string"))
    with pytest.raises(Exception):
        sinks.write_transactions(bad, path)
    assert sinks.read_written(spark, path, schemas.TRANSACTIONS).count() == 0
    sinks.write_transactions(rows, path)
    sinks.write_transactions(rows, path)
    assert sinks.read_written(spark, path, schemas.TRANSACTIONS).count() == 10
    sinks.write_transactions(rows, path, batch_id="b1", replace=True)
    sinks.write_transactions(rows, path, batch_id="b1", replace=True)
    assert sinks.read_written(spark, path, schemas.TRANSACTIONS).count() == 15
    assert sinks.alerts_path_for("/x/raw_transactions") == "/x/fraud_alerts"


def test_stratified_split_counts_and_repeatability(spark, small_root):
    rows = training.rounded_rows(read_table(spark, small_root, "training_rows"))
    split = training.stratified_split(rows, "row_id")
    counts = {(r.is_fraud, r.split): r["count"] for r in split.groupBy("is_fraud", "split").count().collect()}
    for label in (0, 1):
        n = counts.get((label, "test"), 0) + counts.get((label, "train"), 0)
        assert counts.get((label, "test"), 0) == math.floor(0.2 * n + 0.5)
    again = training.stratified_split(rows.repartition(7).orderBy(F.rand(3)), "row_id")
    ok, diff = same_rows(spark_rows(split.select("row_id", "split")), spark_rows(again.select("row_id", "split")))
    assert ok, diff


def test_event_injection_bounds(spark, small_root):
    valid = events.valid_card_events(spark, small_root)
    out = inject.inject_event_anomalies(valid, rate=0.05, seed=7)
    n = valid.count()
    labelled = out.where(F.col("injected_type").isNotNull())
    share = labelled.count() / n
    assert abs(share - 0.05) <= 4 * math.sqrt(0.05 / n) + 0.01
    hi = labelled.where("injected_type = 'high_amount'")
    assert hi.where("amount < 1200 OR amount > 5000").count() == 0
    burst = labelled.where("injected_type = 'rapid_burst'")
    assert burst.where("merchant_category <> 'online_shopping' OR amount < 80 OR amount > 400").count() == 0
    assert out.count() == n
    recall = inject.detector_recall(out).collect()
    assert {r.injected_type for r in recall} >= {"none", "high_amount"}


def test_feature_injection_bounds(spark, small_root):
    rows = read_table(spark, small_root, "training_rows")
    out = inject.inject_feature_anomalies(rows, rate=0.04, seed=1)
    chosen = out.where(F.col("profile").isNotNull())
    assert chosen.where("is_fraud <> 1").count() == 0
    spike = chosen.where("profile = 'amount_spike'")
    assert spike.where("amount < 1200 OR amount > 4500 OR tx_sum_10m < amount OR tx_sum_10m > amount + 50").count() == 0
    burst = chosen.where("profile = 'burst_anomaly'")
    assert burst.where("tx_count_10m < 7 OR tx_count_10m > 17 OR tx_sum_10m < 600 OR tx_sum_10m > 2500").count() == 0
    assert out.count() == rows.count()


def test_results_do_not_depend_on_partitioning(spark, small_root):
    base = spark_rows(events.card_features(spark, small_root))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = spark_rows(events.card_features(spark, small_root))
        ok, diff = same_rows(base, other)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert ok, diff


def test_unique_folders(spark):
    assert fresh_dir(spark, "x") != fresh_dir(spark, "x")
    assert uuid.UUID(os.path.basename(fresh_dir(spark, "y")))


def test_dedupe_history_laws(spark):
    from compare import data_dir

    from cardwatch.operators.audit import dedupe_history
    from cardwatch.plans import history

    root = data_dir("odd")
    raw = read_table(spark, root, "txn_history")
    once = history.dedupe_history(spark, root)
    assert once.count() == raw.select("transaction_id").distinct().count()
    assert once.count() == once.select("transaction_id").distinct().count()
    twice = dedupe_history(once)
    ok, diff = same_rows(spark_rows(once), spark_rows(twice))
    assert ok, diff
    latest = raw.groupBy("transaction_id").agg(F.max("processed_timestamp").alias("m"))
    kept = once.join(latest, "transaction_id").where(F.col("processed_timestamp") != F.col("m"))
    assert kept.count() == 0


def test_chunked_arrival_replay_matches_on_table(spark):
    from compare import data_dir

    from cardwatch.operators.arrival_split import arrival_order_features

    valid = events.valid_card_events(spark, data_dir("sf0.001"))
    ok, diff = same_rows(
        spark_rows(arrival_order_features(valid)), spark_rows(arrival_order_features(valid, chunk_size=37))
    )
    assert ok, diff


def test_dedupe_stream_keeps_first_arrival(spark, small_root):
    from cardwatch.plans import jobs

    work = fresh_dir(spark, "test-dedupe-stream")
    table = read_table(spark, small_root, "card_events")
    paths = split_into_files(table, os.path.join(work, "chunks"), 4)
    source = os.path.join(work, "source")
    stage_files(spark, paths, source)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    streams.dedupe_stream(spark, source, out, ckpt, delay="30 days", max_files_per_trigger=1)
    streamed = spark.read.schema(schemas.CARD_EVENTS).parquet(out)
    ok, diff = same_rows(spark_rows(streamed), spark_rows(jobs.dedupe_redeliveries(spark, small_root)))
    assert ok, diff


def test_replayed_micro_batch_replaces_its_output(spark, small_root):
    work = fresh_dir(spark, "test-score-replay")
    table = read_table(spark, small_root, "tx_payloads")
    paths = split_into_files(table, os.path.join(work, "chunks"), 2)
    source = os.path.join(work, "source")
    stage_files(spark, paths, source)
    streams.score_stream(spark, source, work, max_files_per_trigger=1)
    tx_path = os.path.join(work, "raw_transactions")
    before = spark_rows(sinks.read_written(spark, tx_path, schemas.TRANSACTIONS).drop("processed_timestamp"))
    commits = os.path.join(work, "_checkpoints", "scoring", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    # Forget that the last batch was committed (this test's own checkpoint), so it runs again.
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    streams.score_stream(spark, source, work, max_files_per_trigger=1)
    after = spark_rows(sinks.read_written(spark, tx_path, schemas.TRANSACTIONS).drop("processed_timestamp"))
    ok, diff = same_rows(before, after)
    assert ok, diff
    assert str(last) in os.listdir(commits)


def test_model_scores_match_in_batch_and_on_a_stream(spark, small_root):
    from pyspark.ml import PipelineModel

    from cardwatch.operators.scoring import with_model_fallback
    from cardwatch.operators.training import positive_probability
    from cardwatch.plans import training as jobs_training
    from cardwatch.sources.tables import read_stream

    _, path = jobs_training.fitted_model(spark, small_root)
    model = PipelineModel.load(path)

    def scored(rows):
        probs = positive_probability(model, rows, "p")
        return with_model_fallback(probs, F.col("p"), "m").select("row_id", "fraud_probability", "model_version")

    def exact(df):
        return {r.row_id: (r.fraud_probability, r.model_version) for r in df.collect()}

    batch = exact(scored(read_table(spark, small_root, "training_rows")))
    assert batch == exact(scored(read_table(spark, small_root, "training_rows")))
    work = fresh_dir(spark, "test-model-stream")
    stream = read_stream(spark, os.path.join(small_root, "training_rows.parquet"), "training_rows")
    query = (
        scored(stream).writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(work, "ckpt"))
        .trigger(availableNow=True)
        .start(os.path.join(work, "out"))
    )
    query.awaitTermination()
    streamed = exact(spark.read.parquet(os.path.join(work, "out")))
    assert streamed == batch


def test_in_order_cards_never_disagree(spark, small_root):
    from pyspark.sql import Window

    valid = events.valid_card_events(spark, small_root)
    by_arrival = Window.partitionBy("card_id").orderBy("arrival_seq")
    late = valid.select(
        "card_id", (F.col("timestamp") < F.max("timestamp").over(by_arrival.rowsBetween(Window.unboundedPreceding, -1))).alias("late")
    )
    disordered = {r.card_id for r in late.where("late").select("card_id").distinct().collect()}
    flagged = {r.card_id for r in events.feature_mode_disagreement(spark, small_root).select("card_id").distinct().collect()}
    assert flagged <= disordered
    assert flagged


def test_ingest_stream_equals_batch(spark, small_root):
    from cardwatch.plans import jobs

    streamed = jobs.ingest_stream(spark, small_root)
    batch = read_table(spark, small_root, "tx_payloads").select("arrival_seq", "payload", "ingest_ts")
    got = {r.arrival_seq: (bytes(r.payload), r.ingest_ts) for r in streamed.collect()}
    want = {r.arrival_seq: (bytes(r.payload), r.ingest_ts) for r in batch.collect()}
    assert got == want and streamed.count() == batch.count()


def message(i, **changes):
    """A raw message made up for the test."""
    body = {
        "transaction_id": f"0d8f7a52-3c41-4b6e-9a17-{i:012d}", "timestamp": f"2026-03-0{2 + i % 3}T10:00:0{i % 10}Z",
        "card_id": "5f0c2b9e-77d1-4e3a-8b64-c19a0de25f83", "amount": 900.0, "merchant_id": "m",
        "merchant_category": "retail", "location": {"latitude": 1.0, "longitude": 2.0},
    }
    return json.dumps(body | changes).encode()


def payload_frame(spark, bodies):
    rows = [(i, bytearray(b), dt.datetime(2026, 3, 2)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.TX_PAYLOADS)


def test_live_job_survives_any_amount_and_takes_any_stream_and_scorer(spark, tmp_path):
    from cardwatch.operators.predictor import predictor_scorer

    near = [message(i, timestamp=f"2026-03-02T10:00:{i:02d}Z", amount=999_999_999_999.0) for i in range(12)]
    payload_frame(spark, [*near, message(20, amount=1e15), message(21, amount=1e25), b"{"]).write.parquet(
        str(tmp_path / "in")
    )
    stream = spark.readStream.schema(schemas.TX_PAYLOADS).parquet(str(tmp_path / "in"))

    def make():
        return lambda x: np.where(x[:, 1] == 3, np.nan, 0.9)  # made up: no answer for the third purchase

    out, alerts = str(tmp_path / "out"), str(tmp_path / "mine")
    streams.score_stream(spark, stream, out, score=predictor_scorer(make, "mine"), alerts_path=alerts)
    rows = sinks.read_written(spark, f"{out}/raw_transactions", schemas.TRANSACTIONS).orderBy("timestamp").collect()
    assert [r.tx_count_10m for r in rows] == list(range(1, 13))
    assert [r.tx_sum_10m for r in rows] == [999_999_999_999.0 * k for k in range(1, 13)]
    assert [r.model_version == "mine" for r in rows] == [k != 2 for k in range(12)]
    assert sinks.read_dead_letters(spark, f"{out}/dead_letters").count() == 3
    assert sinks.read_written(spark, alerts, schemas.ALERTS).count() == sum(r.is_fraud for r in rows)


def test_rerun_replaces_days_and_alerts_that_are_gone(spark, tmp_path):
    from cardwatch.plans.payloads import score_batch_job

    out = str(tmp_path / "out")
    far = {"latitude": 60.0, "longitude": 100.0}
    first = [message(0), message(3, location=far), message(1), message(2), b"junk"]
    score_batch_job(spark, payload_frame(spark, first), out, run_id="r1")
    score_batch_job(spark, payload_frame(spark, [message(5)]), out, run_id="r2")
    assert sinks.read_written(spark, f"{out}/fraud_alerts", schemas.ALERTS).count() == 1
    score_batch_job(spark, payload_frame(spark, [message(1)]), out, run_id="r1")
    table = sinks.read_written(spark, f"{out}/raw_transactions", schemas.TRANSACTIONS)
    assert sorted(r.transaction_id[-1] for r in table.collect()) == ["1", "5"]
    assert sinks.read_written(spark, f"{out}/fraud_alerts", schemas.ALERTS).count() == 0
    assert sinks.read_dead_letters(spark, f"{out}/dead_letters").count() == 0


def test_history_repair_rewrites_only_days_with_copies(spark, tmp_path):
    from cardwatch.functions.timex import utc_date
    from cardwatch.plans import history

    def row(name, day, written):
        stamp = dt.datetime(2026, 3, day, 12)
        values = {"transaction_id": name, "timestamp": stamp, "processed_timestamp": dt.datetime(2026, 3, 9, written)}
        return tuple(values.get(f.name) for f in schemas.TRANSACTIONS.fields)

    rows = [row("a", 2, 1), row("b", 3, 1), row("b", 3, 2), row("c", 4, 1), row("c", 3, 5)]
    table = spark.createDataFrame(rows, T.StructType([T.StructField(f.name, f.dataType) for f in schemas.TRANSACTIONS]))
    path = str(tmp_path / "history")
    table.withColumn("event_date", utc_date(F.col("timestamp"))).write.partitionBy("event_date").parquet(path)
    files = lambda: {p.name for p in (tmp_path / "history" / "event_date=2026-03-02").iterdir()}
    untouched = files()
    history.repair_history(spark, path)
    left = sorted((r.transaction_id, r.event_date.day) for r in history.read_history(spark, path).collect())
    assert left == [("a", 2), ("b", 3), ("c", 3)]
    assert files() == untouched


def test_live_job_records_its_own_backlog_and_lag(spark, small_root):
    messages = read_table(spark, small_root, "tx_payloads")
    rows = jobs.monitor_live_job(spark, small_root, pieces=3).orderBy("last_seq", "metric").collect()
    backlog = [r for r in rows if r.metric == "backlog_messages"]
    assert len(backlog) == 3 and len(rows) == 6 and backlog[-1].value == 0
    for r in backlog:
        assert r.value == messages.where(F.col("arrival_seq") > r.last_seq).count()
    assert all(r.value > 0 and r.series == "score_stream/write" for r in rows if r.metric == "lag_seconds")


def test_alerts_on_a_stream_equal_those_in_batch(spark, small_root):
    work = fresh_dir(spark, "test-operational-alerts")
    table = read_table(spark, small_root, "metric_samples")
    paths = []
    # Samples come in order of time; one far later sample, made up for the test, closes the last window.
    end = table.agg(F.max("ts")).first()[0]
    for i, part in enumerate((table.where(F.hour("ts") < 12), table.where(F.hour("ts") >= 12))):
        paths.append(os.path.join(work, "chunks", str(i)))
        part.coalesce(1).write.parquet(paths[-1])
    paths.append(os.path.join(work, "chunks", "last"))
    late = [("lag_seconds", "x", "closing", end + dt.timedelta(days=1), 0.0), ("backlog_messages", "x", "closing", end + dt.timedelta(days=1), 0.0)]
    spark.createDataFrame(late, schemas.METRIC_SAMPLES).coalesce(1).write.parquet(paths[-1])
    source = os.path.join(work, "source")
    for path in paths:
        stage_files(spark, [path], source)
        streams.operational_alerts(spark, source, work, delay="1 hour")
    for name, alert in (("lag_alerts", monitoring.lag_alert), ("backlog_alerts", monitoring.backlog_alert)):
        want = spark_rows(alert(table))
        assert len(want) > 0
        ok, diff = same_rows(spark_rows(spark.read.parquet(os.path.join(work, name))), want)
        assert ok, diff


def test_redrive_recovers_messages_with_new_fields_once(spark, small_root):
    out = fresh_dir(spark, "test-redrive")
    messages = read_table(spark, small_root, "tx_payloads")
    payloads.score_batch_job(spark, messages, out)
    tx_path, letters_path = os.path.join(out, "raw_transactions"), os.path.join(out, "dead_letters")
    stored = lambda: spark_rows(sinks.read_written(spark, tx_path, schemas.TRANSACTIONS))
    before, letters = stored(), sinks.read_dead_letters(spark, letters_path).count()
    assert redrive.redrive(spark, messages, out, new_fields=()).count() == 0
    assert redrive.redrive(spark, messages, out, new_fields=("Channel",)).count() == 0
    assert stored() == before

    stamp = dt.datetime(2026, 3, 9)
    rows = redrive.redrive(spark, messages, out, processed_at=stamp)
    assert rows.count() > 0
    everything = events.transactions_from_events(
        validate.valid_events(validate.check_payloads(messages, ("channel",))), stamp
    )
    ok, diff = same_rows(
        spark_rows(rows.drop("arrival_seq")), spark_rows(everything.join(rows.select("transaction_id").distinct(), "transaction_id", "left_semi").select(rows.drop("arrival_seq").columns))
    )
    assert ok, diff
    after = stored()
    assert len(after) == len(before) + rows.count()
    pending = sinks.read_pending_letters(spark, letters_path, os.path.join(out, "recovered"))
    assert pending.count() + rows.count() == letters
    assert redrive.redrive(spark, messages, out).count() == 0 and len(stored()) == len(after)
