"""Recovering rejected messages after the event contract gained optional fields."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import schemas
from cardwatch.operators import outputs, scoring
from cardwatch.operators.features import event_time_features
from cardwatch.operators.validate import check_payloads, valid_events
from cardwatch.plans.events import TRANSACTION_PASSTHROUGH
from cardwatch.plans.payloads import score_batch_job
from cardwatch.session import checkpoint_root, fresh_dir
from cardwatch.sources import sinks
from cardwatch.sources.tables import read_table

NEW_FIELDS = ("channel",)


def redrive(
    spark: SparkSession, messages: DataFrame, out: str, new_fields: Sequence[str] = NEW_FIELDS, processed_at=None,
    score=scoring.by_rules,
) -> DataFrame:
    """Store the dead letters under ``out`` that are valid once ``new_fields`` are allowed.

    ``out`` has the tables of a scoring job over ``messages``.  Features count all messages of a card that are
    valid now, so only the cards of recovered messages are computed again.  Rows stored before stay as
    they are.  Returns the new transaction rows with their ``arrival_seq``.

    Recovered messages are noted under ``recovered/`` last, and their rows are written under a name made
    from them.  So a redrive that stopped halfway can run again, and the next one skips them.
    """
    checkpoint_root(spark)
    tx_path, recovered_path = os.path.join(out, "raw_transactions"), os.path.join(out, "recovered")
    pending = sinks.read_pending_letters(spark, os.path.join(out, "dead_letters"), recovered_path)
    checked = check_payloads(pending.select("arrival_seq", "payload", "ingest_ts"), new_fields)
    recovered = valid_events(checked).select("arrival_seq", "card_id").checkpoint()
    name = recovered.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("arrival_seq")).alias("h")).first()

    cards = recovered.select("card_id").distinct()
    valid = valid_events(check_payloads(messages, new_fields)).join(cards, "card_id", "left_semi")
    featured = event_time_features(valid if name.n else valid.limit(0), passthrough=TRANSACTION_PASSTHROUGH)
    scored = score(featured.join(recovered.select("arrival_seq"), "arrival_seq", "left_semi"))
    rows = outputs.project_transactions(scored, processed_at, keep=["arrival_seq"]).checkpoint()
    if name.n:
        run_id = f"redrive-{name.n}-{name.h & (2**64 - 1):016x}"
        tx = rows.select([f.name for f in schemas.TRANSACTIONS.fields])
        sinks.write_transactions(tx, tx_path, batch_id=run_id, replace=True)
        alerts = outputs.project_alerts(outputs.filter_alerts(tx))
        sinks.write_alerts(alerts, sinks.alerts_path_for(tx_path), batch_id=run_id, replace=True)
        sinks.write_recovered(recovered, recovered_path, run_id)
    return rows


def redrive_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Score all raw messages, then recover those that were only rejected for a new field."""
    out = fresh_dir(spark, "redrive_dead_letters")
    messages = read_table(spark, root, "tx_payloads")
    score_batch_job(spark, messages, out)
    return redrive(spark, messages, out)
