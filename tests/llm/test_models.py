"""Toxicity and quality models: held-out accuracy on generated text, and odd rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import frame, odd_texts, sentence

from cardwatch.llm import quality_model, samples, toxicity

# Made-up words stand in for insults.
RUDE = ["grobnak", "vilthers", "snorvik", "mudrake"]


def toxic_rows(rng, n):
    rows = []
    for i in range(n):
        found = sentence(rng, rng.randint(30, 200)).split(" ")
        if i % 4 == 0:
            for _ in range(rng.randint(2, 8)):
                found.insert(rng.randrange(len(found)), rng.choice(RUDE))
        rows.append((i, " ".join(found)))
    return rows, np.array([float(i % 4 == 0) for i in range(n)])


def quality_rows(rng, n):
    rows = []
    for i in range(n):
        text = ". ".join(sentence(rng, rng.randint(6, 14)).capitalize() for _ in range(rng.randint(3, 60)))
        if i % 2:
            junk = " ".join([sentence(rng, 2).upper() + "!! $$$"] * 40)
            text = f"{text}\n{junk}\n{text}"
        rows.append((i, text))
    return rows, np.array([float(i % 2 == 0) for i in range(n)])


@pytest.mark.parametrize(
    ("model", "score", "make"),
    [
        (toxicity, lambda d, m: toxicity.score_toxicity(d, m), toxic_rows),
        (quality_model, lambda d, m: quality_model.score_quality(d, m, "score"), quality_rows),
    ],
)
def test_held_out_accuracy_and_odd_rows(spark, model, score, make):
    rng = random.Random(8)
    rows, label = make(rng, 900)
    trained = model.train([t for _, t in rows[:600]], label[:600])
    odd = [(5000 + i, t) for i, t in enumerate(odd_texts())] + [(None, "x"), (5000, None)]
    docs = frame(spark, rows[600:] + odd)
    got = score(docs, trained).collect()
    assert len(got) == 300 + len(odd)
    assert all(0 <= r.score <= 1 for r in got)
    held = {r.doc_id: r.score for r in got if r.doc_id is not None and r.doc_id < 5000}
    right = np.mean([(held[i] >= 0.5) == (label[i] == 1) for i in range(600, 900)])
    assert right > 0.95
    assert score(docs.limit(0), trained).count() == 0
    constant = model.train([], np.zeros(0))
    assert len({round(r.score, 6) for r in score(frame(spark, [(1, "a b"), (2, "a b")]), constant).collect()}) == 1


def test_rejecting_bad_documents_keeps_columns(spark):
    rows, label = quality_rows(random.Random(9), 300)
    model = quality_model.train([t for _, t in rows], label)
    docs = frame(spark, rows).withColumn("quality_score", F.lit("mine"))
    kept = quality_model.keep_good_documents(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id % 2 for r in kept.collect()} == {0}


def test_sample_is_bounded_and_skips_unlabelled_rows(spark):
    docs = frame(spark, [(i, f"t{i}") for i in range(50)] + [(3, "again"), (None, "x")])
    labels = spark.createDataFrame([(i, i % 2 if i < 40 else None) for i in range(60)] + [(None, 1)], "doc_id long, q int")
    texts, y = samples.labelled_sample(docs, labels, "q", 7)
    assert len(texts) == 14 and y.sum() == 7
    assert samples.labelled_sample(docs, labels.limit(0), "q", 7)[0] == []


def test_short_words_enter_the_dictionary():
    # A made-up word of four letters stands in for an insult.
    rng = random.Random(8)
    usual = [sentence(rng, 60).encode() for _ in range(90)]
    toxic = [text + b" zzog " + text[:20] for text in usual]
    assert b" zzog " in toxicity.typical_fragments(toxic, usual)


@pytest.mark.parametrize("job", [toxicity.toxicity_scores, quality_model.quality_scores])
def test_held_out_labels_are_never_used(spark, tmp_path, job):
    """Other labels on held-out documents change no score."""
    rng = random.Random(9)
    rows, toxic = toxic_rows(rng, 240)
    frame(spark, rows).write.parquet(str(tmp_path / "a" / "documents.parquet"))
    frame(spark, rows).write.parquet(str(tmp_path / "b" / "documents.parquet"))
    divisor, rest = (3, 1) if job is toxicity.toxicity_scores else (4, 2)
    for name in "ab":
        flip = [zlib.crc32(str(i).encode()) % divisor == rest and name == "b" for i, _ in rows]
        labels = [(i, int(t) ^ f, int(t) ^ f) for (i, _), t, f in zip(rows, toxic, flip, strict=True)]
        table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
        table.write.parquet(str(tmp_path / name / "labels.parquet"))
    first, second = ({r.doc_id: r for r in job(spark, str(tmp_path / name)).collect()} for name in "ab")
    assert first == second and len(first) == len(rows)
    for i, r in first.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % divisor == rest)
        assert r.predicted == int(r.score >= 0.7) and 0 <= r.score <= 1
