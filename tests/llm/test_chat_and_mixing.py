"""Perspective chats against a plain-Python rendering, and source mixing against its distribution."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from rows import frame, odd_texts

from cardwatch.llm import chat, mixing

# Dialogue made up for the test.
TURNS = [
    (1, 0, "system", "be kind"), (1, 1, "ann", "hello <|end|>"), (1, 2, "bob", "hi \U0001f600"), (1, 3, "ann", None),
    (1, 3, "ann", None), (1, 4, None, "who am I"), (2, 0, "system", "alone"), (3, 5, "ann", "a"), (3, 5, "ann", "b"),
    (None, 0, "zed", "x"), (4, None, "cid", "no place"),
] + [(5, i, "ab"[i % 2], f"turn {i}") for i in range(10)] + [
    (6, i, "system" if i in (0, 9) else "cab"[min(i, 1 + i % 2)], f"line {i}") for i in (*range(14), *range(200, 207))
] + [(6, 1, "once", "only here")]


def expected(segment_turns):
    groups = defaultdict(set)
    for conv, turn, role, text in TURNS:
        where = turn // segment_turns if turn is not None else ("none", role, text)
        groups[conv, where].add((-1 if turn is None else turn, role or "unknown", (text or "").replace("<|", "< |")))
    out = Counter()
    for (conv, where), turns in groups.items():
        earlier = sorted(w for c, w in groups if c == conv and isinstance(w, int) and isinstance(where, int) and w < where)
        before = {t for w in earlier for t in groups[conv, w] if t[1] == "system"}
        if earlier:
            before |= set(sorted(t for t in groups[conv, earlier[-1]] if t[1] != "system")[-4:])
        for me in {r for _, r, _ in turns} - {"system"}:
            text, learned = "", []
            for turn, role, said in sorted(before) + sorted(turns):
                head = "system" if role == "system" else "assistant" if role == me else f"user {role}"
                text += f"<|start|>{head}\n"
                if role == me and (turn, role, said) in turns:
                    learned.append((len(text), len(text) + len(said) + len("<|end|>\n")))
                text += f"{said}<|end|>\n"
            out[conv, me, text, tuple(learned)] += 1
    return out


def test_chats_match_a_plain_rendering(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    turns = turns.withColumn("segment", F.lit("x")).withColumn("participant", F.lit(1))
    for size in (4, 64):
        got = Counter(
            (r.conv_id, r.participant, r.text, tuple(map(tuple, r.train_spans)))
            for r in chat.rotate_perspectives(turns, size).collect()
        )
        assert got == expected(size)
        assert all(spans for _, _, _, spans in got)
    assert chat.rotate_perspectives(turns.limit(0)).count() == 0


def test_counts_invert_the_poisson_distribution(spark):
    rng = random.Random(3)
    rows = [(rate, rng.random()) for rate in (0.0, 0.2, 1.0, 3.7, 60.0) for _ in range(80)]
    df = spark.createDataFrame(rows, "rate double, u double")
    for r in df.withColumn("n", mixing.poisson_count(F.col("rate"), F.col("u"))).collect():
        n, term = 0, math.exp(-r.rate)
        total = term
        while r.rate and total < r.u:
            n += 1
            term *= r.rate / n
            total += term
        assert r.n == n


def test_large_rates_are_sums_of_poisson_draws(spark):
    def quantile(rate, u):
        n, term = 0, math.exp(-rate)
        total = term
        while total < u:
            n += 1
            term *= rate / n
            total += term
        return n

    rng = random.Random(6)
    df = spark.createDataFrame([(rate, rng.random()) for rate in (870.0, 1400.0) for _ in range(100)], "rate double, u double")
    numbers = F.array(*(mixing._uniform(F.col("u"), F.lit(part)) for part in (1, 2, 3)))
    rows = df.select("*", numbers.alias("us"), mixing.poisson_count(F.col("rate"), F.col("u")).alias("n")).collect()
    for r in rows:
        parts = math.ceil(r.rate / 500)
        assert r.n == sum(quantile(r.rate / parts, u) for u in r.us[:parts])
    assert abs(sum(r.n for r in rows[:100]) / 100 - 870) < 15


def test_sources_reach_their_weights_and_reruns_agree(spark):
    rows = [(i, "same size", "big" if i % 10 else "small") for i in range(20_000)]
    docs = frame(spark, rows).withColumn("copy", F.lit("mine"))
    mixed = mixing.mix_sources(docs, {"big": 1.0, "small": 3.0, "none": 5.0}, epochs=1.0)
    counts = Counter(r.source for r in mixed.select("source").collect())
    assert abs(counts["small"] / counts["big"] / 3 - 1) < 0.1
    again = mixing.mix_sources(docs.repartition(3), {"big": 1.0, "small": 3.0, "none": 5.0}, epochs=1.0)
    assert Counter(map(tuple, mixed.select("doc_id", "copy").collect())) == Counter(
        map(tuple, again.select("doc_id", "copy").collect())
    )
    order = [r.doc_id for r in mixed.limit(500).collect()]
    assert order != sorted(order)


def test_mixing_odd_rows(spark):
    rows = [(i, t, None if i % 2 else "s") for i, t in enumerate(odd_texts())] + [(None, None, None)] * 2
    docs = frame(spark, rows)
    mixed = mixing.mix_sources(docs, epochs=20.0)
    assert {r.doc_id for r in mixed.collect()} <= {r[0] for r in rows}
    assert mixed.count() > len(rows)
    assert mixing.mix_sources(docs, {}).count() == 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0
