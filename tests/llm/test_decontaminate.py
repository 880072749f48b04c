"""Greedy string tiling: exact, reordered and clean documents, and tiles against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from rows import frame, odd_texts, sentence

from cardwatch.llm import decontaminate


def brute_tiles(a, b, width):
    """Mark the longest common unmarked run again and again, comparing all positions."""
    left, right, total = set(), set(), []
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while (i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n]
                       and i + n not in left and j + n not in right):
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < width:
            return total
        total.append(n)
        left |= set(range(i, i + n))
        right |= set(range(j, j + n))


def test_tiles_match_brute_force():
    rng = random.Random(4)
    for _ in range(60):
        b = [rng.choice("abcdef") for _ in range(rng.randint(5, 30))]
        a = [rng.choice("abcdef") for _ in range(10)] + b[8:] + ["x"] + b[:12] + [rng.choice("abc") for _ in range(6)]
        seeds = [(i, j) for i in range(len(a) - 2) for j in range(len(b) - 2) if a[i : i + 3] == b[j : j + 3]]
        tiles = decontaminate.tile(seeds, 3)
        assert sorted((n for _, _, n in tiles), reverse=True)[:1] == brute_tiles(a, b, 3)[:1]
        assert all(a[i : i + n] == b[j : j + n] for i, j, n in tiles)
        for side in (0, 1):
            marked = [k for t in tiles for k in range(t[side], t[side] + t[2])]
            assert len(marked) == len(set(marked))


def test_finds_exact_and_reordered_items_and_leaves_clean_documents(spark):
    rng = random.Random(6)
    parts = [[sentence(rng, 12) for _ in range(4)] for _ in range(8)]
    items = [(i, ". ".join(p)) for i, p in enumerate(parts)] + [(90, None), (91, "too short"), (92, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    noise = lambda: sentence(rng, 80)
    rows = [(100 + i, f"{noise()}\n{' '.join(p).upper()}\n{noise()}") for i, p in enumerate(parts)]
    rows += [(200 + i, f"{noise()} {p[3]}! {noise()} {p[1]}, {p[0]}\n{p[2]}") for i, p in enumerate(parts)]
    rows += [(300 + i, f"{noise()} {p[0]} {noise()}") for i, p in enumerate(parts)]  # a quarter only
    rows += [(400 + i, t) for i, t in enumerate(odd_texts())] + [rows[0], (None, rows[1][1])]
    docs = frame(spark, rows).withColumn("seed", F.lit(3)).withColumn("item_id", F.lit("x"))
    got = sorted((str(r.doc_id), r.item_id, r.coverage) for r in decontaminate.contaminated(docs, benchmark).collect())
    want = [(str(100 + i), i, 1.0) for i in range(8)] + [(str(200 + i), i, 1.0) for i in range(8)] + [("None", 1, 1.0)]
    assert got == sorted(want)
    kept = decontaminate.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert kept.count() == 8 + len(odd_texts())  # the contaminated row without doc_id goes too
    assert decontaminate.contaminated(docs.limit(0), benchmark).count() == 0
    assert decontaminate.contaminated(docs, benchmark.limit(0)).count() == 0
