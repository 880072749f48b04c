"""The n-gram Jaccard join against all pairs compared in plain Python."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from rows import WORD, frame, lower, odd_texts, sentence

from cardwatch.llm import ngram_join
from cardwatch.llm.components import connected_components


def shingles(text, width):
    found = WORD.findall(lower(text or ""))
    if not found:
        return set()
    return {tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))}


def expected(rows, width, percent):
    sets = [(i, shingles(t, width)) for i, t in rows]
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for x, (i, a) in enumerate(sets):
        for j, b in sets[:x]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return sorted((i, len(s), root(i)) for i, s in sets)


def edited(rng, text, edits):
    found = text.split(" ")
    for _ in range(edits):
        found[rng.randrange(len(found))] = sentence(rng, 1)
    return " ".join(found)


def corpus(seed):
    rng = random.Random(seed)
    texts = odd_texts()
    for n in (4, 9, 10, 11, 12, 20, 35, 60, 90, 150, 400):
        base = sentence(rng, n)
        texts += [base, base.upper()] + [edited(rng, base, k) for k in (1, 1, 2, n // 40, n // 25) if k]
        texts += [base + " end", base.rsplit(" ", 1)[0]]
    rng.shuffle(texts)
    return [(7 * i % 1009, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 90, 2_000_000), (5, 80, 2_000_000), (3, 80, 300)])
def test_groups_match_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", block)  # small blocks: many pairs of blocks
    rows = corpus(width)
    got = ngram_join.similar_groups(frame(spark, rows), width, percent).collect()
    want = expected(rows, width, percent)
    assert sorted(tuple(r) for r in got) == want
    assert sum(r[0] != r[2] for r in want) > 20


def test_tree_finds_every_group_of_random_sets():
    rng = np.random.default_rng(3)
    sets = []
    for _ in range(12):
        base = np.unique(rng.integers(0, 1 << 48, rng.integers(5, 300), np.uint64))
        for _ in range(8):
            keep = rng.random(len(base)) > rng.choice([0, 0.03, 0.1])
            keep[0] = True
            sets.append(base[keep])
    tree = ngram_join.SignatureTree(sets, 512)
    groups = list(range(len(sets)))
    for i, j in ngram_join.tree_links(tree, tree, 90):
        groups = [groups[i] if g == groups[j] else g for g in groups]
    for i, a in enumerate(tree.sets):
        for j, b in enumerate(tree.sets):
            both = len(np.intersect1d(a, b))
            if 100 * both >= 90 * (len(a) + len(b) - both):
                assert groups[i] == groups[j]


def test_repeated_ids_null_ids_and_other_columns(spark):
    a, b = "alpha beta gamma delta epsilon", "one two three four five six"
    rows = [(5, a), (5, b), (5, b), (3, b), (4, a), (None, a), (9, None)]
    docs = frame(spark, rows).withColumn("hub", F.lit(1)).withColumn("parts", F.lit("x"))
    got = sorted(map(str, (tuple(r) for r in ngram_join.similar_groups(docs).collect())))
    assert got == sorted(
        map(str, [(5, 1, 3), (5, 2, 3), (5, 2, 3), (3, 2, 3), (4, 1, 3), (None, 1, None), (9, 0, 9)])
    )
    kept = ngram_join.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "9"]
    assert ngram_join.similar_groups(docs.limit(0)).count() == 0


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, 300), (300, 5), (9, 9)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {got[i] for i in range(100, 161)} == {100}
    assert got[7] == got[300] == got[5] == 5 and got[9] == 9


def test_components_of_edges_that_change_when_computed_again(spark):
    trees = [[(0, 1), (0, 2)], [(0, 1), (1, 2)], [(0, 2), (1, 2)]]
    any_tree = F.udf(
        lambda first: [(first + a, first + b) for a, b in random.SystemRandom().choice(trees)],
        "array<struct<a:long,b:long>>",
    ).asNondeterministic()
    edges = spark.range(0, 300, 3).select(F.explode(any_tree("id")).alias("edge")).select("edge.a", "edge.b")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {node: node - node % 3 for node in range(300)}


def test_one_row_stays_where_id_and_text_repeat_or_ids_are_missing(spark):
    rng = random.Random(8)
    one, two, three = (sentence(rng, 30) for _ in range(3))
    rows = [(1, one), (1, one), (None, one), (None, two), (None, two), (2, three), (2, two), (3, None), (3, None)]
    kept = ngram_join.keep_one_of_each_group(frame(spark, rows))
    assert sorted((str(r.doc_id), r.text or "") for r in kept.collect()) == sorted(
        [("1", one), ("2", three), ("2", two), ("3", "")]
    )


def test_links_do_not_depend_on_the_order_of_rows():
    rng = np.random.default_rng(5)
    base = np.unique(rng.integers(0, 1 << 48, 200, np.uint64))
    sets = [np.delete(base, rng.integers(0, len(base), 5)) for _ in range(40)]
    sets.append(np.unique(rng.integers(0, 1 << 48, 200, np.uint64)))
    table = pa.table(
        {"doc_id": range(41), "hub": [7] * 41, "pivot": [0] * 41, "shingles": [s.tobytes() for s in sets]}
    )
    join = ngram_join._join_block(80)
    found = join(table)
    assert found.num_rows == 40
    assert [r["a"] for r in found.to_pylist() if r["b"] is None] == [40]
    assert join(table.take(pa.array(rng.permutation(41)))).equals(found)


def test_each_set_of_a_large_group_is_sent_a_bounded_number_of_times(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 20_000)
    rng = random.Random(12)
    base = sentence(rng, 60)
    rows = [(i, edited(rng, base, 1)) for i in range(10_000)]
    sent = []
    places = ngram_join._sent

    def counted(texts, width, where):
        sent.append(where.count())
        return places(texts, width, where)

    monkeypatch.setattr(ngram_join, "_sent", counted)
    groups = ngram_join.similar_groups(frame(spark, rows).repartition(8))
    assert groups.filter("component_id = 0").count() == 10_000
    # Sets meet under a few small documents each; with all pairs of the about 30 blocks it would be 30 times that.
    assert sum(sent) < 8 * 10_000
