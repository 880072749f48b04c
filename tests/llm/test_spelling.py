"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from rows import frame

from cardwatch.llm import spelling


def one_edit_apart(x: str, y: str) -> bool:
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y, strict=True)) == 1
    short, long = sorted((x, y), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(words: Counter, ratio: int) -> set:
    near = {w: [x for x in words if one_edit_apart(w, x)] for w in words}
    form = {}
    for word, n in words.items():
        best = min(near[word], key=lambda x: (-words[x], x), default=None)
        form[word] = best if best and words[best] >= ratio * n else None

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {(w, form[w], root(w), n, len(near[w]), words[form[w]] if form[w] else None) for w, n in words.items()}


def test_all_pairs_of_words_are_found(spark, monkeypatch):
    rng = random.Random(3)
    words = Counter()
    for _ in range(700):  # few letters: many neighbours, repeated letters and chains of forms
        word = "".join(rng.choice("abé\U0001f600") for _ in range(rng.choice([3, 4, 5, 6, 7])))
        words[word] = rng.choice([2, 3, 11, 60, 400])
    rows = [(w, "other") for w, n in words.items() for _ in range(n)] + [(None, "x"), ("ab", "x"), ("ababab" * 9, "x")]
    table = spark.createDataFrame(rows, "word string, form string")
    for run_words in (spelling.RUN_WORDS, 20):
        monkeypatch.setattr(spelling, "RUN_WORDS", run_words)
        found = spelling.spelling_variants(table, min_chars=3, min_count=2, ratio=5)
        assert {tuple(r) for r in found.collect()} == expected(words, 5)


def test_equal_counts_take_the_first_word(spark):
    words = Counter({"kettlo": 2, "kettle": 10, "kettla": 10, "single": 3})
    table = spark.createDataFrame([(w,) for w, n in words.items() for _ in range(n)], "word string")
    found = {r.word: r for r in spelling.spelling_variants(table, min_count=2).collect()}
    assert found["kettlo"].form == found["kettlo"].root == "kettla"
    assert (found["single"].form, found["single"].root, found["single"].n_near) == (None, "single", 0)
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_runs_of_letters(spark):
    rows = frame(spark, [(1, "Kettles,kettlesÉ été_Straßen7 short"), (2, None), (3, "")])
    assert sorted(r.word for r in spelling.letter_runs(rows).collect()) == ["kettles", "kettlesÉ", "straßen"]
