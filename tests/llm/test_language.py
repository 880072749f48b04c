"""Language identification: substrings, greedy phrases, held-out accuracy and odd rows."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F
from rows import frame, odd_texts

from cardwatch.llm import language


def test_automaton_accepts_exactly_the_substrings():
    rng = random.Random(1)
    for _ in range(50):
        text = bytes(rng.choice(b"abc") for _ in range(rng.randint(1, 25)))
        states = language.suffix_automaton(text)
        for _ in range(100):
            word = bytes(rng.choice(b"abc") for _ in range(rng.randint(1, 6)))
            state = 0
            for c in word:
                state = None if state is None else states[state].get(c)
            assert (state is not None) == (word in text)


def greedy_phrases(text: bytes, sample: bytes) -> int:
    """Longest matches one after the other; a byte that the sample lacks is one phrase."""
    count = 0
    for at in range(0, len(text), language.PIECE_BYTES):
        piece = text[at : at + language.PIECE_BYTES]
        while piece:
            size = 1
            while size < len(piece) and piece[: size + 1] in sample:
                size += 1
            piece, count = piece[size:], count + 1
    return count


def test_phrases_match_a_greedy_parse():
    rng = random.Random(2)
    draw = lambda letters, n: bytes(rng.choice(letters) for _ in range(n))
    samples = (draw(b"abcd ", 300), draw(b"bcde ", 200), b"")
    texts = [draw(b"abcdef ", n) for n in (0, 1, 2, 30, 511, 512, 513, 2000)]
    found = language.parser(samples).phrases(texts)
    assert found.tolist() == [[greedy_phrases(t, s) for s in samples] for t in texts]


def test_held_out_documents_get_their_language(spark, small_root):
    docs = spark.read.parquet(os.path.join(small_root, "documents.parquet"))
    found = language.document_languages(spark, small_root)
    assert found.count() == docs.count()
    right = found.join(docs, "doc_id").filter("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.98


def test_odd_texts(spark):
    rows = frame(spark, list(enumerate([*odd_texts(), None, "É É É"]))).withColumn("score", F.lit("clash"))
    model = language.LanguageModel(["en", "fr"], (b" words in a text ", " mots é et è ".encode()))
    found = {r.doc_id: r for r in language.identify_languages(rows, model).collect()}
    texts = [*odd_texts(), None, "É É É"]
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        known = any(c.isalpha() for c in text or "")
        assert (found[i].lang_pred in ("en", "fr")) == known
        assert (0 < found[i].score <= 1) if known else found[i].score == 0
    assert found[7].lang_pred == "fr" and found[7][1:] == found[len(texts) - 1][1:]
    assert language.identify_languages(rows.limit(0), model).count() == 0
    nothing = language.train(rows.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language.identify_languages(rows, nothing).collect()} == {"und"}
