"""Language identification by cross-parsing entropy.

A suffix automaton of labelled text per language accepts exactly the strings that occur in
that text.  A document is cut greedily into phrases, each the longest string that the
automaton still accepts.  Text in the same language needs few, long phrases.  Phrase
counts are weighted by the bits that point to a place in the labelled text, divided by the
length of the document, and the language with the smallest rate wins.

Automata read lower-case UTF-8 bytes, every run of other characters being one space.  All
pieces of a batch walk through all automata at once: one table lookup a byte and language.

Training takes up to ``training_documents`` excerpts a language, spread over the whole table by
hash.  Defined cases: null texts and texts without a letter are ``und`` with score 0, as is
every text when nothing is labelled; of languages that tie, the first by name wins.  Equal
rows give equal results, one for each row.  An empty table gives an empty result; other columns
are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.samples import remainder
from cardwatch.llm.text import chunks, read_documents

TRAINING_DOCUMENTS = 150  # of each language
EXCERPT_CHARS = 300
PIECE_BYTES = 512  # a phrase ends at the latest with its piece
UNKNOWN = "und"
_OTHER = re.compile(r"[\W\d_]+")


def normalised(text: str) -> str:
    """Lower-case words with single spaces around them."""
    return _OTHER.sub(" ", f" {text.lower()} ")


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``data``, state 0 first."""
    following: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for c in data:
        new = len(following)
        following.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in following[p]:
            following[p][c] = new
            p = link[p]
        if p >= 0:
            q = following[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:  # the longer strings of q do not all end here: split it
                copy = len(following)
                following.append(dict(following[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and following[p].get(c) == q:
                    following[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return following


class Parser(NamedTuple):
    """Automata of all languages in one table of ``2 * next state + (a new phrase begins)``."""

    table: np.ndarray  # one row a state, one column a byte class
    starts: np.ndarray  # first state of each language
    classes: np.ndarray  # class of each byte; the last two are unseen bytes and padding
    bits: np.ndarray  # that point to a place in each language's text

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Number of phrases of each text (rows) in each language (columns)."""
        sizes = np.array([len(t) for t in texts])
        pieces = -(-sizes // PIECE_BYTES)
        owner = np.repeat(np.arange(len(texts)), pieces)
        grid = np.full((len(owner), PIECE_BYTES), self.table.shape[1] - 1, np.int64)
        first = np.cumsum(pieces) - pieces
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        grid.ravel()[np.repeat(first * PIECE_BYTES, sizes) + place] = self.classes[
            np.frombuffer(b"".join(texts), np.uint8)
        ]
        width = self.table.shape[1]
        flat = self.table.ravel()
        state = np.repeat(self.starts[:, None], len(owner), axis=1)
        count = np.ones(state.shape, np.int64)
        for column in np.ascontiguousarray(grid[:, : sizes.max(initial=0)].T):
            step = flat[state * width + column]
            count += step & 1
            state = step >> 1
        total = np.zeros((len(texts), len(self.starts)), np.int64)
        np.add.at(total, owner, count.T)
        return total


@lru_cache(maxsize=2)
def parser(samples: tuple[bytes, ...]) -> Parser:
    """The parser for one text a language; kept, as a Python worker reads many batches."""
    automata = [suffix_automaton(s) for s in samples]
    seen = sorted(set(b"".join(samples)))
    classes = np.full(256, len(seen), np.int64)
    classes[seen] = np.arange(len(seen))
    width = len(seen) + 2
    tables, starts, base = [], [], 0
    for states in automata:
        # A byte that the language lacks is a phrase of its own; the last state follows it.
        literal = base + len(states)
        restart = np.full(width, 2 * literal + 1, np.int32)
        for c, target in states[0].items():
            restart[classes[c]] = 2 * (base + target) + 1
        table = np.tile(restart, (len(states) + 1, 1))
        rows = np.repeat(np.arange(len(states)), [len(s) for s in states])
        columns = classes[[c for s in states for c in s]]
        table[rows, columns] = 2 * (base + np.array([t for s in states for t in s.values()], np.int64))
        table[0] &= ~1  # the first byte of a piece belongs to the phrase counted already
        table[:, -1] = 2 * (base + np.arange(len(table)))
        tables.append(table)
        starts.append(base)
        base += len(table)
    return Parser(
        np.concatenate(tables), np.array(starts), classes, np.log2([max(len(s), 2) for s in samples])
    )


class LanguageModel(NamedTuple):
    languages: list[str]
    samples: tuple[bytes, ...]

    def identify(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number of the best language of each text, and how sure it is among all (0 to 1)."""
        parse = parser(self.samples)
        cost = parse.phrases(texts) * parse.bits
        ahead = np.exp2(np.maximum(cost.min(axis=1, keepdims=True) - cost, -1000) / 8)
        return cost.argmin(axis=1), 1 / ahead.sum(axis=1)


def train(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn the languages in ``lang`` from a bounded number of excerpts each."""
    spread = F.xxhash64("doc_id", "text")
    start = F.pmod(spread, F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1).cast("int") + 1
    ranked = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike("\\p{L}")).select(
        "lang",
        spread.alias("spread"),
        F.substring("text", start, F.lit(EXCERPT_CHARS)).alias("excerpt"),
    )
    # First within 256 parts of a language, so that no task meets the excerpts of all others.
    for group in (("lang", F.pmod("spread", F.lit(256))), ("lang",)):
        first = F.row_number().over(Window.partitionBy(*group).orderBy("spread", "excerpt"))
        ranked = ranked.withColumn("place", first).filter(F.col("place") <= training_documents)
    texts: dict[str, list[str]] = {}
    for row in ranked.orderBy("lang", "place").collect():
        texts.setdefault(row.lang, []).append(normalised(row.excerpt))
    return LanguageModel(list(texts), tuple("".join(t).encode("utf-8", "surrogatepass") for t in texts.values()))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of each row."""
    names = np.array([*model.languages, UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [normalised(t) if t else "" for t in batch.column(1).to_pylist()]
            for first, data in chunks(texts):
                best, score = model.identify(data)
                lettered = np.array(batch.column(2).slice(first, len(data)).to_pylist(), bool)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(data)),
                        pa.array(names[np.where(lettered, best, len(names) - 1)], pa.string()),
                        pa.array(np.where(lettered, score, 0.0)),
                    ],
                    ["doc_id", "lang_pred", "score"],
                )

    lettered = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    rows = docs.select(F.col("doc_id").cast("long"), "text", lettered.alias("lettered"))
    if not model.languages:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; a third of the labels is held out of training."""
    docs = read_documents(spark, folder)
    held_out = F.coalesce(remainder(F.col("doc_id"), 3) == 1, F.lit(False))
    return identify_languages(docs, train(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
