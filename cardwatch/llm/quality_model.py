"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages.  Every passage of the whole text is encoded, a gated
attention layer learns from document labels alone which passages matter, and the
attention-weighted sum of the encodings is scored.  A long document with one bad
stretch and a bad document thus look different without any passage being labelled.

Training uses a bounded sample of labelled rows and runs on the driver in seconds; the
model is a few kilobytes.  Defined cases: null and empty texts are one empty passage.
Equal rows give equal results, one for each row.  Without labels every document gets
the same score.  An empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.samples import labelled_sample, remainder
from cardwatch.llm.text import chunks, read_documents, word_hashes

TRAINING_ROWS = 3000  # of each class
PASSAGE_BYTES = 1024
HIDDEN, ATTENTION = 16, 8
STEPS = 400
KEEP_SCORE = 0.7
REJECT_SCORE = 0.3

# Character classes whose shares describe a passage.
_CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".", ",", "!?",
            "#*$%&<>@^~=+", "|/\\_-", "\"'():;[]{}`")
_CLASS = np.full(256, len(_CLASSES) + 1, np.uint8)  # bytes of other scripts
_CLASS[:128] = len(_CLASSES)  # other control characters
for _number, _characters in enumerate(_CLASSES):
    _CLASS[[ord(c) for c in _characters]] = _number
N_CLASSES = len(_CLASSES) + 2


def passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of every text, and the first passage of each text."""
    lengths = np.array([len(t) + 1 for t in texts])
    counts = -(-lengths // PASSAGE_BYTES)
    first = np.concatenate(([0], np.cumsum(counts)))
    text_start = np.concatenate(([0], np.cumsum(lengths)))
    bag = np.repeat(np.arange(len(texts)), counts)
    starts = text_start[bag] + (np.arange(first[-1]) - first[bag]) * PASSAGE_BYTES
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    size = np.diff(np.append(starts, len(data))).astype(float)
    passage = np.repeat(np.arange(len(starts)), size.astype(np.int64))
    shares = np.bincount(passage * N_CLASSES + _CLASS[data], minlength=len(starts) * N_CLASSES)
    shares = shares.reshape(-1, N_CLASSES) / size[:, None]

    # Each word belongs to the passage it starts in, found by its share of the text's words.
    hashes, offsets = word_hashes(texts)
    words = np.diff(offsets)
    owner = np.repeat(np.arange(len(texts)), words)
    place = first[owner] + (np.arange(len(hashes)) - offsets[owner]) * counts[owner] // np.maximum(words[owner], 1)
    n = np.bincount(place, minlength=len(starts))
    different = np.zeros((2, len(starts)))
    pairs = hashes + np.roll(hashes, -1) * np.uint64(3)
    for row, values in enumerate((hashes, pairs)):
        keys = np.unique((place.astype(np.uint64) << np.uint64(40)) | (values >> np.uint64(24)))
        different[row] = np.bincount((keys >> np.uint64(40)).astype(np.int64), minlength=len(starts))
    again = np.bincount(place[1:][hashes[1:] == hashes[:-1]], minlength=len(starts))
    per_word = np.maximum(n, 1)
    features = np.column_stack(
        (np.sqrt(shares), different[0] / per_word, different[1] / per_word, again / per_word,
         np.log1p(size / per_word), np.log1p(n), np.log1p(words[bag]))
    )
    return features, first


class QualityModel(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    encode: np.ndarray
    value: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    score: np.ndarray

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for standardised passages ``x``; bag ``i`` starts at ``first[i]``."""
        bag = np.repeat(np.arange(len(first) - 1), np.diff(first))
        h = np.tanh(x @ self.encode[:-1] + self.encode[-1])
        t, g = np.tanh(h @ self.value), 1 / (1 + np.exp(-h @ self.gate))
        e = (t * g) @ self.attend
        e = np.exp(e - np.maximum.reduceat(e, first[:-1])[bag])
        a = e / np.add.reduceat(e, first[:-1])[bag]
        z = np.add.reduceat(a[:, None] * h, first[:-1])
        p = 1 / (1 + np.exp(-np.clip(z @ self.score[:-1] + self.score[-1], -30, 30)))
        return {"bag": bag, "h": h, "t": t, "g": g, "a": a, "z": z, "p": p}

    def scores(self, texts: list[bytes]) -> np.ndarray:
        x, first = passages(texts)
        return self.forward((x - self.mean) / self.scale, first)["p"]


def _gradients(m: QualityModel, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    f = m.forward(x, first)
    error = (f["p"] - y) / len(y)
    score = np.append(f["z"].T @ error, error.sum())
    back = (error[:, None] * m.score[:-1])[f["bag"]]
    reach = (back * f["h"]).sum(axis=1)
    pull = f["a"] * (reach - np.add.reduceat(f["a"] * reach, first[:-1])[f["bag"]])
    attend = (f["t"] * f["g"]).T @ pull
    both = pull[:, None] * m.attend
    value, gate = both * f["g"] * (1 - f["t"] ** 2), both * f["t"] * f["g"] * (1 - f["g"])
    inner = (f["a"][:, None] * back + value @ m.value.T + gate @ m.gate.T) * (1 - f["h"] ** 2)
    return [np.vstack((x.T @ inner, inner.sum(axis=0))), f["h"].T @ value, f["h"].T @ gate, attend, score]


def train(texts: list[str], quality: np.ndarray, seed: int = 7) -> QualityModel:
    """Fit all layers to document labels with Adam."""
    rng = np.random.default_rng(seed)
    parts = [passages(run) for _, run in chunks(texts or [""])]
    x = np.vstack([p[0] for p in parts])
    first = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(p[1]) for p in parts]))))
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    shapes = ((x.shape[1] + 1, HIDDEN), (HIDDEN, ATTENTION), (HIDDEN, ATTENTION), (ATTENTION,), (HIDDEN + 1,))
    layers = [rng.normal(0, 1 / np.sqrt(s[0]), s) for s in shapes]
    if not len(quality) or quality.min() == quality.max():
        layers[-1][:] = 0
        return QualityModel(mean, scale, *layers)
    x = (x - mean) / scale
    slow, fast = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
    for step in range(1, STEPS + 1):
        for i, g in enumerate(_gradients(QualityModel(mean, scale, *layers), x, first, quality)):
            g = g + 1e-4 * layers[i]
            slow[i] = 0.9 * slow[i] + 0.1 * g
            fast[i] = 0.999 * fast[i] + 0.001 * g * g
            layers[i] = layers[i] - 0.02 * (slow[i] / (1 - 0.9**step)) / (np.sqrt(fast[i] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, *layers)


def score_quality(docs: DataFrame, model: QualityModel, into: str = "quality_score") -> DataFrame:
    """``docs`` (any columns) with a score from 0 to 1 in column ``into``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text):
        import pandas as pd

        found = [shared.value.scores(run) for _, run in chunks(text.tolist())]
        return pd.Series(np.concatenate(found) if found else np.zeros(0))

    return docs.withColumn(into, score("text"))


def trained_on(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model from the labelled rows that are not held out (a quarter is)."""
    usable = labels.filter(~F.coalesce(remainder(F.col("doc_id"), 4) == 2, F.lit(False)))
    return train(*labelled_sample(docs, usable, "quality", TRAINING_ROWS))


def keep_good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` without those that the model finds bad."""
    scored = score_quality(docs, model, "_quality_of_text")
    return scored.filter(F.col("_quality_of_text") >= REJECT_SCORE).select(docs.columns)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document; a quarter of the labels is held out of training."""
    docs = read_documents(spark, folder)
    scored = score_quality(docs.select("doc_id", "text"), trained_on(docs, read_documents(spark, folder, "labels")))
    return scored.select(
        "doc_id",
        F.coalesce(remainder(F.col("doc_id"), 4) == 2, F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )
