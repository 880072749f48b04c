"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled texts, one of toxic and one of
ordinary text.  Each window of a document is compressed with both; toxic wording
takes fewer bytes with the toxic dictionary.  The differences over all windows of a
document go through a calibrated threshold, which gives a score from 0 to 1.

Since most wording is common to both kinds of text and would only add noise, a
dictionary holds the fragments whose letter sequences are typical of its kind.
Windows start with a fixed pad and literals stay uncompressed, so lengths change by
what the dictionary matches and nothing else.

Training uses a bounded sample of labelled rows.  Defined cases: null and empty texts
score like a text without any match.  Equal rows give equal results, one for each
row.  Without labels every document gets the same score.  An empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.samples import fit_logistic, labelled_sample, logistic, remainder
from cardwatch.llm.text import SPACE_BYTES, read_documents

TRAINING_ROWS = 3000  # of each class
WINDOW, OVERLAP = 128, 12
DICTIONARY_BYTES = 8192
GRAM = 5
TYPICAL = 10  # times as frequent among the texts of its kind
FLAG_SCORE = 0.7
_PAD = b"\0" * 96


def _grams(text: bytes) -> np.ndarray:
    """The byte sequences at each position as numbers; 0 where one would have parts of two words.

    A space may come first or last, so that short words count with the spaces around them.
    """
    data = np.frombuffer(text, np.uint8)
    n = len(data) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    value = np.zeros(n, np.int64)
    crosses = np.zeros(n, bool)
    for j in range(GRAM):
        part = data[j : j + n]
        value = (value << 8) | part
        if 0 < j < GRAM - 1:
            crosses |= SPACE_BYTES[part]
    value[crosses] = 0
    return value


def _frequencies(grams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate([np.unique(g) for g in grams] or [np.zeros(0, np.int64)]), return_counts=True)


def _share(keys: np.ndarray, table: tuple[np.ndarray, np.ndarray], texts: int) -> np.ndarray:
    at = np.minimum(np.searchsorted(table[0], keys), max(len(table[0]) - 1, 0))
    counts = np.where(table[0][at] == keys, table[1][at], 0) if len(table[0]) else np.zeros(len(keys))
    return (counts + 0.5) / (texts + 1)


def typical_fragments(texts: list[bytes], others: list[bytes]) -> bytes:
    """Dictionary content: fragments typical of ``texts``, the most frequent ones last."""
    own, other = [_grams(t) for t in texts], [_grams(t) for t in others]
    table = _frequencies(own)
    typical = (table[0] != 0) & (table[1] >= 3)
    typical &= table[1] / max(len(own), 1) > TYPICAL * _share(table[0], _frequencies(other), len(other))
    keys = table[0][typical]
    counts: Counter[bytes] = Counter()
    for text, grams in zip(texts, own, strict=True):
        at = np.flatnonzero(np.isin(grams, keys))
        if len(at):
            starts = at[np.concatenate(([True], np.diff(at) > 1))]
            ends = at[np.concatenate((np.diff(at) > 1, [True]))] + GRAM
            counts.update({text[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True) if b - a <= 40})
    content, size = [], 0
    for fragment, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0])):
        size += len(fragment) + 1
        if size > DICTIONARY_BYTES:
            break
        content.append(fragment)
    return b"\n".join(reversed(content)) + b"\n"


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    # The fast strategy with a target length leaves literals as they are.
    parameters = zstandard.ZstdCompressionParameters(
        window_log=14, hash_log=14, chain_log=14, search_log=1, min_match=GRAM, target_length=1,
        strategy=zstandard.STRATEGY_FAST, write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    content = content.rjust(DICTIONARY_BYTES, b"\n")  # equal sizes: equal cost of a match
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(compression_params=parameters, dict_data=dictionary)


class ToxicityModel(NamedTuple):
    toxic: bytes
    ordinary: bytes
    weights: np.ndarray

    def distances(self, texts: list[bytes]) -> np.ndarray:
        """Of each text: largest, three largest and mean bytes saved by the toxic dictionary."""
        toxic, ordinary = _compressor(self.toxic), _compressor(self.ordinary)
        rows = np.zeros((len(texts), 4))
        for row, text in enumerate(texts):
            saved = []
            for i in range(0, max(len(text), 1), WINDOW):
                window = _PAD + text[i : i + WINDOW + OVERLAP]
                saved.append(len(ordinary.compress(window)) - len(toxic.compress(window)))
            largest = sorted(saved, reverse=True)[:3]
            mean = sum(saved) / len(saved)
            rows[row] = largest[0], sum(largest), mean, np.sqrt(max(mean, 0))
        return rows

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return logistic(self.distances(texts), self.weights)


def _lowered(text: str | None) -> bytes:
    return (text or "").lower().encode("utf-8", "surrogatepass")


def train(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Dictionaries from two thirds of the sample, thresholds from the rest."""
    data = [_lowered(t) for t in texts]
    fit = np.arange(len(data)) % 3 != 0
    pick = lambda label: [data[i] for i in np.flatnonzero(fit & (toxic == label))]
    bad, good = pick(1), pick(0)
    model = ToxicityModel(typical_fragments(bad, good), typical_fragments(good, bad), np.zeros(5))
    rest = np.flatnonzero(~fit)
    x = model.distances([data[i] for i in rest])
    return model._replace(weights=fit_logistic(x, toxic[rest]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of each row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores([_lowered(t) for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a third of the labels is held out of training."""
    docs = read_documents(spark, folder)
    held_out = F.coalesce(remainder(F.col("doc_id"), 3) == 1, F.lit(False))
    labels = read_documents(spark, folder, "labels").filter(~held_out)
    model = train(*labelled_sample(docs, labels, "toxic", TRAINING_ROWS))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= FLAG_SCORE).cast("int").alias("predicted")
    )
