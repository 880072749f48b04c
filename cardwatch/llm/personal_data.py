"""Personal data in text: strict patterns, made consistent by a skip-chain CRF.

Patterns find what is certain: e-mail and IP addresses, payment cards that pass their
check digit and international phone numbers.  They miss the same number written
without its plus sign, or an address cut short, elsewhere in the document.  So every
number and address of a document becomes a node of a conditional random field.  A
node's neighbours in reading order share potentials (the chain), and so do repeated
or similar mentions however far apart (the skips).  Loopy belief propagation carries
the certain labels over to the rest; mentions with a sure label are added.

The field's weights are counts over the whole corpus of how often patterns accept a
mention of some shape, and how often neighbours carry the same label.  Mentions that no
pattern accepts are mostly unrelated numbers, and the more so the larger the corpus.  So
these weights are bounded: they never outweigh a skip from a certain label on their own.
The word before a mention can: behind ``order``, a number is left alone if the corpus has other numbers
there, although the same number is a phone elsewhere in the document.

Spans are (kind, start, end) in code points, end exclusive.  Defined cases: null and
empty texts have no spans.  Equal rows give equal results, one for each row.  An empty
table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.text import read_documents

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
SURE = 0.9
SKIP_WEIGHT = 8.0  # log-potential of equal labels on similar mentions
# Bounds of the other log-potentials.  Against a skip stand at most SHAPE_RANGE and, from each of
# two neighbours, 2 * CHAIN_LIMIT: 4 of 8, which leaves a probability of 0.93.
SHAPE_RANGE = 2.0
CHAIN_LIMIT = 0.5
CONTEXT_LIMIT = 6.0
CONTEXTS = 4096  # the words before mentions, by hash
CONTEXT_CHARS = 40
ROUNDS = 50  # messages settle long before; loops could swing
SETTLED = 1e-4

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9](?:[\x20().-]{0,2}[0-9])+")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_NOT_DIGIT = re.compile(r"[^0-9]+")


class Mention(NamedTuple):
    start: int
    end: int
    kind: int  # OTHER where no pattern is sure
    key: str  # what similar mentions have in common
    shape: int
    context: int = 0  # the word before it


def passes_luhn(digits: str) -> bool:
    """Check digit test of payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of what the patterns are sure of, sorted."""
    spans = []
    done = 0
    at = text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            spans.append((start, 0, done))
        at = text.find("@", done)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def mentions(text: str, base: list[tuple[int, int, int]]) -> list[Mention]:
    """Every number of seven digits or more and every word with an at sign, labelled or not."""
    found = []

    def add(start: int, end: int, kind: int) -> None:
        piece = text[start:end]
        before = text[max(start - CONTEXT_CHARS, 0) : start].lower().split()
        context = zlib.crc32(before[-1].encode("utf-8", "surrogatepass")) % CONTEXTS if before else 0
        if "@" in piece:
            found.append(Mention(start, end, kind, piece.split("@")[0].lower(), 0, context))
        else:
            digits = _NOT_DIGIT.sub("", piece)
            dotted = piece.count(".") == 3
            # Numbers are similar when their last nine digits agree: country codes come and go.
            found.append(Mention(start, end, kind, piece if dotted else digits[-9:], 2 * min(len(digits), 30) + dotted, context))

    for start, kind, end in base:
        add(start, end, kind)
    taken = sorted((s, e) for s, _, e in base)
    edge = 0
    loose = [m.span() for m in _NUMBER.finditer(text) if m.end() - m.start() >= 7]
    if "@" in text:
        loose += [m.span() for m in _WORD.finditer(text) if "@" in m[0]]
    for start, end in sorted(loose):
        while edge < len(taken) and taken[edge][1] <= start:
            edge += 1
        if (edge == len(taken) or taken[edge][0] >= end):
            if "@" in text[start:end] or len(_NOT_DIGIT.sub("", text[start:end])) >= 7:
                add(start, end, OTHER)
    return sorted(found)


class Field(NamedTuple):
    """Log-potentials: of labels by shape and by the word before, and of labels on neighbours."""

    shapes: dict[int, np.ndarray]
    chain: np.ndarray
    contexts: dict[int, np.ndarray]

    def label(self, nodes: list[Mention]) -> tuple[np.ndarray, np.ndarray]:
        """Most likely label of each node and its probability, by loopy belief propagation."""
        n, k = len(nodes), OTHER + 1
        unknown = np.full(k, -np.log(k))
        own = np.array([self.shapes.get(x.shape, unknown) + self.contexts.get(x.context, 0.0) for x in nodes])
        for i, x in enumerate(nodes):
            if x.kind != OTHER:
                own[i] = np.where(np.arange(k) == x.kind, 0.0, -1e9)  # more than any number of repeats can say
        certain: dict[str, dict[int, int]] = {}
        for i, x in enumerate(nodes):
            if x.kind != OTHER:
                certain.setdefault(x.key, {}).setdefault(x.kind, i)
        edges = [(i, i + 1, 0) for i in range(n - 1)]
        for i, x in enumerate(nodes):
            if x.kind == OTHER:  # straight from a certain mention, as labels fade from hop to hop
                edges += [(j, i, 1) for j in certain.get(x.key, {}).values()]
        if not edges:
            edge = np.zeros((0, 3), int)
        else:
            edge = np.array(edges)
        source = np.concatenate((edge[:, 0], edge[:, 1]))
        target = np.concatenate((edge[:, 1], edge[:, 0]))
        skip = SKIP_WEIGHT * np.eye(k)
        pair = np.stack((self.chain, skip))[edge[:, 2]]
        pair = np.concatenate((pair, pair.transpose(0, 2, 1)))
        back = np.roll(np.arange(len(source)), len(edge))
        message = np.zeros((len(source), k))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, message)
            out = (belief[source] - message[back])[:, :, None] + pair
            top = out.max(axis=1, keepdims=True)
            new = np.log(np.exp(out - top).sum(axis=1)) + top[:, 0]
            new -= new.max(axis=1, keepdims=True)
            moved = np.abs(new - message).max(initial=0)
            message = 0.5 * message + 0.5 * new
            if moved < SETTLED:
                break
        belief = own.copy()
        np.add.at(belief, target, message)
        share = np.exp(belief - belief.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        return share.argmax(axis=1), share.max(axis=1)

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """Pattern spans and those that the field adds, sorted."""
        base = base_spans(text)
        nodes = mentions(text, base)
        known = {x.key for x in nodes if x.kind != OTHER}
        if not any(x.kind == OTHER and x.key in known for x in nodes):
            return base  # nothing that a certain label could reach by a skip
        labels, sure = self.label(nodes)
        added = [
            (x.start, int(label), x.end)
            for x, label, p in zip(nodes, labels, sure, strict=True)
            if x.kind == OTHER and label != OTHER and p >= SURE and x.key in known
        ]
        return sorted(base + added)


_COUNTS = "part string, a int, b int, n long"


def _count_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[tuple[str, int, int]] = Counter()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            nodes = mentions(text or "", base_spans(text or ""))
            counts.update(("shape", x.shape, x.kind) for x in nodes)
            # A repeat of a certain mention tells nothing about its context: the field is to label it.
            known = {x.key for x in nodes if x.kind != OTHER}
            counts.update(("context", x.context, x.kind) for x in nodes if x.kind != OTHER or x.key not in known)
            counts.update(("chain", x.kind, y.kind) for x, y in zip(nodes, nodes[1:], strict=False))
    keys = list(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int32()),
         pa.array([k[2] for k in keys], pa.int32()), pa.array([counts[k] for k in keys], pa.int64())],
        ["part", "a", "b", "n"],
    )


def fit_field(docs: DataFrame) -> Field:
    """Weights from label counts over all documents; at most ``5 * CONTEXTS`` rows and some hundred more reach the driver."""
    rows = (
        docs.select("text").mapInArrow(_count_labels, _COUNTS).groupBy("part", "a", "b").agg(F.sum("n").alias("n"))
    ).collect()
    k = OTHER + 1
    shapes: dict[int, np.ndarray] = {}
    chain = np.ones((k, k))
    contexts = np.ones((CONTEXTS, k))
    for r in rows:
        if r.part == "shape":
            shapes.setdefault(r.a, np.ones(k))[r.b] += r.n
        elif r.part == "context":
            contexts[r.a, r.b] += r.n
        else:
            chain[r.a, r.b] += r.n
    together = chain / chain.sum()
    chance = together.sum(axis=1, keepdims=True) * together.sum(axis=0, keepdims=True)
    own = {s: np.maximum(np.log(c / c.max()), -SHAPE_RANGE) for s, c in shapes.items()}
    # How much more often a word comes before a kind than before other mentions, however many there are.
    shares = contexts / contexts.sum(axis=0)
    before = np.clip(np.log(shares / shares[:, OTHER:]), -CONTEXT_LIMIT, CONTEXT_LIMIT)
    seen = np.flatnonzero((contexts > 1).any(axis=1))
    chain = np.clip(np.log(together / chance), -CHAIN_LIMIT, CHAIN_LIMIT)
    return Field(own, chain, {int(i): before[i] for i in seen})


def find_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """``doc_id``, pattern spans ``base`` and all ``spans`` of each row, as arrays of (kind, start, end)."""
    shared = docs.sparkSession.sparkContext.broadcast(field)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def named(spans: list[tuple[int, int, int]]) -> list[dict]:
        return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            base = pa.array([named(base_spans(t)) for t in texts], span)
            spans = pa.array([named(shared.value.spans(t)) for t in texts], span)
            yield pa.RecordBatch.from_arrays([batch.column(0), base, spans], ["doc_id", "base", "spans"])

    kind = "array<struct<kind:string,start:int,end:int>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, base {kind}, spans {kind}")


def _joined(spans: str) -> Column:
    text = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, text), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: counts by kind, a digest of the pattern spans and all spans."""
    docs = read_documents(spark, folder)
    found = find_personal_data(docs, fit_field(docs))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(_joined("base"), 256).alias("base_sha256"), _joined("spans").alias("spans")
    )
