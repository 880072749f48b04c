"""Groups spelling variants of words: frequent forms and the rare misspellings one edit away.

The vocabulary is a finite acceptor.  Composed with a transducer that inserts, deletes or replaces one
character, and with the acceptor again, it accepts exactly the pairs of words one edit apart.

The composition is cut by initial state.  One edit leaves either the first half of a word or the rest
untouched, so both words of a pair reach the same state by that half (read backwards for the rest), and
the edit follows.  Words are shuffled by their halves, each task builds minimised acceptors of its words, and the
composition starts from the states behind the halves.  Only each word's number of neighbours and its
most frequent one leave a task, not the pairs.

A word's *form* is its most frequent neighbour (ties: first in code-point order), if that occurs at least
``ratio`` times as often.  Its *root* is where following forms ends.

Defined cases: null words are left out; case and accents count as they come.  An empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.text import ascii_lower, checkpointed, mix

MIN_CHARS = 6
MIN_COUNT = 5
RATIO = 5
LETTERS = "A-Za-z\\u00C0-\\u00FF"
RUN_WORDS = 100_000  # words of one acceptor; only words with one half in common make a larger one
FRONTIER = 1_000_000  # pairs of states followed at once


def letter_runs(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, word) for every longest run of Latin letters, with A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_chars},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", ascii_lower(F.col("word")).alias("word"))


class Arcs(NamedTuple):
    """Transitions of an acceptor at one depth, sorted by state and label.

    ``skip`` counts the words that sort before an arc's in its state, so that a path adds up to a word's number.
    """

    key: np.ndarray  # state << 32 | label
    target: np.ndarray
    skip: np.ndarray

    def of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All arcs of some states: (position in ``states``, arc)."""
        first = np.searchsorted(self.key, states << 32)
        return _ranges(first, np.searchsorted(self.key, (states + 1) << 32) - first)


def _ranges(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers first, first + 1, ... of each range, and the number of their range."""
    owner = np.repeat(np.arange(len(first)), count)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(count) - count - first, count)


def minimised(words: np.ndarray) -> tuple[list[Arcs], list[tuple[np.ndarray, np.ndarray]]]:
    """The smallest acceptor of distinct, sorted words of one length, and the paths to its states.

    Built from the ends of the words: prefixes with equal sets of endings become one state, known by the sum
    of their arcs' hashes.  A path is a state and the first word that goes through it.
    """
    count, width = words.shape
    fresh = np.zeros((count, width + 1), bool)  # where a prefix of some length occurs first
    fresh[0] = True
    np.logical_or.accumulate(words[1:] != words[:-1], axis=1, out=fresh[1:, 1:])
    state, start = np.zeros(count, np.int64), np.arange(count)
    arcs, paths = [], [(state, start)]
    for depth in reversed(range(width)):
        above = np.flatnonzero(fresh[:, depth])
        parent = np.searchsorted(above, start, side="right") - 1
        label = words[start, depth].astype(np.int64)
        endings = np.add.reduceat(mix((label << 32 | state).astype(np.uint64) + np.uint64(1)), np.searchsorted(start, above))
        _, example, merged = np.unique(endings, return_index=True, return_inverse=True)
        own = example[merged[parent]] == parent
        key = merged[parent][own] << 32 | label[own]
        order = np.argsort(key)
        arcs.append(Arcs(key[order], state[own][order], (start - above[parent])[own][order]))
        state, start = merged, above
        paths.append((state, start))
    return arcs[::-1], paths[::-1]


def _follow(left: Arcs, right: Arcs, pairs: np.ndarray, barred: np.ndarray | None = None) -> np.ndarray:
    """One character further along both acceptors; ``barred`` characters are not taken.

    ``pairs`` has a column for each pair of paths: origin, two states, two word numbers.
    """
    owner, arc = left.of(pairs[1])
    label = left.key[arc] & 0xFFFFFFFF
    wanted = pairs[2][owner] << 32 | label
    at = np.minimum(np.searchsorted(right.key, wanted), len(right.key) - 1)
    same = right.key[at] == wanted
    if barred is not None:
        same &= label != barred[owner]
    owner, arc, at = owner[same], arc[same], at[same]
    origin, _, _, i, j = pairs[:, owner]
    return np.stack((origin, left.target[arc], right.target[at], i + left.skip[arc], j + right.skip[at]))


def one_edit_pairs(words: np.ndarray, shared: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of words one edit apart whose first ``shared`` characters agree, as row numbers.

    ``words`` has one column more than its shorter words have characters, 0 there.  At least one word of a
    pair is a shorter one.  An edit is placed where the words first differ, so each pair comes once.
    """
    arcs, paths = minimised(words)
    last = words.shape[1] - 1
    for depth in range(shared, last + 1):
        here = arcs[depth]
        letters = np.flatnonzero(here.key & 0xFFFFFFFF)
        state = here.key >> 32
        # Replaced: two arcs of a state, then the same characters in both words.
        after = np.searchsorted(here.key, (state + 1) << 32) - np.arange(len(state)) - 1
        first, second = _ranges(np.arange(len(state)) + 1, after if depth < last else 0 * after)
        replaced = np.stack((state[first], here.target[first], here.target[second], here.skip[first], here.skip[second]))
        # Inserted: the longer word is one arc ahead, and the shorter one does not follow by the same character.
        none = np.zeros(len(letters), np.int64)
        inserted = np.stack((state[letters], state[letters], here.target[letters], none, here.skip[letters]))
        for pairs, ahead in ((replaced, 0), (inserted, 1)):
            for cut in range(0, pairs.shape[1], FRONTIER):
                found = pairs[:, cut : cut + FRONTIER]
                barred = (here.key[letters] & 0xFFFFFFFF)[cut : cut + FRONTIER] if ahead else None
                for step in range(depth + 1 - ahead, last):
                    found = _follow(arcs[step], arcs[step + ahead], found, barred)
                    barred = None
                # Both words end here, or the shorter one does.
                ends = [arcs[last].key[np.minimum(np.searchsorted(arcs[last].key, s << 32), len(arcs[last].key) - 1)] == s << 32 for s in found[1 : 3 - ahead]]
                found = found[:, np.logical_and.reduce(ends)]
                yield _words_of(found, *paths[depth])


def _words_of(found: np.ndarray, state: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of pairs for every path that leads to the state they were found from."""
    order = np.argsort(state, kind="stable")
    first = np.searchsorted(state[order], found[0])
    owner, path = _ranges(first, np.searchsorted(state[order], found[0], side="right") - first)
    base = start[order[path]]
    return base + found[3][owner], base + found[4][owner]


def _neighbours(words: list[str], counts: np.ndarray, length: int, backward: bool) -> pa.RecordBatch:
    """(word, near, nearest) of words with ``length`` characters or one more that share a half."""
    text = np.array(words, f"U{length + 1}")
    letters = text.view(np.uint32).reshape(len(text), length + 1)
    half = length // 2
    if backward:
        size = np.char.str_len(text)
        letters = np.take_along_axis(letters, np.maximum(size[:, None] - 1 - np.arange(length + 1), 0), axis=1)
        letters[size == length, length] = 0
    order = np.argsort(np.ascontiguousarray(letters).view(text.dtype).ravel())
    letters, text, counts = letters[order], text[order], counts[order]
    best_first = np.lexsort((text, -counts))
    rank = np.empty(len(text), np.int64)
    rank[best_first] = np.arange(len(text))
    near, best = np.zeros(len(text), np.int64), np.full(len(text), len(text))
    plain = text.astype(f"U{half}") if backward else None
    for i, j in one_edit_pairs(letters, length - half if backward else half):
        if backward:  # words that share the first half too have met there
            apart = plain[i] != plain[j]
            i, j = i[apart], j[apart]
        for word, other in ((i, j), (j, i)):
            near += np.bincount(word, minlength=len(text))
            np.minimum.at(best, word, rank[other])
    at = np.flatnonzero(near)
    form = best_first[best[at]]
    return pa.RecordBatch.from_arrays(
        [pa.array(text[at].tolist(), pa.string()), pa.array(near[at]), pa.array(-counts[form]), pa.array(text[form].tolist(), pa.string())],
        ["word", "near", "less", "form"],
    )


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbours among rows (length, backward, half, word, n) that arrive sorted by the first three."""
    run: list[tuple[str, int]] = []
    kind = half = None

    def finished():
        if len(run) > 1:
            words, counts = zip(*run, strict=True)
            yield _neighbours(list(words), np.array(counts, np.int64), *kind)
        run.clear()

    for batch in batches:
        for length, backward, next_half, word, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if kind != (length, backward) or (len(run) >= RUN_WORDS and half != next_half):
                yield from finished()
            kind, half = (length, backward), next_half
            run.append((word, n))
    yield from finished()


def neighbours(vocabulary: DataFrame) -> DataFrame:
    """(word, n_near, best) of the distinct words in (word, n) that have neighbours; best is (-n, form)."""
    size = F.length("word")
    length, backward = F.col("length"), F.col("backward")
    half = F.floor(length / 2).cast("int")
    meets = (
        # Each word meets those of its own length and longer ones, then shorter ones.
        vocabulary.withColumn("length", F.explode(F.array(size, size - 1)))
        .filter("length > 0")
        .withColumn("backward", F.explode(F.array(F.lit(False), F.lit(True))))
        .select(
            "length",
            "backward",
            F.when(backward, F.right("word", length - half)).otherwise(F.left("word", half)).alias("half"),
            "word",
            "n",
        )
    )
    key = ("length", "backward", "half")
    # A fixed number of tasks: few bytes are shuffled, but each takes long to work on.
    tasks = int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = meets.repartition(tasks, *key).sortWithinPartitions(*key)
    return (
        found.mapInArrow(_compose, "word string, near long, less long, form string")
        .groupBy("word")
        .agg(F.sum("near").alias("n_near"), F.min(F.struct("less", "form")).alias("best"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form); each round doubles the steps taken."""
    while True:
        jumps = forms.select(F.col("word").alias("form"), F.col("form").alias("next"))
        moved = checkpointed(forms.join(jumps, "form", "left").select("word", F.coalesce("next", "form").alias("form"), "next"))
        forms = moved.select("word", "form")
        if moved.filter("next is not null").isEmpty():
            return forms.withColumnRenamed("form", "root")


def spelling_variants(
    words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, ratio: float = RATIO
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of the frequent words in ``word``, one row of ``words`` an occurrence."""
    counted = words.filter(F.length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = checkpointed(counted.filter(F.col("n") >= min_count))
    common = -F.col("best.less") >= F.col("n") * ratio
    found = checkpointed(
        vocabulary.join(neighbours(vocabulary), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, F.col("best.form")).alias("form"),
            F.when(common, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = _roots(found.filter("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
