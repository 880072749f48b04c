"""Benchmark decontamination by greedy string tiling.

Runs of five words that a document shares with a benchmark item are its seeds.
Seeds are found by rolling hashes: every document's are tested against a bitmap of
the benchmark's, of fixed size, and those that pass are joined on the hash.  For
each document and item the seeds are then tiled: the longest common run is marked
first, then the longest among what is left, until no run of five unmarked words
remains.  The share of an item's words under tiles is its coverage.  Order does not
matter to it, so an item whose sentences were moved around is found as well.

Words are compared without letter case and punctuation.  Defined cases: null, empty
and short texts have no seeds; neither have items of fewer than five words.  Equal
rows are reported once.  Rows that share a doc_id count by their best text.  Rows
without doc_id are reported under null.  An empty corpus or benchmark gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.bitmap import BITMAP_BITS, hash_bitmap
from cardwatch.llm.text import LOOSE_BYTES, checkpointed, chunks, read_documents, row_key, shingle_hashes, word_hashes

SEED_WORDS = 5
MIN_COVERAGE = 0.5


def tile(seeds: list[tuple[int, int]], width: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiles (left start, right start, words) over seed positions in two texts."""
    runs: list[tuple[int, int, int]] = []
    for diagonal, i in sorted({(i - j, i) for i, j in seeds}):
        j = i - diagonal
        if runs and runs[-1][0] - runs[-1][1] == diagonal and i <= runs[-1][0] + runs[-1][2] - width + 1:
            runs[-1] = (runs[-1][0], runs[-1][1], i + width - runs[-1][0])
        else:
            runs.append((i, j, width))
    heap = [(-n, i, j) for i, j, n in runs]
    heapq.heapify(heap)
    left: set[int] = set()
    right: set[int] = set()
    tiles = []
    while heap:
        n, i, j = heapq.heappop(heap)
        n = -n
        free = [k for k in range(n) if i + k not in left and j + k not in right]
        if len(free) == n:
            tiles.append((i, j, n))
            left.update(range(i, i + n))
            right.update(range(j, j + n))
            continue
        start = 0  # what is left of a run that met earlier tiles goes back in line
        for k in range(1, len(free) + 1):
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= width:
                    heapq.heappush(heap, (-(k - start), i + free[start], j + free[start]))
                start = k
    return tiles


def seeds_of(texts: DataFrame, key: str, passing: np.ndarray | None = None) -> DataFrame:
    """(key, position, seed, n_words) of the word runs of ``texts`` (key, text).

    With ``passing``, a bitmap over hashes, only of those that it holds.
    """
    shared = texts.sparkSession.sparkContext.broadcast(passing) if passing is not None else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, run_of_texts in chunks([(t or "").lower() for t in batch.column(1).to_pylist()]):
                hashes, offsets = word_hashes(run_of_texts, LOOSE_BYTES)
                counts = np.diff(offsets)
                seeds, text, position = shingle_hashes(hashes, offsets, SEED_WORDS)
                use = counts[text] >= SEED_WORDS
                if shared is not None:
                    slot = (seeds & np.uint64(BITMAP_BITS - 1)).astype(np.int64)
                    use &= (shared.value[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(first + text[use])),
                        pa.array(position[use].astype(np.int32)),
                        pa.array(seeds[use].view(np.int64)),
                        pa.array(counts[text[use]].astype(np.int32)),
                    ],
                    [key, "position", "seed", "n_words"],
                )

    return texts.select(F.col(key).cast("long"), "text").mapInArrow(
        run, f"{key} long, position int, seed long, n_words int"
    )


_TILED = "doc_id long, item_id long, coverage double, longest int, tiles array<struct<start:int,item_start:int,words:int>>"


def _tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            tiles = tile([(s["position"], s["item_position"]) for s in row["seeds"]])
            rows.append(
                {
                    "doc_id": row["doc_id"],
                    "item_id": row["item_id"],
                    "coverage": sum(n for _, _, n in tiles) / row["n_words"],
                    "longest": max(n for _, _, n in tiles),
                    "tiles": [{"start": i, "item_start": j, "words": n} for i, j, n in sorted(tiles)],
                }
            )
        spans = pa.list_(pa.struct([("start", pa.int32()), ("item_start", pa.int32()), ("words", pa.int32())]))
        schema = pa.schema(
            [("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()), ("longest", pa.int32()),
             ("tiles", spans)]
        )
        yield pa.RecordBatch.from_pylist(rows, schema)


def contaminated(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """(doc_id, item_id, coverage, longest, tiles) of documents that hold ``min_coverage`` of an item's words."""
    wanted = checkpointed(seeds_of(benchmark.select("item_id", "text"), "item_id")).select(
        "item_id", F.col("position").alias("item_position"), "seed", "n_words"
    )
    found = seeds_of(docs, "doc_id", hash_bitmap(wanted, "seed")).select("doc_id", "position", "seed")
    pairs = (
        found.join(wanted, "seed")
        .groupBy("doc_id", "item_id")
        .agg(F.collect_set(F.struct("position", "item_position")).alias("seeds"), F.first("n_words").alias("n_words"))
        # Tiles cover at most five words a seed of the item.
        .filter(
            F.size(F.array_distinct("seeds.item_position")) * SEED_WORDS >= min_coverage * F.col("n_words")
        )
    )
    return pairs.mapInArrow(_tile_pairs, _TILED).filter(F.col("coverage") >= min_coverage)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``docs`` without the documents that hold benchmark items.  Rows without doc_id are known by their text."""
    keyed = docs.withColumn("_key", row_key())
    found = contaminated(keyed.select(F.col("_key").alias("doc_id"), "text"), benchmark, min_coverage)
    found = found.select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(found, "_key", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with what they hold."""
    return contaminated(read_documents(spark, folder), read_documents(spark, folder, "benchmark"))
