"""Line deduplication across a corpus, by keep bitmaps instead of rewritten texts.

Line hashes are range-partitioned and sorted by document and position, so each
document's first occurrence of a line is read off the sorted stream, and a line
that half the corpus shares spreads over many ranges.  What comes back is one
small run-length bitmap for each document; texts are touched only where a caller
applies it.

Defined cases: a null or empty text is one empty line.  Rows that share a doc_id
are one document to the counts, and each gets the bitmap of its own text.  A row
without doc_id takes part, all such rows as one document that never keeps a
shared line.  An empty table gives an empty result.  Other columns pass through
untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.text import ascii_lower, checkpointed, let, read_documents, strip_spaces

MIN_LINE_CHARS = 40
MIN_DOCUMENTS = 5


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def line_hashes(docs: DataFrame, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """(doc_id, text_key, position, h1, h2) of every line long enough to be compared."""
    lines = docs.select("doc_id", _text_key(F.col("text")).alias("text_key"), F.posexplode(_lines(F.col("text"))))
    # Stripping and lower-casing never lengthen a line, so short ones go first.
    lines = lines.filter(F.length("col") >= min_chars).withColumn("key", ascii_lower(strip_spaces(F.col("col"))))
    return lines.filter(F.length("key") >= min_chars).select(
        "doc_id",
        "text_key",
        F.col("pos").alias("position"),
        F.xxhash64("key").alias("h1"),
        F.xxhash64(F.lit(1), "key").alias("h2"),
    )


def _runs(dropped: Column, n_lines: Column) -> Column:
    """Kept stretches (start, length) between sorted dropped positions."""

    def between(edges: Column) -> Column:
        gaps = F.transform(
            F.sequence(F.lit(0), F.size(edges) - 2),
            lambda i: F.struct(
                (F.get(edges, i) + 1).alias("start"), (F.get(edges, i + 1) - F.get(edges, i) - 1).alias("length")
            ),
        )
        return F.filter(gaps, lambda run: run["length"] > 0)

    return let(F.concat(F.array(F.lit(-1)), dropped, F.array(n_lines)), between)


def _keep(lines: Column, dropped: Column) -> Column:
    """The struct of what stays of ``lines`` without the positions in ``dropped`` (null: all stay)."""

    def kept(runs: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            F.size(dropped).cast("long").alias("n_dropped"),
            runs.alias("kept_runs"),
            F.array_join(
                F.flatten(F.transform(runs, lambda run: F.slice(lines, run["start"] + 1, run["length"]))), "\n"
            ).alias("text"),
        )

    return let(_runs(dropped, F.size(lines)), kept)


def keep_bitmaps(
    docs: DataFrame, min_chars: int = MIN_LINE_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """(doc_id, text_key, dropped): dropped line positions of each document that loses a line.

    A line goes when at least ``min_documents`` documents hold it, except in the
    largest doc_id among them.
    """
    hashes = checkpointed(line_hashes(docs, min_chars))
    # The ranges hold each (line, document) whole, so marking first occurrences needs no other exchange, and
    # at most one row for each line and range leaves for the count.
    stream = hashes.repartitionByRange("h1", "h2", "doc_id")
    occurrence = F.row_number().over(Window.partitionBy("h1", "h2", "doc_id").orderBy("position"))
    first = stream.withColumn("occurrence", occurrence).filter("occurrence = 1")
    shared = (
        first.groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
        .filter(F.col("documents") >= min_documents)
    )
    return (
        hashes.join(shared, ["h1", "h2"])
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "text_key")
        .agg(F.sort_array(F.collect_set("position")).alias("dropped"))
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` plus a struct column ``line_dedup`` (n_lines, n_dropped, kept_runs, text)."""
    found = bitmaps.select(F.struct("doc_id", "text_key").alias("_key"), F.col("dropped").alias("_dropped"))
    key = F.struct(F.col("doc_id"), _text_key(F.col("text")).alias("text_key"))
    joined = docs.withColumn("_doc", key).join(
        found,
        F.col("_doc.doc_id").eqNullSafe(F.col("_key.doc_id")) & (F.col("_doc.text_key") == F.col("_key.text_key")),
        "left",
    )
    text = F.coalesce("text", F.lit(""))
    whole = F.struct(
        F.size(_lines(text)).cast("long").alias("n_lines"),
        F.lit(0).cast("long").alias("n_dropped"),
        F.lit(None).cast("array<struct<start:int,length:int>>").alias("kept_runs"),
        text.alias("text"),
    )
    changed = let(_lines(text), lambda lines: _keep(lines, F.col("_dropped")))
    return joined.withColumn("line_dedup", F.when(F.col("_dropped").isNull(), whole).otherwise(changed)).drop(
        "_doc", "_key", "_dropped"
    )


def deduplicate_lines(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``; columns as they came."""
    done = apply_bitmaps(docs, keep_bitmaps(docs, **limits))
    return done.withColumn("text", F.col("line_dedup.text")).select(docs.columns)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and dropped lines of each document, with the hash of the text that stays."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return apply_bitmaps(docs, keep_bitmaps(docs)).select(
        "doc_id",
        F.col("line_dedup.n_lines").alias("n_lines"),
        F.col("line_dedup.n_dropped").alias("n_dropped"),
        F.sha2(F.col("line_dedup.text"), 256).alias("kept_sha256"),
        F.col("line_dedup.kept_runs").alias("kept_runs"),
    )
