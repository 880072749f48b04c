"""Rule-based quality filter with cross-document line frequencies.

Two tests decide.  The first looks at a document alone: too few words, or too
many words inside eight-word windows that the text repeats.  The second looks
across documents: normalised lines are hashed and counted by distinct contents
for each host, lines above the limit (menus, notices) are taken out, and a
document that has too few words of its own left is rejected as depleted.  The limit
is a share of the host's contents, with a least count for small hosts.  Copies
of one text count as one content, so copying alone does not condemn a document.

Defined cases: null and empty texts have no words and fail.  A null source is a
host of its own.  Equal rows give equal results, one for each row.  An empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.text import ascii_lower, checkpointed, let, read_documents, strip_spaces, words

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_LINE_SHARE = 0.01  # of a host's different contents may hold a line,
MAX_LINE_DOCUMENTS = 5  # and so many may on any host
SYMBOLS = "#*$%&|<>"


def _repeated_words(tokens: Column) -> Column:
    """Words covered by windows that occur twice or more in the text."""

    def covered(windows: Column) -> Column:
        # Equal windows become neighbours when sorted by hash.
        def twice(pairs: Column) -> Column:
            repeated = F.filter(
                pairs,
                lambda p, k: (F.get(pairs, k - 1)["h"] == p["h"]) | (F.get(pairs, k + 1)["h"] == p["h"]),
            )
            return F.sort_array(F.transform(repeated, lambda p: p["i"]))

        def length(starts: Column) -> Column:
            step = lambda i, k: F.least(F.coalesce(F.get(starts, k + 1) - i, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))
            return F.aggregate(F.transform(starts, step), F.lit(0), lambda a, b: a + b)

        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            let(let(pairs, twice), length)
        )

    starts = F.sequence(F.lit(1), F.size(tokens) - (WINDOW_WORDS - 1))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(tokens, i, WINDOW_WORDS)))
    return F.when(F.size(tokens) < WINDOW_WORDS, 0).otherwise(let(windows, covered)).cast("long")


def _duplicate_lines(text: Column) -> Column:
    with_words = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    return let(with_words, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def text_counts(text: Column) -> Column:
    """Struct of the counts that judge a text by itself."""
    text = F.coalesce(text, F.lit(""))
    without = lambda characters: F.length(text) - F.length(F.regexp_replace(text, characters, ""))

    def counts(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            without(f"[{SYMBOLS}]").cast("long").alias("n_symbols"),
            _duplicate_lines(text).alias("n_dup_lines"),
            _repeated_words(tokens).alias("n_repeat_words"),
        )

    return let(words(text), counts)


def _content_lines(docs: DataFrame) -> DataFrame:
    """Each content's different lines with their words: (host, content, h1, h2, line_words)."""
    lines = docs.select(
        F.xxhash64("source").alias("host"),
        F.xxhash64("text").alias("content"),
        F.posexplode(F.split("text", "\n")).alias("position", "line"),
    ).withColumn("line", ascii_lower(strip_spaces(F.col("line"))))
    return (
        lines.filter(F.col("line") != "")
        .select(
            "host",
            "content",
            F.xxhash64("line").alias("h1"),
            F.xxhash64(F.lit(1), "line").alias("h2"),
            "position",
            F.size(words(F.col("line"))).cast("long").alias("n"),
        )
        .groupBy("host", "content", "h1", "h2")  # copies of a text fall together
        .agg((F.max("n") * F.size(F.collect_set("position"))).alias("line_words"))
    )


def _large_hosts(docs: DataFrame, max_documents: int) -> DataFrame:
    """(host, limit) of the hosts whose share of contents is above ``max_documents``."""
    contents = docs.select(F.xxhash64("source").alias("host"), F.xxhash64("text").alias("content")).distinct()
    return (
        contents.groupBy("host")
        .agg((F.count(F.lit(1)) * MAX_LINE_SHARE).alias("limit"))
        .filter(F.col("limit") > max_documents)
    )


def frequent_line_words(docs: DataFrame, max_documents: int = MAX_LINE_DOCUMENTS) -> DataFrame:
    """(host, content, removed): words of each content in lines above its host's limit."""
    lines = checkpointed(_content_lines(docs))
    # Large hosts are few, one in some hundred documents at most, so their limits are broadcast.
    frequent = (
        lines.groupBy("host", "h1", "h2")
        .agg(F.count(F.lit(1)).alias("documents"))
        .filter(F.col("documents") > max_documents)
        .join(F.broadcast(_large_hosts(docs, max_documents)), "host", "left")
        .filter(F.col("documents") > F.coalesce("limit", F.lit(0.0)))
        .select("host", "h1", "h2")
    )
    return (
        lines.join(frequent, ["host", "h1", "h2"])
        .groupBy("host", "content")
        .agg(F.sum("line_words").alias("removed"))
    )


def judge_documents(docs: DataFrame, max_documents: int = MAX_LINE_DOCUMENTS) -> DataFrame:
    """Counts, ``base_failed``, ``own_words`` (left without frequent lines) and ``kept`` for each row."""
    judged = docs.select(
        "doc_id",
        F.xxhash64("source").alias("host"),
        F.xxhash64("text").alias("content"),
        text_counts(F.col("text")).alias("counts"),
    ).select("doc_id", "host", "content", "counts.*")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    own = F.col("n_words") - F.coalesce("removed", F.lit(0))
    return (
        judged.join(frequent_line_words(docs, max_documents), ["host", "content"], "left")
        .withColumn("base_failed", failed)
        .withColumn("own_words", own)
        .withColumn("kept", ~failed & (own >= MIN_WORDS))
        .drop("host", "content", "removed")
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts and whether it stays."""
    return judge_documents(read_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "own_words",
    )
