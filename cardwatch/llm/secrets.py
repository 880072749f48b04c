"""Secret scanner with a trigram index in front of the patterns.

Each rule's pattern is turned into a Boolean trigram query: alternatives of
trigrams that any match must contain.  One pass over the corpus posts, for the
trigrams that some rule asks for, which documents hold them; intersecting the
postings leaves few candidates, and only those meet the pattern.  A rule whose
pattern forces no trigram scans every document where it is read.  Only the texts of
candidates are moved.

Spans are (kind, start, end) in code points, end exclusive.  Defined cases: null
and empty texts have no spans.  Equal rows give equal results, one for each row.
An empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from re import _constants as op
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.bitmap import bitmap_rows, passing
from cardwatch.llm.text import checkpointed, let, read_documents


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has ``min_chars`` or more characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),  # as a run of any length, kept from 16 characters on
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository", r"(?:ghp|gho|ghs|github_pat)_[A-Za-z0-9_]{30,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("payment", r"sk_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
BASE_KINDS = ("assign", "access", "hex")

_BREAK = "\0"  # anything the pattern leaves open
_MAX_STRINGS = 64


def _strings(parsed) -> set[str]:
    """Every literal skeleton of a parsed pattern, open parts written as breaks."""
    found = {""}
    for code, value in parsed:
        if code is op.LITERAL:
            part = {chr(value).lower()}
        elif code is op.SUBPATTERN:
            part = _strings(value[3])
        elif code is op.BRANCH:
            part = set().union(*map(_strings, value[1]))
        elif code in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] == 1:
            part = _strings(value[2]) | {""}
        elif code in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
            part = {s + _BREAK for s in _strings(value[2])}
        else:
            part = {_BREAK}
        found = {a + b for a in found for b in part}
        if len(found) > _MAX_STRINGS:
            return {_BREAK}
    return found


def trigram_query(pattern: str) -> list[set[str]]:
    """Lower-case trigrams a match must hold: all of one of the sets.  Empty: nothing is sure."""
    sets = [
        {s[i : i + 3] for i in range(len(s) - 2) if _BREAK not in s[i : i + 3]}
        for s in sorted(_strings(_parser.parse(pattern)))
    ]
    return sets if all(sets) else []


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, doc_id, content): which documents hold which of ``trigrams``."""
    lowered = docs.select("doc_id", F.xxhash64("text").alias("content"), F.lower("text").alias("lowered"))
    held = F.array_compact(F.array(*(F.when(F.col("lowered").contains(t), F.lit(t)) for t in trigrams)))
    return lowered.select("doc_id", "content", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, content, kinds): the rules whose trigram query a document meets."""
    queries = [
        (rule.kind, number, trigram, len(trigrams))
        for rule in rules
        for number, trigrams in enumerate(trigram_query(rule.pattern))
        for trigram in sorted(trigrams)
    ]
    schema = "kind string, alternative int, trigram string, needed int"
    asked = docs.sparkSession.createDataFrame(queries, schema)
    postings = trigram_postings(docs, sorted({q[2] for q in queries}))
    return (
        postings.join(F.broadcast(asked), "trigram")  # a row for each trigram of the rules
        .groupBy("doc_id", "content", "kind", "alternative", "needed")
        .agg(F.count_distinct("trigram").alias("held"))
        .filter("held = needed")
        .groupBy("doc_id", "content")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def find_spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of a rule's leftmost, non-overlapping matches, as array of (start, order, end, kind).

    Splitting at the pattern gives what lies between the matches, so positions are
    running sums of lengths.
    """
    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def located(matches: Column) -> Column:
        gaps = F.split(text, rule.pattern, -1)
        kept = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else matches

        def step(state: Column, part: Column) -> Column:
            start = state["at"] + F.length(part["gap"])
            end = start + F.length(part["match"])
            span = F.struct(
                start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind")
            )
            passes = F.length(part["kept"]) >= rule.min_chars
            return F.struct(
                end.alias("at"), F.when(passes, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans")
            )

        zipped = F.zip_with(
            F.slice(gaps, 1, F.size(matches)),
            F.zip_with(matches, kept, lambda m, k: F.struct(m.alias("match"), k.alias("kept"))),
            lambda gap, m: F.struct(gap.alias("gap"), m["match"].alias("match"), m["kept"].alias("kept")),
        )
        start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
        return F.when(F.size(matches) == 0, empty).otherwise(
            F.aggregate(zipped, start, step, lambda state: state["spans"])
        )

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), located)


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and its sorted ``spans`` for each row of ``docs``."""
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    text = F.coalesce("text", F.lit(""))
    indexed = [bool(trigram_query(rule.pattern)) for rule in rules]
    found = checkpointed(candidates(docs, rules))
    # Rows that share a doc_id are told apart by their text's hash.
    slot = F.xxhash64("doc_id", "content")
    hits = found.select(slot.alias("slot"), F.col("doc_id").alias("hit"), F.col("content").alias("held"), "kinds")
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("content")).withColumn("slot", slot)
    same = (F.col("slot") == F.col("at")) & F.col("doc_id").eqNullSafe(F.col("hit")) & (F.col("content") == F.col("held"))
    verified = [
        F.when(F.array_contains("kinds", rule.kind), find_spans(text, rule, order)).otherwise(none)
        for order, rule in enumerate(rules)
        if indexed[order]
    ]
    matches = (
        passing(rows, "slot", bitmap_rows(hits, "slot"))
        .join(hits.withColumnRenamed("slot", "at"), same)
        .select("at", "hit", "held", F.concat(none, *verified).alias("verified"))
        .filter(F.size("verified") > 0)
        .dropDuplicates(["at", "hit", "held"])  # equal rows have equal spans
    )
    scanned = [find_spans(text, rule, order) for order, rule in enumerate(rules) if not indexed[order]]
    return (
        rows.select("doc_id", "content", "slot", F.concat(none, *scanned).alias("scanned"))
        .join(matches, same, "left")
        .select("doc_id", F.sort_array(F.concat("scanned", F.coalesce("verified", none))).alias("spans"))
    )


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts by kind, a digest of the basic kinds and all spans."""
    scanned = scan_secrets(read_documents(spark, folder))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return scanned.select(
        "doc_id",
        *map(count, BASE_KINDS),
        F.sha2(joined_spans(base), 256).alias("base_sha256"),
        joined_spans(F.col("spans")).alias("spans"),
    )
