"""Chat examples from multi-party dialogues, one perspective for each participant.

A dialogue is rendered once for every speaker in it: that speaker's turns become
the assistant's, everyone else speaks as a named user, and the training mask
covers the assistant's words only.  System turns stay system turns.  Long
dialogues are cut every ``segment_turns`` turns, so that an example does not grow
with its conversation.  Each later segment opens with what it needs from before: all
earlier system turns and the last few turns of the segment before it, none of them
trained on again.  A segment is rendered for those who speak in it, as others could learn nothing.
The marks around turns cannot be forged: in texts, a space splits ``<|``.

Defined cases: equal rows (same turn, speaker and text) count once; rows that
share a turn are ordered by speaker and text.  A null speaker is called
``unknown``, a null text is empty.  A row without a turn number has no place in
its dialogue and becomes one of its own.  Rows without ``conv_id`` form one dialogue.  Conversations with system turns only give no
example.  An empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.text import let, read_documents

SEGMENT_TURNS = 64
CONTEXT_TURNS = 4  # repeated from the segment before
OPEN, CLOSE = "<|start|>", "<|end|>\n"


def _message(turn: Column, participant: Column, new: bool) -> Column:
    """A turn as the participant sees it, with its header line; only ``new`` turns are trained on."""
    own = turn["speaker"] == participant
    role = F.when(turn["speaker"] == "system", "system").when(own, "assistant").otherwise("user")
    name = F.when(role == "user", turn["speaker"])
    head = F.concat(F.lit(OPEN), role, F.coalesce(F.concat(F.lit(" "), name), F.lit("")), F.lit("\n"))
    return F.struct(
        role.alias("role"), name.alias("name"), turn["text"].alias("content"), (own & F.lit(new)).alias("train"), head.alias("head")
    )


def _mask(messages: Column) -> Column:
    """(start, end) in the rendered text of what the model learns to write: own words and the end mark."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(m["head"])
        end = start + F.length(m["content"]) + len(CLOSE)
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(
            end.alias("at"), F.when(m["train"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans")
        )

    return F.aggregate(messages, empty, step, lambda state: state["spans"])


def _context(placed: DataFrame, dialogues: DataFrame, segment_turns: int) -> DataFrame:
    """(conv, part, before): earlier turns for each segment of the cut conversations."""
    with_previous = lambda parts: F.transform(
        parts, lambda part, k: F.struct(part.alias("part"), F.get(parts, k - 1).alias("previous"))
    )
    cut = (
        placed.filter(F.col("said.turn").isNotNull())
        .groupBy(F.col("conv_id").alias("conv"))
        .agg(
            F.collect_set("segment").alias("parts"),
            F.collect_set(F.when(F.col("said.speaker") == "system", F.col("said"))).alias("system"),
        )
        .filter(F.size("parts") > 1)
        .select("conv", "system", F.explode(let(F.sort_array("parts"), with_previous)).alias("at"))
        .select("conv", "system", "at.*")
    )
    talk = F.filter("said", lambda turn: turn["speaker"] != "system")
    last = let(talk, lambda t: F.slice(t, F.greatest(F.size(t) - (CONTEXT_TURNS - 1), F.lit(1)), CONTEXT_TURNS))
    ends = dialogues.select("conv_id", "segment", last.alias("last"))
    earlier = F.filter("system", lambda turn: turn["turn"] < F.col("part") * segment_turns)
    before = F.when(F.col("last").isNull(), earlier).otherwise(F.array_union(earlier, "last"))
    return cut.join(
        ends, F.col("conv").eqNullSafe(F.col("conv_id")) & (F.col("previous") == F.col("segment")), "left"
    ).select("conv", "part", F.sort_array(before).alias("before"))


def rotate_perspectives(turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """(conv_id, segment, participant, messages, text, train_spans) from (conv_id, turn, role, text)."""
    placed = turns.select(
        "conv_id",
        F.coalesce(F.floor(F.col("turn") / segment_turns), -1 - F.abs(F.hash("role", "text").cast("long"))).alias(
            "segment"
        ),
        F.struct(
            F.col("turn").alias("turn"),
            F.coalesce("role", F.lit("unknown")).alias("speaker"),
            F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"),
        ).alias("said"),
    )
    dialogues = placed.groupBy("conv_id", "segment").agg(F.sort_array(F.collect_set("said")).alias("said"))
    context = _context(placed, dialogues, segment_turns)
    here = F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("segment") == F.col("part"))
    speakers = F.array_sort(F.array_distinct(F.col("said.speaker")))
    views = dialogues.join(context, here, "left").withColumn("participant", F.explode(F.filter(speakers, lambda s: s != "system")))

    def example(messages: Column) -> Column:
        parts = F.transform(messages, lambda m: F.concat(m["head"], m["content"], F.lit(CLOSE)))
        return F.struct(
            F.transform(messages, lambda m: m.dropFields("head")).alias("messages"),
            F.array_join(parts, "").alias("text"),
            _mask(messages).alias("train_spans"),
        )

    seen = F.concat(
        F.transform(F.coalesce("before", F.slice("said", 1, 0)), lambda t: _message(t, F.col("participant"), new=False)),
        F.transform("said", lambda t: _message(t, F.col("participant"), new=True)),
    )
    return views.select("conv_id", "segment", "participant", let(seen, example).alias("example")).select(
        "conv_id", "segment", "participant", "example.*"
    )


def perspective_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from every participant's side."""
    return rotate_perspectives(read_documents(spark, folder, "conversations"))
