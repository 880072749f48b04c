"""Mix sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the output over
its share of the corpus.  Every document draws its number of copies from a
Poisson distribution with that mean, by inverting the distribution at a number
hashed from the document and the seed, so reruns and retried tasks draw alike.
Copies are then spread and ordered by a second hash: a global shuffle.

Defined cases: null and empty texts weigh one character.  A null source is a
source of its own.  Rows that are equal draw equal counts.  An empty table gives
an empty result.  Other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.text import checkpointed, let, read_documents

# Without explicit weights a source's target share grows with this power of its size,
# which lifts small sources and damps large ones.
FLATTENING = 0.5
# Rate tables up to this many sources are broadcast (about 100 bytes a row).
BROADCAST_SOURCES = 50_000
SALTS = 64
# Largest mean drawn at once: beyond about 700 the first Poisson term is too small for a double.
LARGEST_RATE = 500


def _size(text: Column) -> Column:
    return F.greatest(F.coalesce(F.length(text), F.lit(1)), F.lit(1)).cast("double")


def _uniform(*parts: Column) -> Column:
    """A number in (0, 1) hashed from ``parts``."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") + 0.5) / float(1 << 53)


def source_rates(
    docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0, flattening: float = FLATTENING
) -> DataFrame:
    """(source, rate): mean copies of a document of each source.

    ``weights`` gives target shares; sources it lacks get none.  The output holds
    about ``epochs`` times the corpus's characters.
    """
    sizes = docs.groupBy("source").agg(F.sum(_size(F.col("text"))).alias("size"))
    if weights is None:
        wanted = F.pow("size", F.lit(flattening))
    else:
        given = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else None
        wanted = F.coalesce(given[F.col("source")], F.lit(0.0)) if weights else F.lit(0.0)
    sized = checkpointed(sizes.withColumn("wanted", wanted.cast("double")))
    size, share = sized.agg(F.sum("size"), F.sum("wanted")).first()
    rate = epochs * F.col("wanted") / share * size / F.col("size") if share else F.lit(0.0)
    return sized.select("source", rate.alias("rate"))


def _quantile(rate: Column, uniform: Column) -> Column:
    """The number of cumulative Poisson probabilities below ``uniform``.

    Terms run far past the mean, where the rest of the distribution is below the
    resolution of ``uniform``.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(F.exp(-rate).alias("term"), F.exp(-rate).alias("total"), F.lit(0).alias("count"))

    def step(state: Column, k: Column) -> Column:
        term = state["term"] * rate / k
        return F.struct(
            term.alias("term"),
            (state["total"] + term).alias("total"),
            (state["count"] + F.when(state["total"] < uniform, 1).otherwise(0)).alias("count"),
        )

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda state: state["count"])


def poisson_count(rate: Column, uniform: Column) -> Column:
    """The Poisson quantile at ``uniform``.

    A rate above ``LARGEST_RATE`` is drawn as the sum of equal parts below it, each at a
    number of its own hashed from ``uniform``: a sum of Poisson draws is a Poisson draw.
    """
    parts = F.ceil(rate / LARGEST_RATE).cast("int")

    def summed(share: Column) -> Column:
        draw = lambda part: let(_uniform(uniform, part), lambda u: _quantile(share, u))
        return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda total, part: total + draw(part))

    return (
        F.when(rate <= 0, F.lit(0))
        .when(rate > LARGEST_RATE, let(rate / parts, summed))
        .otherwise(_quantile(rate, uniform))
    )


def _with_rate(docs: DataFrame, rates: DataFrame) -> DataFrame:
    rates = rates.select(F.col("source").alias("_source"), F.col("rate").alias("_rate"))
    if rates.count() <= BROADCAST_SOURCES:
        return docs.join(F.broadcast(rates), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    # Very many sources: shuffle, with each source split so that a large one fills many tasks.
    salted = rates.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    spread = docs.withColumn("_part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(SALTS)).cast("int"))
    on = F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_salt"))
    return spread.join(salted, on).drop("_source", "_salt", "_part")


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0, seed: int = 1
) -> DataFrame:
    """Replicated and shuffled ``docs``, with the copy's number (from 1) in ``copy``."""
    rates = checkpointed(source_rates(docs, weights, epochs))
    uniform = _uniform(F.lit(seed), F.col("doc_id"), F.col("text"))
    count = let(uniform, lambda u: poisson_count(F.col("_rate"), u))
    numbers = let(count, lambda n: F.when(n > 0, F.sequence(F.lit(1), n)))
    copies = _with_rate(docs, rates).withColumn("copy", F.explode(numbers))
    order = F.xxhash64(F.lit(seed), F.lit("order"), F.col("doc_id"), F.xxhash64("text"), F.col("copy"))
    kept = [c for c in docs.columns if c != "copy"]
    return (
        copies.withColumn("_order", order)
        .repartition("_order")
        .sortWithinPartitions("_order")
        .select(*kept, "copy")
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus mixed to flattened source weights, one epoch in size."""
    return mix_sources(read_documents(spark, folder))
