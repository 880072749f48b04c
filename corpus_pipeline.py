"""From raw documents to a training mix, one stage after the other.

Each stage takes (spark, docs, folder) and returns a DataFrame.  Its result is written
as Parquet and read again as the next stage's documents, so a lost executor or a
restart costs one stage at most.  All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.llm import decontaminate, line_dedup, mixing, ngram_join, quality_model
from cardwatch.llm.text import read_documents
from cardwatch.session import fresh_dir


def reject_bad_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality model rejects."""
    model = quality_model.trained_on(read_documents(spark, folder), read_documents(spark, folder, "labels"))
    return quality_model.keep_good_documents(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that many documents repeat."""
    return line_dedup.deduplicate_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontaminate.remove_contaminated(docs, read_documents(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and shuffle documents to the target weights of their sources."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality classifier", reject_bad_documents),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
