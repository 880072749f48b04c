"""Batch and streaming readers of the job's tables, each with its fixed schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardwatch import schemas


MICRO_BATCH_BYTES = 1 << 30


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root`` (one Parquet dataset per table)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the job's tables with its declared schema.

    The schema is given to the reader, so Parquet never infers types and the
    scan reads only the columns a query uses.  Split sizes are the session's
    (``spark.sql.files.maxPartitionBytes``).
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on whatever storage Spark reads it from."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.exists(target) and system.getFileStatus(target).isFile()


def read_stream(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a table as an unbounded stream of new files, with its fixed schema.

    ``path`` is a folder that receives new Parquet files, or a single file.  A micro-batch takes up to
    ``max_files_per_trigger`` files, or ``MICRO_BATCH_BYTES`` of them, so that what piled up in an
    outage does not arrive as one batch.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(MICRO_BATCH_BYTES))
    if _is_file(spark, path):
        # A single file: watch its folder for exactly that name.
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)
