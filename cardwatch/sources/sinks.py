"""Writers of the transaction, alert and dead-letter tables.

The transaction and alert tables are Parquet folders partitioned by
``batch_id`` (the writing run or micro-batch) and ``event_date`` (the UTC day of the event).  Appends never create a table: a missing table fails the write.
Required columns are checked inside the write itself, so a bad row fails the
job and the commit protocol leaves nothing behind, with no extra pass over the
data.  Writing with ``replace=True`` overwrites everything that batch
id wrote before, days without rows this time included, and nothing else.
"""

from __future__ import annotations

import os
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch import schemas
from cardwatch.functions.timex import utc_date

PARTITIONS = ("batch_id", "event_date")


class TableMissingError(RuntimeError):
    """Raised when writing to a table that was never created."""


def _table_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(
        list(schema.fields)
        + [T.StructField("event_date", T.DateType()), T.StructField("batch_id", T.StringType())]
    )


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty partitioned table at ``path`` (done once, before any append)."""
    spark.createDataFrame([], _table_schema(schema)).write.mode("errorifexists").partitionBy(
        *PARTITIONS
    ).parquet(path)


def create_transactions_table(spark: SparkSession, path: str) -> None:
    """Create the empty transaction table."""
    create_table(spark, path, schemas.TRANSACTIONS)


def create_alerts_table(spark: SparkSession, path: str) -> None:
    """Create the empty alert table."""
    create_table(spark, path, schemas.ALERTS)


def alerts_path_for(transactions_path: str) -> str:
    """Default alert table location: the transaction table's, last name part replaced."""
    parent, name = os.path.split(transactions_path.rstrip("/"))
    if "raw_transactions" in name:
        return os.path.join(parent, name.replace("raw_transactions", "fraud_alerts"))
    stem, dot, _ = name.rpartition(".")
    return os.path.join(parent, f"{stem}{dot}fraud_alerts" if dot else "fraud_alerts")


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table back: its columns plus ``event_date`` (``batch_id`` dropped)."""
    return (
        spark.read.schema(_table_schema(schema))
        .parquet(path)
        .select(*[f.name for f in schema.fields], "event_date")
    )


def table_exists(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Whether a table folder exists at ``path`` (created, possibly still empty)."""
    try:
        spark.read.schema(_table_schema(schema)).parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def ensure_tables(spark: SparkSession, transactions_path: str, alerts_path: str) -> None:
    """Create the transaction and alert tables where they do not exist yet (job set-up)."""
    if not table_exists(spark, transactions_path, schemas.TRANSACTIONS):
        create_transactions_table(spark, transactions_path)
    if not table_exists(spark, alerts_path, schemas.ALERTS):
        create_alerts_table(spark, alerts_path)


def _require_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    if not table_exists(spark, path, schema):
        raise TableMissingError(f"table does not exist: {path}")


def checked_rows(df: DataFrame, schema: T.StructType, required) -> DataFrame:
    """Rows in table column order, failing the job on a NULL in a required column."""
    names = [f.name for f in df.schema.fields]
    expected = [f.name for f in schema.fields]
    if names != expected:
        raise ValueError(f"columns {names} do not match the table's {expected}")
    for field, want in zip(df.schema.fields, schema.fields):
        if field.dataType != want.dataType:
            raise ValueError(f"column {field.name} is {field.dataType}, the table needs {want.dataType}")
    bad = F.lit(False)
    for c in required:
        bad = bad | F.col(c).isNull()
    guard = F.when(bad, F.raise_error(F.lit("a required column is null")))
    return df.select(
        *[
            F.when(guard.isNull(), F.col(f.name)).alias(f.name) if f.name == expected[0] else F.col(f.name)
            for f in schema.fields
        ]
    )


def _write(df: DataFrame, path: str, batch_id: str, replace: bool) -> None:
    # Rows of a day go to few tasks, so that each writes few files.
    out = df.select("*", utc_date(F.col("timestamp")).alias("event_date")).hint("rebalance", "event_date")
    _write_batch(out, path, batch_id, replace, ["event_date"])


def _write_batch(df: DataFrame, path: str, batch_id: str, replace: bool, partitions: list) -> None:
    """Write into the batch's own folder of the table, replacing or extending what it holds."""
    mode = "overwrite" if replace else "append"
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.parquet(f"{path}/batch_id={quote(batch_id, safe=' ')}")


def write_transactions(
    df: DataFrame, path: str, batch_id: str = "append", replace: bool = False, check_table: bool = True
) -> None:
    """Append transaction rows to an existing table (or replace this batch's partitions).

    ``check_table=False`` skips the existence check, for a job that ensured the
    table once at start-up and then writes every micro-batch.
    """
    if check_table:
        _require_table(df.sparkSession, path, schemas.TRANSACTIONS)
    _write(checked_rows(df, schemas.TRANSACTIONS, schemas.TRANSACTIONS_REQUIRED), path, batch_id, replace)


def write_alerts(
    df: DataFrame, path: str, batch_id: str = "append", replace: bool = False, check_table: bool = True
) -> None:
    """Append alert rows to an existing table (or replace this batch's partitions)."""
    if check_table:
        _require_table(df.sparkSession, path, schemas.ALERTS)
    _write(checked_rows(df, schemas.ALERTS, schemas.ALERTS_REQUIRED), path, batch_id, replace)


def write_dead_letters(df: DataFrame, path: str, batch_id: str = "append", replace: bool = False) -> None:
    """Write rejected messages (bytes unchanged, stage, errors) to their own folder."""
    _write_batch(df.select(*[f.name for f in schemas.DEAD_LETTERS.fields]), path, batch_id, replace, [])


def write_samples(df: DataFrame, path: str, batch_id: str) -> None:
    """Write a micro-batch's metric samples, replacing what it wrote before."""
    _write_batch(df, path, batch_id, True, [])


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    """Read the dead-letter folder back."""
    schema = T.StructType(list(schemas.DEAD_LETTERS.fields) + [T.StructField("batch_id", T.StringType())])
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schemas.DEAD_LETTERS.fields])


def write_recovered(df: DataFrame, path: str, batch_id: str) -> None:
    """Note the queue positions of rejected messages that were stored after all."""
    _write_batch(df.select("arrival_seq"), path, batch_id, True, [])


def read_pending_letters(spark: SparkSession, path: str, recovered_path: str) -> DataFrame:
    """Rejected messages that were not recovered since."""
    letters = read_dead_letters(spark, path)
    try:
        recovered = spark.read.schema("arrival_seq long").parquet(recovered_path)
    except AnalysisException:  # nothing was recovered yet
        return letters
    return letters.join(recovered, "arrival_seq", "left_anti").select(letters.columns)
