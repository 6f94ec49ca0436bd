"""Reading the tables of a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Rows and bytes that a Python worker gets at a time; documents are far longer than usual rows.
BATCH_ROWS, BATCH_BYTES = 500, 8 << 20


def small_batches(spark: SparkSession) -> None:
    """Bound what Python workers hold of long texts, for all later queries of the session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of the corpus folder, handed to Python workers in small batches."""
    small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")
