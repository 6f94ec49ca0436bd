"""Adapters from streaming connectors' rows to the record stream's shape.

Every stream job reads ``sequence_number, partition_key, arrival_ts, data``.
These functions map the columns that public connectors produce onto that
shape, so the same jobs run over a file folder, Kafka or Kinesis.  They are
plain projections and work on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kafka_records(rows: DataFrame) -> DataFrame:
    """Kafka source rows (``key, value, partition, offset, timestamp``) as stream records.

    The sequence number is the partition and offset, zero-padded to 24
    digits, so it orders records within a partition as the log does.
    """
    seq = F.concat(
        F.lpad(F.col("partition").cast("string"), 5, "0"),
        F.lpad(F.col("offset").cast("string"), 19, "0"),
    )
    return rows.select(
        seq.alias("sequence_number"),
        F.col("key").cast("string").alias("partition_key"),
        F.col("timestamp").cast("timestamp_ntz").alias("arrival_ts"),
        F.col("value").cast("binary").alias("data"),
    )


def kinesis_records(rows: DataFrame) -> DataFrame:
    """Kinesis connector rows (``partitionKey, data, sequenceNumber, approximateArrivalTimestamp``)."""
    return rows.select(
        F.col("sequenceNumber").cast("string").alias("sequence_number"),
        F.col("partitionKey").cast("string").alias("partition_key"),
        F.col("approximateArrivalTimestamp").cast("timestamp_ntz").alias("arrival_ts"),
        F.col("data").cast("binary").alias("data"),
    )


def connector_stream(spark, fmt: str, **options: str) -> DataFrame:
    """Open a connector stream (``kafka`` or ``kinesis``) and map it to stream records.

    The connector's own options pass through, including its rate limits
    (``maxOffsetsPerTrigger`` for Kafka, the fetch limits for Kinesis).
    """
    rows = spark.readStream.format(fmt).options(**options).load()
    return kafka_records(rows) if fmt == "kafka" else kinesis_records(rows)
