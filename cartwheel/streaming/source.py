"""The record stream as a streaming DataFrame.

Locally and in tests the stream is a folder of Parquet files in the
``stream_records`` shape; on a cluster any source with the same columns
(Kafka, Kinesis through its connector) can be passed in instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel import schemas


def record_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the record files of ``folder`` from the oldest one on.

    ``file_glob`` picks the record files when the folder holds other files
    too; ``max_files_per_trigger`` bounds the size of one micro-batch.
    """
    reader = spark.readStream.schema(schemas.STREAM_RECORDS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start(writer, trigger: str | None = None):
    """Start a stream writer: drain what is there (``None``) or run on an interval."""
    if trigger is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=trigger).start()
