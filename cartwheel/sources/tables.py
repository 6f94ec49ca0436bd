"""Batch readers for the shop's tables.

Every reader returns a lazy DataFrame; column pruning and filters written
downstream reach the Parquet scan.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import schemas

log = logging.getLogger(__name__)


def table_path(folder: str, name: str) -> str:
    """The Parquet file or folder of a named table in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, as tables of several part files are."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(jvm_path).isDirectory())


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table's path exists."""
    return path_exists(spark, path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of the input folder."""
    return spark.read.parquet(table_path(folder, name))


def require_columns(df: DataFrame, expected: list[str], what: str) -> DataFrame:
    """Stop when a declared column is missing, else project them in declared order."""
    missing = [c for c in expected if c not in df.columns]
    if missing:
        raise ValueError(f"{what}: missing declared columns {missing}")
    return df.select(*expected)


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A master-data extract with its declared columns, all as text."""
    df = require_columns(read_table(spark, folder, name), schemas.EXTRACT_COLUMNS[name], name)
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def read_csv_extract(spark: SparkSession, path: str, name: str) -> DataFrame | None:
    """A header CSV extract with every column read as text; a missing file gives None.

    Quoted values may hold commas, line breaks and doubled quotes, so a file
    is read by one task; split large extracts over several files.  Columns go
    by the header's names, and an empty field is NULL.  Reading as text keeps
    leading zeros in identifiers.
    """
    if not path_exists(spark, path):
        log.warning("extract %s not found at %s; skipped", name, path)
        return None
    rows = spark.read.options(header=True, quote='"', escape='"', multiLine=True, inferSchema=False).csv(path)
    return rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in rows.columns])


def read_stream_records(spark: SparkSession, folder: str, name: str = "stream_records") -> DataFrame:
    """The record stream as a batch table, arrival time zoneless."""
    df = read_table(spark, folder, name)
    return df.select(
        F.col("sequence_number").cast("string").alias("sequence_number"),
        F.col("partition_key").cast("string").alias("partition_key"),
        F.col("arrival_ts").cast("timestamp_ntz").alias("arrival_ts"),
        F.col("data").cast("binary").alias("data"),
    )


def read_feed_files(spark: SparkSession, paths: list[str] | str, feed: str) -> DataFrame:
    """Raw CSV feed files as ``feed, file_name, line_no, line`` rows.

    Each file is read whole by one task so that its lines keep their numbers;
    feed files are the unit of parallelism.
    """
    raw = spark.read.text(paths, wholetext=True)
    # A final line break ends the last line; it does not start another one.
    body = F.regexp_replace(F.col("value"), r"\n$", "")
    lines = raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.posexplode(F.split(body, "\n")).alias("pos", "line"),
    )
    return lines.select(
        F.lit(feed).alias("feed"), "file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def read_feed_folder(spark: SparkSession, root: str) -> DataFrame:
    """The lines of all feeds from CSV files in one subfolder per feed (``orders/``, ``payments/`` ...)."""
    present = [feed for feed in schemas.FEEDS if path_exists(spark, f"{root}/{feed}")]
    if not present:
        raise FileNotFoundError(f"no feed folder under {root}")
    return reduce(DataFrame.unionByName, [read_feed_files(spark, f"{root}/{feed}", feed) for feed in present])
