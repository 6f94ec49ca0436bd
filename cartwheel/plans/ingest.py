"""The feed ingest: validate, publish, archive and keep the rejects.

Each feed is checked once and the checked lines are written to a staging
table in the run folder.  That cuts the lineage (a lost executor re-reads
the staging table instead of re-validating) and lets the stream, the
archive, the rejects table and the counts all read one result.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel import schemas
from cartwheel.operators import envelope, validation
from cartwheel.plans.master_data import write_dated

# Files of at most this many records in the archive.
ARCHIVE_FILE_RECORDS = 100


def archive_schema(feed: str) -> T.StructType:
    """An archived feed: its validated fields and ``record_type``."""
    return schemas.struct(*schemas.ENTITY_FIELDS[feed], ("record_type", schemas.S))


def archive_rows(accepted_rows: DataFrame, feed: str) -> DataFrame:
    """An accepted feed's fields plus ``record_type``, as archived."""
    return accepted_rows.select(*schemas.FEED_HEADERS[feed], F.lit(feed).alias("record_type"))


def archive_write(accepted_rows: DataFrame, feed: str, archive_root: str, load_date: dt.date) -> None:
    """Archive one feed's accepted rows under ``<feed>/year=/month=/day=`` of the load date.

    ``record_type`` stays a column of the files; the load date's partition
    is replaced on a rerun; files hold at most 100 records, Snappy-compressed.
    Opening a file takes far longer than writing its few rows, so the rows are
    first spread over all cores, however few files the feed came in.
    """
    write_dated(
        archive_rows(accepted_rows, feed).hint("rebalance"), f"{archive_root.rstrip('/')}/{feed}", load_date,
        maxRecordsPerFile=str(ARCHIVE_FILE_RECORDS),
    )


def read_archive(spark: SparkSession, archive_root: str, feed: str, text_dates: bool = False) -> DataFrame:
    """An archived feed with its partition columns.

    The partition columns are integers, or the folder text itself when
    ``text_dates`` is set (so '03' stays '03').
    """
    ptype = schemas.S if text_dates else T.IntegerType()
    schema = T.StructType(
        archive_schema(feed).fields + [T.StructField(c, ptype, True) for c in ("year", "month", "day")]
    )
    return spark.read.schema(schema).parquet(f"{archive_root.rstrip('/')}/{feed}")


def archive_partitions(spark: SparkSession, archive_root: str, feeds: list[str]) -> DataFrame:
    """One row per archived partition: record type, folder year, month, day and records."""
    out = None
    for feed in feeds:
        part = read_archive(spark, archive_root, feed, text_dates=True).groupBy(
            "record_type", "year", "month", "day"
        ).agg(F.count(F.lit(1)).alias("records"))
        out = part if out is None else out.unionByName(part)
    return out


def archive_replay(
    spark: SparkSession, archive_root: str, feed: str, from_date: dt.date, to_date: dt.date
) -> DataFrame:
    """Archived records of one feed whose load date lies in ``[from_date, to_date]``.

    The range is a filter on the partition columns only, so the scan lists
    and reads just the folders inside it (partition pruning).
    """
    df = read_archive(spark, archive_root, feed)
    load_date = F.make_date("year", "month", "day")
    in_range = (load_date >= F.lit(from_date)) & (load_date <= F.lit(to_date))
    return df.filter(in_range).select(*archive_schema(feed).fieldNames(), load_date.alias("load_date"))


def publish(
    events: DataFrame, load_date: dt.date, stream_format: str, stream_path: str | None = None, run: str = "", **options: str
) -> None:
    """Put events on the stream, in the shape of ``schemas.STREAM_RECORDS``.

    With ``kafka`` the key and value columns are named as that sink wants;
    file formats append to ``stream_path``.  Re-publishing appends again: the
    stream keeps duplicates, and consumers see every copy.
    """
    rows = envelope.to_stream_rows(events, load_date, run)
    if stream_format == "kafka":
        rows = rows.select(F.col("partition_key").alias("key"), F.col("data").alias("value"))
    writer = rows.write.format(stream_format).options(**options).mode("append")
    if stream_path:
        writer.save(stream_path)
    else:
        writer.save()


def stage_checked(spark: SparkSession, lines: DataFrame, feed: str, staging_root: str) -> DataFrame:
    """Check one feed and write the result once; later steps read the written table.

    Each call writes a new folder under ``staging_root``, so staging never
    replaces anything.  The lines are spread over all cores, and later steps
    read as many files.
    """
    path = f"{staging_root.rstrip('/')}/{uuid.uuid4().hex}/{feed}"
    validation.check_feed(lines.hint("rebalance"), feed).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def ingest_feeds(
    spark: SparkSession,
    lines: DataFrame,
    run_root: str,
    load_date: dt.date,
    stream_format: str = "parquet",
    stream_path: str | None = None,
    stream_options: dict[str, str] | None = None,
    run: str = "",
) -> DataFrame:
    """Validate every feed line, publish and archive the accepted ones, keep the rejects.

    Folders under ``run_root``: ``checked/`` (staging, a new folder per
    run), ``archive/`` and ``rejects/`` (partitioned by load date; a rerun
    replaces that date's partitions only) and, unless another stream is
    configured, ``stream/`` (appended).  ``run`` begins the sequence numbers of the published
    records, to tell a date's runs apart.  Returns accepted and rejected counts per feed
    present in ``lines``.
    """
    root = run_root.rstrip("/")
    stream_path = stream_path if stream_path or stream_format == "kafka" else f"{root}/stream"
    present = {r.feed for r in lines.select("feed").distinct().collect()}
    counts = []
    for feed in schemas.FEEDS:
        if feed not in present:  # a rerun without this feed must not keep an earlier run's rows
            empty = validation.check_feed(lines, feed)
            archive_write(validation.accepted(empty, feed), feed, f"{root}/archive", load_date)
            write_dated(validation.rejected(empty).drop("feed"), f"{root}/rejects/feed={feed}", load_date)
            continue
        checked = stage_checked(spark, lines, feed, f"{root}/checked")
        good = validation.accepted(checked, feed)
        publish(envelope.encode_events(good, feed), load_date, stream_format, stream_path, run, **(stream_options or {}))
        archive_write(good, feed, f"{root}/archive", load_date)
        write_dated(validation.rejected(checked).drop("feed"), f"{root}/rejects/feed={feed}", load_date)
        counts.append(
            checked.groupBy(F.lit(feed).alias("feed")).agg(
                F.count(F.when(F.col("failed_check").isNull(), 1)).alias("accepted"),
                F.count(F.when(F.col("failed_check").isNotNull(), 1)).alias("rejected"),
            )
        )
    out = spark.createDataFrame([], "feed string, accepted bigint, rejected bigint")
    for c in counts:
        out = out.unionByName(c)
    # A feed present only through header lines has no checked rows.
    headers_only = spark.createDataFrame([(f,) for f in sorted(present & set(schemas.FEEDS))], "feed string")
    return headers_only.join(out, "feed", "left").select(
        "feed",
        F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
    )
