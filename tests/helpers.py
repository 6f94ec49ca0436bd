"""Builders of small made-up inputs for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from cartwheel import schemas


def feed_lines(spark: SparkSession, feed: str, lines: list[str], file_name: str | None = None) -> DataFrame:
    """One made-up feed file: its header, then ``lines``."""
    name = file_name or f"{feed}/{feed}-test.csv"
    rows = [(feed, name, 1, ",".join(schemas.FEED_HEADERS[feed]))]
    rows += [(feed, name, i + 2, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "feed string, file_name string, line_no bigint, line string")


def records(spark: SparkSession, payloads: list, start: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Made-up stream records; dicts are encoded as JSON, text and bytes go as they are."""
    rows = []
    for i, p in enumerate(payloads):
        data = json.dumps(p).encode() if isinstance(p, dict) else (p.encode() if isinstance(p, str) else p)
        rows.append((f"{i:024d}", str(i % 10 + 1), start + dt.timedelta(minutes=i), bytearray(data)))
    return spark.createDataFrame(rows, schemas.STREAM_RECORDS)


def extract(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.extract_schema(name))
