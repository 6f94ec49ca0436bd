"""The event envelope: accepted feed records as tagged JSON on one stream.

Each record becomes one JSON object holding its fields under their header
names plus ``record_type``; absent fields are left out, numbers travel as
JSON numbers and everything else as JSON strings.  All feeds share the one
stream (duplicates are kept), spread over partition keys '1' to '10'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.functions import partition_key

# The column whose hash picks a record's partition key.  Order records
# share their order's key, so one order's records stay together; stock
# readings use their own ID, because one product holds half of them and
# would otherwise overload one shard.
KEY_COLUMN = {
    "orders": "OrderID",
    "order_details": "OrderID",
    "order_status_history": "OrderID",
    "order_promotions": "OrderID",
    "payments": "OrderID",
    "inventory": "InventoryID",
}


def encode_events(accepted_rows: DataFrame, feed: str, keys: int = 10) -> DataFrame:
    """``feed, file_name, line_no, partition_key, data`` for one feed's accepted rows.

    ``to_json`` leaves NULL fields out, which is how an absent trailing
    field stays absent.
    """
    names = schemas.FEED_HEADERS[feed]
    body = F.struct(*[F.col(n) for n in names], F.lit(feed).alias("record_type"))
    return accepted_rows.select(
        F.lit(feed).alias("feed"),
        "file_name",
        "line_no",
        partition_key(KEY_COLUMN[feed], keys=keys).alias("partition_key"),
        F.to_json(body).alias("data"),
    )


def to_stream_rows(events: DataFrame, load_date: dt.date, run: str = "") -> DataFrame:
    """The stream's own shape, payloads as UTF-8 bytes.

    Records arrive at the start of their load date, numbered by ``run``, file name and
    line, so that of two lines with one ID the later one is the newer version.
    """
    line = F.lpad(F.col("line_no").cast("string"), 19, "0")
    return events.select(
        F.concat(F.lit(run), "file_name", F.lit("\0"), line).alias("sequence_number"),
        "partition_key",
        F.lit(load_date).cast("timestamp_ntz").alias("arrival_ts"),
        F.col("data").cast("binary").alias("data"),
    )


def multiplex(parts: list[DataFrame]) -> DataFrame:
    """All feeds' events on one stream, by column name."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
