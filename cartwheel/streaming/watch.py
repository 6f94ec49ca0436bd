"""Watching the stream: orders that stay unpaid, and record types that stop arriving."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel import schemas
from cartwheel.operators.decode import decode_records
from cartwheel.streaming.jobs import DEFAULT_TRIGGER, _run
from cartwheel.streaming.source import start
from cartwheel.streaming.store import read_versions, write_version

NTZ = T.TimestampNTZType()
SEEN = schemas.struct(
    ("OrderID", schemas.S), ("arrived", NTZ), ("CustomerID", schemas.S), ("TotalAmount", schemas.MONEY), ("paid", NTZ), ("latest", NTZ))
CLOCK = schemas.struct(("clock", NTZ))
UNPAID = schemas.struct(("OrderID", schemas.S), ("CustomerID", schemas.S), ("TotalAmount", schemas.MONEY), ("due_ts", NTZ))


def unpaid_orders(
    spark: SparkSession, stream: DataFrame, root: str, checkpoint: str, wait: dt.timedelta = dt.timedelta(hours=24),
    trigger: str | None = DEFAULT_TRIGGER, timeout_s: float | None = None,
) -> DataFrame:
    """Report each order once, in the batch in which ``wait`` has passed since its arrival without a payment.

    The stream comes in order of arrival.  It carries one small state per order: its first record and its
    earliest payment.  A batch writes the state of the orders it touched, and looks for newly due orders
    among the states written since these arrived, so its cost doesn't grow with the history.
    Everything a batch writes is keyed by its number: a replay changes nothing.
    """
    kind = F.col("record_type")
    counts = kind.isin("orders", "payments") & F.col("OrderID").isNotNull()
    # All other records only move the clock on; they share the state of the NULL order.
    state = decode_records(stream).groupBy(F.when(counts, F.col("OrderID")).alias("OrderID")).agg(
        F.min(F.when(counts & (kind == "orders"), F.struct("arrival_ts", "sequence_number", "CustomerID", "TotalAmount"))).alias("first"),
        F.min(F.when(counts & (kind == "payments"), F.col("arrival_ts"))).alias("paid"),
        F.max("arrival_ts").alias("latest"),
    )

    def each_batch(changed: DataFrame, batch_id: int) -> None:
        own = changed.sparkSession
        write_version(changed.select(
            "OrderID", F.col("first.arrival_ts").alias("arrived"), "first.CustomerID",
            F.col("first.TotalAmount").try_cast(schemas.MONEY).alias("TotalAmount"), "paid", "latest"), f"{root}/seen", batch_id)
        earlier = [r for r in read_versions(own, f"{root}/clock", CLOCK).collect() if r.batch_id < batch_id]  # one row per batch
        before = max((r.clock for r in earlier), default=None)
        seen = read_versions(own, f"{root}/seen", SEEN)
        now = seen.where(F.col("batch_id") == batch_id).agg(F.max("latest")).first()[0]
        if now is None:
            return
        clock = max(now, before or now)
        since = max((r.batch_id for r in earlier if r.clock <= before - wait), default=-1)
        newest = seen.where(F.col("OrderID").isNotNull() & F.col("batch_id").between(since + 1, batch_id)).groupBy("OrderID").agg(
            F.max(F.struct("batch_id", "arrived", "CustomerID", "TotalAmount", "paid")).alias("s"))
        due = F.col("s.arrived") + F.lit(wait)
        unpaid = newest.select("OrderID", "s.CustomerID", "s.TotalAmount", due.alias("due_ts"), "s.paid").where(
            (F.col("due_ts") <= F.lit(clock)) & F.coalesce(F.col("paid") > F.col("due_ts"), F.lit(True)))
        if before is not None:
            unpaid = unpaid.where(F.col("due_ts") > F.lit(before))
        write_version(unpaid.drop("paid"), f"{root}/unpaid", batch_id)
        write_version(own.createDataFrame([(clock,)], CLOCK), f"{root}/clock", batch_id)

    writer = state.writeStream.outputMode("update").foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    _run(timeout_s, start(writer, trigger))
    return read_versions(spark, f"{root}/unpaid", UNPAID).drop("batch_id")


ARRIVALS = schemas.struct(("record_type", schemas.S), ("slot", NTZ), ("first", NTZ), ("last", NTZ))


def stream_outages(
    spark: SparkSession, stream: DataFrame, root: str, checkpoint: str, silence: dt.timedelta = dt.timedelta(hours=12),
    trigger: str | None = DEFAULT_TRIGGER, timeout_s: float | None = None,
) -> DataFrame:
    """``record_type, silent_from, silent_until`` for each time a record type stayed away for ``silence`` or longer.

    Arrivals are kept as the first and last one of each slot as long as ``silence``.  No outage fits inside
    a slot, so these few times hold them all, however many records arrive.  An outage that still lasts,
    measured against the latest record of any kind, has no end.
    """
    known = F.when(F.col("record_type").isin(*schemas.ENTITIES), F.col("record_type")).alias("record_type")
    slot = F.window("arrival_ts", f"{int(silence.total_seconds())} seconds")["start"].alias("slot")
    arrivals = decode_records(stream).select(known, "arrival_ts", slot).groupBy("record_type", "slot").agg(
        F.min("arrival_ts").alias("first"), F.max("arrival_ts").alias("last"))
    writer = arrivals.writeStream.outputMode("update").foreachBatch(lambda rows, batch_id: write_version(rows, f"{root}/arrivals", batch_id))
    _run(timeout_s, start(writer.option("checkpointLocation", checkpoint), trigger))
    return outages(read_versions(spark, f"{root}/arrivals", ARRIVALS), silence)


def outages(arrivals: DataFrame, silence: dt.timedelta) -> DataFrame:
    """The outages between the kept arrivals (see ``stream_outages``)."""
    slots = arrivals.groupBy("record_type", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    clock = slots.agg(F.max("last")).first()[0]
    following = F.lead("first").over(Window.partitionBy("record_type").orderBy("slot"))
    gaps = slots.where("record_type is not null").select("record_type", F.col("last").alias("silent_from"), following.alias("silent_until"))
    return gaps.where(F.coalesce("silent_until", F.lit(clock).cast(NTZ)) >= F.col("silent_from") + F.lit(silence))
