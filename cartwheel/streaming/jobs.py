"""Streaming jobs: demultiplex, incremental facts, the live dashboard, and
the bounded drain followed by the batch fact build.

Every job takes its folders as arguments: ``store_root`` for the landed
entity tables, output folders, and a ``checkpoint`` folder that must stay
the same across restarts.  ``trigger`` is a processing-time interval such
as ``"30 seconds"``, or None to drain what is available and stop.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel import schemas
from cartwheel.functions import calendar_date, strip_ws
from cartwheel.operators import dimensions, facts
from cartwheel.operators.decode import decode_records, entity_rows, one_per_id
from cartwheel.sources.tables import path_exists
from cartwheel.streaming.source import start
from cartwheel.streaming.store import (
    DEFAULT_BUCKETS, ORDER_ENTITIES, EntityStore, newest_versions, order_bucket, read_versions, write_version,
)

log = logging.getLogger(__name__)

DEFAULT_TRIGGER = "30 seconds"


def _run(timeout_s: float | None, *queries) -> None:
    """Wait for started queries; stop them all once the timeout passes or one fails, and raise its error."""
    end = None if timeout_s is None else time.monotonic() + timeout_s
    try:
        while any(not query.awaitTermination(1) for query in queries):
            if end is not None and time.monotonic() > end:
                log.warning("stopped after %s s with input left; tables built now lack the records not yet read", timeout_s)
                break
    finally:
        for query in queries:
            query.stop()


def echo_to_console(stream: DataFrame, entity: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER):
    """Print one entity's decoded rows per micro-batch, for watching a stream by eye."""
    rows = entity_rows(decode_records(stream), entity)
    writer = rows.writeStream.format("console").option("truncate", "false").option("checkpointLocation", checkpoint)
    return start(writer, trigger)


def preview(df: DataFrame, n: int = 1) -> list:
    """The first ``n`` rows of a table about to be written, for a log line."""
    return df.limit(n).collect()


def _land(store: EntityStore, batch: DataFrame, batch_id: int) -> DataFrame:
    """Decode a micro-batch once and land it; returns the cached decoded rows."""
    decoded = decode_records(batch).persist()
    store.write_batch(decoded, batch_id)
    return decoded


def _touched_buckets(store: EntityStore, decoded: DataFrame) -> list[int]:
    """Order buckets that a batch's order records touched (at most ``store.buckets`` values)."""
    rows = (
        decoded.filter(F.col("record_type").isin(*ORDER_ENTITIES))
        .select(order_bucket(buckets=store.buckets).alias("b"))
        .distinct()
        .collect()
    )
    return sorted(r.b for r in rows)


def _landing(spark: SparkSession, stream: DataFrame, store: EntityStore, checkpoint: str, trigger: str | None):
    """Start the query that lands every micro-batch in the entity tables."""
    store.ensure(spark)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            _land(store, batch, batch_id).unpersist()

    return start(stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint), trigger)


def demultiplex(
    spark: SparkSession,
    stream: DataFrame,
    store_root: str,
    checkpoint: str,
    trigger: str | None = None,
    timeout_s: float | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> EntityStore:
    """Fan the stream out into the seven entity tables, reading it once per batch."""
    store = EntityStore(store_root, buckets)
    _run(timeout_s, _landing(spark, stream, store, checkpoint, trigger))
    return store


def _order_inputs(spark: SparkSession, store: EntityStore, staged_shipments: DataFrame, buckets: list[int] | None):
    ship = staged_shipments
    if buckets is not None:
        ship = ship.filter(order_bucket(buckets=store.buckets).isin(*buckets))
    return {
        "orders": store.entity(spark, "orders", buckets),
        "details": store.entity(spark, "order_details", buckets),
        "promotions": store.entity(spark, "order_promotions", buckets),
        "payments": store.entity(spark, "payments", buckets),
        "staged_shipments": ship,
    }


def rebuild_fact_orders(
    spark: SparkSession, store: EntityStore, staged_shipments: DataFrame, fact_root: str, buckets: list[int]
) -> None:
    """Rebuild the order fact for some order buckets and replace just those partitions."""
    rows = facts.fact_orders(**_order_inputs(spark, store, staged_shipments, buckets))
    (
        rows.select("*", order_bucket(buckets=store.buckets).alias("order_bucket"))
        .hint("rebalance", "order_bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("order_bucket")
        .parquet(fact_root)
    )


def read_fact_orders(spark: SparkSession, fact_root: str) -> DataFrame:
    """The incrementally kept order fact; empty until a batch has brought an order."""
    if not path_exists(spark, fact_root):
        return spark.createDataFrame([], schemas.STAR["fact_orders"])
    schema = T.StructType(schemas.STAR["fact_orders"].fields + [T.StructField("order_bucket", T.IntegerType())])
    return spark.read.schema(schema).parquet(fact_root).drop("order_bucket")


def read_fact_inventory(spark: SparkSession, sink: str) -> DataFrame:
    """The appended inventory fact; empty until a batch has brought a reading."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], schemas.STAR["fact_inventory"])
    return spark.read.schema(schemas.STAR["fact_inventory"]).parquet(sink)


def _keep_versions(state: DataFrame, rows_of: Callable[[DataFrame], DataFrame], root: str, checkpoint: str, trigger: str | None):
    """Start a query that writes new rows for just the orders whose running state a batch changed."""
    def each_batch(changed: DataFrame, batch_id: int) -> None:
        write_version(rows_of(changed), root, batch_id)

    writer = state.writeStream.outputMode("update").foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return start(writer, trigger)


def stream_fact_orders(
    spark: SparkSession,
    stream: DataFrame,
    staged_shipments: DataFrame,
    store_root: str,
    fact_root: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    timeout_s: float | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Keep ``fact_orders`` current: every batch writes the orders it touched and no others.

    The stream carries one small state per order (``facts.order_state``), so
    a batch costs what its own records cost, however long the history.  A
    child that arrives before its order waits in that state; a newer version
    of an order replaces its rows; an order's NULL-product row goes once its
    first line arrives.  A second query lands the records in the entity
    tables.  Both keep their place under ``checkpoint``.
    """
    store = EntityStore(store_root, buckets)
    landing = _landing(spark, stream, store, f"{checkpoint}/entities", trigger)
    state = facts.order_state(decode_records(stream))
    keeping = _keep_versions(
        state, lambda changed: facts.fact_orders_from_state(changed, staged_shipments), fact_root, f"{checkpoint}/orders", trigger
    )
    _run(timeout_s, landing, keeping)
    return newest_versions(spark, fact_root, schemas.STAR["fact_orders"])


NOTIFICATION = schemas.struct(
    ("OrderID", schemas.S), ("Status", schemas.S), ("StatusDate", T.DateType()), ("CustomerID", schemas.S), ("Email", schemas.S),
)


def _notifications(changed: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per status of each changed order that has arrived, with the customer's address."""
    address = F.nullif(strip_ws("Email"), F.lit(""))
    emails = customers.groupBy("CustomerID").agg(F.min(address).alias("Email"))
    steps = changed.filter(F.col("_o").isNotNull()).select("OrderID", F.col("_o.CustomerID").alias("CustomerID"), F.inline("_steps"))
    dated = steps.groupBy("OrderID", "CustomerID", "Status").agg(F.min("StatusDate").alias("StatusDate"))
    return dated.join(emails, "CustomerID", "left").select(*NOTIFICATION.fieldNames())


def status_notifications(
    spark: SparkSession,
    stream: DataFrame,
    customers: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    timeout_s: float | None = None,
) -> DataFrame:
    """Keep one notification per order and status, with its earliest date and the customer's address.

    A status that arrives before its order waits in the order's state.  A
    re-sent status or a newer order version updates the notification but
    makes no second one: a mailer sends ``due_notifications`` of each batch.
    """
    step = F.struct("Status", calendar_date("StatusDate").alias("StatusDate"))
    kind = F.col("record_type")
    records = decode_records(stream).filter(kind.isin("orders", "order_status_history") & F.col("OrderID").isNotNull())
    state = records.groupBy("OrderID").agg(
        F.max(F.when(kind == "orders", F.struct("arrival_ts", "sequence_number", "CustomerID"))).alias("_o"),
        F.collect_set(F.when((kind == "order_status_history") & F.col("Status").isNotNull(), step)).alias("_steps"),
    )
    _run(timeout_s, _keep_versions(state, lambda changed: _notifications(changed, customers), sink, checkpoint, trigger))
    return newest_versions(spark, sink, NOTIFICATION)


def due_notifications(spark: SparkSession, sink: str, batch_id: int) -> DataFrame:
    """The notifications that first became due in one batch; over all batches, each comes once."""
    rows = read_versions(spark, sink, NOTIFICATION).filter(F.col("batch_id") <= batch_id)
    earlier = rows.filter(F.col("batch_id") < batch_id).select("OrderID", "Status")
    return rows.filter(F.col("batch_id") == batch_id).drop("batch_id").join(earlier, ["OrderID", "Status"], "left_anti").select(
        *NOTIFICATION.fieldNames()
    )


def stream_fact_inventory(
    stream: DataFrame,
    products_dim: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    timeout_s: float | None = None,
):
    """Append enriched stock readings as they arrive (a stream-static left join).

    The file sink commits each batch's files in its own log, so a replay or
    a restart from the checkpoint neither loses nor repeats a reading.
    """
    readings = entity_rows(decode_records(stream), "inventory")
    enriched = facts.fact_inventory(readings, products_dim)
    writer = (
        enriched.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    _run(timeout_s, start(writer, trigger))


# The dashboard keeps per-bucket partial figures.  Every order, with its
# lines, lives in exactly one bucket, so the figures of all buckets add up
# to the figures over the whole stream, and a batch only recomputes the
# buckets it touched.  Each touched bucket also gets one marker row per
# part, so a bucket whose figures became empty still replaces its old ones.


def _with_markers(spark: SparkSession, rows: DataFrame, buckets: list[int]) -> DataFrame:
    markers = spark.createDataFrame([(b,) for b in buckets], "order_bucket int").select(
        "order_bucket", *[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields if f.name != "order_bucket"]
    )
    return rows.withColumn("_marker", F.lit(False)).unionByName(markers.withColumn("_marker", F.lit(True)))


def dashboard_parts(spark: SparkSession, store: EntityStore, products: DataFrame, buckets: list[int]) -> dict[str, DataFrame]:
    """Partial dashboard figures of some order buckets, keyed by ``order_bucket``."""
    bucket = order_bucket(buckets=store.buckets).alias("order_bucket")
    orders = facts.latest_orders(store.entity(spark, "orders", buckets)).select(
        "OrderID", calendar_date("OrderDate").alias("OrderDate"),
        F.col("TotalAmount").try_cast(schemas.MONEY).alias("TotalAmount"),
    )
    details = store.entity(spark, "order_details", buckets)
    category = products.groupBy("ProductID").agg(F.min("Category").alias("Category"))
    lines = one_per_id(details, "OrderDetailID")
    pairs = facts.order_products(details).filter(F.col("ProductID").isNotNull()).join(
        orders.select("OrderID"), "OrderID", "left_semi"
    )
    parts = {
        "kpi": orders.groupBy(bucket).agg(
            F.sum("TotalAmount").cast(schemas.TOTAL).alias("revenue"), F.count(F.lit(1)).alias("orders")
        ),
        "orders_over_time": orders.filter(F.col("OrderDate").isNotNull())
        .groupBy(bucket, F.col("OrderDate").alias("order_date"))
        .agg(F.count(F.lit(1)).alias("orders")),
        "revenue_by_category": lines.join(category, "ProductID", "left")
        .groupBy(bucket, "Category")
        .agg(F.sum(F.col("Subtotal").try_cast(schemas.MONEY)).cast(schemas.TOTAL).alias("revenue")),
        "top_products": pairs.groupBy(bucket, "ProductID").agg(F.count(F.lit(1)).alias("orders")),
    }
    return {k: _with_markers(spark, v, buckets) for k, v in parts.items()}


def read_dashboard_part(spark: SparkSession, dash_root: str, part: str) -> DataFrame:
    """One stored partial figure, without the bucket marker rows."""
    return spark.read.parquet(f"{dash_root}/parts/{part}").filter(~F.col("_marker"))


def dashboard_figures(spark: SparkSession, dash_root: str, k: int = 10) -> dict[str, DataFrame]:
    """The dashboard figures over all buckets, from the stored partial figures."""
    kpi = read_dashboard_part(spark, dash_root, "kpi").agg(
        F.sum("revenue").cast(schemas.TOTAL).alias("total_revenue"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("total_orders"),
    )
    kpi = kpi.select(
        "total_revenue", "total_orders",
        F.when(F.col("total_orders") > 0,
               F.col("total_revenue").cast("double") / F.col("total_orders").cast("double"))
        .alias("average_order_value"),
    )
    oot = read_dashboard_part(spark, dash_root, "orders_over_time").groupBy("order_date").agg(
        F.sum("orders").cast("bigint").alias("orders")
    )
    rbc = read_dashboard_part(spark, dash_root, "revenue_by_category").groupBy("Category").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(schemas.TOTAL).alias("revenue")
    )
    total = F.sum("revenue").over(Window.partitionBy(F.lit(1)))
    rbc = rbc.select(
        "Category", "revenue",
        F.when(total != 0, F.col("revenue").cast("double") / total.cast("double")).alias("share"),
    )
    counts = read_dashboard_part(spark, dash_root, "top_products").groupBy("ProductID").agg(
        F.sum("orders").cast("bigint").alias("orders")
    )
    order = [F.desc("orders"), F.asc("ProductID")]
    top = counts.orderBy(*order).limit(k).select(
        "ProductID", "orders", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order)).cast("int").alias("rank")
    )
    return {"kpi": kpi, "orders_over_time": oot, "revenue_by_category": rbc, "top_products": top}


def refresh_dashboard(spark: SparkSession, store: EntityStore, products: DataFrame, dash_root: str, buckets: list[int]) -> None:
    """Recompute the touched buckets' partial figures, then rewrite the four figure tables."""
    for part, rows in dashboard_parts(spark, store, products, buckets).items():
        (
            rows.hint("rebalance", "order_bucket").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("order_bucket")
            .parquet(f"{dash_root}/parts/{part}")
        )
    for name, df in dashboard_figures(spark, dash_root).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{dash_root}/{name}")


def stream_dashboard(
    spark: SparkSession,
    stream: DataFrame,
    products: DataFrame,
    store_root: str,
    dash_root: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    timeout_s: float | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Keep the KPI row and the orders-per-day, category and top-product tables current."""
    store = EntityStore(store_root, buckets)
    store.ensure(spark)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        decoded = _land(store, batch, batch_id)
        touched = _touched_buckets(store, decoded)
        decoded.unpersist()
        if touched:
            refresh_dashboard(spark, store, products, dash_root, touched)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    _run(timeout_s, start(writer, trigger))
    if not path_exists(spark, f"{dash_root}/kpi"):
        refresh_dashboard(spark, store, products, dash_root, [])
    return spark.read.parquet(f"{dash_root}/kpi")


def stream_to_facts(
    spark: SparkSession,
    stream: DataFrame,
    staged_shipments: DataFrame,
    products_dim: DataFrame,
    store_root: str,
    facts_root: str,
    checkpoint: str,
    warehouse=None,
    timeout_s: float = 840.0,
) -> DataFrame:
    """Drain the stream into the entity tables, then build the calendar and both facts once.

    Ingest stops when the stream is drained or after ``timeout_s`` seconds,
    whichever comes first.  The two facts are built independently: an
    empty orders table does not stop the inventory fact.  Both are full
    rebuilds from the landed tables, so they replace the warehouse tables
    rather than append to them, and a rerun over the same checkpoint lands
    nothing new and rewrites the same facts.
    """
    store = demultiplex(spark, stream, store_root, checkpoint, None, timeout_s)
    calendar = dimensions.dim_time(store.entity(spark, "orders"))
    calendar.write.mode("overwrite").parquet(f"{facts_root.rstrip('/')}/dim_time")
    if warehouse is not None:
        warehouse.overwrite(spark.read.parquet(f"{facts_root.rstrip('/')}/dim_time"), "dim_time")
    built = {
        "fact_orders": facts.fact_orders(**_order_inputs(spark, store, staged_shipments, None)),
        "fact_inventory": facts.fact_inventory(store.entity(spark, "inventory"), products_dim),
    }
    report = []
    for name, df in built.items():
        path = f"{facts_root.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        if warehouse is not None:
            warehouse.overwrite(written, name)
        report.append((name, written.count()))
    return spark.createDataFrame(report, "table_name string, rows bigint")


def append_fact_inventory(decoded: DataFrame, products_dim: DataFrame, fact_root: str, batch_id: int) -> None:
    """Write one batch's enriched stock readings under its own ``batch_id`` partition (replay-safe)."""
    write_version(facts.fact_inventory(entity_rows(decoded, "inventory"), products_dim), fact_root, batch_id)


def read_batched_fact_inventory(spark: SparkSession, fact_root: str) -> DataFrame:
    """The inventory fact kept by ``stream_warehouse``, without its batch partition column."""
    return read_versions(spark, fact_root, schemas.STAR["fact_inventory"]).drop("batch_id")


def stream_warehouse(
    spark: SparkSession,
    stream: DataFrame,
    staged_shipments: DataFrame,
    products: DataFrame,
    products_dim: DataFrame,
    root: str,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    timeout_s: float | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> dict[str, DataFrame]:
    """Keep every streaming output current from one read of the stream per micro-batch.

    Each batch is decoded once and then lands in the entity tables, rebuilds
    the order fact's touched buckets, refreshes the dashboard and appends
    its enriched stock readings.  Every write is keyed by batch id or by
    bucket, so a replayed batch or a restart changes nothing.  Folders
    under ``root``: ``entities``, ``fact_orders``, ``fact_inventory`` and
    ``dashboard``.  Returns the final tables by name.
    """
    root = root.rstrip("/")
    store = EntityStore(f"{root}/entities", buckets)
    store.ensure(spark)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        decoded = _land(store, batch, batch_id)
        touched = _touched_buckets(store, decoded)
        append_fact_inventory(decoded, products_dim, f"{root}/fact_inventory", batch_id)
        decoded.unpersist()
        if touched:
            rebuild_fact_orders(spark, store, staged_shipments, f"{root}/fact_orders", touched)
            refresh_dashboard(spark, store, products, f"{root}/dashboard", touched)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    _run(timeout_s, start(writer, trigger))
    if not path_exists(spark, f"{root}/dashboard/kpi"):
        refresh_dashboard(spark, store, products, f"{root}/dashboard", [])
    out = {
        "fact_orders": read_fact_orders(spark, f"{root}/fact_orders"),
        "fact_inventory": read_batched_fact_inventory(spark, f"{root}/fact_inventory"),
    }
    for name in ("kpi", "orders_over_time", "revenue_by_category", "top_products"):
        out[name] = spark.read.parquet(f"{root}/dashboard/{name}")
    return out
