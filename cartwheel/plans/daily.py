"""The day's whole load: feeds through the stream into the warehouse's fact tables."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import facts
from cartwheel.operators.decode import latest_version
from cartwheel.plans.ingest import ingest_feeds
from cartwheel.plans.warehouse import ParquetWarehouse
from cartwheel.streaming.jobs import demultiplex
from cartwheel.streaming.source import record_stream


def daily_load(
    spark: SparkSession,
    lines: DataFrame,
    staged_shipments: DataFrame,
    products_dim: DataFrame,
    root: str,
    load_date: dt.date,
    warehouse: ParquetWarehouse,
    stream_path: str | None = None,
) -> DataFrame:
    """Validate, publish and archive the feeds, drain the stream, and build both facts; the order fact.

    ``root`` keeps the archive, the rejects, the landed records and the place reached in the
    stream, which is read from its oldest record on.  The facts hold every load date's records, so
    an order that is sent again gets one newer version and a late payment reaches its order.
    Of a date that is loaded again only the last run counts: an unchanged file adds nothing, and
    what a corrected file leaves out is gone.
    """
    stream_path = stream_path or f"{root}/stream"
    run = f"{time.time_ns():020d}"
    ingest_feeds(spark, lines, root, load_date, stream_path=stream_path, run=run)
    # Only runs that published everything are listed; the records of a run that broke off never count.
    spark.createDataFrame([(load_date, run)], "load_date date, run string").write.mode("append").parquet(f"{root}/runs")
    store = demultiplex(spark, record_stream(spark, stream_path), f"{root}/entities", f"{root}/checkpoint")
    last_runs = spark.read.parquet(f"{root}/runs").groupBy(F.col("load_date").cast("timestamp_ntz").alias("arrival_ts")).agg(F.max("run").alias("run"))

    def landed(entity: str, *own: str) -> DataFrame:
        """The records of each date's last run, the newest of each own ID."""
        rows = store.entity(spark, entity).withColumn("run", F.substring("sequence_number", 1, len(run)))
        return latest_version(rows.join(last_runs, ["arrival_ts", "run"], "left_semi").drop("run"), list(own))

    orders = facts.fact_orders(
        landed("orders", "OrderID"), landed("order_details", "OrderID", "ProductID"),
        landed("order_promotions", "OrderID", "OrderPromotionID"), landed("payments", "OrderID", "PaymentID"), staged_shipments,
    )
    warehouse.overwrite(orders, "fact_orders")
    warehouse.overwrite(facts.fact_inventory(landed("inventory", "sequence_number"), products_dim), "fact_inventory")
    return warehouse.read(spark, "fact_orders")
