"""Streaming jobs equal their batch counterparts, across batches, replays and restarts."""

from __future__ import annotations

import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwheel.operators import decode, dimensions, facts
from cartwheel.streaming import jobs as sjobs
from cartwheel.streaming.source import record_stream
from tests.compare import multiset


def write_slices(spark, records, folder, n, start=0):
    """Write the records ordered by arrival into ``n`` files, oldest first (one file per write)."""
    ranked = records.withColumn("_slice", F.ntile(n).over(Window.orderBy("arrival_ts", "sequence_number")))
    for i in range(1, n + 1):
        ranked.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{folder}/slice-{start + i:03d}")
        time.sleep(0.05)


def stream(spark, folder):
    return record_stream(spark, f"{folder}/*", max_files_per_trigger=1)


def batch_fact(spark, recs, ship):
    return facts.fact_orders(
        decode.entity(recs, "orders"), decode.entity(recs, "order_details"),
        decode.entity(recs, "order_promotions"), decode.entity(recs, "payments"), ship,
    )


def test_fact_orders_stream_equals_batch_with_restart(spark, smoke, scratch):
    recs = spark.read.parquet(f"{smoke}/stream_records.parquet")
    ship = dimensions.stage_shipments(spark.read.parquet(f"{smoke}/shipment_extract.parquet"))
    # Children before their orders: the second half of the stream is written first.
    late = recs.filter(F.col("arrival_ts") >= F.lit("2026-03-01"))
    early = recs.filter(F.col("arrival_ts") < F.lit("2026-03-01"))
    src = f"{scratch}/in"
    args = dict(store_root=f"{scratch}/store", fact_root=f"{scratch}/fact", checkpoint=f"{scratch}/ckpt", trigger=None)
    write_slices(spark, late, src, 2)
    sjobs.stream_fact_orders(spark, stream(spark, src), ship, **args)
    write_slices(spark, early, src, 3, start=10)
    out = sjobs.stream_fact_orders(spark, stream(spark, src), ship, **args)
    want = batch_fact(spark, recs, ship).collect()
    assert multiset(out.collect()) == multiset(want)
    # A third run over the same checkpoint finds nothing new and changes nothing.
    again = sjobs.stream_fact_orders(spark, stream(spark, src), ship, **args)
    assert multiset(again.collect()) == multiset(want)


def test_replayed_batch_changes_nothing(spark, smoke, scratch):
    recs = spark.read.parquet(f"{smoke}/stream_records.parquet")
    ship = dimensions.stage_shipments(spark.read.parquet(f"{smoke}/shipment_extract.parquet"))
    from cartwheel.streaming.store import EntityStore

    store = EntityStore(f"{scratch}/store")
    store.ensure(spark)
    decoded = decode.decode_records(recs)
    store.write_batch(decoded, 0)
    store.write_batch(decoded, 0)
    for _ in range(2):
        sjobs.rebuild_fact_orders(spark, store, ship, f"{scratch}/fact", list(range(store.buckets)))
    got = sjobs.read_fact_orders(spark, f"{scratch}/fact").collect()
    assert multiset(got) == multiset(batch_fact(spark, recs, ship).collect())
    assert store.entity(spark, "orders").count() == decode.entity(recs, "orders").count()


def test_inventory_and_dashboard_streams_equal_batch(spark, smoke, scratch):
    from cartwheel.operators import reports

    recs = spark.read.parquet(f"{smoke}/stream_records.parquet")
    products = spark.read.parquet(f"{smoke}/shop_products.parquet")
    bridge = spark.read.parquet(f"{smoke}/product_supply.parquet")
    dim = dimensions.dim_products(products, bridge)
    src = f"{scratch}/in"
    write_slices(spark, recs, src, 3)
    sjobs.stream_fact_inventory(stream(spark, src), dim, f"{scratch}/inv", f"{scratch}/ckpt-inv", trigger=None)
    sjobs.stream_fact_inventory(stream(spark, src), dim, f"{scratch}/inv", f"{scratch}/ckpt-inv", trigger=None)
    got = spark.read.parquet(f"{scratch}/inv").collect()
    want = facts.fact_inventory(decode.entity(recs, "inventory"), dim).collect()
    assert multiset(got) == multiset(want)

    kpi = sjobs.stream_dashboard(spark, stream(spark, src), products, f"{scratch}/store", f"{scratch}/dash",
                                 f"{scratch}/ckpt-dash", trigger=None)
    ship = dimensions.stage_shipments(spark.read.parquet(f"{smoke}/shipment_extract.parquet"))
    grain = facts.order_grain(decode.entity(recs, "orders"), decode.entity(recs, "order_details"),
                              decode.entity(recs, "order_promotions"), decode.entity(recs, "payments"), ship)
    assert multiset(kpi.collect()) == multiset(reports.kpi_summary(grain).collect())
    details = decode.entity(recs, "order_details")
    orders = decode.entity(recs, "orders")
    side = {
        "orders_over_time": reports.orders_over_time(grain),
        "revenue_by_category": reports.revenue_by_category(details, products),
        "top_products": reports.top_products(orders, details),
    }
    for name, df in side.items():
        assert multiset(spark.read.parquet(f"{scratch}/dash/{name}").collect()) == multiset(df.collect()), name


def test_demultiplex_counts_every_entity(spark, smoke, scratch):
    recs = spark.read.parquet(f"{smoke}/stream_records.parquet")
    src = f"{scratch}/in"
    write_slices(spark, recs, src, 2)
    store = sjobs.demultiplex(spark, stream(spark, src), f"{scratch}/store", f"{scratch}/ckpt")
    counts = {r.record_type: r.records for r in store.counts(spark).collect()}
    decoded = decode.decode_records(recs)
    assert len(counts) == 7 and counts["shipments"] == 0
    for name, n in counts.items():
        assert n == decoded.filter(F.col("record_type") == name).count()


def test_streams_without_orders_or_readings(spark, scratch):
    from tests.helpers import records

    # Made-up stream holding one stock reading and no orders, then one holding neither.
    only_stock = records(spark, [{"InventoryID": "i", "ProductID": "p", "StockLevel": 1,
                                  "LastUpdated": "2026-01-01 00:00:00", "record_type": "inventory"}])
    only_stock.write.parquet(f"{scratch}/in/a")
    ship = dimensions.stage_shipments(spark.createDataFrame([], "ShipmentID string, OrderID string, Carrier string, "
                                                                "TrackingNumber string, Status string, DeliveryDate string"))
    out = sjobs.stream_fact_orders(spark, stream(spark, f"{scratch}/in"), ship, f"{scratch}/store",
                                   f"{scratch}/fact", f"{scratch}/ckpt", trigger=None)
    assert out.count() == 0 and out.columns[0] == "OrderID"
    spark.createDataFrame([], only_stock.schema).write.parquet(f"{scratch}/empty/a")
    dim = spark.createDataFrame([], "ProductID string, SupplierID string")
    sjobs.stream_fact_inventory(stream(spark, f"{scratch}/empty"), dim, f"{scratch}/inv", f"{scratch}/ckpt2", trigger=None)
    assert sjobs.read_fact_inventory(spark, f"{scratch}/inv").count() == 0


def test_late_detail_and_newer_version_replace_rows(spark, scratch):
    import datetime as dt

    from tests.helpers import records

    ship = dimensions.stage_shipments(spark.createDataFrame([], "ShipmentID string, OrderID string, Carrier string, "
                                                                "TrackingNumber string, Status string, DeliveryDate string"))
    args = dict(store_root=f"{scratch}/store", fact_root=f"{scratch}/fact", checkpoint=f"{scratch}/ckpt", trigger=None)
    # Made-up batches: an order alone, then its line and a newer version of it.
    first = records(spark, [{"OrderID": "1", "CustomerID": "7", "Status": "Pending", "TotalAmount": 5.0,
                             "record_type": "orders"}])
    first.write.parquet(f"{scratch}/in/001")
    out = sjobs.stream_fact_orders(spark, stream(spark, f"{scratch}/in"), ship, **args).collect()
    assert [(r.ProductID, r.OrderStatus) for r in out] == [(None, "Pending")]
    time.sleep(0.05)
    second = records(spark, [
        {"OrderDetailID": "d", "OrderID": "1", "ProductID": "p", "record_type": "order_details"},
        {"OrderID": "1", "CustomerID": "7", "Status": "Shipped", "TotalAmount": 5.0, "record_type": "orders"},
    ], start=dt.datetime(2026, 2, 1))
    second.write.parquet(f"{scratch}/in/002")
    out = sjobs.stream_fact_orders(spark, stream(spark, f"{scratch}/in"), ship, **args).collect()
    assert [(r.ProductID, r.OrderStatus) for r in out] == [("p", "Shipped")]
    # A batch that touches one order writes that order's rows only.
    time.sleep(0.05)
    records(spark, [{"OrderID": "2", "CustomerID": "7", "record_type": "orders"}]).write.parquet(f"{scratch}/in/003")
    out = sjobs.stream_fact_orders(spark, stream(spark, f"{scratch}/in"), ship, **args)
    assert sorted(r.OrderID for r in out.collect()) == ["1", "2"]
    written = spark.read.parquet(f"{scratch}/fact").groupBy("batch_id").agg(F.collect_set("OrderID").alias("ids"))
    assert written.orderBy(F.desc("batch_id")).first().ids == ["2"]



def test_one_query_keeps_every_output(spark, smoke, scratch):
    from cartwheel.operators import reports

    recs = spark.read.parquet(f"{smoke}/stream_records.parquet")
    products = spark.read.parquet(f"{smoke}/shop_products.parquet")
    dim = dimensions.dim_products(products, spark.read.parquet(f"{smoke}/product_supply.parquet"))
    ship = dimensions.stage_shipments(spark.read.parquet(f"{smoke}/shipment_extract.parquet"))
    src = f"{scratch}/in"
    write_slices(spark, recs, src, 3)
    args = (ship, products, dim, f"{scratch}/out", f"{scratch}/ckpt")
    out = sjobs.stream_warehouse(spark, stream(spark, src), *args, trigger=None)
    again = sjobs.stream_warehouse(spark, stream(spark, src), *args, trigger=None)
    orders, details = decode.entity(recs, "orders"), decode.entity(recs, "order_details")
    grain = facts.order_grain(orders, details, decode.entity(recs, "order_promotions"),
                              decode.entity(recs, "payments"), ship)
    want = {
        "fact_orders": batch_fact(spark, recs, ship),
        "fact_inventory": facts.fact_inventory(decode.entity(recs, "inventory"), dim),
        "kpi": reports.kpi_summary(grain),
        "orders_over_time": reports.orders_over_time(grain),
        "revenue_by_category": reports.revenue_by_category(details, products),
        "top_products": reports.top_products(orders, details),
    }
    for name, df in want.items():
        expected = multiset(df.collect())
        assert multiset(out[name].collect()) == expected, name
        assert multiset(again[name].collect()) == expected, name


def test_each_notification_is_due_once(spark, scratch):
    import datetime as dt

    from tests.helpers import extract, records

    # Made-up customers and batches: a status before its order, then the order, then the status again.
    customers = extract(spark, "shop_customers", [("7", "A", " b@x ", None, None), ("7", "A", "c@x", None, None), ("8", "B", " ", None, None)])
    status = {"record_type": "order_status_history", "OrderID": "1", "Status": "Shipped", "StatusDate": "2026-01-09"}
    batches = [
        [status], [{"record_type": "orders", "OrderID": "1", "CustomerID": "7"}],
        [{**status, "StatusDate": "2026-1-8"}, {**status, "Status": "Late", "StatusDate": "?"}, {**status, "OrderID": "9"}],
    ]
    for n, batch in enumerate(batches):
        records(spark, batch).coalesce(1).write.parquet(f"{scratch}/in/{n}")
        time.sleep(0.05)
        for _ in range(2):  # the second run starts again from the checkpoint and finds nothing new
            out = sjobs.status_notifications(spark, stream(spark, f"{scratch}/in"), customers, f"{scratch}/out", f"{scratch}/ckpt", trigger=None)
    assert sorted(map(tuple, out.collect())) == [("1", "Late", None, "7", "b@x"), ("1", "Shipped", dt.date(2026, 1, 8), "7", "b@x")]
    due = [[r.Status for r in sjobs.due_notifications(spark, f"{scratch}/out", n).collect()] for n in range(3)]
    assert due == [[], ["Shipped"], ["Late"]]
