"""A shop of a few made-up rows, with every report's expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from decimal import Decimal as D

import pytest

from cartwheel import jobs, schemas
from cartwheel.operators import decode, validation
from cartwheel.plans import ingest, master_data

DAY = dt.date(2026, 1, 5)
RECORDS = [
    {"record_type": "orders", "OrderID": "O1", "CustomerID": "C1", "OrderDate": "2026-01-05", "TotalAmount": 99.0, "Status": "Pending"},
    {"record_type": "orders", "OrderID": "O1", "CustomerID": "C1", "OrderDate": "2026-01-05", "TotalAmount": 30.0, "Status": "Shipped"},
    {"record_type": "orders", "OrderID": "O2", "CustomerID": "C1", "OrderDate": "2026-01-05", "TotalAmount": 10.5, "Status": "Canceled"},
    {"record_type": "orders", "OrderID": "O3", "CustomerID": None, "OrderDate": "junk", "TotalAmount": "12", "Status": "Pending"},
    {"record_type": "order_details", "OrderDetailID": "D1", "OrderID": "O1", "ProductID": "P1", "Quantity": 2, "Subtotal": 20.0},
    {"record_type": "order_details", "OrderDetailID": "D1", "OrderID": "O1", "ProductID": "P1", "Quantity": 2, "Subtotal": 20.0},
    {"record_type": "order_details", "OrderDetailID": "D2", "OrderID": "O1", "ProductID": "P2", "Quantity": 1, "Subtotal": 15.0},
    {"record_type": "order_details", "OrderDetailID": "D3", "OrderID": "O9", "ProductID": "P3", "Quantity": 1, "Subtotal": 5.0},
    {"record_type": "order_promotions", "OrderPromotionID": "R1", "OrderID": "O1", "PromotionID": "1", "DiscountApplied": 5.0},
    {"record_type": "order_promotions", "OrderPromotionID": "R2", "OrderID": "O1", "PromotionID": "2", "DiscountApplied": 1.0},
    {"record_type": "payments", "PaymentID": "Y1", "OrderID": "O1", "PaymentMethod": "PayPal", "PaymentStatus": "Paid", "Amount": 30.0},
    {"record_type": "payments", "PaymentID": "Y2", "OrderID": "O2", "PaymentMethod": "PayPal", "PaymentStatus": "Paid", "Amount": 4.0},
    {"record_type": "order_status_history", "OrderStatusID": "S1", "OrderID": "O1", "Status": "Pending", "StatusDate": "2026-01-05"},
    {"record_type": "order_status_history", "OrderStatusID": "S2", "OrderID": "O1", "Status": "Shipped", "StatusDate": "2026-01-08"},
    {"record_type": "order_status_history", "OrderStatusID": "S3", "OrderID": "O1", "Status": "New", "StatusDate": ""},
    {"record_type": "inventory", "InventoryID": "I1", "ProductID": "P1", "StockLevel": 10, "LastUpdated": "2026-01-01 00:00:00"},
    {"record_type": "inventory", "InventoryID": "I2", "ProductID": "P1", "StockLevel": -2, "LastUpdated": "2026-01-02 10:00:00"},
    {"record_type": "inventory", "InventoryID": "I3", "ProductID": "P2", "StockLevel": None, "LastUpdated": ""},
]
EXTRACTS = {
    "shop_customers": [("C1", "Ann", None, "Here 1", "2025-12-01")],
    "shop_products": [("P1", "Pen", "Books", "10.00"), ("P1", "Pen", "Art", "11"), ("P2", "Cup", None, "N/A"), ("P3", "Mat", "Home", "5")],
    "shop_suppliers": [("S1", "One", None), ("S2", "Two", None)],
    "product_supply": [("B1", "P1", "S2"), ("B2", "P1", "S1")],
    "promo_campaigns": [("1", "5", "2026-01-01", "2026-01-31", "Flash Deal"), ("1", "x", " 2026-1-1 ", "2026-02-30", "Early"), ("2", "1.005", "", None, "Holiday Sale")],
    "shipment_extract": [("H1", "O1", "Fast", "T1", "Delivered", "2026-01-09"), ("H2", "O8", "Fast", "T2", "Shipped", None)],
}


def write_shop(spark, folder, parts=1, **changed):
    """The tables as Parquet; the record stream in as many part files as asked for."""
    start = dt.datetime(2026, 1, 6)
    rows = [(f"{i:024d}", "1", start + dt.timedelta(minutes=i), bytearray(json.dumps(r).encode())) for i, r in enumerate(RECORDS)]
    spark.createDataFrame(rows, schemas.STREAM_RECORDS).repartition(parts).write.parquet(f"{folder}/stream_records.parquet")
    for name, extract in {**EXTRACTS, **changed}.items():
        if extract is not None:
            frame = extract if hasattr(extract, "write") else spark.createDataFrame(extract, schemas.extract_schema(name))
            frame.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def shop(spark):
    return write_shop(spark, tempfile.mkdtemp(prefix="cartwheel-test-"), parts=3)


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


EXPECTED = {
    "order_totals": [("O1", D(35), D(6), D(29), D(30), D(1)), ("O2", D(0), D(0), D(0), D("10.5"), D("10.5")), ("O3", D(0), D(0), D(0), None, None)],
    "payment_reconciliation": [("O2", D("10.5"), 1, D(4), D("-6.5")), ("O3", None, 0, None, None)],
    "order_status_timeline": [
        ("S1", "O1", "Pending", DAY, 2, "New", None, False), ("S2", "O1", "Shipped", dt.date(2026, 1, 8), 3, "Pending", 3, True),
        ("S3", "O1", "New", None, 1, None, None, False),
    ],
    "price_order_lines": [
        ("D1", "O1", "P1", 2, D(10), D(20), D(20), D(0)), ("D1", "O1", "P1", 2, D(11), D(22), D(20), D(-2)),
        ("D2", "O1", "P2", 1, None, None, D(15), None), ("D3", "O9", "P3", 1, D(5), D(5), D(5), D(0)),
    ],
    "unmatched_child_records": [("order_details", "D3", "O9"), ("shipments", "H2", "O8")],
    "latest_stock_levels": [("P1", "I2", -2, dt.datetime(2026, 1, 2, 10), 2), ("P2", "I3", None, None, 1)],
    "inventory_report": [("S1", "Art", 1, -2), (None, None, 1, None)],
    "promotion_report": [("Early", 1, D(5), D(30))],
    "customer_behavior": [("C1", 2, D("40.5"), 20.25, DAY, DAY), (None, 1, None, None, None, None)],
    "revenue_by_category": [("Art", D(20), 0.5), ("Home", D(5), 0.125), (None, D(15), 0.375)],
    "orders_over_time": [(DAY, 2)],
    "dim_promotions": [
        ("1", D(5), dt.date(2026, 1, 1), dt.date(2026, 1, 31), "Flash Deal"), ("1", None, dt.date(2026, 1, 1), None, "Early"),
        ("2", D("1.01"), None, None, "Holiday Sale"),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_equals_the_rows_worked_out_by_hand(spark, shop, name):
    assert rows(getattr(jobs, name)(spark, shop)) == sorted(EXPECTED[name], key=repr)


def test_stream_jobs_read_a_table_of_several_files(spark, shop):
    counts = {r.record_type: r.records for r in jobs.stream_demultiplex(spark, shop).collect()}
    audit = {r.record_type: r.records for r in jobs.stream_record_audit(spark, shop).where("known").collect()}
    assert {k: v for k, v in counts.items() if v} == audit and sum(audit.values()) == len(RECORDS)
    assert rows(jobs.stream_fact_orders(spark, shop)) == rows(jobs.fact_orders(spark, shop))
    assert rows(jobs.stream_fact_inventory(spark, shop)) == rows(jobs.fact_inventory(spark, shop))
    facts = dict(rows(jobs.stream_to_facts(spark, shop)))
    assert jobs.fact_orders(spark, shop).count() in facts.values()
    for made in (jobs.stream_dashboard(spark, shop), jobs.stream_warehouse(spark, shop)):
        assert made.count() > 0


@pytest.mark.parametrize("payload, order_id", [
    ('{"record_type":"orders","OrderID":7.10}', "7.10"), ('{"record_type":"orders","OrderID" : 1e3 }', "1e3"),
    ('{"record_type":"orders","OrderID":"say \\"OrderID\\": 7.10"}', 'say "OrderID": 7.10'),
    ("{'record_type':'orders','OrderID':'1'}", None), ('{"record_type":"orders","OrderID":"1"} more', None),
    ('{"record_type":"orders","OrderID":"1"}{"record_type":"orders"}', None), ('{"record_type":"orders","OrderID":"1"},{"a":1}', None),
    ('{"record_type":"orders","OrderID":"1"}]', None), ('{"record_type":"orders","OrderID":1.2.3}', None), ('[{"record_type":"orders","OrderID":"1"}]', None),
])
def test_only_a_single_json_object_is_a_record(spark, payload, order_id):
    record = spark.createDataFrame([("1", "1", dt.datetime(2026, 1, 1), bytearray(payload.encode()))], schemas.STREAM_RECORDS)
    assert [r.OrderID for r in decode.entity(record, "orders").collect()] == ([order_id] if order_id else [])
    assert [r.known for r in decode.record_type_audit(record).collect()] == [order_id is not None]


def feed(spark, files):
    lines = [("orders", name, i + 1, line) for name, text in files.items() for i, line in enumerate(text)]
    return spark.createDataFrame(lines, "feed string, file_name string, line_no bigint, line string")


def test_fields_follow_each_files_own_header(spark, scratch):
    lines = feed(spark, {
        "a": ["OrderID,CustomerID,OrderDate,TotalAmount,Status", "1,2,2026-01-01,5,Pending"],
        "b": ["CustomerID, OrderID,Status,TotalAmount", "2,1,Pending,5,extra", "2,,Pending,5"],
    })
    assert rows(validation.validated(lines, "orders")) == [("a", 2, "1", "2", "2026-01-01", 5.0, "Pending"), ("b", 2, "1", "2", None, 5.0, "Pending")]
    assert rows(validation.rejected_records(lines), "file_name", "line_no", "failed_check") == [("b", 3, "OrderID")]


def test_a_rerun_without_rows_clears_the_load_dates_partition(spark, scratch):
    header = "OrderID,CustomerID,OrderDate,TotalAmount,Status"
    both = feed(spark, {"a": [header, "1,2,2026-01-01,5,Pending", "x"]})
    assert rows(ingest.ingest_feeds(spark, both, scratch, DAY)) == [("orders", 1, 1)]
    assert rows(ingest.ingest_feeds(spark, feed(spark, {"a": [header]}), scratch, DAY)) == [("orders", 0, 0)]
    assert ingest.read_archive(spark, f"{scratch}/archive", "orders").count() == 0
    assert spark.read.parquet(f"{scratch}/rejects").count() == 0


def test_master_data_load_goes_on_past_a_bad_extract(spark, scratch):
    no_price = spark.createDataFrame([("P1", "Pen", "Art")], "ProductID string, Name string, Category string")
    folder = write_shop(spark, scratch, shop_products=no_price, shop_customers=[], shop_suppliers=None)
    assert dict(rows(jobs.load_master_data(spark, folder))) == {"dim_customers": 0, "dim_promotions": 3, "shipments": 2, "product_suppliers": 2}


def test_staged_extracts_are_written_by_load_date(spark, shop):
    for job in (jobs.stage_shipments, jobs.stage_product_suppliers):
        staged = job(spark, shop)
        assert staged.count() == 2 and all("year=2026/month=12/day=31" in f for f in staged.inputFiles())
    assert master_data.partition_path("r", DAY) == "r/year=2026/month=01/day=05"
