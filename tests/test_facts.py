"""Fact and dimension semantics on small made-up inputs."""

from __future__ import annotations

from cartwheel.operators import decode, dimensions, facts
from tests.helpers import extract, records


def build(spark, payloads, shipments=()):
    recs = records(spark, payloads)
    ship = dimensions.stage_shipments(extract(spark, "shipment_extract", list(shipments)))
    return facts.fact_orders(
        decode.entity(recs, "orders"), decode.entity(recs, "order_details"),
        decode.entity(recs, "order_promotions"), decode.entity(recs, "payments"), ship,
    )


def test_order_without_children_keeps_one_row(spark):
    rows = build(spark, [{"OrderID": "1", "CustomerID": "7", "OrderDate": "2025-03-04", "TotalAmount": 5.0, "Status": "Pending", "record_type": "orders"}]).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.ProductID is None and r.PromoID is None and r.PaymentMethod is None and r.DateID == 20250304


def test_two_products_two_promotions_two_payments(spark):
    o = {"OrderID": "1", "CustomerID": "7", "OrderDate": "2025-3-4 10:00", "TotalAmount": 9.999, "Status": "Shipped", "record_type": "orders"}
    kids = [
        {"OrderDetailID": "d1", "OrderID": "1", "ProductID": "10", "Quantity": 1, "Subtotal": 1.0, "record_type": "order_details"},
        {"OrderDetailID": "d2", "OrderID": "1", "ProductID": "9", "Quantity": 1, "Subtotal": 1.0, "record_type": "order_details"},
        {"OrderDetailID": "d3", "OrderID": "1", "ProductID": "9", "Quantity": 1, "Subtotal": 1.0, "record_type": "order_details"},
        {"OrderPromotionID": "p2", "OrderID": "1", "PromotionID": "B", "DiscountApplied": 2.0, "record_type": "order_promotions"},
        {"OrderPromotionID": "p10", "OrderID": "1", "PromotionID": "A", "DiscountApplied": 1.005, "record_type": "order_promotions"},
        {"PaymentID": "y2", "OrderID": "1", "PaymentMethod": "PayPal", "PaymentStatus": "Paid", "Amount": 1.0, "record_type": "payments"},
        {"PaymentID": "y1", "OrderID": "1", "PaymentMethod": "Credit Card", "PaymentStatus": "Pending", "Amount": 1.0, "record_type": "payments"},
        {"PaymentID": "y9", "OrderID": "2", "PaymentMethod": "Credit Card", "PaymentStatus": "Pending", "Amount": 1.0, "record_type": "payments"},
    ]
    ships = [("s2", "1", "C", "T", "Delivered", "2025-03-09"), ("s1", "1", "C", "T", "Delivered", "2025/03/08")]
    rows = sorted(build(spark, kids + [o], ships).collect(), key=lambda r: r.ProductID)
    assert [r.ProductID for r in rows] == ["10", "9"]
    for r in rows:
        # 'p10' sorts before 'p2' as text.
        assert r.PromoID == "A" and str(r.DiscountApplied) == "1.01"
        assert r.PaymentMethod == "Credit Card"
        # The lowest shipment's date has slashes, so it is NULL.
        assert r.DeliveryDate is None
        assert str(r.TotalAmount) == "10.00" and r.DateID == 20250304


def test_null_and_empty_products_are_distinct(spark):
    o = {"OrderID": "1", "record_type": "orders"}
    kids = [
        {"OrderDetailID": "a", "OrderID": "1", "ProductID": "", "record_type": "order_details"},
        {"OrderDetailID": "b", "OrderID": "1", "ProductID": None, "record_type": "order_details"},
        {"OrderDetailID": "c", "OrderID": "1", "record_type": "order_details"},
    ]
    rows = build(spark, [o] + kids).collect()
    assert sorted((r.ProductID is None, r.ProductID) for r in rows) == [(False, ""), (True, None)]


def test_products_dimension_fan_out_and_suppliers(spark):
    products = extract(spark, "shop_products", [("1", "A", "Home", " 12.345 "), ("2", "B", "Books", "$3"), ("3", "C", None, "N/A")])
    bridge = extract(spark, "product_supply", [("b1", "1", "s1"), ("b2", "1", "s2"), ("b3", "9", "s3")])
    rows = sorted(dimensions.dim_products(products, bridge).collect(), key=lambda r: (r.ProductID, r.SupplierID or ""))
    assert [(r.ProductID, r.SupplierID) for r in rows] == [("1", "s1"), ("1", "s2"), ("2", None), ("3", None)]
    assert str(rows[0].Price) == "12.35" and rows[2].Price is None
    suppliers = extract(spark, "shop_suppliers", [("s1", "X", "555"), ("s4", "Y", None)])
    assert [r.SupplierID for r in dimensions.dim_suppliers(suppliers, bridge).collect()] == ["s1"]


def test_inventory_fact_without_orders(spark):
    recs = records(spark, [
        {"InventoryID": "i1", "ProductID": "1", "StockLevel": 4, "LastUpdated": "2025-03-04 10:11:12.5", "record_type": "inventory"},
        {"InventoryID": "i2", "ProductID": "zz", "StockLevel": 4, "LastUpdated": "", "record_type": "inventory"},
    ])
    dim = dimensions.dim_products(
        extract(spark, "shop_products", [("1", "A", "Home", "1")]),
        extract(spark, "product_supply", [("b1", "1", "s1"), ("b2", "1", "s2")]),
    )
    rows = facts.fact_inventory(decode.entity(recs, "inventory"), dim).collect()
    assert sorted((r.InventoryID, r.SupplierID) for r in rows if r.SupplierID) == [("i1", "s1"), ("i1", "s2")]
    unknown = [r for r in rows if r.InventoryID == "i2"]
    assert len(unknown) == 1 and unknown[0].SupplierID is None and unknown[0].LastUpdated is None


def test_calendar_weeks(spark):
    recs = records(spark, [{"OrderID": "1", "OrderDate": "2026-06-01", "record_type": "orders"},
                           {"OrderID": "2", "OrderDate": "junk", "record_type": "orders"}])
    cal = dimensions.dim_time(decode.entity(recs, "orders"))
    rows = {r.Date.isoformat(): r for r in cal.collect()}
    assert len(rows) == 365
    assert rows["2026-01-01"].Week == 1 and rows["2026-12-31"].Week == 53 and rows["2026-12-31"].DateID == 20261231
