"""Report edge cases on small made-up inputs."""

from __future__ import annotations

from cartwheel.operators import decode, dimensions, facts, reports
from tests.helpers import extract, records


def grain_of(spark, payloads):
    recs = records(spark, payloads)
    ship = dimensions.stage_shipments(extract(spark, "shipment_extract", []))
    return facts.order_grain(decode.entity(recs, "orders"), decode.entity(recs, "order_details"),
                             decode.entity(recs, "order_promotions"), decode.entity(recs, "payments"), ship), recs


def test_kpis_count_each_order_once(spark):
    grain, _ = grain_of(spark, [
        {"OrderID": "1", "TotalAmount": 10.0, "Status": "Pending", "record_type": "orders"},
        {"OrderID": "1", "TotalAmount": 12.0, "Status": "Shipped", "record_type": "orders"},
        {"OrderID": "2", "TotalAmount": -2.5, "record_type": "orders"},
        {"OrderID": "3", "TotalAmount": "7", "record_type": "orders"},
        {"OrderDetailID": "a", "OrderID": "1", "ProductID": "p", "record_type": "order_details"},
        {"OrderDetailID": "b", "OrderID": "1", "ProductID": "q", "record_type": "order_details"},
    ])
    k = reports.kpi_summary(grain).first()
    assert str(k.total_revenue) == "9.50" and k.total_orders == 3 and abs(k.average_order_value - 9.5 / 3) < 1e-12


def test_kpis_without_orders_or_amounts(spark):
    empty, _ = grain_of(spark, [{"InventoryID": "i", "record_type": "inventory"}])
    k = reports.kpi_summary(empty).first()
    assert k.total_revenue is None and k.total_orders == 0 and k.average_order_value is None
    no_amount, _ = grain_of(spark, [{"OrderID": "1", "record_type": "orders"}])
    k = reports.kpi_summary(no_amount).first()
    assert k.total_revenue is None and k.total_orders == 1 and k.average_order_value is None


def test_top_products_ties_sort_as_text(spark):
    payloads = [{"OrderID": str(i), "record_type": "orders"} for i in range(3)]
    for i, p in enumerate(["555", "1182", "555", "1182", "", "9"]):
        payloads.append({"OrderDetailID": str(i), "OrderID": str(i % 3), "ProductID": p, "record_type": "order_details"})
    recs = records(spark, payloads)
    top = reports.top_products(decode.entity(recs, "orders"), decode.entity(recs, "order_details"), k=3).collect()
    assert [(r.ProductID, r.orders, r.rank) for r in top] == [("1182", 2, 1), ("555", 2, 2), ("", 1, 3)]


def test_sales_trends_grains(spark):
    grain, _ = grain_of(spark, [
        {"OrderID": "1", "OrderDate": "2026-01-01", "TotalAmount": 1.0, "record_type": "orders"},
        {"OrderID": "2", "OrderDate": "2025-12-29 08:00", "TotalAmount": 2.0, "record_type": "orders"},
        {"OrderID": "3", "OrderDate": "junk", "TotalAmount": 4.0, "record_type": "orders"},
    ])
    rows = {(r.grain, r.period_start.isoformat()): (r.orders, str(r.revenue)) for r in reports.sales_trends(grain).collect()}
    assert rows[("week", "2025-12-29")] == (2, "3.00")
    assert rows[("year", "2026-01-01")] == (1, "1.00") and rows[("quarter", "2025-10-01")] == (1, "2.00")
    assert sum(v[0] for k, v in rows.items() if k[0] == "month") == 2
