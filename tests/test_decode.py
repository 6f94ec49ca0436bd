"""Stream decoding: routing by tag, typing of fields and the audit of tags."""

from __future__ import annotations

from cartwheel.operators import decode
from tests.helpers import records


def test_routing_and_typing(spark):
    # Made-up payloads covering broken JSON, wrong tags and mistyped fields.
    recs = records(spark, [
        {"OrderID": "1", "CustomerID": "7", "OrderDate": "2025-03-04", "TotalAmount": 59.9, "Status": "Shipped", "record_type": "orders"},
        {"OrderID": "2", "CustomerID": 7, "TotalAmount": "12.5", "record_type": "orders"},
        {"OrderID": "3", "TotalAmount": "NaN", "record_type": "orders"},
        {"OrderID": "4", "record_type": "Orders"},
        '{"OrderID": "5", "record_type": "orders"',
        '[{"OrderID": "6", "record_type": "orders"}]',
        {"OrderDetailID": "9", "OrderID": "1", "Quantity": 2.0, "Subtotal": 3, "record_type": "order_details"},
        {"orderid": "7", "record_type": "orders"},
    ])
    orders = {r.OrderID: r for r in decode.entity(recs, "orders").collect()}
    assert set(orders) == {"1", "2", "3", None}
    assert orders["1"].TotalAmount == 59.9
    assert orders["2"].TotalAmount is None and orders["2"].CustomerID == "7"
    assert orders["3"].TotalAmount is None
    details = decode.entity(recs, "order_details").collect()
    assert len(details) == 1 and details[0].Quantity is None and details[0].Subtotal == 3.0


def test_audit_groups_non_string_tags_under_null(spark):
    recs = records(spark, [
        {"record_type": "orders"}, {"record_type": "orders"}, {"record_type": 5}, {"record_type": None},
        "not json", {"record_type": " orders"}, {"a": 1},
    ])
    audit = {r.record_type: r for r in decode.record_type_audit(recs).collect()}
    assert audit["orders"].records == 2 and audit["orders"].distinct_payloads == 1 and audit["orders"].known
    assert audit[" orders"].known is False
    assert audit[None].records == 4 and audit[None].known is False


def test_latest_version_wins(spark):
    recs = records(spark, [
        {"OrderID": "1", "Status": "Pending", "record_type": "orders"},
        {"OrderID": "1", "Status": "Shipped", "record_type": "orders"},
    ])
    latest = decode.latest_version(decode.entity(recs, "orders"), ["OrderID"]).collect()
    assert [r.Status for r in latest] == ["Shipped"]
