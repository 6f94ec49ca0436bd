"""Feed validation: acceptance, typing and the first failed check of each line."""

from __future__ import annotations

from cartwheel import schemas
from cartwheel.operators import validation
from tests.helpers import feed_lines


def checked(spark, feed, lines):
    df = validation.check_feed(feed_lines(spark, feed, lines), feed)
    return {r.line_no: r for r in df.collect()}


def test_orders_rules(spark):
    rows = checked(spark, "orders", [
        "1,7,2025-03-04,59.90,Shipped,extra",
        "2,7,2025-03-04",
        "3,7,2025-03-04,,Pending",
        "4, ,2025-03-04,5,Pending",
        "5,7,soon,-3.5,Pending",
        "6,7,2025-03-04,nan,Pending",
        "",
        "\t7 ,7,2025-03-04, 1e3 ,Pending\r",
        "8,7,2025-03-04,inf,Pending",
        ",,2025-03-04,x,Pending",
    ])
    assert rows[2].failed_check is None and rows[2].TotalAmount == 59.90 and rows[2].Status == "Shipped"
    assert rows[3].failed_check is None and rows[3].TotalAmount == 0.0 and rows[3].Status is None
    assert rows[4].failed_check == "TotalAmount"
    assert rows[5].failed_check == "CustomerID"
    assert rows[6].failed_check is None and rows[6].TotalAmount == -3.5 and rows[6].OrderDate == "soon"
    assert rows[7].failed_check == "TotalAmount"
    assert rows[8].failed_check == "OrderID"
    assert rows[9].failed_check is None and rows[9].OrderID == "7" and rows[9].TotalAmount == 1000.0
    assert rows[10].failed_check == "TotalAmount"
    # A bad number is reported ahead of missing IDs.
    assert rows[11].failed_check == "TotalAmount"


def test_order_details_rules(spark):
    rows = checked(spark, "order_details", ["1,1,9,2.0,10", "2,1,,2,10", "3,1,9", "4,1,9,-1,x", ",1,9,1,1"])
    assert rows[2].failed_check == "Quantity"
    assert rows[3].failed_check is None and rows[3].ProductID == "" and rows[3].Quantity == 2
    assert rows[4].failed_check is None and rows[4].Quantity == 0 and rows[4].Subtotal == 0.0
    assert rows[5].failed_check == "Subtotal"
    assert rows[6].failed_check == "OrderDetailID"


def test_status_history_rules(spark):
    rows = checked(spark, "order_status_history", [
        "1,1,Pending,2025-3-4", "2,1,Pending,2025-02-30", "3,1,Pending,2025-03-04 10:00", "4,1,Pending,", "5,,Pending,2025-03-04",
    ])
    assert rows[2].failed_check is None and rows[2].StatusDate == "2025-3-4"
    assert rows[3].failed_check == "StatusDate"
    assert rows[4].failed_check == "StatusDate"
    assert rows[5].failed_check == "StatusDate"
    assert rows[6].failed_check == "OrderID"


def test_promotions_payments_inventory_rules(spark):
    promo = checked(spark, "order_promotions", ["1,,3,5.0", "2,1,,5.0"])
    assert promo[2].failed_check is None and promo[2].OrderID == ""
    assert promo[3].failed_check == "PromotionID"
    pay = checked(spark, "payments", [",1,PayPal,Paid,5", "1,2,PayPal"])
    assert pay[2].failed_check == "PaymentID"
    assert pay[3].failed_check is None and pay[3].Amount == 0.0 and pay[3].PaymentStatus is None
    inv = checked(spark, "inventory", ["1,9,40,2025-03-04 10:11:12.999999", "2,9,40", "3,9,,x", "4,9,-5,"])
    assert inv[2].failed_check is None and inv[2].LastUpdated == "2025-03-04 10:11:12"
    assert inv[3].failed_check == "LastUpdated"
    assert inv[4].failed_check == "StockLevel"
    assert inv[5].failed_check is None and inv[5].StockLevel == -5 and inv[5].LastUpdated == ""


def test_accepted_plus_rejected_covers_every_data_line(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/feed_lines.parquet")
    counts = {r.feed: (r.accepted, r.rejected) for r in validation.feed_counts(lines).collect()}
    data_lines = {r.feed: r["count"] for r in lines.filter("line_no > 1").groupBy("feed").count().collect()}
    assert set(counts) == set(data_lines)
    for feed, (acc, rej) in counts.items():
        assert acc + rej == data_lines[feed]
    rejected = validation.rejected_records(lines)
    assert rejected.count() == sum(r for _, r in counts.values())
    assert rejected.filter("line_no = 1").count() == 0


def test_header_only_feed_gets_a_row(spark):
    lines = feed_lines(spark, "payments", [])
    assert [tuple(r) for r in validation.feed_counts(lines).collect()] == [("payments", 0, 0)]


def test_a_line_is_split_once_however_many_checks_read_it(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/feed_lines.parquet")
    for feed in schemas.FEEDS:
        plan = validation.validated(lines, feed)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("split(") == 2, feed  # the header line and the data line
