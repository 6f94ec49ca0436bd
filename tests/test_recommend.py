"""Recommendations against a brute-force computation in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

from cartwheel import jobs
from cartwheel.operators import decode, recommend
from tests.helpers import extract, records


def brute_force(orders, details, products, k):
    latest = {}
    for o in orders:
        if o.OrderID is None:
            continue
        key = (o.arrival_ts, o.sequence_number)
        if o.OrderID not in latest or key > latest[o.OrderID][0]:
            latest[o.OrderID] = (key, o.CustomerID)
    bought = set()
    for d in details:
        if d.OrderID in latest and d.ProductID is not None and latest[d.OrderID][1] is not None:
            bought.add((latest[d.OrderID][1], d.ProductID))
    cats = {}
    for p in products:
        if p.Category is not None:
            cats[p.ProductID] = min(cats.get(p.ProductID, p.Category), p.Category)
    buyers = Counter(p for _, p in bought if p in cats)
    owned = defaultdict(Counter)
    for c, p in bought:
        if p in cats:
            owned[c][cats[p]] += 1
    out = set()
    for c, per in owned.items():
        fav = sorted(per.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        ranked = sorted((p for p in buyers if cats[p] == fav), key=lambda p: (-buyers[p], p))
        fresh = [p for p in ranked if (c, p) not in bought][:k]
        out |= {(c, p, fav, buyers[p], i + 1) for i, p in enumerate(fresh)}
    return out


def test_matches_brute_force(spark, smoke):
    recs = spark.read.parquet(f"{smoke}/stream_records.parquet")
    orders, details = decode.entity(recs, "orders"), decode.entity(recs, "order_details")
    products = spark.read.parquet(f"{smoke}/shop_products.parquet")
    got = {tuple(r) for r in recommend.product_recommendations(orders, details, products, 3).collect()}
    assert got == brute_force(orders.collect(), details.collect(), products.collect(), 3)
    assert got


def test_small_case(spark):
    # Made-up history: customer c1 bought p1 and p2 (Home), c2 bought p1 and p3 (Home), c3 bought p4 (Books).
    recs = records(spark, [
        {"OrderID": "o1", "CustomerID": "c1", "record_type": "orders"},
        {"OrderID": "o2", "CustomerID": "c2", "record_type": "orders"},
        {"OrderID": "o3", "CustomerID": "c3", "record_type": "orders"},
        {"OrderDetailID": "1", "OrderID": "o1", "ProductID": "p1", "record_type": "order_details"},
        {"OrderDetailID": "2", "OrderID": "o1", "ProductID": "p2", "record_type": "order_details"},
        {"OrderDetailID": "3", "OrderID": "o2", "ProductID": "p1", "record_type": "order_details"},
        {"OrderDetailID": "4", "OrderID": "o2", "ProductID": "p3", "record_type": "order_details"},
        {"OrderDetailID": "5", "OrderID": "o3", "ProductID": "p4", "record_type": "order_details"},
    ])
    products = extract(spark, "shop_products", [("p1", "", "Home", "1"), ("p2", "", "Home", "1"),
                                                ("p3", "", "Home", "1"), ("p4", "", "Books", "1")])
    got = {(r.CustomerID, r.ProductID, r.rank) for r in recommend.product_recommendations(
        decode.entity(recs, "orders"), decode.entity(recs, "order_details"), products, 2).collect()}
    assert got == {("c1", "p3", 1), ("c2", "p2", 1)}


def test_job_runs(spark, smoke):
    assert jobs.product_recommendations(spark, smoke).columns == ["CustomerID", "ProductID", "Category", "buyers", "rank"]
