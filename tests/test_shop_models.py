"""Forecast, promotion effect, product history and recommendations on small made-up shops."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from cartwheel import jobs
from cartwheel.operators import affinity, forecast, promotions
from cartwheel.plans.product_history import load_snapshot, on_date, product_history

CATALOGUE = "ProductID string, Category string, Price decimal(10,2), SupplierID string"


def test_history_follows_a_plain_loop(spark, scratch):
    rng, days = np.random.default_rng(4), [dt.date(2026, 3, 28) + dt.timedelta(n) for n in range(6)]
    shops = [{str(p): (rng.choice(["Art", None]), Decimal(int(rng.integers(1, 3))), None) for p in range(12) if rng.random() < 0.8} for _ in days]
    shops[3] = {}

    def load(n):
        load_snapshot(spark.createDataFrame([(p, *v) for p, v in shops[n].items()], CATALOGUE), scratch, days[n])

    want = set()
    for product in {p for shop in shops for p in shop}:
        start = None
        for n, day in enumerate([*days, None]):
            now = shops[n].get(product) if day else "after the last date"
            if start is not None and now != shops[start].get(product):
                want.add((product, *shops[start][product], days[start], day))
                start = None
            if day and now and start is None:
                start = n
    for n in range(len(days)):
        load(n)
    for n in (5, 4, 5):  # loading a date again changes nothing
        load(n)
        if n == 5:
            rows = product_history(spark, scratch)
            assert {tuple(r) for r in rows.collect()} == want and rows.count() == len(want)
    assert {r.ProductID: tuple(r)[1:] for r in on_date(product_history(spark, scratch), days[2]).collect()} == shops[2]


def test_test_weeks_know_nothing_of_later_orders(spark):
    first = dt.date(2025, 1, 1)
    rows = [(first + dt.timedelta(d), 1.0 + d % 7) for d in range(300) for _ in range(5 + 3 * (d % 7))]
    grain = spark.createDataFrame(rows, "OrderDate date, TotalAmount double")
    later = grain.unionByName(spark.createDataFrame([(first + dt.timedelta(299), 900.0)] * 50 + [(None, 1.0)], grain.schema))
    one, two = ({r.day: r for r in forecast.sales_forecast(forecast.daily_sales(g)).collect()} for g in (grain, later))
    assert len(one) == 84 + 28 and min(one) == first + dt.timedelta(300 - 84)
    for day, r in one.items():
        if day <= first + dt.timedelta(299):
            assert r.orders_forecast == pytest.approx(two[day].orders_forecast)
        n = (day - first).days % 7
        assert r.orders_forecast == pytest.approx(5 + 3 * n) and r.revenue_forecast == pytest.approx((5 + 3 * n) * (1 + n))
    assert forecast.sales_forecast(forecast.daily_sales(grain.limit(0))).count() == 0


@pytest.mark.parametrize("effect", [0.0, 20.0])
def test_a_planted_promotion_effect_is_found(spark, effect):
    # Customers differ far more from each other than a promotion changes.
    rng, rows = np.random.default_rng(1), []
    for customer in range(150):
        for promo in (None, None, "1", "2"):
            value = 500.0 * (customer % 7) + rng.normal(0, 10) + (effect if promo == "1" else 0)
            rows.append((f"{customer}-{len(rows)}", str(customer), promo, "2026-02-03", Decimal(f"{value:.2f}")))
    rows += [("x", "new", "1", "2026-02-03", Decimal(1)), ("y", "new", None, "2026-03-03", Decimal(1)), ("z", None, "1", "2026-02-03", Decimal(1))]
    ledger = spark.createDataFrame(rows, "OrderID string, CustomerID string, PromoID string, OrderDate string, lines_subtotal decimal(20,2)")
    gains = promotions.promotion_gains(ledger, spark.createDataFrame([("1", "Sale")], "PromoID string, CampaignType string"))
    got = {r.CampaignType: r for r in promotions.promotion_effect(gains).collect()}
    assert (got["Sale"].promoted, got["Sale"].matched, got[None].promoted) == (151, 150, 150)
    for row, planted in ((got["Sale"], effect), (got[None], 0)):  # twice the interval holds all but one in ten thousand
        assert row.effect_low < row.effect < row.effect_high < row.effect_low + 5 and abs(row.effect - planted) < row.effect_high - row.effect_low
    mean = np.array([r.gain for r in gains.where("CampaignType = 'Sale' and gain is not null").collect()])
    drawn = np.quantile(rng.choice(mean, (20_000, len(mean))).mean(axis=1), [0.025, 0.975])
    assert np.allclose([got["Sale"].effect_low, got["Sale"].effect_high], drawn, atol=0.1 * (drawn[1] - drawn[0]))


def test_recommendations_follow_each_customers_taste(spark, scratch):
    rng, rows = np.random.default_rng(2), set()
    for customer in range(200):  # customers of two kinds, who buy from different halves of the shop
        rows |= {(f"c{customer}", f"p{20 * (customer % 2) + int(n):02d}", dt.date(2026, 1, 1 + i)) for i, n in enumerate(rng.choice(20, 9, replace=False))}
    rows |= {("all", f"p{n:02d}", None) for n in range(40)} | {("once", "p01", None)}
    bought = spark.createDataFrame(sorted(rows, key=str), "CustomerID string, ProductID string, bought date")
    result, report = affinity.recommend_and_test(bought, f"{scratch}/model")
    got, hits = result.collect(), report.first()
    assert {r.CustomerID for r in got} == {c for c, *_ in rows} - {"once"}
    assert len({(r.CustomerID, r.ProductID) for r in got}) == len(got) and [r.ProductID for r in got if r.CustomerID == "all"] == ["p39"]
    learnt = {(r.CustomerID, r.ProductID) for r in affinity.hold_out(bought).where("not held_out").collect()}
    assert not learnt & {(r.CustomerID, r.ProductID) for r in got}
    own = [int(r.CustomerID[1:]) % 2 == int(r.ProductID[1:]) // 20 for r in got if r.CustomerID != "all" and r.rank <= 5]
    assert np.mean(own) > 0.95
    assert hits.hits == sum(r.held_out for r in got) > 1.3 * hits.most_bought_hits and hits.customers == 201


def test_unpaid_orders_and_outages_come_once_over_many_batches(spark, scratch, smoke):
    table = spark.read.parquet(f"{smoke}/stream_records.parquet")
    rows = sorted(table.collect(), key=lambda r: (r.arrival_ts, r.sequence_number))
    found = []
    for at in range(0, len(rows), 1 + len(rows) // 4):
        spark.createDataFrame(rows[at : at + 1 + len(rows) // 4], table.schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in/stream_records.parquet")
        found.append({tuple(r) for r in jobs.unpaid_orders(spark, f"{scratch}/in", f"{scratch}/unpaid").collect()})
        outages = jobs.stream_outages(spark, f"{scratch}/in", f"{scratch}/outages")
    whole = jobs.unpaid_orders(spark, smoke)
    assert found[0] <= found[1] <= found[2] <= found[3] and found[0] < found[3] == {tuple(r) for r in whole.collect()}
    assert {tuple(r) for r in outages.collect()} == {tuple(r) for r in jobs.stream_outages(spark, smoke).collect()}
