"""The master-data load and the daily load from CSV files on disk."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from cartwheel import jobs
from tests.test_small_shop import write_shop


def test_master_data_from_csv_extracts(spark, scratch):
    # Made-up extracts: quoted commas, quotes and line breaks, empty fields, another column order, no suppliers.
    files = {
        "shop_customers": 'CustomerID,Name,Email,Address,SignupDate\n007,"Ann ""A""",,"1 Road,\nTown",2026-1-5\n8, Bo ,"",x,soon\n',
        "shop_products": "Name,ProductID,Category,Price\nPen,P1,Art,N/A\nCup,P2,Art,2.50\n",
        "product_supply": "ProductSupplierID,ProductID,SupplierID\n1,P1,S1\n2,P1,S2\n",
    }
    for name, text in files.items():
        Path(scratch, f"{name}.csv").write_text(text)
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in jobs.load_csv_extracts(spark, scratch).collect()}
    assert {table for table, _ in report} == {"dim_customers", "dim_products", "product_suppliers"}
    assert report["dim_customers", "CustomerID"] == (2, 2, 2, 0)
    assert report["dim_customers", "Email"] == (2, 0, 0, 0)
    assert report["dim_customers", "SignupDate"] == (2, 1, 1, 1)
    assert report["dim_products", "ProductID"] == (3, 3, 2, 0)
    assert report["dim_products", "Price"] == (3, 1, 1, 2)


def test_a_day_loaded_twice_from_csv_files_adds_nothing(spark, scratch):
    folder = write_shop(spark, f"{scratch}/shop")
    # Made-up feeds: two versions of an order, two lines of one promotion, and a stock reading.
    feeds = {
        "orders": "OrderID,CustomerID,OrderDate,TotalAmount,Status\nO1,C1,2026-01-05,5,Pending\nO1,C1,2026-01-05,6,Shipped\n,C1,,,\n",
        "order_promotions": "OrderPromotionID,OrderID,PromotionID,DiscountApplied\nR1,O1,1,1\nR1,O1,2,0.5\n",
        "inventory": "InventoryID,ProductID,StockLevel,LastUpdated\nI1,P1,3,2026-01-05 10:00:00\n",
    }
    for feed, text in feeds.items():
        Path(folder, "feeds", feed).mkdir(parents=True)
        Path(folder, "feeds", feed, "a.csv").write_text(text)
    for _ in range(2):
        loaded = jobs.daily_load(spark, folder, root=f"{scratch}/run").collect()
        assert [(r.OrderID, r.ProductID, r.PromoID, float(r.TotalAmount), r.OrderStatus) for r in loaded] == [("O1", None, "2", 6.0, "Shipped")]
        assert spark.read.parquet(f"{scratch}/run/warehouse/fact_inventory").count() == 4  # two catalogue rows by two suppliers


def test_later_days_and_corrected_files_change_the_warehouse(spark, scratch):
    folder = write_shop(spark, f"{scratch}/shop")

    def load(day: int, **feeds: str) -> set[tuple]:
        """Load one day's made-up feeds; the orders then in the warehouse."""
        where = f"{scratch}/day{len(list(Path(scratch).iterdir()))}"
        Path(where).mkdir()
        for table in Path(folder).glob("*.parquet"):
            Path(where, table.name).symlink_to(table)
        for feed, text in feeds.items():
            Path(where, "feeds", feed).mkdir(parents=True)
            Path(where, "feeds", feed, "a.csv").write_text(text)
        rows = jobs.daily_load(spark, where, root=f"{scratch}/run", load_date=dt.date(2026, 1, day)).collect()
        assert len({(r.OrderID, r.ProductID) for r in rows}) == len(rows)
        return {(r.OrderID, r.OrderStatus, r.PaymentMethod) for r in rows}

    head, paid = "OrderID,CustomerID,OrderDate,TotalAmount,Status\n", "PaymentID,OrderID,PaymentMethod,PaymentStatus,Amount\n"
    assert load(5, orders=f"{head}O1,C1,2026-01-05,5,Pending\nO2,C1,2026-01-05,6,Pending\n") == {("O1", "Pending", None), ("O2", "Pending", None)}
    second = {"orders": f"{head}O1,C1,2026-01-05,5,Shipped\nO3,C1,2026-01-06,7,Pending\n", "payments": f"{paid}P1,O2,PayPal,Paid,6\n"}
    after = {("O1", "Shipped", None), ("O2", "Pending", "PayPal"), ("O3", "Pending", None)}
    assert load(6, **second) == after and load(6, **second) == after
    assert load(5, orders=f"{head}O1,C1,2026-01-05,5,Pending\n") == after - {("O2", "Pending", "PayPal")}  # O2 is withdrawn
    assert load(6, payments=f"{paid}P2,O1,PayPal,Paid,5\n") == {("O1", "Pending", "PayPal")}


def test_a_missing_column_stops_only_the_tables_that_need_it(spark, scratch):
    from cartwheel.plans.master_data import TABLES
    from cartwheel.schemas import EXTRACT_COLUMNS

    for name, columns in EXTRACT_COLUMNS.items():
        folder = f"{scratch}/{name}"
        for other, own in EXTRACT_COLUMNS.items():
            kept = own[:-1] if other == name else own
            spark.createDataFrame([("1",) * len(kept)], ", ".join(f"{c} string" for c in kept)).write.parquet(f"{folder}/{other}.parquet")
        built = {r.table_name for r in jobs.load_master_data(spark, folder).collect()}
        assert built == {table for table, (needs, *_) in TABLES.items() if name not in needs}, name
