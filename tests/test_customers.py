"""Customers with several accounts, and customers who ask to be forgotten, on small made-up tables."""

from __future__ import annotations

import datetime as dt

from cartwheel import schemas
from cartwheel.operators.accounts import customer_accounts, same_person
from cartwheel.plans import erasure, ingest

ACCOUNT = "CustomerID string, Name string, Address string"


def test_accounts_of_one_person_are_found(spark):
    rows = [  # made up for the test
        ("5", "Norta Taqui", "738 Fernhill Road, Pellham, 39363"), ("7", "NOTA TAQUI", "738 Fernhill Road, Pellham,"),
        ("3", "Nota  Taqi", "738 fernhill road, Pelham, 39363"), ("4", "Norta Taqui", "12 Copper Road, Ravensgate, 15741"),
        ("6", "Marka Quitas", "738 Fernhill Road, Pellham, 39363"), ("1", None, "1 Mill Road"), ("2", None, "1 Mill Road"),
        ("8", "Ann Lee", " "), ("9", "Ann Lee", ""), ("A", "Li", "-"), ("B", "li", " - "),
    ]
    got = {r.CustomerID: r.person for r in same_person(spark.createDataFrame(rows, ACCOUNT)).collect()}
    alone = {c: c for c in "12346789A"}
    assert got == alone | {"5": "3", "7": "3", "B": "A"}
    assert same_person(spark.createDataFrame([], ACCOUNT)).count() == 0


def test_a_crowded_address_keeps_its_people_apart(spark):
    names = [f"{a}{b}{c} {d}{a}" for a in ("Nor", "Mar", "Ek") for b in ("tadu", "vofen", "quil") for c in ("x", "mar") for d in ("Belu", "Sogrim")]
    rows = [(f"{n:03d}", name, "1 Long Street, Pellham") for n, name in enumerate(names)]
    copies = [(f"D{i}", name.upper()[:2] + name.upper()[3:], "1 Long Street,") for i, name, _ in rows]
    got = {r.CustomerID: r.person for r in same_person(spark.createDataFrame(rows + copies, ACCOUNT)).collect()}
    assert all(got[f"D{i}"] == got[i] for i, _, _ in rows) and len(set(got.values())) == len(names)


def test_an_account_has_its_smallest_name_and_address(spark):
    rows = [("1", "B", None), ("1", "A", "y"), ("1", None, "x"), ("2", None, None)]
    assert {tuple(r) for r in customer_accounts(spark.createDataFrame(rows, ACCOUNT)).collect()} == {("1", "A", "x"), ("2", None, None)}


def test_forgotten_customers_leave_the_figures_alone(spark, scratch):
    ids = ["17", "17", "7", " 7", None, "1"]
    sales = spark.createDataFrame([(str(n), c, n * 1.5) for n, c in enumerate(ids)], "OrderID string, CustomerID string, TotalAmount double")
    for name in ("dim_customers", "entity_orders", "fact_orders"):
        erasure.store_table(sales, f"{scratch}/0", name)
    fields = schemas.FEED_HEADERS["orders"]
    archived = spark.createDataFrame([tuple(c if f == "CustomerID" else None for f in fields) for c in ids], ", ".join(f"{f} string" for f in fields))
    typed = archived.select(*[archived[f.name].cast(f.dataType) for f in ingest.archive_schema("orders") if f.name in fields])
    for day in (3, 14):
        ingest.archive_write(typed, "orders", f"{scratch}/0/archive", dt.date(2026, 3, day))
    named = spark.createDataFrame([("17",), ("7",), ("7",), (None,), ("99",)], "CustomerID string")

    def run(n):
        report = erasure.forget_customers(spark, f"{scratch}/{n}", named, f"{scratch}/{n + 1}")
        return {r.table_name: (r.rows, r.forgotten) for r in report.collect()}

    def stored(n):
        return {name: sorted(map(repr, erasure.stored_table(spark, f"{scratch}/{n}", name).collect())) for name in erasure.TABLES}

    assert run(0) == {"dim_customers": (3, 3), "entity_orders": (6, 3), "fact_orders": (6, 3), "archived_orders": (12, 6)}
    assert run(1) == {"dim_customers": (3, 0), "entity_orders": (6, 0), "fact_orders": (6, 0), "archived_orders": (12, 0)}
    assert stored(1) == stored(2)
    orders = erasure.stored_table(spark, f"{scratch}/1", "entity_orders").collect()
    assert {(r.OrderID, r.CustomerID, r.TotalAmount) for r in orders} == {(str(n), c if c in (" 7", "1") else None, n * 1.5) for n, c in enumerate(ids)}
    assert {(r.month, r.day) for r in erasure.stored_table(spark, f"{scratch}/1", "archived_orders").collect()} == {("03", "03"), ("03", "14")}
