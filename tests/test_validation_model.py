"""Feed validation against an independent plain-Python model, over generated lines."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

import pytest

from cartwheel.operators import validation
from tests.helpers import feed_lines

HEADERS = {
    "orders": ["OrderID", "CustomerID", "OrderDate", "TotalAmount", "Status"],
    "order_details": ["OrderDetailID", "OrderID", "ProductID", "Quantity", "Subtotal"],
    "order_status_history": ["OrderStatusID", "OrderID", "Status", "StatusDate"],
    "order_promotions": ["OrderPromotionID", "OrderID", "PromotionID", "DiscountApplied"],
    "payments": ["PaymentID", "OrderID", "PaymentMethod", "PaymentStatus", "Amount"],
    "inventory": ["InventoryID", "ProductID", "StockLevel", "LastUpdated"],
}

NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
INTEGER = re.compile(r"[+-]?\d+")
YMD = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2})")
WS = " \t\n\r\x0b\x0c"

# Field values chosen to sit on the edges of the rules.
TOKENS = [
    "", " ", "\t", "1", "-3", "+4", "007", "2.0", "2.", ".5", "1e3", "1E-2", "1e999", "nan", "inf",
    "-inf", "NaN", "12.345", "abc", "2025-3-4", "2025-02-30", "2025-03-04 10:00", "2024-02-29",
    "2025-03-04 10:11:12.123456", "99999999999", "2147483647", "-2147483648", '"q"', " x ", "9\t",
]


def number(text):
    if text is None:
        return None
    if not NUMBER.fullmatch(text):
        return "bad"
    value = float(text)
    return value if math.isfinite(value) else "bad"


def integer(text):
    if text is None or not INTEGER.fullmatch(text):
        return "bad"
    value = int(text)
    return value if -(2**31) <= value < 2**31 else "bad"


def real_date(text):
    m = YMD.fullmatch(text or "")
    if not m:
        return False
    try:
        dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return False
    return True


def model(feed, line):
    """The first failed check of a data line and its typed fields, by the feed rules."""
    parts = line.strip(WS).split(",")
    f = {n: (parts[i].strip(WS) if i < len(parts) else None) for i, n in enumerate(HEADERS[feed])}

    def empty(k):
        return f[k] is None or f[k] == ""

    typed = dict(f)
    fail = None
    if feed == "orders":
        amount = 0.0 if f["TotalAmount"] is None else number(f["TotalAmount"])
        typed["TotalAmount"] = amount
        fail = "TotalAmount" if amount == "bad" else "OrderID" if empty("OrderID") else "CustomerID" if empty("CustomerID") else None
    elif feed == "order_details":
        qty = 0 if f["Quantity"] is None else integer(f["Quantity"])
        sub = 0.0 if f["Subtotal"] is None else number(f["Subtotal"])
        typed.update(Quantity=qty, Subtotal=sub)
        fail = ("Quantity" if qty == "bad" else "Subtotal" if sub == "bad" else "OrderDetailID"
                if empty("OrderDetailID") else "OrderID" if empty("OrderID") else None)
    elif feed == "order_status_history":
        fail = ("OrderStatusID" if empty("OrderStatusID") else "OrderID" if empty("OrderID") else "StatusDate"
                if empty("StatusDate") or not real_date(f["StatusDate"]) else None)
    elif feed == "order_promotions":
        disc = 0.0 if f["DiscountApplied"] is None else number(f["DiscountApplied"])
        typed["DiscountApplied"] = disc
        fail = ("DiscountApplied" if disc == "bad" else "OrderPromotionID" if empty("OrderPromotionID")
                else "PromotionID" if empty("PromotionID") else None)
    elif feed == "payments":
        amount = 0.0 if f["Amount"] is None else number(f["Amount"])
        typed["Amount"] = amount
        fail = "Amount" if amount == "bad" else "PaymentID" if empty("PaymentID") else "OrderID" if empty("OrderID") else None
    elif feed == "inventory":
        stock = integer(f["StockLevel"])
        typed["StockLevel"] = stock
        typed["LastUpdated"] = None if f["LastUpdated"] is None else f["LastUpdated"].split(".")[0]
        fail = "StockLevel" if stock == "bad" else "LastUpdated" if f["LastUpdated"] is None else None
    return fail, typed


def generated_lines(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    lines = []
    for _ in range(n):
        fields = [rng.choice(TOKENS) for _ in range(rng.randint(0, 7))]
        line = ",".join(fields)
        if rng.random() < 0.3:
            line = rng.choice([" ", "\t", "  "]) + line
        if rng.random() < 0.3:
            line += rng.choice(["\r", " ", "\t\r"])
        lines.append(line)
    return lines


@pytest.mark.parametrize("feed", list(HEADERS))
def test_generated_lines_match_model(spark, feed):
    lines = generated_lines(sum(map(ord, feed)), 400)
    got = {r.line_no: r for r in validation.check_feed(feed_lines(spark, feed, lines), feed).collect()}
    assert len(got) == len(lines)
    for i, line in enumerate(lines):
        row = got[i + 2]
        fail, typed = model(feed, line)
        assert row.failed_check == fail, (line, row.failed_check, fail)
        if fail is None:
            for name in HEADERS[feed]:
                assert row[name] == typed[name], (line, name, row[name], typed[name])


def test_one_pass_check_matches_model(spark):
    frames = None
    expected = {}
    for feed in HEADERS:
        lines = generated_lines(sum(map(ord, feed)) + 7, 150)
        df = feed_lines(spark, feed, lines, file_name=f"{feed}/gen.csv")
        frames = df if frames is None else frames.unionByName(df)
        expected.update({(f"{feed}/gen.csv", i + 2): model(feed, line)[0] for i, line in enumerate(lines)})
    got = {(r.file_name, r.line_no): r.failed_check for r in validation.check_all(frames).collect()}
    assert got == expected
