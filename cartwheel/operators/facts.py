"""Order and inventory facts, and the order grain that every order report uses.

An order is the latest version of its orders records (greatest arrival
time, then sequence number).  Its children are matched on the exact
``OrderID`` text.  Orders, promotions, payments and lines are reduced in one
aggregate keyed by ``OrderID``, so the left joins never fan out and the
order side costs a single shuffle.  When an order has several promotions,
payments or shipments, the one with the lowest own ID (as text, NULL last)
is chosen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.functions import calendar_date, stamp
from cartwheel.operators.decode import latest_version

ORDER = "OrderID"

# Record types that make up an order, and the columns each contributes.
ORDER_PARTS = {
    "orders": ["arrival_ts", "sequence_number", "OrderID", "CustomerID", "OrderDate", "TotalAmount", "Status"],
    "order_promotions": ["arrival_ts", "sequence_number", "OrderID", "OrderPromotionID", "PromotionID", "DiscountApplied"],
    "payments": ["arrival_ts", "sequence_number", "OrderID", "PaymentID", "PaymentMethod", "PaymentStatus", "Amount"],
    "order_details": ["arrival_ts", "sequence_number", "OrderID", "OrderDetailID", "ProductID", "Subtotal"],
}

def latest_orders(orders: DataFrame) -> DataFrame:
    """One row per non-NULL ``OrderID``: its latest version."""
    return latest_version(orders.filter(F.col(ORDER).isNotNull()), [ORDER])


def _lowest(id_col: str, values: dict[str, str]) -> Column:
    """Struct ordering children by own ID, NULL IDs last, ties broken on the values."""
    return F.struct(
        F.col(id_col).isNull().alias("_null"),
        F.col(id_col).alias("_id"),
        *[F.col(src).alias(out) for out, src in values.items()],
    )


def chosen_shipment(staged_shipments: DataFrame) -> DataFrame:
    """Per order, the shipment with the lowest ``ShipmentID`` (``DeliveryDate`` already typed)."""
    picked = (
        staged_shipments.filter(F.col(ORDER).isNotNull())
        .groupBy(ORDER)
        .agg(F.min(_lowest("ShipmentID", {"DeliveryDate": "DeliveryDate"})).alias("_s"))
    )
    return picked.select(ORDER, F.col("_s.DeliveryDate").alias("DeliveryDate"))


def order_products(details: DataFrame) -> DataFrame:
    """Distinct products per order; a NULL product is one value, '' another."""
    return details.filter(F.col(ORDER).isNotNull()).select(ORDER, "ProductID").distinct()


def tag_order_parts(orders: DataFrame, details: DataFrame, promotions: DataFrame, payments: DataFrame) -> DataFrame:
    """Separately stored order entities as one tagged frame (``record_type`` names the entity)."""
    frames = {"orders": orders, "order_promotions": promotions, "payments": payments, "order_details": details}
    out = None
    for name, df in frames.items():
        part = df.select(*ORDER_PARTS[name], F.lit(name).alias("record_type"))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def _cents(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).try_cast(schemas.MONEY)


def order_ledger(tagged: DataFrame) -> DataFrame:
    """One row per order that arrived: its latest version and what its children add up to.

    ``tagged`` holds order, promotion, payment and line rows with a
    ``record_type`` column: the decoded stream itself (one scan, one JSON
    parse) or ``tag_order_parts``.  Two aggregates, each with a map-side
    partial step, so a hot order or a pile of re-sent copies is reduced
    inside every task before anything is shuffled:

    1. per (order, record type, own ID) — collapsing re-sent copies to the
       latest arrival and keeping each order version apart;
    2. per order — the latest version, the promotion and payment with the
       lowest own ID (NULL last), and the line, discount and payment sums
       over children with an own ID.
    """
    rt = F.col("record_type")
    own_id = (
        F.when(rt == "orders", F.col("sequence_number"))
        .when(rt == "order_details", F.col("OrderDetailID"))
        .when(rt == "order_promotions", F.col("OrderPromotionID"))
        .when(rt == "payments", F.col("PaymentID"))
    )
    rows = tagged.filter(rt.isin(*ORDER_PARTS) & F.col(ORDER).isNotNull()).select("*", own_id.alias("_id"))
    # Level 1: one row per child (or order version).
    copies = rows.groupBy(ORDER, "record_type", "_id").agg(
        F.max(F.struct(
            "arrival_ts", "sequence_number", "CustomerID", "OrderDate", "TotalAmount", "Status",
            "Subtotal", "DiscountApplied", "Amount",
        )).alias("_latest"),
        F.min(F.struct(F.col("PromotionID").alias("PromoID"), "DiscountApplied")).alias("_promo"),
        F.min(F.struct("PaymentMethod", "PaymentStatus")).alias("_pay"),
    )
    kind = F.col("record_type")
    has_id = F.col("_id").isNotNull()

    def lowest(name: str, value: str) -> Column:
        """The child of one type with the lowest own ID, NULL last."""
        return F.min(F.when(kind == name, F.struct(
            (~has_id).alias("_null"), F.col("_id").alias("_cid"), F.col(value).alias("v"))))

    def total(name: str, field: str) -> Column:
        """The sum in cents of one child field over children with an own ID."""
        return F.sum(F.when((kind == name) & has_id, _cents(F.col("_latest").getField(field))))

    # Level 2: one row per order.
    ledger = copies.groupBy(ORDER).agg(
        F.max(F.when(kind == "orders", F.col("_latest"))).alias("_o"),
        lowest("order_promotions", "_promo").alias("_p"),
        lowest("payments", "_pay").alias("_y"),
        F.count(F.when((kind == "order_details") & has_id, 1)).alias("line_count"),
        total("order_details", "Subtotal").alias("lines_subtotal"),
        total("order_promotions", "DiscountApplied").alias("discount"),
        F.count(F.when((kind == "payments") & has_id, 1)).alias("payments"),
        total("payments", "Amount").alias("paid_total"),
    )
    return ledger.filter(F.col("_o").isNotNull()).select(
        ORDER,
        F.col("_o.CustomerID").alias("CustomerID"),
        F.col("_o.OrderDate").alias("OrderDate"),
        F.col("_o.TotalAmount").alias("TotalAmount"),
        F.col("_o.Status").alias("Status"),
        F.col("_p.v.PromoID").alias("PromoID"),
        F.col("_p.v.DiscountApplied").alias("DiscountApplied"),
        F.col("_y.v.PaymentMethod").alias("PaymentMethod"),
        F.col("_y.v.PaymentStatus").alias("PaymentStatus"),
        "line_count",
        "lines_subtotal",
        "discount",
        "payments",
        "paid_total",
    )


def _money(c: str) -> Column:
    return F.col(c).try_cast(schemas.MONEY)


def _date_id(d: Column) -> Column:
    return F.date_format(d, "yyyyMMdd").cast("int")


def order_grain_from_parts(tagged: DataFrame, staged_shipments: DataFrame) -> DataFrame:
    """The order grain from tagged order parts (see ``order_ledger``)."""
    rows = order_ledger(tagged).join(chosen_shipment(staged_shipments), ORDER, "left")
    return rows.select(
        ORDER,
        "CustomerID",
        calendar_date("OrderDate").alias("OrderDate"),
        _money("TotalAmount").alias("TotalAmount"),
        "PromoID",
        _money("DiscountApplied").alias("DiscountApplied"),
        "PaymentMethod",
        "PaymentStatus",
        "DeliveryDate",
        F.col("Status").alias("OrderStatus"),
        F.col("line_count").cast("bigint").alias("line_count"),
    )


def order_headers(orders: DataFrame) -> DataFrame:
    """The order grain's own columns, without children: one row per order, latest version.

    Reports that use only order fields (revenue, counts, dates, customers)
    start here, so they shuffle order records alone.
    """
    return latest_orders(orders).select(
        ORDER,
        "CustomerID",
        calendar_date("OrderDate").alias("OrderDate"),
        _money("TotalAmount").alias("TotalAmount"),
        F.col("Status").alias("OrderStatus"),
    )


def order_state(tagged: DataFrame) -> DataFrame:
    """What ``fact_orders`` needs to know of each ``OrderID``, in one aggregate.

    Latest version, promotion and payment with the lowest own ID (NULL last)
    and distinct products (a NULL product is one value, '' another).  Every
    part can be merged, so tasks reduce their own rows before the shuffle and
    a stream can carry the result on from batch to batch.
    """
    def of(name: str, *columns: str | Column) -> Column:
        return F.when(F.col("record_type") == name, F.struct(*columns))

    return tagged.filter(F.col("record_type").isin(*ORDER_PARTS) & F.col(ORDER).isNotNull()).groupBy(ORDER).agg(
        F.max(of("orders", "arrival_ts", "sequence_number", "CustomerID", "OrderDate", "TotalAmount", "Status")).alias("_o"),
        F.min(of("order_promotions", F.col("OrderPromotionID").isNull().alias("_null"), "OrderPromotionID",
                 "PromotionID", "DiscountApplied")).alias("_p"),
        F.min(of("payments", F.col("PaymentID").isNull().alias("_null"), "PaymentID",
                 "PaymentMethod", "PaymentStatus")).alias("_y"),
        F.collect_set(of("order_details", "ProductID")).alias("_products"),
    )


def fact_orders_from_state(state: DataFrame, staged_shipments: DataFrame) -> DataFrame:
    """``fact_orders`` rows of the orders in ``state`` that have arrived (see ``order_state``)."""
    arrived = state.filter(F.col("_o").isNotNull()).join(chosen_shipment(staged_shipments), ORDER, "left")
    return arrived.select("*", F.explode_outer("_products").alias("_d")).select(
        ORDER,
        F.col("_o.CustomerID").alias("CustomerID"),
        F.col("_d.ProductID").alias("ProductID"),
        F.col("_p.PromotionID").alias("PromoID"),
        _date_id(calendar_date(F.col("_o.OrderDate"))).alias("DateID"),
        _money("_o.TotalAmount").alias("TotalAmount"),
        _money("_p.DiscountApplied").alias("DiscountApplied"),
        F.col("_y.PaymentMethod").alias("PaymentMethod"),
        F.col("_y.PaymentStatus").alias("PaymentStatus"),
        "DeliveryDate",
        F.col("_o.Status").alias("OrderStatus"),
    )


def fact_orders_from_parts(tagged: DataFrame, staged_shipments: DataFrame) -> DataFrame:
    """``fact_orders`` from tagged order parts: one scan, one aggregate per order."""
    return fact_orders_from_state(order_state(tagged), staged_shipments)


def fact_orders(
    orders: DataFrame,
    details: DataFrame,
    promotions: DataFrame,
    payments: DataFrame,
    staged_shipments: DataFrame,
) -> DataFrame:
    """One row per order and distinct product; an order without lines keeps one NULL-product row.

    The order's total and discount repeat on each of its product rows, so
    summing ``TotalAmount`` over this table overstates revenue; reports
    start from ``order_grain`` instead.
    """
    return fact_orders_from_parts(tag_order_parts(orders, details, promotions, payments), staged_shipments)


def order_grain(
    orders: DataFrame,
    details: DataFrame,
    promotions: DataFrame,
    payments: DataFrame,
    staged_shipments: DataFrame,
) -> DataFrame:
    """One row per order with its chosen promotion, payment, shipment, date and line count."""
    return order_grain_from_parts(tag_order_parts(orders, details, promotions, payments), staged_shipments)


def fact_inventory(inventory: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Every stock reading, one row per matching product-dimension row.

    One product carries a large share of the readings.  The product side is
    small and is broadcast when adaptive execution measures it small enough;
    otherwise the sort-merge join splits the hot partition (skew join).
    """
    dim = products_dim.select("ProductID", "SupplierID")
    rows = inventory.join(dim, "ProductID", "left")
    return rows.select(
        "InventoryID", "ProductID", "SupplierID", "StockLevel", stamp("LastUpdated").alias("LastUpdated")
    )
