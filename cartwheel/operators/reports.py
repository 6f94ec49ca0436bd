"""Dashboard and report figures.

Order figures start from the order grain (one row per order), never from
``fact_orders`` rows, which repeat the order total once per product.  Every
grouping is an aggregate with a map-side partial step, so a hot key (the
reseller customer, the best-selling product) is reduced inside each task
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.functions import calendar_date, money, stamp
from cartwheel.operators.decode import one_per_id
from cartwheel.operators.dimensions import product_attributes
from cartwheel.operators.facts import ORDER, latest_orders, order_products


def _avg(total, count):
    return F.try_divide(total.cast("double"), count.cast("double"))


def kpi_summary(grain: DataFrame) -> DataFrame:
    """Total revenue, total orders and average order value in one row."""
    agg = grain.agg(
        F.sum("TotalAmount").cast(schemas.TOTAL).alias("total_revenue"),
        F.count(ORDER).alias("total_orders"),
    )
    return agg.select(
        "total_revenue",
        "total_orders",
        F.when(F.col("total_orders") > 0, _avg(F.col("total_revenue"), F.col("total_orders")))
        .alias("average_order_value"),
    )


def kpi_total_revenue(grain: DataFrame) -> DataFrame:
    """Sum of order totals, once per order."""
    return kpi_summary(grain).select("total_revenue")


def kpi_total_orders(grain: DataFrame) -> DataFrame:
    """Number of distinct orders."""
    return kpi_summary(grain).select("total_orders")


def kpi_average_order_value(grain: DataFrame) -> DataFrame:
    """Total revenue over total orders; NULL without orders or amounts."""
    return kpi_summary(grain).select("average_order_value")


def orders_over_time(grain: DataFrame) -> DataFrame:
    """Orders per calendar day; days without orders have no row."""
    return (
        grain.filter(F.col("OrderDate").isNotNull())
        .groupBy(F.col("OrderDate").alias("order_date"))
        .agg(F.count_distinct(ORDER).alias("orders"))
    )


def revenue_by_category(details: DataFrame, products: DataFrame) -> DataFrame:
    """Line revenue per product category before order discounts, with its share.

    Lines are one per ``OrderDetailID``.  They are summed per product first
    (a map-side reduced aggregate, so the hot product costs one row per
    task), and only those per-product sums meet the catalogue.
    """
    lines = one_per_id(details, "OrderDetailID")
    per_product = lines.groupBy("ProductID").agg(
        F.sum(F.col("Subtotal").try_cast(schemas.MONEY)).alias("revenue")
    )
    category = products.groupBy("ProductID").agg(F.min("Category").alias("Category"))
    per_category = (
        per_product.join(category, "ProductID", "left")
        .groupBy("Category")
        .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(schemas.TOTAL).alias("revenue"))
    )
    # One row per category: the window runs over a handful of rows.
    total = F.sum("revenue").over(Window.partitionBy(F.lit(1)))
    return per_category.select(
        "Category",
        "revenue",
        F.when(total != 0, F.col("revenue").cast("double") / total.cast("double")).alias("share"),
    )


def product_order_counts(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Distinct orders per non-NULL product over the order fact's (order, product) rows."""
    known = latest_orders(orders).select(ORDER)
    pairs = order_products(details).filter(F.col("ProductID").isNotNull()).join(known, ORDER, "left_semi")
    return pairs.groupBy("ProductID").agg(F.count_distinct(ORDER).alias("orders"))


def top_products(orders: DataFrame, details: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products in the most distinct orders, ties by ``ProductID`` as text.

    ``orderBy().limit()`` plans as a per-task top-k followed by one merge of
    ``k`` rows per task; the rank is numbered over those ``k`` rows only.
    """
    counts = product_order_counts(orders, details)
    top = counts.orderBy(F.desc("orders"), F.asc("ProductID")).limit(k)
    rank = F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.desc("orders"), F.asc("ProductID")))
    return top.select("ProductID", "orders", rank.cast("int").alias("rank"))


def customer_behavior(grain: DataFrame) -> DataFrame:
    """Per customer (NULL is one group): orders, spend, average value, first and last order date."""
    agg = grain.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("TotalAmount").cast(schemas.TOTAL).alias("total_spend"),
        F.min("OrderDate").alias("first_order_date"),
        F.max("OrderDate").alias("last_order_date"),
    )
    return agg.select(
        "CustomerID",
        "orders",
        "total_spend",
        _avg(F.col("total_spend"), F.col("orders")).alias("average_order_value"),
        "first_order_date",
        "last_order_date",
    )


GRAINS = ("week", "month", "quarter", "year")


def sales_trends(grain: DataFrame, grains: tuple[str, ...] = GRAINS) -> DataFrame:
    """Orders and revenue per period for each grain, in one scan and one shuffle.

    Each order is expanded into one row per grain before the aggregate, so
    all grains share a single exchange.
    """
    periods = F.array(
        *[F.struct(F.lit(g).alias("grain"), F.trunc("OrderDate", g).alias("period_start")) for g in grains]
    )
    rows = grain.filter(F.col("OrderDate").isNotNull()).select(
        F.explode(periods).alias("p"), "TotalAmount"
    )
    return rows.groupBy(F.col("p.grain").alias("grain"), F.col("p.period_start").alias("period_start")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("TotalAmount").cast(schemas.TOTAL).alias("revenue"),
    )


def latest_readings(inventory: DataFrame) -> DataFrame:
    """Per product, its latest reading and the number of distinct readings.

    Latest means the greatest ``LastUpdated`` (NULL below any time), then the
    greatest ``InventoryID`` as text.  One product carries half of all
    readings, so this is an aggregate (reduced per task) and not a window.
    """
    readings = inventory.filter(F.col("ProductID").isNotNull()).select(
        "ProductID", "InventoryID", "StockLevel", stamp("LastUpdated").alias("LastUpdated")
    )
    latest = F.max(F.struct("LastUpdated", "InventoryID", "StockLevel"))
    agg = readings.groupBy("ProductID").agg(
        latest.alias("_r"), F.count_distinct("InventoryID").alias("readings")
    )
    return agg.select(
        "ProductID",
        F.col("_r.InventoryID").alias("InventoryID"),
        F.col("_r.StockLevel").alias("StockLevel"),
        F.col("_r.LastUpdated").alias("LastUpdated"),
        "readings",
    )


def inventory_report(inventory: DataFrame, products: DataFrame, bridge: DataFrame) -> DataFrame:
    """Latest stock per product summed by (supplier, category); NULLs group together."""
    latest = latest_readings(inventory).select("ProductID", "StockLevel")
    attrs = product_attributes(products, bridge)
    rows = latest.join(attrs, "ProductID", "left")
    return rows.groupBy("SupplierID", "Category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("StockLevel").cast("bigint").alias("stock"),
    )


def promotion_report(grain: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Orders, discount and revenue per campaign type over orders with a promotion."""
    ctype = campaigns.groupBy("PromoID").agg(F.min("CampaignType").alias("CampaignType"))
    used = grain.filter(F.col("PromoID").isNotNull()).select("PromoID", "DiscountApplied", "TotalAmount")
    rows = used.join(ctype, "PromoID", "left")
    return rows.groupBy("CampaignType").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("DiscountApplied").cast(schemas.TOTAL).alias("discount"),
        F.sum("TotalAmount").cast(schemas.TOTAL).alias("revenue"),
    )


def order_status_counts(grain: DataFrame) -> DataFrame:
    """Orders and revenue per order date and current status (the dashboard's status chart)."""
    return (
        grain.filter(F.col("OrderDate").isNotNull())
        .groupBy(F.col("OrderDate").alias("order_date"), "OrderStatus")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("TotalAmount").cast(schemas.TOTAL).alias("revenue"))
    )


def delivery_times(grain: DataFrame, staged_shipments: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per carrier: shipments, and days from order to delivery where both dates are known.

    Shipments are one per ``ShipmentID`` (copies collapse); their orders are
    the grain's orders by exact ``OrderID``.  ``late`` counts deliveries
    taking more than ``late_after_days`` days.
    """
    ships = staged_shipments.filter(F.col("ShipmentID").isNotNull()).groupBy("ShipmentID").agg(
        F.min(F.struct(ORDER, "Carrier", "DeliveryDate")).alias("_s")
    ).select(F.col("_s.OrderID").alias(ORDER), F.col("_s.Carrier").alias("Carrier"),
             F.col("_s.DeliveryDate").alias("DeliveryDate"))
    rows = ships.join(grain.select(ORDER, "OrderDate"), ORDER, "left")
    days = F.datediff("DeliveryDate", "OrderDate")
    return rows.groupBy("Carrier").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count(days).alias("delivered"),
        F.avg(days).alias("average_days"),
        F.min(days).cast("int").alias("min_days"),
        F.max(days).cast("int").alias("max_days"),
        F.count(F.when(days > late_after_days, 1)).alias("late"),
    )


def supplier_stock_value(inventory: DataFrame, products: DataFrame, bridge: DataFrame) -> DataFrame:
    """Latest stock per product valued at catalogue price, summed by supplier.

    A product's price is the smallest valid price among its catalogue rows;
    its supplier the smallest ``SupplierID`` of the bridge (NULL if none).
    """
    latest = latest_readings(inventory).select("ProductID", "StockLevel")
    price = products.groupBy("ProductID").agg(F.min(money("Price", schemas.MONEY)).alias("price"))
    supplier = bridge.groupBy("ProductID").agg(F.min("SupplierID").alias("SupplierID"))
    rows = latest.join(price, "ProductID", "left").join(supplier, "ProductID", "left")
    value = (F.col("StockLevel").cast(schemas.TOTAL) * F.col("price")).cast(schemas.TOTAL)
    return rows.groupBy("SupplierID").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("StockLevel").cast("bigint").alias("stock"),
        F.sum(value).cast(schemas.TOTAL).alias("stock_value"),
    )


def customer_cohorts(headers: DataFrame) -> DataFrame:
    """Customers, orders and revenue by first-order month (cohort) and months since it.

    Orders need a customer and a date.  Each customer's cohort is one row
    per customer; it meets the orders in an inner join that adaptive
    execution broadcasts or, for a customer with a large share of orders,
    splits (skew join), rather than a window over each customer's orders.
    """
    valid = headers.filter(F.col("CustomerID").isNotNull() & F.col("OrderDate").isNotNull()).select(
        "CustomerID", F.trunc("OrderDate", "month").alias("month"), "TotalAmount"
    )
    cohort = valid.groupBy("CustomerID").agg(F.min("month").alias("cohort_month"))
    rows = valid.join(cohort, "CustomerID")
    since = F.months_between("month", "cohort_month").cast("int")
    return rows.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count_distinct("CustomerID").alias("customers"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("TotalAmount").cast(schemas.TOTAL).alias("revenue"),
    )


def payment_mix(grain: DataFrame) -> DataFrame:
    """Orders and revenue per chosen payment method and payment status (NULLs group together)."""
    return grain.groupBy("PaymentMethod", "PaymentStatus").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("TotalAmount").cast(schemas.TOTAL).alias("revenue"),
    )


def arrival_delays(orders: DataFrame) -> DataFrame:
    """Orders by whole days between their order date and their first arrival on the stream.

    The first arrival is the earliest arrival of any version of the order;
    orders without a readable date are left out.  Negative delays (dates in
    the future) count as they are.
    """
    first = orders.filter(F.col(ORDER).isNotNull()).groupBy(ORDER).agg(
        F.min("arrival_ts").alias("first_arrival"),
        F.max(F.struct("arrival_ts", "sequence_number", "OrderDate")).alias("_o"),
    )
    day = calendar_date(F.col("_o.OrderDate"))
    delay = F.datediff(F.to_date("first_arrival"), day)
    return (
        first.select(delay.alias("delay_days"))
        .filter(F.col("delay_days").isNotNull())
        .groupBy("delay_days")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
