"""Master dimensions, the calendar dimension and the two staged extracts.

Inputs are the extracts with every column as text; the builders type them.
Nothing is merged or de-duplicated unless the table's meaning says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.functions import calendar_date, money
from cartwheel.sources.tables import require_columns


def dim_customers(customers: DataFrame) -> DataFrame:
    """Every customer row, text copied as it is, sign-up date typed."""
    c = require_columns(customers, schemas.EXTRACT_COLUMNS["shop_customers"], "dim_customers")
    return c.select("CustomerID", "Name", "Email", "Address", calendar_date("SignupDate").alias("SignupDate"))


def dim_products(products: DataFrame, bridge: DataFrame) -> DataFrame:
    """Catalogue rows with a decimal price, one row per bridge row of the product.

    A product without a bridge row keeps one row with a NULL supplier;
    several bridge rows (or repeated catalogue rows) multiply rows.  The
    bridge is small next to any fact, and adaptive execution broadcasts it
    when its measured size allows.
    """
    p = require_columns(products, schemas.EXTRACT_COLUMNS["shop_products"], "dim_products")
    b = require_columns(bridge, schemas.EXTRACT_COLUMNS["product_supply"], "dim_products").select(
        "ProductID", "SupplierID"
    )
    joined = p.join(b, "ProductID", "left")
    return joined.select(
        "ProductID", "Name", "Category", money("Price", schemas.MONEY).alias("Price"), "SupplierID"
    )


def dim_suppliers(suppliers: DataFrame, bridge: DataFrame) -> DataFrame:
    """Suppliers that the bridge names at least once (a left-semi join)."""
    s = require_columns(suppliers, schemas.EXTRACT_COLUMNS["shop_suppliers"], "dim_suppliers")
    b = require_columns(bridge, schemas.EXTRACT_COLUMNS["product_supply"], "dim_suppliers").select("SupplierID").filter(F.col("SupplierID").isNotNull())
    return s.join(b, "SupplierID", "left_semi").select("SupplierID", "Name", "ContactInfo")


def dim_promotions(promotions: DataFrame) -> DataFrame:
    """Campaigns with the discount as a decimal amount and typed validity dates."""
    p = require_columns(promotions, schemas.EXTRACT_COLUMNS["promo_campaigns"], "dim_promotions")
    return p.select(
        "PromoID",
        money("Discount", schemas.DISCOUNT).alias("Discount"),
        calendar_date("StartDate").alias("StartDate"),
        calendar_date("EndDate").alias("EndDate"),
        "CampaignType",
    )


def calendar(dates: DataFrame, column: str = "d") -> DataFrame:
    """One row per day from January 1 of the earliest year to December 31 of the latest.

    Only the year bounds pass through one task; the days are generated from
    them and spread back out by the consumer's partitioning.
    """
    bounds = dates.agg(F.min(F.year(column)).alias("y0"), F.max(F.year(column)).alias("y1"))
    days = bounds.filter(F.col("y0").isNotNull()).select(
        F.explode(
            F.sequence(F.make_date("y0", F.lit(1), F.lit(1)), F.make_date("y1", F.lit(12), F.lit(31)))
        ).alias("Date")
    )
    return days.select(
        F.date_format("Date", "yyyyMMdd").cast("int").alias("DateID"),
        "Date",
        F.weekofyear("Date").alias("Week"),
        F.month("Date").alias("Month"),
        F.quarter("Date").alias("Quarter"),
        F.year("Date").alias("Year"),
    )


def dim_time(orders: DataFrame) -> DataFrame:
    """Calendar over the years of the parsed order dates of ``orders`` rows."""
    return calendar(orders.select(calendar_date("OrderDate").alias("d")))


def stage_shipments(shipments: DataFrame) -> DataFrame:
    """Shipments extract, six columns, delivery date typed."""
    s = require_columns(shipments, schemas.EXTRACT_COLUMNS["shipment_extract"], "stage_shipments")
    return s.select(
        "ShipmentID", "OrderID", "Carrier", "TrackingNumber", "Status",
        calendar_date("DeliveryDate").alias("DeliveryDate"),
    )


def stage_product_suppliers(bridge: DataFrame) -> DataFrame:
    """Product-to-supplier bridge, its three ID columns unchanged."""
    return require_columns(bridge, schemas.EXTRACT_COLUMNS["product_supply"], "stage_product_suppliers")


def product_attributes(products: DataFrame, bridge: DataFrame) -> DataFrame:
    """One row per product: smallest non-NULL category and smallest supplier.

    Both sides are reduced per product before they meet, so each is one row
    per product however often it repeats.
    """
    cat = products.groupBy("ProductID").agg(F.min("Category").alias("Category"))
    sup = bridge.groupBy("ProductID").agg(F.min("SupplierID").alias("SupplierID"))
    return cat.join(sup, "ProductID", "full")
