"""One registry of every schema the engine reads, decodes, validates and writes.

Column names keep the shop's own spelling (``OrderID``, ``TotalAmount`` ...).
Identifiers are text everywhere: they are compared and sorted as strings.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
D = T.DoubleType()
TS_NTZ = T.TimestampNTZType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    """A struct of nullable fields from (name, type) pairs."""
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The raw record stream: one row per record, payload as UTF-8 JSON bytes.
STREAM_RECORDS = struct(
    ("sequence_number", S),
    ("partition_key", S),
    ("arrival_ts", TS_NTZ),
    ("data", T.BinaryType()),
)

# Fields of each entity as it travels on the stream, in declared order.
ENTITY_FIELDS: dict[str, list[tuple[str, T.DataType]]] = {
    "orders": [("OrderID", S), ("CustomerID", S), ("OrderDate", S), ("TotalAmount", D), ("Status", S)],
    "order_details": [("OrderDetailID", S), ("OrderID", S), ("ProductID", S), ("Quantity", I), ("Subtotal", D)],
    "order_status_history": [("OrderStatusID", S), ("OrderID", S), ("Status", S), ("StatusDate", S)],
    "order_promotions": [("OrderPromotionID", S), ("OrderID", S), ("PromotionID", S), ("DiscountApplied", D)],
    "payments": [("PaymentID", S), ("OrderID", S), ("PaymentMethod", S), ("PaymentStatus", S), ("Amount", D)],
    "inventory": [("InventoryID", S), ("ProductID", S), ("StockLevel", I), ("LastUpdated", S)],
    "shipments": [("ShipmentID", S), ("OrderID", S), ("Carrier", S), ("TrackingNumber", S), ("Status", S), ("DeliveryDate", S)],
}
ENTITIES = list(ENTITY_FIELDS)

# The own-ID column of each entity.
ENTITY_KEY = {
    "orders": "OrderID",
    "order_details": "OrderDetailID",
    "order_status_history": "OrderStatusID",
    "order_promotions": "OrderPromotionID",
    "payments": "PaymentID",
    "inventory": "InventoryID",
    "shipments": "ShipmentID",
}


def entity_schema(entity: str) -> T.StructType:
    """Landed entity table: stream position columns plus the typed fields."""
    return struct(("sequence_number", S), ("arrival_ts", TS_NTZ), *ENTITY_FIELDS[entity])


def payload_schema() -> T.StructType:
    """Union of all entity fields plus ``record_type``.

    Same-named fields have the same type in every entity, so one JSON parse
    serves all seven entities.
    """
    seen: dict[str, T.DataType] = {"record_type": S}
    for fields in ENTITY_FIELDS.values():
        for name, dtype in fields:
            if name in seen and seen[name] != dtype:
                raise ValueError(f"field {name} has two types")
            seen[name] = dtype
    return struct(*seen.items())


# CSV feeds: header names in file order (the stream entities minus shipments).
FEED_HEADERS: dict[str, list[str]] = {
    e: [n for n, _ in ENTITY_FIELDS[e]] for e in ENTITIES if e != "shipments"
}
FEEDS = list(FEED_HEADERS)

# Master-data extracts, all columns read as text.
EXTRACT_COLUMNS: dict[str, list[str]] = {
    "shop_customers": ["CustomerID", "Name", "Email", "Address", "SignupDate"],
    "shop_products": ["ProductID", "Name", "Category", "Price"],
    "shop_suppliers": ["SupplierID", "Name", "ContactInfo"],
    "product_supply": ["ProductSupplierID", "ProductID", "SupplierID"],
    "promo_campaigns": ["PromoID", "Discount", "StartDate", "EndDate", "CampaignType"],
    "shipment_extract": ["ShipmentID", "OrderID", "Carrier", "TrackingNumber", "Status", "DeliveryDate"],
}


def extract_schema(name: str) -> T.StructType:
    """An extract's declared columns, all as text."""
    return struct(*[(c, S) for c in EXTRACT_COLUMNS[name]])


MONEY = T.DecimalType(10, 2)
DISCOUNT = T.DecimalType(5, 2)
TOTAL = T.DecimalType(20, 2)

# Star schema, columns in declared order.
STAR: dict[str, T.StructType] = {
    "fact_orders": struct(
        ("OrderID", S), ("CustomerID", S), ("ProductID", S), ("PromoID", S), ("DateID", I),
        ("TotalAmount", MONEY), ("DiscountApplied", MONEY), ("PaymentMethod", S),
        ("PaymentStatus", S), ("DeliveryDate", T.DateType()), ("OrderStatus", S),
    ),
    "fact_inventory": struct(
        ("InventoryID", S), ("ProductID", S), ("SupplierID", S), ("StockLevel", I), ("LastUpdated", TS_NTZ),
    ),
    "dim_customers": struct(
        ("CustomerID", S), ("Name", S), ("Email", S), ("Address", S), ("SignupDate", T.DateType()),
    ),
    "dim_products": struct(
        ("ProductID", S), ("Name", S), ("Category", S), ("Price", MONEY), ("SupplierID", S),
    ),
    "dim_suppliers": struct(("SupplierID", S), ("Name", S), ("ContactInfo", S)),
    "dim_promotions": struct(
        ("PromoID", S), ("Discount", DISCOUNT), ("StartDate", T.DateType()), ("EndDate", T.DateType()),
        ("CampaignType", S),
    ),
    "dim_time": struct(
        ("DateID", I), ("Date", T.DateType()), ("Week", I), ("Month", I), ("Quarter", I), ("Year", I),
    ),
}

# Staged extracts written to the lake only.
STAGED: dict[str, T.StructType] = {
    "shipments": struct(
        ("ShipmentID", S), ("OrderID", S), ("Carrier", S), ("TrackingNumber", S), ("Status", S),
        ("DeliveryDate", T.DateType()),
    ),
    "product_suppliers": struct(("ProductSupplierID", S), ("ProductID", S), ("SupplierID", S)),
}

# Warehouse text lengths that differ from the identifier default of 50.
VARCHAR_LENGTH = {
    "Name": 255, "Email": 255, "Address": 255, "ContactInfo": 255, "Category": 100, "CampaignType": 100,
}


def ddl(schema: T.StructType) -> str:
    """Column list for ``CREATE TABLE``; text columns stay STRING in Parquet tables."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
