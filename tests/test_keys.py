"""Each keyed result holds one row per key (NULL counts as a value), on plain and odd inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwheel import jobs
from tests.conftest import data_root

KEYS = {
    "entity_orders": ["sequence_number"],
    "entity_order_details": ["sequence_number"],
    "entity_inventory": ["sequence_number"],
    "stream_record_audit": ["record_type"],
    "dim_suppliers": ["SupplierID"],
    "dim_time": ["Date"],
    "fact_orders": ["OrderID", "ProductID"],
    "order_grain": ["OrderID"],
    "orders_over_time": ["order_date"],
    "revenue_by_category": ["Category"],
    "top_products": ["ProductID"],
    "customer_behavior": ["CustomerID"],
    "sales_trends": ["grain", "period_start"],
    "latest_stock_levels": ["ProductID"],
    "inventory_report": ["SupplierID", "Category"],
    "promotion_report": ["CampaignType"],
    "order_totals": ["OrderID"],
    "price_order_lines": ["OrderDetailID", "price"],
    "order_status_timeline": ["OrderStatusID"],
    "payment_reconciliation": ["OrderID"],
    "unmatched_child_records": ["record_type", "record_id"],
    "validated_orders": ["file_name", "line_no"],
    "validated_inventory": ["file_name", "line_no"],
    "rejected_records": ["file_name", "line_no"],
    "product_recommendations": ["CustomerID", "ProductID"],
    "customer_cohorts": ["cohort_month", "months_since"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_one_row_per_key(spark, name, which):
    df = getattr(jobs, name)(spark, str(data_root() / which))
    dup = df.groupBy(*KEYS[name]).count().filter(F.col("count") > 1).limit(3).collect()
    assert not dup, dup


def test_fact_rows_cover_every_order(spark, sf001):
    fact = jobs.fact_orders(spark, sf001)
    grain = jobs.order_grain(spark, sf001)
    assert fact.select("OrderID").distinct().count() == grain.count()
    # Orders with no line records at all keep exactly one row, with a NULL product.
    details = jobs.entity_order_details(spark, sf001).select("OrderID").distinct()
    no_lines = grain.select("OrderID").join(details, "OrderID", "left_anti")
    rows = fact.join(no_lines, "OrderID")
    assert rows.count() == no_lines.count()
    assert rows.filter(F.col("ProductID").isNotNull()).count() == 0


def test_new_reports_keys(spark, sf001):
    for name, keys in {"payment_mix": ["PaymentMethod", "PaymentStatus"], "arrival_delays": ["delay_days"],
                       "delivery_times": ["Carrier"], "order_status_counts": ["order_date", "OrderStatus"],
                       "supplier_stock_value": ["SupplierID"]}.items():
        df = getattr(jobs, name)(spark, sf001)
        assert df.groupBy(*keys).count().filter("count > 1").count() == 0, name
