"""Batch jobs over a folder of the shop's tables.

Each function takes a session and the folder holding the input Parquet
tables (``stream_records``, ``feed_lines``, ``shop_products`` ...) and
returns the result as a lazy DataFrame.  The entity tables are decoded from
the raw record stream, so every job's work grows with its inputs.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.operators import (
    affinity, baskets, decode, dimensions, envelope, facts, forecast, key_audit, orders, promotions, recommend, reports, stock, validation,
)
from cartwheel.operators.decode import entity_rows
from cartwheel.plans import daily, ingest, master_data
from cartwheel.plans.warehouse import ParquetWarehouse
from cartwheel.session import new_work_dir, written
from cartwheel.sources.tables import (
    is_folder, read_csv_extract, read_extract, read_feed_folder, read_stream_records, read_table, table_exists, table_path,
)
from cartwheel.streaming import jobs as streaming
from cartwheel.streaming import watch
from cartwheel.streaming.source import record_stream


log = logging.getLogger(__name__)

# The load date that files are ingested under, unless a caller names one.
FEED_LOAD_DATE = dt.date(2026, 12, 31)


def _as_text(df: DataFrame) -> DataFrame:
    """Every column as text."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


class Inputs:
    """Lazy readers for one input folder; each table's DataFrame is built once per job."""
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._records: DataFrame | None = None
        self._decoded: DataFrame | None = None

    def records(self) -> DataFrame:
        """The raw record stream."""
        if self._records is None:
            self._records = read_stream_records(self.spark, self.folder)
        return self._records

    def decoded(self) -> DataFrame:
        """Every stream record parsed once against the union of entity fields."""
        if self._decoded is None:
            self._decoded = decode.decode_records(self.records())
        return self._decoded

    def entity(self, name: str) -> DataFrame:
        """One entity's landed rows, copies kept."""
        return entity_rows(self.decoded(), name)

    def extract(self, name: str) -> DataFrame:
        """A master-data extract with its declared columns as text."""
        return read_extract(self.spark, self.folder, name)

    def feed_lines(self) -> DataFrame:
        """The feed lines, one row per physical line: the table, or else the CSV files in ``feeds/<feed>/``."""
        if table_exists(self.spark, table_path(self.folder, "feed_lines")):
            return read_table(self.spark, self.folder, "feed_lines")
        return read_feed_folder(self.spark, f"{self.folder.rstrip('/')}/feeds")

    def staged_shipments(self) -> DataFrame:
        """Shipments with the delivery date typed."""
        return dimensions.stage_shipments(self.extract("shipment_extract"))

    def products_dim(self) -> DataFrame:
        """The product dimension (catalogue rows by bridge rows)."""
        return dimensions.dim_products(self.extract("shop_products"), self.extract("product_supply"))

    def order_parts(self) -> DataFrame:
        """Orders, promotions, payments and lines from one scan and one parse of the stream."""
        return self.decoded().filter(F.col("record_type").isin(*facts.ORDER_PARTS))

    def ledger(self) -> DataFrame:
        """One row per order with its children summed (see ``facts.order_ledger``)."""
        return facts.order_ledger(self.order_parts())

    def headers(self) -> DataFrame:
        """One row per order with its own fields only."""
        return facts.order_headers(self.entity("orders"))

    def grain(self) -> DataFrame:
        """The order grain: one row per order with its chosen children."""
        return facts.order_grain_from_parts(self.order_parts(), self.staged_shipments())


# Entity tables landed from the stream.

def entity_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders records landed from the stream, one typed row per record, copies kept."""
    return Inputs(spark, folder).entity("orders")


def entity_order_details(spark: SparkSession, folder: str) -> DataFrame:
    """Order-line records landed from the stream, one typed row per record."""
    return Inputs(spark, folder).entity("order_details")


def entity_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Order-status records landed from the stream, one row per record."""
    return Inputs(spark, folder).entity("order_status_history")


def entity_order_promotions(spark: SparkSession, folder: str) -> DataFrame:
    """Order-promotion records landed from the stream, one typed row per record."""
    return Inputs(spark, folder).entity("order_promotions")


def entity_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payment records landed from the stream, one typed row per record."""
    return Inputs(spark, folder).entity("payments")


def entity_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Stock readings landed from the stream, one typed row per record."""
    return Inputs(spark, folder).entity("inventory")


def stream_record_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stream records per record type as sent, with distinct payloads and whether the tag is known."""
    return decode.record_type_audit(Inputs(spark, folder).records())


# Dimensions and staged extracts.

def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension: every extract row, sign-up date typed."""
    return dimensions.dim_customers(Inputs(spark, folder).extract("shop_customers"))


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension: catalogue rows with a decimal price, one per bridge row."""
    return Inputs(spark, folder).products_dim()


def dim_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier dimension: suppliers that supply at least one product."""
    i = Inputs(spark, folder)
    return dimensions.dim_suppliers(i.extract("shop_suppliers"), i.extract("product_supply"))


def dim_promotions(spark: SparkSession, folder: str) -> DataFrame:
    """Promotion dimension: decimal discount amount and typed validity dates."""
    return dimensions.dim_promotions(Inputs(spark, folder).extract("promo_campaigns"))


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension over the years of the order dates."""
    return dimensions.dim_time(Inputs(spark, folder).entity("orders"))


def _staged(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write an extract as Parquet under the load date and read the partition back."""
    path = master_data.write_dated(df, f"{new_work_dir(spark, name)}/{name}", FEED_LOAD_DATE)
    return spark.read.schema(df.schema).parquet(path)


def stage_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the shipments extract with a typed delivery date; the rows written."""
    return _staged(spark, Inputs(spark, folder).staged_shipments(), "shipments")


def stage_product_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the product-to-supplier bridge, three ID columns; the rows written."""
    bridge = dimensions.stage_product_suppliers(Inputs(spark, folder).extract("product_supply"))
    return _staged(spark, bridge, "product_suppliers")


# Facts and the order grain.

def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order fact: one row per order and product with its chosen promotion, payment and shipment."""
    i = Inputs(spark, folder)
    return facts.fact_orders_from_parts(i.order_parts(), i.staged_shipments())


def fact_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory fact: every stock reading with the supplier of its product."""
    i = Inputs(spark, folder)
    return facts.fact_inventory(i.entity("inventory"), i.products_dim())


def order_grain(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order: the grain every order report starts from."""
    return Inputs(spark, folder).grain()


# Reports.

def kpi_total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of order totals, once per order."""
    return reports.kpi_total_revenue(Inputs(spark, folder).headers())


def kpi_total_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct orders."""
    return reports.kpi_total_orders(Inputs(spark, folder).headers())


def kpi_average_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue over total orders."""
    return reports.kpi_average_order_value(Inputs(spark, folder).headers())


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue, total orders and average order value in one row."""
    return reports.kpi_summary(Inputs(spark, folder).headers())


def orders_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per calendar day of order date."""
    return reports.orders_over_time(Inputs(spark, folder).headers())


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Line revenue per product category before discounts, with its share."""
    i = Inputs(spark, folder)
    return reports.revenue_by_category(i.entity("order_details"), i.extract("shop_products"))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products in the most distinct orders."""
    i = Inputs(spark, folder)
    return reports.top_products(i.entity("orders"), i.entity("order_details"))


def customer_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: orders, spend, average value, first and last order date."""
    return reports.customer_behavior(Inputs(spark, folder).headers())


def sales_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per week, month, quarter and year."""
    return reports.sales_trends(Inputs(spark, folder).headers())


def latest_stock_levels(spark: SparkSession, folder: str) -> DataFrame:
    """The latest stock reading of each product."""
    return reports.latest_readings(Inputs(spark, folder).entity("inventory"))


def inventory_report(spark: SparkSession, folder: str) -> DataFrame:
    """Latest stock per product summed by supplier and category."""
    i = Inputs(spark, folder)
    return reports.inventory_report(i.entity("inventory"), i.extract("shop_products"), i.extract("product_supply"))


def promotion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, discount and revenue per campaign type over orders with a promotion."""
    i = Inputs(spark, folder)
    return reports.promotion_report(i.grain(), i.extract("promo_campaigns"))


# Order-level checks.

def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: line subtotals less discounts beside the stated total."""
    return orders.order_totals(Inputs(spark, folder).ledger())


def price_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each order line priced at catalogue price against the subtotal sent."""
    i = Inputs(spark, folder)
    return orders.price_order_lines(i.entity("order_details"), i.extract("shop_products"))


def order_status_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each status step with the previous status, days since it and a latest flag."""
    return orders.order_status_timeline(Inputs(spark, folder).entity("order_status_history"))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose payments do not add up to their stated total."""
    return orders.payment_reconciliation(Inputs(spark, folder).ledger())


def unmatched_child_records(spark: SparkSession, folder: str) -> DataFrame:
    """Child records and shipments whose order never arrived on the stream."""
    i = Inputs(spark, folder)
    children = i.decoded().filter(F.col("record_type").isin(*orders.CHILDREN))
    return orders.unmatched_child_records(i.entity("orders"), children, i.extract("shipment_extract"))


# Feed validation.

def _validated(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    return validation.validated(Inputs(spark, folder).feed_lines(), feed)


def validated_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines of the orders feed, amount typed."""
    return _validated(spark, folder, "orders")


def validated_order_details(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines of the order-lines feed, quantity and subtotal typed."""
    return _validated(spark, folder, "order_details")


def validated_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines of the order-status feed, real calendar dates only."""
    return _validated(spark, folder, "order_status_history")


def validated_order_promotions(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines of the order-promotion feed, discount typed."""
    return _validated(spark, folder, "order_promotions")


def validated_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines of the payments feed, amount typed."""
    return _validated(spark, folder, "payments")


def validated_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines of the stock feed, stock typed and fractional seconds cut."""
    return _validated(spark, folder, "inventory")


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected feed line with the first check it failed."""
    return validation.rejected_records(Inputs(spark, folder).feed_lines())


# Writing jobs.  Their folders go under the session's shared checkpoint
# folder, one fresh folder per run.

def load_master_data(spark: SparkSession, folder: str, load_date: dt.date = FEED_LOAD_DATE) -> DataFrame:
    """Build and stage the master tables and append the dimensions to a Parquet warehouse."""
    extracts = {}
    for name in schemas.EXTRACT_COLUMNS:
        # Columns are checked by each table's own build, so that a missing one stops only that table.
        extracts[name] = _as_text(read_table(spark, folder, name)) if table_exists(spark, table_path(folder, name)) else None
    root = new_work_dir(spark, "load_master_data")
    warehouse = ParquetWarehouse(f"{root}/warehouse")
    return master_data.load_master_data(spark, extracts, f"{root}/lake", load_date, warehouse)


def load_csv_extracts(spark: SparkSession, folder: str, load_date: dt.date = FEED_LOAD_DATE) -> DataFrame:
    """Load the master data from CSV extracts (``shop_customers.csv`` ...); how well each column is filled."""
    extracts = {name: read_csv_extract(spark, f"{folder.rstrip('/')}/{name}.csv", name) for name in schemas.EXTRACT_COLUMNS}
    root = new_work_dir(spark, "load_csv_extracts")
    loaded = master_data.load_master_data(spark, extracts, f"{root}/lake", load_date, ParquetWarehouse(f"{root}/warehouse"))
    return master_data.column_report(spark, extracts, f"{root}/lake", load_date, [r.table_name for r in loaded.collect()])


def ingest_feeds(spark: SparkSession, folder: str, load_date: dt.date = FEED_LOAD_DATE) -> DataFrame:
    """Validate, publish, archive and keep rejects of every feed; counts per feed."""
    lines = Inputs(spark, folder).feed_lines()
    return ingest.ingest_feeds(spark, lines, new_work_dir(spark, "ingest_feeds"), load_date)


def event_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Encode accepted feed records as events, put them on a file stream, return them."""
    root = new_work_dir(spark, "event_publish")
    lines = Inputs(spark, folder).feed_lines()
    parts = []
    for feed in schemas.FEEDS:
        good = validation.accepted(ingest.stage_checked(spark, lines, feed, f"{root}/checked"), feed)
        parts.append(envelope.encode_events(good, feed))
    events = envelope.multiplex(parts)
    ingest.publish(events, FEED_LOAD_DATE, "parquet", f"{root}/stream")
    return events


def archive_write(spark: SparkSession, folder: str, load_date: dt.date = FEED_LOAD_DATE) -> DataFrame:
    """Archive every feed's accepted records and list the archived partitions."""
    root = new_work_dir(spark, "archive_write")
    lines = Inputs(spark, folder).feed_lines()
    archived = []
    for feed in schemas.FEEDS:
        good = validation.validated(lines, feed)
        ingest.archive_write(good, feed, f"{root}/archive", load_date)
        archived.append(feed)
    return ingest.archive_partitions(spark, f"{root}/archive", archived)


def archive_replay(
    spark: SparkSession,
    folder: str,
    from_date: dt.date = dt.date(2026, 12, 1),
    to_date: dt.date = dt.date(2026, 12, 31),
    load_date: dt.date = FEED_LOAD_DATE,
) -> DataFrame:
    """Archive every feed under ``load_date``, then read the orders of a load-date range back."""
    root = new_work_dir(spark, "archive_replay")
    lines = Inputs(spark, folder).feed_lines()
    for feed in schemas.FEEDS:
        ingest.archive_write(validation.validated(lines, feed), feed, f"{root}/archive", load_date)
    return ingest.archive_replay(spark, f"{root}/archive", "orders", from_date, to_date)


# Streaming jobs over the folder's record stream, drained to the end.
# ``root`` keeps a job's tables and its place in the stream: name the same folder
# to go on from there; without one, a run starts anew in a fresh folder.

# Files in one micro-batch at most.
BATCH_FILES = 256


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's record table read as a stream, whether it is one file or a folder of part files."""
    path = table_path(folder, "stream_records")
    if is_folder(spark, path):
        return record_stream(spark, path, max_files_per_trigger=BATCH_FILES)
    return record_stream(spark, folder, file_glob=path.rpartition("/")[2])


def stream_demultiplex(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Drain the stream into the seven entity tables; records per table."""
    root = root or new_work_dir(spark, "stream_demultiplex")
    store = streaming.demultiplex(spark, _stream(spark, folder), f"{root}/entities", f"{root}/checkpoint")
    return store.counts(spark)


def stream_fact_orders(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Drain the stream while refreshing fact_orders per micro-batch; the final table."""
    root = root or new_work_dir(spark, "stream_fact_orders")
    return streaming.stream_fact_orders(
        spark, _stream(spark, folder), Inputs(spark, folder).staged_shipments(),
        f"{root}/entities", f"{root}/fact_orders", f"{root}/checkpoint", trigger=None,
    )


def stream_fact_inventory(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Drain the stream appending enriched stock readings; the final table."""
    root = root or new_work_dir(spark, "stream_fact_inventory")
    streaming.stream_fact_inventory(
        _stream(spark, folder), Inputs(spark, folder).products_dim(),
        f"{root}/fact_inventory", f"{root}/checkpoint", trigger=None,
    )
    return streaming.read_fact_inventory(spark, f"{root}/fact_inventory")


def stream_dashboard(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Drain the stream refreshing the dashboard per micro-batch; the final KPI row."""
    root = root or new_work_dir(spark, "stream_dashboard")
    return streaming.stream_dashboard(
        spark, _stream(spark, folder), Inputs(spark, folder).extract("shop_products"),
        f"{root}/entities", f"{root}/dashboard", f"{root}/checkpoint", trigger=None,
    )


def stream_to_facts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Drain the stream, then build the calendar and both facts; rows per fact."""
    i = Inputs(spark, folder)
    root = root or new_work_dir(spark, "stream_to_facts")
    return streaming.stream_to_facts(
        spark, _stream(spark, folder), i.staged_shipments(), i.products_dim(),
        f"{root}/entities", f"{root}/facts", f"{root}/checkpoint",
    )


def product_recommendations(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Top-k unbought popular products of each customer's favourite category."""
    i = Inputs(spark, folder)
    return recommend.product_recommendations(
        i.entity("orders"), i.entity("order_details"), i.extract("shop_products"), k
    )


def order_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per order date and current status."""
    return reports.order_status_counts(Inputs(spark, folder).headers())


def delivery_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier: shipments and days from order to delivery."""
    i = Inputs(spark, folder)
    return reports.delivery_times(i.headers(), i.staged_shipments())


def supplier_stock_value(spark: SparkSession, folder: str) -> DataFrame:
    """Latest stock valued at catalogue price, per supplier."""
    i = Inputs(spark, folder)
    return reports.supplier_stock_value(i.entity("inventory"), i.extract("shop_products"), i.extract("product_supply"))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, orders and revenue by first-order month and months since it."""
    return reports.customer_cohorts(Inputs(spark, folder).headers())


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per chosen payment method and status."""
    return reports.payment_mix(Inputs(spark, folder).grain())


def arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Orders by days between order date and first arrival on the stream."""
    return reports.arrival_delays(Inputs(spark, folder).entity("orders"))


def stream_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Drain the stream through one query that keeps every output current; rows per output table."""
    i = Inputs(spark, folder)
    root = root or new_work_dir(spark, "stream_warehouse")
    out = streaming.stream_warehouse(
        spark, _stream(spark, folder), i.staged_shipments(), i.extract("shop_products"), i.products_dim(),
        f"{root}/tables", f"{root}/checkpoint", trigger=None,
    )
    report = None
    for name, df in out.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        report = part if report is None else report.unionByName(part)
    return report


def status_notifications(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Drain the stream into the notifications due to customers, one per order and status."""
    root = root or new_work_dir(spark, "status_notifications")
    return streaming.status_notifications(
        spark, _stream(spark, folder), Inputs(spark, folder).extract("shop_customers"),
        f"{root}/notifications", f"{root}/checkpoint", trigger=None,
    )


def daily_load(spark: SparkSession, folder: str, root: str | None = None, load_date: dt.date = FEED_LOAD_DATE) -> DataFrame:
    """Take the day's feeds through the stream into the warehouse; its order fact."""
    i = Inputs(spark, folder)
    root = root or new_work_dir(spark, "daily_load")
    warehouse = ParquetWarehouse(f"{root}/warehouse")
    return daily.daily_load(spark, i.feed_lines(), i.staged_shipments(), i.products_dim(), root, load_date, warehouse)


def warehouse_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows per key to a dimension: matched, missing, unmatched and ambiguous."""
    return key_audit.key_audit(spark, {
        "fact_orders": fact_orders(spark, folder), "fact_inventory": fact_inventory(spark, folder),
        "dim_customers": dim_customers(spark, folder), "dim_products": dim_products(spark, folder),
        "dim_suppliers": dim_suppliers(spark, folder), "dim_promotions": dim_promotions(spark, folder),
        "dim_time": dim_time(spark, folder),
    })


def recommendation_model(spark: SparkSession, folder: str, root: str | None = None, k: int = 10) -> DataFrame:
    """Train a model on all purchases; its top-k products per customer, with the held-out purchase marked.

    The model goes to ``model`` under ``root``, and its hits beside those of the most-bought products to ``report``.
    """
    root = root or new_work_dir(spark, "recommendation_model")
    bought = affinity.purchases(facts.order_state(Inputs(spark, folder).order_parts()))
    result, report = affinity.recommend_and_test(bought, f"{root}/model", k)
    report.write.mode("overwrite").parquet(f"{root}/report")
    log.info("%s", spark.read.parquet(f"{root}/report").first())
    return result


def bought_together(spark: SparkSession, folder: str, min_orders: int = 5) -> DataFrame:
    """Pairs of products bought in the same orders, and how much more often than by chance."""
    state = facts.order_state(Inputs(spark, folder).order_parts())
    return baskets.bought_together(written(baskets.baskets(state), "bought_together"), min_orders)


def stock_at_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line with the stock its product had when the order's day began."""
    i = Inputs(spark, folder)
    return stock.stock_at_order(i.headers(), i.entity("order_details"), i.entity("inventory"))


def _daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return written(forecast.daily_sales(Inputs(spark, folder).headers()), "sales_forecast")


def sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily orders and revenue forecast for four weeks, and for the last twelve weeks as a test."""
    return forecast.sales_forecast(_daily_sales(spark, folder))


def sales_forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute errors of the forecast over its test weeks, beside those of repeating the week before."""
    sales = _daily_sales(spark, folder)
    return forecast.forecast_errors(forecast.sales_forecast(sales), sales)


def promotion_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign type, how much more customers order with a promotion than without."""
    i = Inputs(spark, folder)
    gains = promotions.promotion_gains(i.ledger(), i.extract("promo_campaigns"))
    return promotions.promotion_effect(written(gains, "promotion_effect"))


def unpaid_orders(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Drain the stream into the orders for which no payment has come a day after the order."""
    root = root or new_work_dir(spark, "unpaid_orders")
    return watch.unpaid_orders(spark, _stream(spark, folder), root, f"{root}/checkpoint", trigger=None)


def stream_outages(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Drain the stream into the times at which a record type stayed away for half a day or longer."""
    root = root or new_work_dir(spark, "stream_outages")
    return watch.stream_outages(spark, _stream(spark, folder), root, f"{root}/checkpoint", trigger=None)
