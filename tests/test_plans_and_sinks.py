"""Sinks by round trip, the master-data load's rules, and plan shape checks."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from cartwheel import jobs, schemas
from cartwheel.operators import decode, envelope, validation
from cartwheel.plans import ingest
from cartwheel.plans.master_data import load_master_data
from cartwheel.plans.warehouse import ParquetWarehouse
from cartwheel.sources.tables import read_csv_extract
from tests.compare import multiset
from tests.helpers import extract

LOAD = dt.date(2026, 12, 31)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_archive_round_trip_and_replay_prunes(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/feed_lines.parquet")
    good = validation.validated(lines, "orders")
    ingest.archive_write(good, "orders", f"{scratch}/archive", LOAD)
    back = ingest.read_archive(spark, f"{scratch}/archive", "orders").drop("year", "month", "day")
    assert multiset(back.collect()) == multiset(ingest.archive_rows(good, "orders").collect())
    files = [f for f in spark.read.parquet(f"{scratch}/archive/orders").inputFiles()]
    assert all("year=2026/month=12/day=31" in f for f in files)
    per_file = spark.read.parquet(f"{scratch}/archive/orders").groupBy(F.input_file_name()).count()
    assert per_file.agg(F.max("count")).first()[0] <= 100
    inside = ingest.archive_replay(spark, f"{scratch}/archive", "orders", dt.date(2026, 12, 1), LOAD)
    assert inside.count() == good.count()
    outside = ingest.archive_replay(spark, f"{scratch}/archive", "orders", dt.date(2026, 11, 1), dt.date(2026, 12, 30))
    assert outside.count() == 0
    assert outside.rdd.getNumPartitions() == 0  # no folder lies in the range, so no file is read


def test_archive_files_are_written_by_several_tasks(spark, sf001, scratch):
    """However few files a feed came in: each archive file holds few rows and takes long to open."""
    one = validation.validated(spark.read.parquet(f"{sf001}/feed_lines.parquet"), "orders").coalesce(1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")  # the test's rows are few
    try:
        ingest.archive_write(one, "orders", f"{scratch}/archive", LOAD)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    files = spark.read.parquet(f"{scratch}/archive/orders").inputFiles()
    assert len({f.rsplit("/", 1)[1][:10] for f in files}) > 1  # part-00000, part-00001 ...


def test_published_events_decode_back_to_validated_rows(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/feed_lines.parquet")
    for feed in ("orders", "order_details", "inventory"):
        good = validation.validated(lines, feed)
        events = envelope.encode_events(good, feed)
        assert events.filter(~F.col("partition_key").isin(*[str(i) for i in range(1, 11)])).count() == 0
        ingest.publish(events, LOAD, "parquet", f"{scratch}/stream")
        as_records = spark.read.schema(schemas.STREAM_RECORDS).parquet(f"{scratch}/stream")
        cols = [c for c in good.columns if c not in ("file_name", "line_no")]
        back = decode.entity(as_records, feed).select(*cols)
        assert multiset(back.collect()) == multiset(good.select(*cols).collect()), feed


def test_ingest_counts_and_rejects(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/feed_lines.parquet")
    counts = {r.feed: (r.accepted, r.rejected) for r in ingest.ingest_feeds(spark, lines, scratch, LOAD).collect()}
    rejected = spark.read.parquet(f"{scratch}/rejects").count()
    assert rejected == sum(r for _, r in counts.values())
    archived = spark.read.parquet(f"{scratch}/archive/orders").count()
    assert archived == counts["orders"][0]
    # A rerun of the same load date replaces its partitions instead of adding rows.
    ingest.ingest_feeds(spark, lines, scratch, LOAD)
    assert spark.read.parquet(f"{scratch}/archive/orders").count() == archived
    assert spark.read.parquet(f"{scratch}/rejects").count() == rejected


def test_master_data_load_rules(spark, scratch):
    customers = extract(spark, "shop_customers", [("007", "A", None, '"Unit 1, Rear", Road', "2025-1-2")])
    products = extract(spark, "shop_products", [("1", "A", "Home", "2.5")]).drop("Price")
    bridge = extract(spark, "product_supply", [("b1", "1", "s1")])
    extracts = {"shop_customers": customers, "shop_products": products, "product_supply": bridge,
                "shop_suppliers": None, "promo_campaigns": None, "shipment_extract": None}
    wh = ParquetWarehouse(f"{scratch}/wh")
    report = {r.table_name: r.rows for r in load_master_data(spark, extracts, f"{scratch}/lake", LOAD, wh).collect()}
    # Products lack a declared column; suppliers, promotions and shipments have no extract.
    assert report == {"dim_customers": 1, "product_suppliers": 1}
    back = spark.read.parquet(f"{scratch}/lake/customers/year=2026/month=12/day=31").first()
    assert back.CustomerID == "007" and back.SignupDate == dt.date(2025, 1, 2)
    assert wh.read(spark, "dim_customers").count() == 1


def test_csv_extract_keeps_quotes_and_leading_zeros(spark, scratch):
    path = f"{scratch}/customers.csv"
    with open(path, "w") as fh:
        fh.write('CustomerID,Name,Email,Address,SignupDate\n007,Ann,a@x,"Unit 1, ""Rear"", Road",2025-01-02\n')
    row = read_csv_extract(spark, path, "shop_customers").first()
    assert row.CustomerID == "007" and row.Address == 'Unit 1, "Rear", Road'
    assert read_csv_extract(spark, f"{scratch}/missing.csv", "shop_customers") is None


def test_plans_have_no_python_udf_or_cartesian_product(spark, sf001):
    for name in ("fact_orders", "fact_inventory", "order_grain", "revenue_by_category", "top_products",
                 "inventory_report", "rejected_records", "sales_trends", "unmatched_child_records"):
        text = plan_text(getattr(jobs, name)(spark, sf001))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text, (name, bad)


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(jobs.validated_orders(spark, sf001))
    assert "EqualTo(feed,orders)" in text and "GreaterThan(line_no,1)" in text
    assert "ReadSchema: struct<feed:string,file_name:string,line_no:bigint,line:string>" in text
    text = plan_text(jobs.revenue_by_category(spark, sf001))
    assert "ReadSchema: struct<ProductID:string,Category:string>" in text


def test_star_schema_ddl_and_bulk_load(spark, scratch):
    from cartwheel.plans.master_data import write_dated
    from cartwheel.plans.warehouse import bulk_load
    from cartwheel.operators import dimensions

    wh = ParquetWarehouse(f"{scratch}/wh")
    wh.create_tables(spark, "shop_test")
    wh.create_tables(spark, "shop_test")
    assert {t.name for t in spark.catalog.listTables("shop_test")} >= {"fact_orders", "dim_time", "dim_products"}
    customers = extract(spark, "shop_customers", [("1", "A", "a@x", "Road", "2025-01-02"), ("2", "B", None, None, "")])
    staged = write_dated(dimensions.dim_customers(customers), f"{scratch}/lake/customers", LOAD)
    bulk_load(spark, staged, "shop_test.dim_customers")
    rows = spark.table("shop_test.dim_customers").collect()
    assert sorted(r.CustomerID for r in rows) == ["1", "2"]
    spark.sql("DROP DATABASE shop_test CASCADE")


def test_stream_to_facts_reports_both_facts(spark, smoke, scratch):
    from cartwheel.streaming.jobs import stream_to_facts
    from cartwheel.streaming.source import record_stream
    from cartwheel.operators import dimensions as dims

    ship = dims.stage_shipments(spark.read.parquet(f"{smoke}/shipment_extract.parquet"))
    dim = dims.dim_products(spark.read.parquet(f"{smoke}/shop_products.parquet"),
                            spark.read.parquet(f"{smoke}/product_supply.parquet"))
    wh = ParquetWarehouse(f"{scratch}/wh")
    args = (ship, dim, f"{scratch}/store", f"{scratch}/facts", f"{scratch}/ckpt")
    stream = record_stream(spark, smoke, file_glob="stream_records.parquet")
    first = {r.table_name: r.rows for r in stream_to_facts(spark, stream, *args, warehouse=wh).collect()}
    stream = record_stream(spark, smoke, file_glob="stream_records.parquet")
    second = {r.table_name: r.rows for r in stream_to_facts(spark, stream, *args, warehouse=wh).collect()}
    assert first == second and set(first) == {"fact_orders", "fact_inventory"}
    assert wh.read(spark, "fact_orders").count() == first["fact_orders"]
    assert spark.read.parquet(f"{scratch}/facts/dim_time").count() % 365 in (0, 1, 2)


def test_sizing_scales_partitions():
    from cartwheel.session import sizing

    small = sizing(10 << 20, 8)
    big = sizing(100 << 40, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 * 8


def test_master_data_staged_tables_round_trip(spark, sf001, scratch):
    i = jobs.Inputs(spark, sf001)
    extracts = {name: i.extract(name) for name in ("shop_customers", "shop_products", "shop_suppliers",
                                                   "product_supply", "promo_campaigns", "shipment_extract")}
    wh = ParquetWarehouse(f"{scratch}/wh")
    report = {r.table_name: r.rows for r in load_master_data(spark, extracts, f"{scratch}/lake", LOAD, wh).collect()}
    expected = {
        "customers": jobs.dim_customers(spark, sf001), "products": jobs.dim_products(spark, sf001),
        "suppliers": jobs.dim_suppliers(spark, sf001), "promotions": jobs.dim_promotions(spark, sf001),
        "shipments": jobs.stage_shipments(spark, sf001), "product_suppliers": jobs.stage_product_suppliers(spark, sf001),
    }
    for folder, df in expected.items():
        staged = spark.read.parquet(f"{scratch}/lake/{folder}/year=2026/month=12/day=31")
        assert multiset(staged.select(*df.columns).collect()) == multiset(df.collect()), folder
        table = folder if folder in ("shipments", "product_suppliers") else f"dim_{folder}"
        assert report[table] == df.count()
    # Only the four dimensions go to the warehouse.
    assert wh.read(spark, "dim_products").count() == report["dim_products"]
    assert sorted(p.name for p in Path(f"{scratch}/wh").iterdir()) == [
        "dim_customers", "dim_products", "dim_promotions", "dim_suppliers"]
