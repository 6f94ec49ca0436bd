"""The master-data load: four dimensions and two staged extracts.

Each table is built from its extracts (all columns as text), written as
typed Parquet under its name without the ``dim_`` prefix, partitioned by
load year, month and day, and only then appended to the warehouse (the two
staged extracts go to the lake only).  A table whose extract is missing is
skipped and logged; a declared column missing from an input stops that
table's build before anything is written for it.  Rerunning a load date
overwrites that date's partition only.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import dimensions

log = logging.getLogger(__name__)

# Output table -> (inputs it needs, builder, loaded into the warehouse).
TABLES: dict[str, tuple[tuple[str, ...], Callable[..., DataFrame], bool]] = {
    "dim_customers": (("shop_customers",), dimensions.dim_customers, True),
    "dim_products": (("shop_products", "product_supply"), dimensions.dim_products, True),
    "dim_suppliers": (("shop_suppliers", "product_supply"), dimensions.dim_suppliers, True),
    "dim_promotions": (("promo_campaigns",), dimensions.dim_promotions, True),
    "shipments": (("shipment_extract",), dimensions.stage_shipments, False),
    "product_suppliers": (("product_supply",), dimensions.stage_product_suppliers, False),
}


def lake_name(table: str) -> str:
    """The lake folder of a table: its name without the ``dim_`` prefix."""
    return table.removeprefix("dim_")


def partition_path(root: str, load_date: dt.date) -> str:
    """The folder of one load date's partition under ``root``."""
    return f"{root}/year={load_date.year:04d}/month={load_date.month:02d}/day={load_date.day:02d}"


def write_dated(df: DataFrame, root: str, load_date: dt.date, **options: str) -> str:
    """Write ``df`` as the load date's partition under ``root``; returns the partition folder.

    Replaces this partition only.  It is written by its own path, so that a
    load without rows leaves an empty partition and no rows of an earlier run.
    """
    path = partition_path(root, load_date)
    df.write.mode("overwrite").options(compression="snappy", **options).parquet(path)
    return path


def load_master_data(
    spark: SparkSession,
    extracts: dict[str, DataFrame | None],
    lake_root: str,
    load_date: dt.date,
    warehouse=None,
) -> DataFrame:
    """Build, stage and load every table whose inputs exist; report rows written per table.

    ``extracts`` maps extract names to DataFrames, or None when the extract
    is missing.  ``warehouse`` is a ``ParquetWarehouse`` or ``JdbcWarehouse``.
    """
    report: list[tuple[str, int]] = []
    for table, (needs, build, to_warehouse) in TABLES.items():
        missing = [n for n in needs if extracts.get(n) is None]
        if missing:
            log.warning("%s skipped: extract %s missing", table, ", ".join(missing))
            continue
        try:
            df = build(*[extracts[n] for n in needs])
        except ValueError as err:
            log.error("%s not built: %s", table, err)
            continue
        staged = write_dated(df, f"{lake_root.rstrip('/')}/{lake_name(table)}", load_date)
        written = spark.read.parquet(staged)
        if to_warehouse and warehouse is not None:
            warehouse.append(written, table)
        report.append((table, written.count()))
    return spark.createDataFrame(report, "table_name string, rows bigint")


def column_report(
    spark: SparkSession, extracts: dict[str, DataFrame | None], lake_root: str, load_date: dt.date, tables: list[str]
) -> DataFrame:
    """Per column of the loaded tables: rows, filled and distinct values, and values that could not be read.

    A value is unreadable if the table holds NULL where the extract held
    text.  Such rows are found by building the table again from only those
    extract rows that have text in the column.
    """
    def report(table: str) -> DataFrame:
        needs, build, _ = TABLES[table]
        loaded = spark.read.parquet(partition_path(f"{lake_root.rstrip('/')}/{lake_name(table)}", load_date))
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in loaded.columns])
        values = loaded.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        counts = values.groupBy("column_name").agg(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
            F.count("value").alias("distinct_values"),
        )
        lost = spark.createDataFrame([(c,) for c in loaded.columns], "column_name string").withColumn("lost", F.lit(0).cast("bigint"))
        main, *others = [extracts[n] for n in needs]
        for column, kind in loaded.dtypes:
            if kind != "string":
                built = build(main.filter(F.col(column).isNotNull()), *others).filter(F.col(column).isNull())
                lost = lost.unionByName(built.agg(F.lit(column).alias("column_name"), F.count(F.lit(1)).alias("lost")))
        unreadable = lost.groupBy("column_name").agg(F.sum("lost").alias("unreadable"))
        return unreadable.join(counts, "column_name", "left").select(
            F.lit(table).alias("table_name"), "column_name",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "filled", "distinct_values", "unreadable")],
        )

    empty = spark.createDataFrame(
        [], "table_name string, column_name string, rows bigint, filled bigint, distinct_values bigint, unreadable bigint")
    return reduce(DataFrame.unionByName, map(report, tables), empty)
