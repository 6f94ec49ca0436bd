"""Erase customers who ask for it, without changing the shop's figures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans.ingest import ARCHIVE_FILE_RECORDS, read_archive

#: The stored tables that name customers; the archive keeps its partitions by load date.
DIMENSION, ARCHIVE = "dim_customers", "archived_orders"
TABLES = [DIMENSION, "entity_orders", "fact_orders", ARCHIVE]
LOAD_DATE = ["year", "month", "day"]


def stored_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the tables under ``root``; the archive with its folders' dates as text."""
    if name == ARCHIVE:
        return read_archive(spark, f"{root}/archive", "orders", text_dates=True)
    return spark.read.parquet(f"{root}/{name}")


def store_table(df: DataFrame, root: str, name: str) -> None:
    """Write one of the tables to a new folder under ``root``."""
    if name == ARCHIVE:
        df.write.partitionBy(*LOAD_DATE).option("maxRecordsPerFile", ARCHIVE_FILE_RECORDS).parquet(f"{root}/archive/orders")
    else:
        df.write.parquet(f"{root}/{name}")


def forget_customers(spark: SparkSession, root: str, named: DataFrame, target: str) -> DataFrame:
    """Store the tables under ``root`` anew under ``target``, without the customers of ``named(CustomerID)``.

    Named customers leave the customer dimension.  Their orders stay in the other tables, with a null
    CustomerID.  IDs match by exact text.  Nothing under ``root`` changes: readers move to ``target``
    when it is complete, and a run that failed is repeated with another target.

    Returns ``table_name, rows, forgotten``: the rows stored, and those removed or blanked.
    """
    gone = named.where("CustomerID is not null").select("CustomerID", F.lit(True).alias("_gone")).distinct()
    counts = []
    for name in TABLES:
        before = stored_table(spark, root, name)
        marked = before.join(gone, "CustomerID", "left")
        if name == DIMENSION:
            after = marked.where("_gone is null").select(*before.columns)
        else:
            kept = F.when(F.col("_gone").isNull(), F.col("CustomerID")).alias("CustomerID")
            after = marked.select(*[kept if c == "CustomerID" else c for c in before.columns])
        store_table(after, target, name)
        counts.append(stored_table(spark, target, name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), F.lit(0).alias("forgotten")))
        erased = before.join(gone, "CustomerID", "left_semi")
        counts.append(erased.agg(F.lit(name).alias("table_name"), F.lit(0).alias("rows"), F.count(F.lit(1)).alias("forgotten")))
    return reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(F.sum("rows").alias("rows"), F.sum("forgotten").alias("forgotten"))
