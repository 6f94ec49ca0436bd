"""Audit of the keys that dashboards join on, from the fact tables to the dimensions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Fact table, key column (named alike on both sides) and the dimension it points to.
KEYS = [
    ("fact_orders", "CustomerID", "dim_customers"),
    ("fact_orders", "ProductID", "dim_products"),
    ("fact_orders", "PromoID", "dim_promotions"),
    ("fact_orders", "DateID", "dim_time"),
    ("fact_inventory", "ProductID", "dim_products"),
    ("fact_inventory", "SupplierID", "dim_suppliers"),
]


def _values(table: DataFrame, columns: list[str], rows: str) -> DataFrame:
    """How many rows hold each value of each column: ``key_column, value, <rows>``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(c).cast("string").alias("value")) for c in columns])
    return table.select(F.inline(pairs)).groupBy("key_column", "value").agg(F.count(F.lit(1)).alias(rows))


def key_audit(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Fact rows per key whose value has one, no or several dimension rows, or is NULL.

    Facts and dimensions are counted per value before they meet, so each fact
    is read once for all its keys and a hot product or customer is one row of
    the join.
    """
    def tagged(position: int, name: str, rows: str) -> DataFrame:
        columns = sorted({key[1] for key in KEYS if key[position] == name})
        return _values(tables[name], columns, rows).withColumn("fact_table" if position == 0 else "dimension", F.lit(name))

    def every(position: int, rows: str) -> DataFrame:
        names = sorted({key[position] for key in KEYS})
        return reduce(DataFrame.unionByName, [tagged(position, name, rows) for name in names])

    keys = spark.createDataFrame(KEYS, "fact_table string, key_column string, dimension string")
    used = keys.join(every(0, "fact_rows"), ["fact_table", "key_column"], "left")
    found = used.join(every(2, "dimension_rows"), ["dimension", "key_column", "value"], "left")
    missing, matches = F.col("value").isNull(), F.coalesce("dimension_rows", F.lit(0))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("fact_rows"))), F.lit(0)).cast("bigint")

    return found.groupBy("fact_table", "key_column", "dimension").agg(
        total(~missing & (matches == 1)).alias("matched"),
        total(missing).alias("missing"),
        total(~missing & (matches == 0)).alias("unmatched"),
        total(~missing & (matches > 1)).alias("ambiguous"),
    )
