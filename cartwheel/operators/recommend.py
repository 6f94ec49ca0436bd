"""Product recommendations from order history.

For each customer: their favourite category (the one holding most of the
distinct products they bought; ties by category name), and in it the most
popular products (most distinct buyers; ties by ``ProductID``) that they
have not bought yet, the top ``k`` of them.

The plan never pairs products with each other.  A customer who bought ``b``
products of the category needs at most the category's top ``k + b`` products,
so each customer is matched with just those ranks, by category and rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.facts import ORDER, latest_orders


def purchases(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Distinct (customer, product) pairs over orders that arrived."""
    o = latest_orders(orders).filter(F.col("CustomerID").isNotNull()).select(ORDER, "CustomerID")
    d = details.filter(F.col(ORDER).isNotNull() & F.col("ProductID").isNotNull()).select(ORDER, "ProductID")
    return o.join(d, ORDER).select("CustomerID", "ProductID").distinct()


def product_recommendations(orders: DataFrame, details: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` unbought products of each customer's favourite category (see the module notes)."""
    bought = purchases(orders, details)
    category = products.filter(F.col("Category").isNotNull()).groupBy("ProductID").agg(
        F.min("Category").alias("Category")
    )
    popularity = bought.groupBy("ProductID").agg(F.count(F.lit(1)).alias("buyers")).join(category, "ProductID")
    per_cat = bought.join(category, "ProductID").groupBy("CustomerID", "Category").agg(
        F.count(F.lit(1)).alias("owned")
    )
    fav_order = Window.partitionBy("CustomerID").orderBy(F.desc("owned"), F.asc("Category"))
    favourite = per_cat.withColumn("_r", F.row_number().over(fav_order)).filter("_r = 1").drop("_r")
    ranking = Window.partitionBy("Category").orderBy(F.desc("buyers"), F.asc("ProductID"))
    candidates = popularity.withColumn("cat_rank", F.row_number().over(ranking))
    # A customer who owns n of the category finds k others among its first n + k products.
    reach = favourite.withColumn("cat_rank", F.explode(F.sequence(F.lit(1), (F.col("owned") + k).cast("int"))))
    matched = reach.join(candidates, ["Category", "cat_rank"])
    fresh = matched.join(bought, ["CustomerID", "ProductID"], "left_anti")
    pick = Window.partitionBy("CustomerID").orderBy(F.asc("cat_rank"))
    return (
        fresh.withColumn("rank", F.row_number().over(pick))
        .filter(F.col("rank") <= k)
        .select("CustomerID", "ProductID", "Category", "buyers", F.col("rank").cast("int").alias("rank"))
    )
