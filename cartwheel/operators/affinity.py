"""Recommendations learnt from all purchases, by implicit matrix factorisation."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import calendar_date
from cartwheel.session import new_work_dir


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written under the shared work folder and read back, for steps that use it again and again."""
    path = new_work_dir(df.sparkSession, "recommendation_model")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def purchases(state: DataFrame) -> DataFrame:
    """``CustomerID, ProductID, bought``: distinct pairs over orders that arrived, with the earliest order date.

    ``state`` is ``facts.order_state``.
    """
    rows = state.where("_o is not null and _o.CustomerID is not null").select(
        "_o.CustomerID", calendar_date(F.col("_o.OrderDate")).alias("bought"), F.inline("_products"))
    return rows.where("ProductID is not null").groupBy("CustomerID", "ProductID").agg(F.min("bought").alias("bought"))


def hold_out(bought: DataFrame) -> DataFrame:
    """Mark the latest purchase of every customer with two or more as ``held_out`` (ties: the greatest ``ProductID``)."""
    latest = bought.groupBy("CustomerID").agg(
        F.max(F.struct("bought", "ProductID")).alias("latest"), F.count(F.lit(1)).alias("owned"))
    held = (F.col("owned") > 1) & (F.col("ProductID") == F.col("latest.ProductID"))
    return bought.join(latest, "CustomerID").select("CustomerID", "ProductID", held.alias("held_out"))


def numbered(df: DataFrame, key: str, number: str) -> DataFrame:
    """The distinct values of ``key`` with numbers from 0 on, counted up within partitions and summed over them."""
    values = _stored(df.select(key).distinct().repartitionByRange(key).withColumn("part", F.spark_partition_id()))
    # One row for each partition: the window over them stays small.
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    bases = values.groupBy("part").agg(F.count(F.lit(1)).alias("size")).select("part", before.alias("base"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(key)) - 1
    return _stored(values.withColumn("place", place).join(bases, "part").select(key, (F.col("base") + F.col("place")).cast("int").alias(number)))


class Recommender:
    """A factorisation of purchases; customers and products are known to it by number."""

    def __init__(self, customers: DataFrame, products: DataFrame, factors: int = 4, rounds: int = 10, seed: int = 7):
        self.customers, self.products = customers, products
        self.als = ALS(
            rank=factors, maxIter=rounds, regParam=0.5, alpha=1.0, implicitPrefs=True, seed=seed,
            userCol="customer", itemCol="product", ratingCol="times",
        )

    def fit(self, bought: DataFrame) -> ALSModel:
        """Learn from ``bought(customer, product)``."""
        return self.als.fit(bought.withColumn("times", F.lit(1.0)))

    def recommend(self, model: ALSModel, bought: DataFrame, k: int) -> DataFrame:
        """``customer, product, score, rank``: the ``k`` best products that each customer has not bought.

        A customer who owns n products finds k others among the best n + k.  Customers are therefore
        asked for in groups whose n is alike, so that a few large buyers don't lengthen all lists.
        """
        owned = _stored(bought.groupBy("customer").agg(F.floor(F.log2(F.count(F.lit(1)))).cast("int").alias("size")))
        sizes = sorted(r.size_ for r in owned.select(F.col("size").alias("size_")).distinct().collect())
        lists = [model.recommendForUserSubset(owned.where(F.col("size") == s), k + 2 ** (s + 1)) for s in sizes]
        if not lists:
            return bought.select("customer", "product", F.lit(0.0).alias("score"), F.lit(0).alias("rank")).limit(0)
        scored = reduce(DataFrame.unionByName, lists).select("customer", F.inline("recommendations")).select(
            "customer", "product", F.col("rating").cast("double").alias("score"))
        rank = F.row_number().over(Window.partitionBy("customer").orderBy(F.desc("score"), "product"))
        fresh = scored.join(bought, ["customer", "product"], "left_anti")
        return fresh.withColumn("rank", rank).where(F.col("rank") <= k)


def recommend_and_test(bought: DataFrame, model_path: str, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """Recommendations with the held-out purchase marked, and the hits beside those of the most-bought products.

    ``bought`` is ``purchases``.  The test model learns without each customer's last purchase;
    the model saved under ``model_path``, with the customers' and products' numbers, learns from all.
    """
    marked = _stored(hold_out(bought))
    customers, products = numbered(marked, "CustomerID", "customer"), numbered(marked, "ProductID", "product")
    rows = _stored(marked.join(customers, "CustomerID").join(products, "ProductID").select("customer", "product", "held_out"))
    learnt, held = rows.where("not held_out").drop("held_out"), rows.where("held_out").drop("held_out")
    maker = Recommender(customers, products)
    if not learnt.isEmpty():
        maker.fit(rows.drop("held_out")).write().save(f"{model_path}/model")
        customers.write.parquet(f"{model_path}/customers")
        products.write.parquet(f"{model_path}/products")
    tested = learnt.join(held.select("customer"), "customer", "left_semi")
    found = _stored(maker.recommend(maker.fit(learnt), tested, k)) if not tested.isEmpty() else maker.recommend(None, tested, k)
    named = found.join(held.withColumn("held_out", F.lit(True)), ["customer", "product"], "left").join(customers, "customer").join(products, "product")
    result = named.select("CustomerID", F.col("rank").cast("int").alias("rank"), "ProductID", "score", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    return result, hit_report(result, learnt, held, k)


def hit_report(result: DataFrame, learnt: DataFrame, held: DataFrame, k: int) -> DataFrame:
    """``customers, hits, most_bought_hits``: held-out purchases found by the model and by the most-bought products.

    A held-out product is among a customer's k most-bought new ones if fewer than k products
    that are more popular are new to the customer.
    """
    popularity = F.row_number().over(Window.orderBy(F.desc("buyers"), "product"))  # one row per product
    ranked = learnt.groupBy("product").agg(F.count(F.lit(1)).alias("buyers")).withColumn("place", popularity)
    wanted = held.join(ranked.select("product", "place"), "product").select("customer", "place")
    owned = learnt.join(ranked.select("product", F.col("place").alias("owned")), "product").select("customer", "owned")
    more_popular = F.count(F.when(F.col("owned") < F.col("place"), 1))
    popular = wanted.join(owned, "customer").groupBy("customer", "place").agg(more_popular.alias("known"))
    counts = [
        held.agg(F.count(F.lit(1)).alias("n")).withColumn("of", F.lit("customers")),
        result.where("held_out").agg(F.count(F.lit(1)).alias("n")).withColumn("of", F.lit("hits")),
        popular.where(F.col("place") - F.col("known") <= k).agg(F.count(F.lit(1)).alias("n")).withColumn("of", F.lit("most_bought_hits")),
    ]
    names = ["customers", "hits", "most_bought_hits"]
    return reduce(DataFrame.unionByName, counts).agg(*[F.max(F.when(F.col("of") == n, F.col("n"))).alias(n) for n in names])
