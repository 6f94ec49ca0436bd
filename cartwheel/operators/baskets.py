"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def baskets(state: DataFrame) -> DataFrame:
    """``OrderID, products``: the distinct known products of each order that arrived and has any (see ``facts.order_state``)."""
    products = F.filter(F.transform("_products", lambda p: p["ProductID"]), lambda p: p.isNotNull())
    return state.where("_o is not null").select("OrderID", F.array_distinct(products).alias("products")).where(F.size("products") > 0)


def bought_together(orders: DataFrame, min_orders: int = 5) -> DataFrame:
    """``ProductID, OtherProductID, together, share, lift`` of all pairs in ``min_orders`` orders or more, both ways round.

    ``orders`` is ``baskets``, read several times.  Products in fewer orders can't be in such a pair
    and are left out before any pair is made.  Pairs are counted inside each task first, so those with a
    best-selling product cost one row per task and partner.
    """
    total = orders.count()
    items = orders.select("OrderID", F.explode("products").alias("ProductID"))
    counts = items.groupBy("ProductID").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    kept = items.join(counts, "ProductID", "left_semi").groupBy("OrderID").agg(F.collect_list("ProductID").alias("products"))
    one = kept.select("products", F.explode("products").alias("a"))
    pairs = one.select("a", F.explode(F.filter("products", lambda p: p > F.col("a"))).alias("b")).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("together")).where(F.col("together") >= min_orders)
    both = pairs.select("together", F.inline(F.array(
        F.struct(F.col("a").alias("ProductID"), F.col("b").alias("OtherProductID")),
        F.struct(F.col("b").alias("ProductID"), F.col("a").alias("OtherProductID")))))
    other = counts.select(F.col("ProductID").alias("OtherProductID"), F.col("orders").alias("others"))
    rows = both.join(counts, "ProductID").join(other, "OtherProductID")
    together, own, others = (F.col(c).cast("double") for c in ("together", "orders", "others"))
    return rows.select("ProductID", "OtherProductID", "together", (together / own).alias("share"), (together * total / (own * others)).alias("lift"))
