"""The stock that products had when they were ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import stamp
from cartwheel.operators.decode import latest_version
from cartwheel.operators.facts import ORDER


def stock_at_order(headers: DataFrame, details: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every order line with its product's last stock reading before the order's day began.

    ``headers`` has one row per order (``facts.order_headers``).  Of the readings of a product and day
    only the last can count, so a task first reduces its own.  What is left is at most one reading and
    one order day per product and day, and a best-selling product's window stays as short as the calendar.
    """
    lines = latest_version(details.where("OrderDetailID is not null"), ["OrderDetailID"], ("sequence_number",)).select(
        "OrderDetailID", ORDER, "ProductID", "Quantity").join(headers.select(ORDER, "OrderDate"), ORDER)
    reading = F.struct("LastUpdated", "InventoryID", "sequence_number", "StockLevel")
    readings = inventory.where("ProductID is not null").withColumn("LastUpdated", stamp("LastUpdated")).where("LastUpdated is not null")
    daily = readings.groupBy("ProductID", F.to_date("LastUpdated").alias("day")).agg(F.max(reading).alias("reading"))
    asked = lines.where("OrderDate is not null and ProductID is not null").select("ProductID", F.col("OrderDate").alias("day")).distinct()
    both = daily.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    # An order day comes before the readings of the same day.
    order = Window.partitionBy("ProductID").orderBy("day", F.desc("asked"))
    last = both.withColumn("last", F.last("reading", ignorenulls=True).over(order)).where("asked").select(
        "ProductID", F.col("day").alias("OrderDate"), "last")
    return lines.join(last, ["ProductID", "OrderDate"], "left").select(
        "OrderDetailID", ORDER, "ProductID", "OrderDate", "Quantity", "last.InventoryID", "last.StockLevel", "last.LastUpdated",
        (F.col("Quantity") > F.col("last.StockLevel")).alias("short"),
    )
