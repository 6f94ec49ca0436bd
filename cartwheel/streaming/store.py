"""Landed entity tables, written idempotently per micro-batch.

Layout: ``<root>/<entity>/order_bucket=<b>/batch_id=<n>/part-*.parquet``.
A batch overwrites exactly its own ``batch_id`` partitions (dynamic
partition overwrite), so replaying it after a failure leaves the tables as
they were.  Writes use the adaptive ``rebalance`` hint: rows cluster by
bucket (few files) while a bucket too large for one task is split.  Order entities are bucketed by a hash of ``OrderID``, so a
rebuild of some orders reads only their buckets (partition pruning).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel import schemas
from cartwheel.operators.decode import entity_rows
from cartwheel.sources.tables import path_exists

# Entities that carry an OrderID and are bucketed by it.
ORDER_ENTITIES = [e for e in schemas.ENTITIES if "OrderID" in dict(schemas.ENTITY_FIELDS[e])]

# A batch rebuilds the buckets it touches: more buckets, a smaller share of
# the history per batch, but more (smaller) files per batch.
DEFAULT_BUCKETS = 16


def order_bucket(col: str = "OrderID", buckets: int = DEFAULT_BUCKETS) -> Column:
    """The order bucket of a row: a stable hash of its ``OrderID``, NULL included."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


class EntityStore:
    """The seven entity tables landed from the stream."""

    def __init__(self, root: str, buckets: int = DEFAULT_BUCKETS):
        self.root = root.rstrip("/")
        self.buckets = buckets

    def path(self, entity: str) -> str:
        """The folder of one entity table."""
        return f"{self.root}/{entity}"

    def ensure(self, spark: SparkSession) -> None:
        """Create any missing entity table empty, so that reads never fail.

        The bucket count is recorded with the tables on first use; reopening
        the store with another count is refused, since rows already landed
        would sit in the wrong buckets.
        """
        layout = f"{self.root}/_layout"
        if path_exists(spark, layout):
            recorded = spark.read.parquet(layout).first().buckets
            if recorded != self.buckets:
                raise ValueError(f"store {self.root} uses {recorded} order buckets, not {self.buckets}")
        else:
            spark.createDataFrame([(self.buckets,)], "buckets int").write.parquet(layout)
        for entity in schemas.ENTITIES:
            if not path_exists(spark, self.path(entity)):
                empty = spark.createDataFrame([], self.schema(entity))
                empty.write.mode("overwrite").partitionBy("order_bucket", "batch_id").parquet(self.path(entity))

    def schema(self, entity: str) -> T.StructType:
        """An entity table's columns plus its bucket and batch partition columns."""
        return T.StructType(
            schemas.entity_schema(entity).fields
            + [T.StructField("order_bucket", T.IntegerType()), T.StructField("batch_id", T.LongType())]
        )

    def write_batch(self, decoded: DataFrame, batch_id: int) -> None:
        """Land one decoded micro-batch in all seven tables (``decoded`` should be cached)."""
        for entity in schemas.ENTITIES:
            rows = entity_rows(decoded, entity)
            bucket = order_bucket(buckets=self.buckets) if entity in ORDER_ENTITIES else F.lit(0)
            (
                rows.select("*", bucket.alias("order_bucket"), F.lit(batch_id).cast("long").alias("batch_id"))
                .hint("rebalance", "order_bucket")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("order_bucket", "batch_id")
                .parquet(self.path(entity))
            )

    def read(self, spark: SparkSession, entity: str, buckets: list[int] | None = None) -> DataFrame:
        """All landed rows of an entity, optionally only some order buckets."""
        df = spark.read.schema(self.schema(entity)).parquet(self.path(entity))
        if buckets is not None:
            df = df.filter(F.col("order_bucket").isin(*buckets))
        return df

    def entity(self, spark: SparkSession, entity: str, buckets: list[int] | None = None) -> DataFrame:
        """An entity's landed rows without the partition columns."""
        return self.read(spark, entity, buckets).drop("order_bucket", "batch_id")

    def counts(self, spark: SparkSession) -> DataFrame:
        """Rows landed per entity table, every entity present (0 when none)."""
        parts = [
            self.read(spark, e).agg(F.count(F.lit(1)).alias("records")).select(F.lit(e).alias("record_type"), "records")
            for e in schemas.ENTITIES
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


# Tables of orders kept as versions: a batch writes all rows of each order it
# touched, and readers take each order's newest batch.

def write_version(rows: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's rows under its own ``batch_id`` partition (replay-safe)."""
    (
        rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(root)
    )


def read_versions(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All written rows with their ``batch_id``; empty until a batch has written some."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(root) if path_exists(spark, root) else spark.createDataFrame([], full)


def newest_versions(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows of each order's newest version."""
    newest = F.max("batch_id").over(Window.partitionBy("OrderID"))
    rows = read_versions(spark, root, schema).withColumn("_newest", newest)
    return rows.filter("batch_id = _newest").select(*schema.fieldNames())
