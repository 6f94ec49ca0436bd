"""The history of the product catalogue, kept from daily snapshots.

Each load date has partitions for the periods that are open after it and for those that it closed, and a
mark that it was loaded: a catalogue can be empty.
A load compares the snapshot with the periods left open by the date before, so its cost follows
the catalogue's size, however long the history.  Loading a date again replaces its partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel import schemas
from cartwheel.sources.tables import path_exists

KEPT = ["Category", "Price", "SupplierID"]
PERIOD = schemas.struct(
    ("ProductID", schemas.S), ("Category", schemas.S), ("Price", schemas.MONEY), ("SupplierID", schemas.S),
    ("valid_from", T.DateType()), ("valid_to", T.DateType()),
)


def _periods(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """All stored periods of a kind, ``open`` or ``closed``, with their load date."""
    schema = T.StructType([*PERIOD.fields, T.StructField("load_date", T.DateType())])
    path = f"{root}/{kind}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _last_loaded(spark: SparkSession, root: str, before: dt.date = dt.date.max) -> dt.date | None:
    dates = _periods(spark, root, "loaded").where(F.col("load_date") < F.lit(before))
    return dates.agg(F.max("load_date")).first()[0]


def load_snapshot(snapshot: DataFrame, root: str, load_date: dt.date) -> None:
    """Bring the history up to the catalogue of one date, one row per ``ProductID``.

    A product whose values are as on the last date loaded before keeps its period open.  The period of one
    that has changed or gone ends on ``load_date``, and one that is new, changed or back begins there.
    Dates are loaded in order; after an earlier date is loaded again, so are those that follow it.
    """
    spark = snapshot.sparkSession
    last = F.lit(_last_loaded(spark, root, load_date)).cast("date")
    before = _periods(spark, root, "open").where(F.col("load_date") == last).select("ProductID", *KEPT, "valid_from").alias("b")
    now = snapshot.select("ProductID", *KEPT).alias("n")
    joined = before.join(now, F.col("b.ProductID") == F.col("n.ProductID"), "full")
    same = F.col("n.ProductID").isNotNull() & F.col("b.ProductID").isNotNull()
    for c in KEPT:
        same &= F.col(f"b.{c}").eqNullSafe(F.col(f"n.{c}"))
    day = F.lit(load_date)
    started = joined.where("n.ProductID is not null").select(
        "n.ProductID", *[f"n.{c}" for c in KEPT], F.when(same, F.col("b.valid_from")).otherwise(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    ended = joined.where(F.col("b.ProductID").isNotNull() & ~same).select("b.ProductID", *[f"b.{c}" for c in KEPT], "b.valid_from", day.alias("valid_to"))
    mark = spark.createDataFrame([(None,) * len(PERIOD)], PERIOD)
    for kind, rows in (("closed", ended), ("open", started), ("loaded", mark)):
        rows.write.mode("overwrite").parquet(f"{root}/{kind}/load_date={load_date.isoformat()}")


def product_history(spark: SparkSession, root: str) -> DataFrame:
    """All periods, those still open with a NULL ``valid_to``."""
    last = F.lit(_last_loaded(spark, root)).cast("date")
    closed = _periods(spark, root, "closed").where(F.col("load_date") <= last)
    return closed.unionByName(_periods(spark, root, "open").where(F.col("load_date") == last)).drop("load_date")


def on_date(history: DataFrame, date: dt.date) -> DataFrame:
    """The catalogue as it was on one date."""
    day = F.lit(date)
    return history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))).drop("valid_from", "valid_to")
