"""The warehouse the star schema is appended to.

Two targets share one interface: a folder of Parquet tables (optionally
registered in the session catalog with ``CREATE TABLE IF NOT EXISTS``), and
any JDBC database.  Appends align columns to the declared star schema first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import schemas


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project and cast ``df`` to the declared columns of a star table."""
    schema = schemas.STAR.get(table) or schemas.STAGED[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class ParquetWarehouse:
    """Star tables as Parquet folders under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        """The folder of one table."""
        return f"{self.root}/{table}"

    def append(self, df: DataFrame, table: str) -> None:
        """Add rows to a table, aligned to its declared columns."""
        conform(df, table).write.mode("append").parquet(self.path(table))

    def overwrite(self, df: DataFrame, table: str) -> None:
        """Replace a table's rows with a full rebuild."""
        conform(df, table).write.mode("overwrite").parquet(self.path(table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """A table with its declared schema."""
        schema = schemas.STAR.get(table) or schemas.STAGED[table]
        return spark.read.schema(schema).parquet(self.path(table)).select(*schema.fieldNames())

    def create_tables(self, spark: SparkSession, database: str = "shop") -> None:
        """Register the seven star tables in the catalog, creating them if absent.

        The database's own folder sits under the warehouse root.  Parquet
        tables take no primary keys; key uniqueness is checked by the tests
        instead.
        """
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_catalog'")
        for table, schema in schemas.STAR.items():
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({schemas.ddl(schema)}) "
                f"USING parquet LOCATION '{self.path(table)}'"
            )


def bulk_load(spark: SparkSession, staged_path: str, table: str) -> None:
    """Append a staged Parquet folder to a catalog table (created by ``create_tables``)."""
    name = table.split(".")[-1].strip("`")
    staged = spark.read.parquet(staged_path)
    conform(staged, name).write.insertInto(table)


def column_types(table: str) -> str:
    """Declared text lengths of a star table, for tables a JDBC write creates."""
    schema = schemas.STAR.get(table) or schemas.STAGED[table]
    text = [f for f in schema.fields if f.dataType == schemas.S]
    return ", ".join(f"{f.name} VARCHAR({schemas.VARCHAR_LENGTH.get(f.name, 50)})" for f in text)


class JdbcWarehouse:
    """Star tables in a JDBC database; reads take an optional partition column.

    Tables that a write creates get the declared text lengths (IDs 50,
    names and addresses 255, categories and campaign types 100).
    """

    def __init__(self, url: str, properties: dict[str, str] | None = None):
        self.url = url
        self.properties = dict(properties or {})

    def append(self, df: DataFrame, table: str) -> None:
        """Add rows to a table over JDBC, creating it with the declared lengths if absent."""
        conform(df, table).write.option("createTableColumnTypes", column_types(table)).jdbc(
            self.url, table, mode="append", properties=self.properties
        )

    def overwrite(self, df: DataFrame, table: str) -> None:
        """Replace a table's rows over JDBC, keeping the table (truncate)."""
        conform(df, table).write.option("truncate", "true").option(
            "createTableColumnTypes", column_types(table)
        ).jdbc(self.url, table, mode="overwrite", properties=self.properties)

    def read(
        self,
        spark: SparkSession,
        table: str,
        partition_column: str | None = None,
        lower: int | None = None,
        upper: int | None = None,
        partitions: int | None = None,
    ) -> DataFrame:
        """Read a table; with a numeric ``partition_column`` the read is split over tasks."""
        if partition_column:
            return spark.read.jdbc(
                self.url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                numPartitions=partitions, properties=self.properties,
            )
        return spark.read.jdbc(self.url, table, properties=self.properties)
