"""Relational sources: parallel range extracts and queries run inside the database.

Credentials are always passed in by the caller (from a secret store or the environment of the
job), never read from stored configuration text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Connection:
    """A named database connection; the caller supplies user and password."""

    name: str
    url: str
    driver: str
    user: str | None = None
    password: str | None = None

    def properties(self) -> dict:
        props = {"driver": self.driver}
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        return props


def extract_table(spark: SparkSession, conn: Connection, table: str, column: str, lower: int, upper: int,
                  partitions: int, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of the integer ``column``.

    Spark gives the first range every value below ``lower`` (and NULL) and the last every
    value from ``upper`` on, so rows outside the bounds are still read, each exactly once.
    The bounds only shape the ranges; take them from the key's observed minimum and maximum.
    """
    props = {**conn.properties(), "fetchsize": str(fetch_size)}
    return spark.read.jdbc(conn.url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)


def query(spark: SparkSession, conn: Connection, sql: str, fetch_size: int = 10_000) -> DataFrame:
    """Run ``sql`` inside the database and return its result; filters run in the database."""
    reader = spark.read.format("jdbc").option("url", conn.url).option("query", sql).option("fetchsize", fetch_size)
    for key, value in conn.properties().items():
        reader = reader.option(key, value)
    return reader.load()


def land(df: DataFrame, bronze_path: str) -> None:
    """Write an extract to the bronze layer as Parquet, replacing the previous extract."""
    df.write.mode("overwrite").parquet(bronze_path)
